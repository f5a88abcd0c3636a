"""Tests for the corpus pipeline stages, run in sequence. All texts, slurs and addresses are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ledgerflow.sources.storage import materialize
from tests.llm.support import generate_text, collect_dicts
from tests.support import create_arrow_table, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row int, slot int, kept int"

TOXIC_DOC_IDS = set(range(0, 240, 6))
NEAR_COPY = 301
PRIVATE = 302
TWICE = 303
LONG = 304


def write_input_tables(data_dir, documents, labels):
    pq.write_table(
        create_arrow_table(StructType.fromDDL(SCHEMA), documents),
        f"{data_dir}/documents.parquet",
    )
    pq.write_table(
        create_arrow_table(StructType.fromDDL("doc_id long, toxic int"), labels),
        f"{data_dir}/labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    slurs = " zorgla zorgle zorgli"
    texts = [
        (
            n,
            generate_text(60, n) + slurs * (n in TOXIC_DOC_IDS),
            "hot" if n % 10 else "cold",
        )
        for n in range(240)
    ]
    texts += [
        (NEAR_COPY, f"{generate_text(60, seed=1)} more", None),
        (PRIVATE, "é x@example.com", None),
    ]
    texts += [(TWICE, "twice", None)] * 2 + [
        (LONG, generate_text(20_000, seed=LONG), "long")
    ]
    texts += [(305, None, None), (306, "", None), (None, "no id", None)]
    documents = [
        (doc_id, text, None, source, None, 1, 2, 3, 4) for doc_id, text, source in texts
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        documents,
        [(n, int(n in TOXIC_DOC_IDS)) for n in range(200)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = collect_dicts(docs)
    return results


def ids(stage_rows):
    return {row["doc_id"] for row in stage_rows}


def test_drops_labelled_and_unlabelled_toxic_documents(stages):
    assert (
        ids(stages["toxicity"]) == {*range(240), *range(301, 307), None} - TOXIC_DOC_IDS
    )


def test_deduplication_keeps_one_row_per_group(stages):
    assert ids(stages["near_duplicates"]) == ids(stages["toxicity"]) - {NEAR_COPY}
    assert len(stages["near_duplicates"]) == len(ids(stages["near_duplicates"]))


def test_redaction_changes_only_pii(stages):
    original_texts = {row["doc_id"]: row["text"] for row in stages["near_duplicates"]}
    assert {row["doc_id"]: row["text"] for row in stages["personal_data"]} == {
        **original_texts,
        PRIVATE: "é [EMAIL]",
    }
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in stages["personal_data"]
    )


def test_mixing_downsamples_only_the_overrepresented_source(stages):
    dropped_rows = [
        row for row in stages["personal_data"] if row not in stages["mixing"]
    ]
    assert {row["source"] for row in dropped_rows} == {"hot"}


def test_packing_includes_all_mixed_documents(stages):
    assert ids(stages["packing"]) == ids(stages["mixing"])


def test_stages_before_packing_preserve_columns_despite_name_collisions(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0]) == StructType.fromDDL(SCHEMA).names
        assert {tuple(row.values())[-4:] for row in stages[name]} == {(1, 2, 3, 4)}


def test_empty_input_yields_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))) == []
