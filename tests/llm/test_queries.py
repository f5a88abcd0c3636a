"""Tests for the built-in corpus queries on sample tables, reusing the operators' brute-force references."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import queries
from ledgerflow.llm.tokens import read_vocabulary
from tests.llm import (
    test_near_duplicates,
    test_personal_data,
    test_quality,
    test_repeats,
)
from tests.llm.support import collect_dicts
from tests.support import rows


def read_column_by_key(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    texts_by_id = read_column_by_key(small_dir, "documents", "doc_id", "text")
    assert list(texts_by_id) == list(range(len(texts_by_id)))
    return list(texts_by_id.values())


def test_repeat_removal(spark, small_dir, texts):
    sizes = [len(text.encode()) for text in texts]
    assert rows(queries.repeat_removal(spark, small_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in enumerate(
            test_repeats.remove_repeats_brute_force(texts, 200)
        )
    ]


def test_packed_pieces(spark, small_dir, texts):
    tokenizer = Tokenizer.from_str(read_vocabulary(queries.VOCABULARY_FILE))
    token_ids = [
        np.array([*encoding.ids, 1], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    pieces = rows(
        queries.packed_pieces(spark, small_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert all(
        zlib.crc32(token_ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in pieces
    )
    assert sum(length for _, _, length, _ in pieces) == sum(map(len, token_ids))


def test_near_duplicate_groups(spark, small_dir, texts):
    assert rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == test_near_duplicates.deduplicate_brute_force(texts, 0.85)


def test_personal_data_spans(spark, small_dir, texts):
    for row, text in zip(
        collect_dicts(queries.personal_data_spans(spark, small_dir), "doc_id"),
        texts,
        strict=True,
    ):
        spans = [
            "{}:{}:{}".format(*span)
            for span in test_personal_data.find_reference_spans(text)
        ]
        assert row["base_sha256"] == digest(",".join(spans).encode())
        assert set(spans) <= set(row["spans"].split(","))
        for kind in test_personal_data.REFERENCE_PII_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_quality_verdicts_match_reference_metrics_and_keep_high_quality_documents(
    spark, medium_dir
):
    texts = read_column_by_key(medium_dir, "documents", "doc_id", "text")
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    kept_by_label = {0: [], 1: [], None: []}
    for doc_id, *metrics, base_failed, is_kept in rows(
        queries.quality_verdicts(spark, medium_dir)
    ):
        assert tuple(metrics) == test_quality.compute_reference_metrics(texts[doc_id])
        assert base_failed == (metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        assert not (base_failed and is_kept)
        if not base_failed:
            kept_by_label[labels.get(doc_id)].append(is_kept)
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.2


def test_nearest_embeddings(spark, small_dir):
    vectors = np.array(
        list(
            read_column_by_key(small_dir, "embeddings", "vec_id", "embedding").values()
        )
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    actual = rows(queries.nearest_embeddings(spark, small_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_source_schedule(spark, small_dir, texts):
    schedule = collect_dicts(queries.source_schedule(spark, small_dir), "doc_id")
    assert [row["doc_id"] for row in schedule] == list(range(len(texts)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in schedule)


def test_toxicity_scores_meet_recall_and_false_positive_targets_on_held_out_labels(
    spark, medium_dir
):
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "toxic")
    outcomes = []
    for doc_id, held_out, score, predicted in rows(
        queries.toxicity_scores(spark, medium_dir)
    ):
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            score >= 0.7,
        )
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
