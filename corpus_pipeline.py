"""Pipeline from raw documents to packed training sequences.

The stages are toxicity filtering, near-duplicate removal, PII redaction, source mixing and sequence packing.

Each stage takes the previous stage's output and the data directory. Its result is checkpointed as
Parquet on shared storage, so losing an executor never recomputes an earlier stage. Every stage except
the last preserves its input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerflow.llm import mixing, near_duplicates, personal_data, queries
from ledgerflow.llm.columns import pack_row_struct, unpack_row_struct
from ledgerflow.llm.tasks import run_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop documents scoring 0.7 or higher.

    Null text is scored as an empty string.
    """
    return queries.train_toxicity_from_labels(spark, docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity. Documents with no words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null, with a null ``n_chars``."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources and interleave all sources. Null counts as a separate source."""
    sized_docs = docs.select(
        pack_row_struct(docs, ()),
        "doc_id",
        "source",
        length("text").alias("characters"),
    )
    mixed_docs = mixing.mix_sources(
        sized_docs, mixing.capped_weights(), size=col("characters")
    )
    return unpack_row_struct(
        mixed_docs.filter("in_mix").orderBy("slot", "source_offset"), ()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, returning one row per document segment.

    Null text produces only the end-of-document token.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
