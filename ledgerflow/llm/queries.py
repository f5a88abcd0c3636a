"""Predefined jobs over the corpus tables in a data directory. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from ledgerflow.llm import (
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    toxicity,
)
from ledgerflow.llm.shingles import SimilaritySettings
from ledgerflow.llm.tokens import read_vocabulary
from ledgerflow.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LIMITS = packing.SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, max_padding=16
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a checksum of its token IDs."""
    pieces = packing.pack_documents(
        docs, read_vocabulary(VOCABULARY_FILE), END_OF_DOCUMENT_ID, SEQUENCE_LIMITS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        *pieces.drop("doc_id", "start", "length").columns,
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set, whose labels must not be used for training."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_toxicity_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and report per-document statistics."""
    cleaned = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), 200
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, s: total + s["end"] - s["start"],
    )
    return cleaned.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids", "loss_mask"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have Jaccard similarity >= 0.85, and keep the first of each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, SimilaritySettings(threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data (PII) spans in each document."""
    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for each document and flag whether it passes the quality rule cascade."""
    metrics = {name: col(name) for name in quality.text_metrics(col("text"))}
    too_short, repetitive = quality.base_rules(metrics)
    evaluated = quality.evaluate_quality_with_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        "doc_id",
        *metrics,
        (too_short.rejects | repetitive.rejects).alias("base_failed"),
        "kept",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding the embedding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in the mixing schedule, capping each source's weight at the average."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", length("text").alias("size")
    )
    mixed = mixing.mix_sources(doc_sizes, mixing.capped_weights(), size=col("size"))
    return mixed.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_from_labels(spark, docs, data_dir).score(
        docs, threshold=0.7
    )
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )
