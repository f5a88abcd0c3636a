"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is learned from the same labels as the trees, so a text would look more toxic than it is
under a lexicon it contributed to. To avoid this target leakage, the examples are split into folds and their
features are computed with out-of-fold lexicons. One fold is held out from tree training for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerflow.llm.columns import pack_row_struct, null_to_empty, unpack_row_struct
from ledgerflow.llm.tasks import map_rows
from ledgerflow.llm.toxicity_features import STRENGTH_TIERS, Lexicon, NormalisedText
from ledgerflow.operators.rows import all_not_null
from ledgerflow.session import get_parallelism
from ledgerflow.sources.storage import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

SCORE_COLUMNS = ("score", "predicted")

_NUM_FOLDS = 4
_MAX_TERMS = 50_000
_WILSON_Z_SCORE = 2
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated trees. Scores every text as ``base_rate`` if training data was insufficient."""

    base_rate: float
    lexicon: Lexicon | None = None
    calibrated_trees: PipelineModel | None = None

    def score(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability that the whole ``text`` is toxic) and ``predicted`` (1 if ``score >= threshold``).

        Preserves all rows, including duplicates, and does not shuffle. Null text is scored as an empty string.
        Existing columns with either name are replaced.
        """
        row_struct = pack_row_struct(docs_df, SCORE_COLUMNS)
        if self.calibrated_trees:
            scored_df = self.calibrated_trees.transform(
                docs_df.select(row_struct, _feature_vector([self.lexicon], lit(0)))
            )
        else:
            scored_df = docs_df.select(row_struct, lit(self.base_rate).alias("score"))
        return unpack_row_struct(
            scored_df.withColumn("predicted", (col("score") >= threshold).cast("int")),
            SCORE_COLUMNS,
        )

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        packed_df = docs_df.select(pack_row_struct(docs_df, ()), "text")
        return unpack_row_struct(
            self.score(packed_df, threshold).filter("predicted = 0"), ()
        )


def _feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        pairs = zip(texts, lexicon_indices.to_pylist(), strict=True)
        return pa.array(
            [lexicons[i].features(NormalisedText(text.as_py())) for text, i in pairs],
            pa.list_(pa.float64()),
        )

    return array_to_vector(
        extract_features(null_to_empty("text"), lexicon_index)
    ).alias("features")


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(text, toxic, fold)`` for a uniform sample of the labelled documents, deduplicated per label.

    Near-duplicates would make their rare words look predictive. Texts count as near-duplicates if they have
    the same minimum sentence hash (MinHash).
    """
    valid_labels_df = labels_df.filter(all_not_null("doc_id") & col("toxic").isin(0, 1))
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels_df = deduped_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = docs_df.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )

    sentences = F.filter(
        F.split("text", r"[.\n]"), lambda sentence: octet_length(sentence) >= 40
    )
    min_hash = coalesce(
        array_min(transform(sentences, lambda sentence: xxhash64(sentence))),
        xxhash64("text"),
    )
    representative_text = min_by("text", xxhash64("text")).alias("text")
    deduped_docs_df = labelled_df.groupBy(min_hash.alias("family"), "toxic").agg(
        representative_text
    )
    examples_df = deduped_docs_df.select(
        "text", "toxic", pmod("family", lit(_NUM_FOLDS)).alias("fold")
    )
    return examples_df.repartition(get_parallelism(docs_df.sparkSession), "text")


def _term_strength(toxic_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from ``[base_rate, 1]`` to ``[0, 1]``.

    The result is null below the lowest strength tier.
    """
    z = _WILSON_Z_SCORE
    margin = z * sqrt(
        try_divide(toxic_count * (doc_count - toxic_count), doc_count) + z**2 / 4
    )
    strength = (
        (toxic_count + z**2 / 2 - margin) / (doc_count + z**2) - base_rate
    ) / (1 - base_rate)
    return when(strength >= STRENGTH_TIERS[0], strength)


def _learn_lexicons(examples_df: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""

    def extract_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (list(NormalisedText(text).terms()), toxic, fold)
            for text, toxic, fold in rows
        )

    def out_of_fold_strength(fold: int) -> Column:
        in_other_folds = col("fold") != fold
        return _term_strength(
            count_if(in_other_folds & (col("toxic") == 1)),
            count_if(in_other_folds),
            base_rate,
        )

    lexicon_indices = range(_NUM_FOLDS + 1)
    top_terms = (
        map_rows(examples_df, extract_terms, "terms array<binary>, toxic int, fold int")
        .select(explode("terms").alias("term"), "toxic", "fold")
        .groupBy("term")
        .agg(array(*map(out_of_fold_strength, lexicon_indices)).alias("strengths"))
        .filter(array_max("strengths").isNotNull())
        .orderBy(array_max("strengths").desc(), "term")
        .take(_MAX_TERMS)
    )
    return [
        Lexicon(
            {bytes(term): strengths[i] for term, strengths in top_terms if strengths[i]}
        )
        for i in lexicon_indices
    ]


def _fit_calibrated_trees(
    features_df: DataFrame, can_hold_out: bool, trees: int
) -> PipelineModel:
    train_df = features_df.filter("fold != 0") if can_hold_out else features_df
    calibration_df = features_df.filter("fold = 0") if can_hold_out else features_df
    gbt = GBTClassifier(
        labelCol="toxic",
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=0,
    )
    gbt_model = gbt.fit(
        train_df.repartition(_TRAINING_TASKS, "order").sortWithinPartitions("order")
    )
    calibrator = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        labelCol="toxic",
        predictionCol="score",
    )
    return PipelineModel(
        [gbt_model, calibrator.fit(gbt_model.transform(calibration_df))]
    )


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    trees: int = 15,
) -> ToxicityModel:
    """Train a toxicity model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled documents are used, which limits the broadcast and training set sizes. The
    lexicon keeps its 50,000 strongest terms. Null labels and labels without a matching document are ignored, and a
    document with conflicting labels is treated as toxic. Returns a constant model unless both classes are present.
    """
    is_toxic = col("toxic") == 1
    is_holdout = col("fold") == 0
    class_counts = [
        count_if(label & split)
        for label in (is_toxic, ~is_toxic)
        for split in (is_holdout, ~is_holdout)
    ]
    with scratch_scope():
        examples_df, metrics = materialize_with_metrics(
            _sample_training_examples(docs_df, labels_df, max_examples),
            "examples",
            base_rate=avg("toxic"),
            fewest=least(*class_counts),
        )
        base_rate = metrics["base_rate"] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        lexicons = _learn_lexicons(examples_df, base_rate)
        sort_key = xxhash64("text", "toxic").alias("order")
        features_df = materialize(
            examples_df.select(
                "toxic", "fold", sort_key, _feature_vector(lexicons, col("fold"))
            ),
            "features",
        )
        return ToxicityModel(
            base_rate,
            lexicons[-1],
            _fit_calibrated_trees(features_df, metrics["fewest"] > 0, trees),
        )
