"""Numeric transaction features for the risk models. Features are never null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from ledgerflow.functions.text import normalise_text
from ledgerflow.functions.times import transaction_date
from ledgerflow.operators.skew import HotKeys, skew_join
from ledgerflow.schemas import DOUBLE, TRANSACTION_TYPES

NUM_FOLDS = 5
TEST_FOLD = 0

# The row count at which a key's own rate has the same weight as the overall rate.
_SMOOTHING_WEIGHT = 30


def fold() -> Column:
    """Assign a fold from the transaction ID, so the split is deterministic across runs."""
    return pmod("transaction_id", lit(NUM_FOLDS)).cast("int")


def indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def one_hot_encode(column: str, categories: Iterable[str]) -> dict[str, Column]:
    """Normalise a text column and return one indicator per category."""
    return {
        f"{column}_{category}": indicator(normalise_text(col(column)) == category)
        for category in categories
    }


def build_transaction_features() -> dict[str, Column]:
    """Build features for amount, time of day, transaction type and account age (from ``opened_at``).

    Each is expanded into several columns, so that a linear model can fit non-linear effects.
    """
    log_amount = log1p(F.abs(col("amount").cast(DOUBLE)))
    hour = F.hour("transaction_ts")
    account_age_days = datediff(
        transaction_date(col("transaction_ts")), transaction_date(col("opened_at"))
    )
    return {
        "no_amount": indicator(log_amount.isNull()),
        **{
            f"size_from_{k}": least(greatest(log_amount - k, lit(0.0)), lit(2.0))
            for k in range(0, 12, 2)
        },
        **{
            f"hours_from_{h}": indicator(hour.between(h, h + 2))
            for h in range(0, 24, 3)
        },
        **one_hot_encode("transaction_type", TRANSACTION_TYPES),
        **{
            f"younger_than_{days}": indicator(account_age_days < days)
            for days in (30, 90, 365)
        },
    }


def add_feature_vector(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Assemble the given expressions into the vector column ``features``."""
    return df.withColumn("features", array_to_vector(array(*features.values())))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: dict[str, Column]
) -> Column:
    """Return a fitted model's linear predictor as a native expression, to score without building vectors."""
    terms = [
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients, strict=True)
    ]
    return sum(terms, lit(model.intercept))


def add_target_encodings(
    examples: DataFrame, keys: Iterable[str], label_col: str, overall_rate: float
) -> DataFrame:
    """Target-encode each key as ``<key>_risk``: the log ratio of its smoothed positive rate to ``overall_rate``.

    Rates are computed out-of-fold, on the training folds only. This prevents a row's own label and the
    test fold's labels from leaking into its features.
    """
    row_fold = fold()
    out_of_fold_counts = [
        array(
            *[count_if(row_fold != excluded_fold) for excluded_fold in range(NUM_FOLDS)]
        ).alias("_rows"),
        array(
            *[
                count_if((row_fold != excluded_fold) & col(label_col))
                for excluded_fold in range(NUM_FOLDS)
            ]
        ).alias("_hits"),
    ]
    smoothed_rate = (col("_hits")[row_fold] + _SMOOTHING_WEIGHT * overall_rate) / (
        col("_rows")[row_fold] + _SMOOTHING_WEIGHT
    )
    log_relative_risk = coalesce(log(smoothed_rate / overall_rate), lit(0.0))

    encoded = examples
    for key in keys:
        key_counts = (
            examples.filter(row_fold != TEST_FOLD).groupBy(key).agg(*out_of_fold_counts)
        )
        encoded = skew_join(
            encoded, key_counts, key, "left", HotKeys.find(examples, key)
        )
        encoded = encoded.withColumn(f"{key}_risk", log_relative_risk).drop(
            "_rows", "_hits"
        )
    return encoded
