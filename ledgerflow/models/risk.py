"""Models that predict the upstream fraud score, so that transactions can be assessed before it arrives.

Each job holds out 20% of the scored transactions as a test set and reports evaluation metrics on it.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from ledgerflow.functions.risk import HIGH_RISK_SCORE, is_ip_address, valid_score
from ledgerflow.functions.text import normalise_text
from ledgerflow.models.features import (
    TEST_FOLD,
    build_transaction_features,
    fold,
    linear_score,
    one_hot_encode,
    add_target_encodings,
    add_feature_vector,
)
from ledgerflow.operators.rows import all_not_null
from ledgerflow.schemas import DEVICE_TYPES, DOUBLE
from ledgerflow.sources.storage import materialize, materialize_with_metrics

_LOG = logging.getLogger(__name__)
_REG_PARAM = 1e-4
_TARGET_ENCODED_COLUMNS = ("country", "ip_address")


class TrainingResult(NamedTuple):
    """Predictions, test metrics and the fitted model, which is None if training labels are absent or constant."""

    predictions: DataFrame
    quality: dict[str, float | None]
    model: Model | None


def _assign_data_split() -> Column:
    return (
        when(col("known_score").isNull(), "unscored")
        .when(fold() == TEST_FOLD, "test")
        .otherwise("train")
    )


def _when_in_split(split_name: str, value: Column) -> Column:
    return when(col("data_split") == split_name, value)


def _add_account_opened_at(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    return transactions.join(
        accounts.select("account_id", "opened_at"), "account_id", "left"
    )


def _max_fraud_score() -> Column:
    return F.max(valid_score(col("fraud_score"))).alias("known_score")


def impute_fraud_scores(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> TrainingResult:
    """Predict a fraud score for every transaction using only transaction and account features.

    Fits a ridge regression in a single pass over the training rows. Reports its test RMSE and that
    of a baseline that always predicts the training mean.
    """
    known_score = col("known_score")
    scores = events.groupBy("transaction_id").agg(_max_fraud_score())
    examples, train_stats = materialize_with_metrics(
        _add_account_opened_at(transactions, accounts)
        .join(scores, "transaction_id", "left")
        .withColumn("data_split", _assign_data_split()),
        "examples",
        mean=coalesce(avg(_when_in_split("train", known_score)), lit(0.5)),
        spread=F.max(_when_in_split("train", known_score))
        - F.min(_when_in_split("train", known_score)),
    )

    model = None
    predicted_score = lit(train_stats["mean"])
    if train_stats["spread"]:
        features = build_transaction_features()
        estimator = LinearRegression(
            labelCol="known_score", solver="normal", regParam=_REG_PARAM
        )
        model = estimator.fit(
            add_feature_vector(examples.filter(col("data_split") == "train"), features)
        )
        predicted_score = least(
            greatest(linear_score(model, features), lit(0.0)), lit(1.0)
        )
    predictions = examples.select(
        "transaction_id",
        known_score,
        "data_split",
        predicted_score.alias("predicted_score"),
    )

    test_errors = predictions.filter(col("data_split") == "test").agg(
        sqrt(avg((known_score - col("predicted_score")) ** 2)).alias("rmse"),
        sqrt(avg((known_score - train_stats["mean"]) ** 2)).alias("baseline_rmse"),
    )
    metrics = test_errors.first().asDict()
    _LOG.info("fraud score imputation on the test rows: %s", metrics)
    return TrainingResult(predictions, metrics, model)


def classify_high_risk(
    transactions: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    threshold: float = HIGH_RISK_SCORE,
) -> TrainingResult:
    """Predict, for every scored transaction, the probability that its score is at least ``threshold``.

    Fits a logistic regression on transaction features, device type, and target-encoded country
    and IP address. Reports the area under the ROC curve on the test set.
    """
    label = col("is_high_risk").cast(DOUBLE)
    event_attributes = events.groupBy("transaction_id").agg(
        _max_fraud_score(),
        F.max("device_type").alias("device_type"),
        F.max(normalise_text(col("geolocation.country"))).alias("country"),
        F.max(when(is_ip_address(col("ip_address")), col("ip_address"))).alias(
            "ip_address"
        ),
    )
    labelled = (
        _add_account_opened_at(transactions, accounts)
        .join(event_attributes.filter(all_not_null("known_score")), "transaction_id")
        .withColumns(
            {
                "is_high_risk": col("known_score") >= threshold,
                "data_split": _assign_data_split(),
            }
        )
        .withColumn("label", label)
    )
    examples, positive_rates = materialize_with_metrics(
        labelled.drop("known_score"),
        "examples",
        train=coalesce(avg(_when_in_split("train", label)), lit(0.0)),
        test=coalesce(avg(_when_in_split("test", label)), lit(0.0)),
    )

    model = None
    probability = lit(positive_rates["train"])
    if 0 < positive_rates["train"] < 1:
        examples = materialize(
            add_target_encodings(
                examples,
                _TARGET_ENCODED_COLUMNS,
                "is_high_risk",
                positive_rates["train"],
            ),
            "described",
        )
        target_encodings = {
            f"{key}_risk": col(f"{key}_risk") for key in _TARGET_ENCODED_COLUMNS
        }
        features = {
            **build_transaction_features(),
            **one_hot_encode("device_type", DEVICE_TYPES),
            **target_encodings,
        }
        estimator = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4)
        model = estimator.fit(
            add_feature_vector(examples.filter(col("data_split") == "train"), features)
        )
        probability = 1 / (1 + exp(-linear_score(model, features)))
    predictions = examples.select(
        "transaction_id",
        "is_high_risk",
        "data_split",
        probability.alias("risk_probability"),
    )

    metrics = {"area_under_roc": None}
    if 0 < positive_rates["test"] < 1:
        test_predictions = predictions.filter(col("data_split") == "test").withColumn(
            "label", label
        )
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_probability")
        metrics["area_under_roc"] = evaluator.evaluate(test_predictions)
    _LOG.info("high-risk classifier on the test rows: %s", metrics)
    return TrainingResult(predictions, metrics, model)
