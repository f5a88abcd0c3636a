"""Behavioural customer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from ledgerflow.models.features import add_feature_vector
from ledgerflow.operators.rows import all_not_null
from ledgerflow.plans.star import join_accounts
from ledgerflow.schemas import DOUBLE
from ledgerflow.sources.storage import materialize_with_metrics


def aggregate_customer_behaviour(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each customer's transaction count, mean absolute amount and type shares, excluding null amounts."""
    transaction_type = col("transaction_type")
    account_totals = (
        transactions.filter(all_not_null("amount"))
        .groupBy("account_id")
        .agg(
            count("*").alias("rows"),
            F.sum(F.abs("amount")).alias("turnover"),
            count_if(transaction_type == "withdrawal").alias("withdrawals"),
            count_if(transaction_type == "transfer").alias("transfers"),
        )
    )
    transaction_count = F.sum("rows")
    return (
        join_accounts(account_totals, accounts.filter(all_not_null("customer_id")))
        .groupBy("customer_id")
        .agg(
            transaction_count.alias("transaction_count"),
            (F.sum("turnover").cast(DOUBLE) / transaction_count).alias("mean_amount"),
            (F.sum("withdrawals") / transaction_count).alias("withdrawal_share"),
            (F.sum("transfers") / transaction_count).alias("transfer_share"),
        )
    )


def segment_customers(
    transactions: DataFrame, accounts: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each active customer's behaviour metrics and k-means ``segment``.

    Counts and amounts are log-transformed so that outliers don't form their own clusters.
    All four features are standardised to have equal weight.
    """
    features = {
        "frequency": log1p("transaction_count"),
        "size": log1p("mean_amount"),
        "withdrawing": col("withdrawal_share"),
        "transferring": col("transfer_share"),
    }
    has_variance = greatest(
        *[F.max(feature) > F.min(feature) for feature in features.values()]
    )
    behaviour, metrics = materialize_with_metrics(
        aggregate_customer_behaviour(transactions, accounts),
        "behaviour",
        differ=has_variance,
    )
    if not metrics["differ"]:
        return behaviour.withColumn("segment", lit(0))

    features_df = add_feature_vector(behaviour, features)
    stages = [
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        KMeans(
            featuresCol="standardised",
            predictionCol="segment",
            k=segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*behaviour.columns, "segment")
    )
