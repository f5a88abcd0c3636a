"""Entry points for running the ML jobs on a data directory.

Each ``*_SQL`` constant is a DuckDB reference query for the result columns that do not depend on a model.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.anomalies import rank_anomalous_payments
from ledgerflow.models.forecast import forecast_daily_volume
from ledgerflow.models.risk import classify_high_risk, impute_fraud_scores
from ledgerflow.models.segments import segment_customers
from ledgerflow.operators.rows import attach_metrics
from ledgerflow.schemas import TRANSACTIONS
from ledgerflow.sources.tables import read_bank_tables, read_table

KNOWN_SCORES_SQL = """
    SELECT transaction_id, max(fraud_score) FILTER (fraud_score BETWEEN 0 AND 1) AS known_score,
           CASE WHEN known_score IS NULL THEN 'unscored' WHEN transaction_id % 5 = 0 THEN 'test' ELSE 'train' END
           AS data_split
    FROM bank_transactions LEFT JOIN transaction_events USING (transaction_id) GROUP BY transaction_id
"""


def fraud_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the scored transactions and predict a fraud score for every transaction."""
    bank = read_bank_tables(spark, data_dir)
    result = impute_fraud_scores(bank.transactions, bank.accounts, bank.events)
    return attach_metrics(result.predictions, "predicted_score", result.quality)


KNOWN_LABELS_SQL = f"""
    SELECT transaction_id, known_score >= 0.8 AS is_high_risk, data_split FROM ({KNOWN_SCORES_SQL})
    WHERE known_score IS NOT NULL
"""


def high_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier that detects high-risk transactions without the upstream score."""
    bank = read_bank_tables(spark, data_dir)
    result = classify_high_risk(bank.transactions, bank.accounts, bank.events)
    return attach_metrics(result.predictions, "risk_probability", result.quality)


BEHAVIOUR_SQL = """
    SELECT customer_id, count(*) AS transaction_count, avg(abs(amount)) AS mean_amount,
           count(*) FILTER (transaction_type = 'withdrawal') / count(*) AS withdrawal_share,
           count(*) FILTER (transaction_type = 'transfer') / count(*) AS transfer_share
    FROM bank_transactions JOIN bank_accounts USING (account_id)
    WHERE amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active customers into five segments by transaction frequency, amount and type."""
    bank = read_bank_tables(spark, data_dir)
    return segment_customers(bank.transactions, bank.accounts, segments=5)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last four weeks of daily counts per type from earlier days, alongside the actual counts."""
    return forecast_daily_volume(
        read_table(spark, data_dir, TRANSACTIONS.name), horizon_days=28
    )


def payment_anomalies(
    spark: SparkSession, data_dir: str, new_since: datetime | None = None
) -> DataFrame:
    """Rank payments that first arrived since ``new_since`` (UTC, by default the last day) by anomaly score."""
    return rank_anomalous_payments(
        read_table(spark, data_dir, "queue_messages"), new_since
    )
