"""Fraud risk by location, and graph analysis of accounts linked by shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    try_divide,
    when,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.risk import (
    HIGH_RISK_SCORE,
    is_high_risk,
    is_ip_address,
    valid_score,
)
from ledgerflow.operators.graph import connected_components, find_nearest_sources
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.skew import skew_join
from ledgerflow.plans.star import join_accounts
from ledgerflow.sources.storage import materialize

NEAR_CERTAIN_SCORE = 0.99


def risk_by_location(
    transactions: DataFrame, events: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Aggregate event count, mean score and high-risk transaction count and amount by country, city and device.

    Events are deduplicated, and each transaction is counted once per group.
    """
    group_cols = ["country", "city", "device_type"]
    score = valid_score(col("fraud_score"))
    per_transaction = (
        events.select(
            "transaction_id",
            "device_type",
            "ip_address",
            "geolocation.*",
            "fraud_score",
        )
        .distinct()
        .groupBy("transaction_id", *group_cols)
        .agg(
            count("*").alias("events"),
            count(score).alias("scores"),
            F.sum(score).alias("score_sum"),
            bool_or(is_high_risk(score, threshold)).alias("high_risk"),
        )
    )
    return (
        per_transaction.join(transactions, "transaction_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("scores").alias("scored_count"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
            count_if("high_risk").alias("high_risk_transactions"),
            total_or_zero(F.sum(when(col("high_risk"), col("amount")))).alias(
                "high_risk_amount"
            ),
        )
    )


def shared_addresses(
    events: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return IP addresses used by at least two customers, with usage counts, time range and maximum score.

    Transactions roll up to accounts and accounts to customers, so distinct counts are computed one
    level at a time. A hot key such as a gateway IP stays spread across tasks until it is partially aggregated.
    """
    min_max_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("max_fraud_score").alias("max_fraud_score"),
    ]
    per_account = (
        events.filter(is_ip_address(col("ip_address")))
        .groupBy("ip_address", "transaction_id")
        .agg(F.max(valid_score(col("fraud_score"))).alias("max_fraud_score"))
        .join(transactions, "transaction_id")
        .withColumns(
            {"first_seen": col("transaction_ts"), "last_seen": col("transaction_ts")}
        )
        .groupBy("ip_address", "account_id")
        .agg(count("*").alias("transaction_count"), *min_max_aggs)
    )
    transaction_count = F.sum("transaction_count").alias("transaction_count")
    return (
        join_accounts(per_account, accounts.filter(all_not_null("customer_id")))
        .groupBy("ip_address", "customer_id")
        .agg(count("*").alias("account_count"), transaction_count, *min_max_aggs)
        .groupBy("ip_address")
        .agg(
            count("*").alias("customer_count"),
            F.sum("account_count").alias("account_count"),
            transaction_count,
            *min_max_aggs,
        )
        .filter(col("customer_count") >= 2)
    )


def _account_ip_edges(ip_usage: DataFrame) -> DataFrame:
    return ip_usage.select(
        col("account_id").alias("node"), col("ip_address").alias("link")
    )


def fraud_rings(
    events: DataFrame, transactions: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Find connected components of accounts that share IP addresses in high-risk events, with their total amounts.

    The ring ID is the ring's smallest account ID. An account with no shared IP address forms a ring of size one.
    """
    high_risk_events = events.filter(
        is_high_risk(col("fraud_score"), threshold) & is_ip_address(col("ip_address"))
    )
    ip_usage = materialize(
        high_risk_events.select("transaction_id", "ip_address")
        .distinct()
        .join(
            transactions.select("transaction_id", "account_id", "amount"),
            "transaction_id",
        )
        .filter(all_not_null("account_id")),
        "suspicious",
    )
    account_totals = (
        ip_usage.drop("ip_address")
        .distinct()
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amount"))
    )
    components = connected_components(_account_ip_edges(ip_usage)).withColumnRenamed(
        "node", "account_id"
    )
    members = account_totals.join(components, "account_id", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "account_id")), "members"
    )
    rings = members.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        count("*").alias("ring_size"),
        total_or_zero(F.sum("amount")).alias("ring_amount"),
    )
    return skew_join(members, rings, "component").select(
        "account_id", "ring_id", "ring_size", "ring_amount"
    )


def risk_distance(
    events: DataFrame, transactions: DataFrame, threshold: float = NEAR_CERTAIN_SCORE
) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest account with near-certain fraud."""
    signals = events.select(
        "transaction_id",
        when(is_ip_address(col("ip_address")), col("ip_address")).alias("ip_address"),
        is_high_risk(col("fraud_score"), threshold).alias("is_origin"),
    )
    ip_usage = materialize(
        signals.join(transactions.filter(all_not_null("account_id")), "transaction_id")
        .groupBy("account_id", "ip_address")
        .agg(bool_or("is_origin").alias("is_origin")),
        "address-uses",
    )
    distances = find_nearest_sources(
        _account_ip_edges(ip_usage), _account_ip_edges(ip_usage.filter("is_origin"))
    )
    return distances.select(
        col("node").alias("account_id"), "hops", col("origin").alias("nearest_origin")
    )
