"""Key constraint, value and reconciliation checks. Each returns its results as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.times import date_key, transaction_date
from ledgerflow.operators.grouping import aggregate_high_cardinality
from ledgerflow.operators.rows import all_not_null, union_all
from ledgerflow.schemas import DEVICE_TYPES, TRANSACTION_TYPES


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicate key, plus a single row covering any null keys.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows with the same key.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    violation = when(col("key_value").isNull(), "null_key").when(
        col("row_count") > 1, "duplicate_key"
    )
    return key_counts.filter(violation.isNotNull()).select(
        "key_value", violation.alias("violation"), "row_count", "distinct_rows"
    )


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row per foreign key value in ``child`` that is missing from ``parent``. Null keys are allowed."""
    child_key_counts = (
        child.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("orphan_rows"))
    )
    return child_key_counts.join(parent, key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def find_transaction_rule_violations(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per transaction and violated rule, including rules violated by its events."""
    is_unknown_device = ~col("device_type").isin(*DEVICE_TYPES)
    is_invalid_score = ~col("fraud_score").between(0, 1)
    event_violations = (
        events.filter(is_unknown_device | is_invalid_score)
        .groupBy("transaction_id")
        .agg(
            bool_or(is_unknown_device).alias("unknown_device"),
            bool_or(is_invalid_score).alias("bad_score"),
        )
    )
    required_columns = ("account_id", "transaction_type", "amount", "transaction_ts")
    rules = {
        "missing_value": greatest(*[col(name).isNull() for name in required_columns]),
        "unknown_type": ~col("transaction_type").isin(*TRANSACTION_TYPES),
        "non_positive_amount": col("amount") <= 0,
        "before_opening": col("transaction_ts") < col("opened_at"),
        "unknown_device": col("unknown_device"),
        "bad_score": col("bad_score"),
    }
    violated_rules = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return (
        transactions.join(
            accounts.select("account_id", "opened_at"), "account_id", "left"
        )
        .join(event_violations, "transaction_id", "left")
        .select(
            "transaction_id", explode(violated_rules).alias("rule_name"), "account_id"
        )
        .filter(all_not_null("rule_name"))
    )


def reconcile_fact(
    transactions: DataFrame,
    accounts: DataFrame,
    fact: DataFrame,
    events: DataFrame | None = None,
) -> DataFrame:
    """Reconcile daily source and fact row counts and amounts, accounting for rows dropped or duplicated by joins.

    The source and fact table are aggregated independently, so any day on which
    ``source - dropped + extra`` differs from ``fact`` indicates a stale or corrupt fact table.

    If ``fact`` is not materialised, pass its ``events`` so that skewed transaction IDs can be detected
    without an extra evaluation of ``fact``. This does not affect the result.
    """
    amount = col("amount")
    is_dropped = col("known").isNull()
    source_totals = (
        transactions.join(
            accounts.select("account_id", lit(True).alias("known")),
            "account_id",
            "left",
        )
        .groupBy(date_key(transaction_date(col("transaction_ts"))).alias("date_key"))
        .agg(
            count("*").alias("source_rows"),
            F.sum(amount).alias("source_amount"),
            count_if(is_dropped).alias("dropped_rows"),
            F.sum(when(is_dropped, amount)).alias("dropped_amount"),
        )
    )
    fact_totals = aggregate_high_cardinality(
        fact,
        ["transaction_id", "date_key"],
        (count("*") - 1).alias("extra_rows"),
        (F.sum(amount) - F.max(amount)).alias("extra_amount"),
        count("*").alias("fact_rows"),
        F.sum(amount).alias("fact_amount"),
        skewed_like=events,
    )
    agg_exprs = []
    for prefix in ("source", "dropped", "extra", "fact"):
        agg_exprs.append(
            coalesce(F.sum(f"{prefix}_rows"), lit(0)).alias(f"{prefix}_rows")
        )
        agg_exprs.append(
            total_or_zero(F.sum(f"{prefix}_amount")).alias(f"{prefix}_amount")
        )
    return union_all([source_totals, fact_totals]).groupBy("date_key").agg(*agg_exprs)
