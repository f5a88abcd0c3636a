"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from ledgerflow.functions.numbers import cents
from ledgerflow.functions.times import transaction_date
from ledgerflow.operators.rows import all_not_null
from ledgerflow.plans.star import join_accounts
from ledgerflow.schemas import MONEY, TEXT

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
_SKETCH_MERGE_BUCKETS = 512


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because Spark's sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(
        when(column.isNotNull(), xxhash64(column)), _DISTINCT_SKETCH_BITS
    )


def daily_customer_sketches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per day with the transaction count and a HyperLogLog sketch of customer IDs."""
    return (
        join_accounts(transactions, accounts)
        .filter(all_not_null("transaction_ts", "customer_id"))
        .groupBy(transaction_date(col("transaction_ts")).alias("day"))
        .agg(
            count("*").alias("transaction_count"),
            distinct_sketch(col("customer_id")).alias("customers"),
        )
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year by merging the daily sketches."""
    periods = create_map(
        *(lit("day"), col("day")),
        *(lit("month"), trunc("day", "month")),
        *(lit("year"), trunc("day", "year")),
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def amount_quantiles(
    transactions: DataFrame,
    accounts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate amount percentiles per account type and transaction type. Each estimate is an observed amount."""
    # Spark's quantile sketch stores doubles, which represent integer cents exactly.
    estimates = percentile_approx(
        cents(col("amount")), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    per_group = (
        transactions.filter(all_not_null("amount"))
        .join(accounts.select("account_id", "account_type"), "account_id")
        .groupBy("account_type", "transaction_type")
        .agg(count("*").alias("amount_count"), estimates.alias("estimates"))
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return per_group.select(
        "*", explode(estimates_by_percentile).alias("percentile", "cents")
    ).select(
        "account_type",
        "transaction_type",
        "percentile",
        "amount_count",
        (col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount_estimate"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.002) -> DataFrame:
    """Return a column's most frequent values as strings, with estimated counts.

    Every value making up at least ``min_share`` of the non-null rows is returned, and none below half
    that threshold. The frequent-items sketch is sized to keep the frequency error under ``min_share / 4``.
    Per-task sketches are merged in two stages so that no single task receives all of them.
    """
    capacity = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    values = df.filter(all_not_null(column)).select(
        col(column).cast(TEXT).alias("value")
    )
    partial_sketches = values.groupBy(
        (spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("lane")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {capacity})").alias("summary"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would run with no sketches to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {capacity}), {top_k})"
        ).alias("top"),
    )
    return merged.select(
        inline("top").alias("key_value", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * min_share * 0.75)
