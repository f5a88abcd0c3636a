"""Aggregate reports over the star schema. Each pre-aggregates the fact table by key before joining a dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    desc_nulls_last,
    explode,
    grouping,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.times import month_of_key, transaction_date, year_of_key
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.sizing import repartition_by_size
from ledgerflow.schemas import DOUBLE, MONEY_TOTAL
from ledgerflow.sources.storage import materialize, materialize_with_metrics

_CUBE_GROUPING_BITS = {
    "year": 8,
    "account_type": 4,
    "transaction_type": 2,
    "device_type": 1,
}
_GRAND_TOTAL_GROUPING_ID = sum(_CUBE_GROUPING_BITS.values())
# Every grouping set of the cube is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("year", "account_type", "transaction_type", "device_type"),
    ("account_type", "transaction_type", "device_type"),
    ("transaction_type", "device_type", "year"),
    ("device_type", "year", "account_type"),
    ("year", "transaction_type"),
    ("account_type", "device_type"),
)


def join_dimension(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Inner-join a dimension, adding only the columns the fact table lacks. Unmatched fact rows are dropped."""
    return fact.join(
        dimension.drop(*[name for name in fact.columns if name != join_key]), join_key
    )


def order_by_total(
    report: DataFrame, total_col: str = "total_transaction_amount"
) -> DataFrame:
    """Sort a report by ``total_col`` descending with nulls last, using the other columns as tiebreakers."""
    return report.orderBy(
        desc_nulls_last(total_col),
        *[name for name in report.columns if name != total_col],
    )


def customer_totals(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Return the total amount per customer name and email, in descending order.

    Customers with the same name and email are merged. Amounts are summed as is, regardless of transaction type.
    """
    per_customer = fact.groupBy("customer_key").agg(F.sum("amount").alias("amount"))
    return order_by_total(
        join_dimension(per_customer, dim_customers, "customer_key")
        .groupBy("name", "email")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("total_transaction_amount"))
    )


def period_totals(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Return the fact count and total amount per month and per year, with the level given by ``grain``.

    Rows without a date are excluded. If ``fact`` is pre-aggregated, its ``fact_count`` column is summed
    instead of counting rows.
    """
    fact_count = F.sum("fact_count") if "fact_count" in fact.columns else count("*")
    per_day = fact.groupBy("date_key").agg(
        fact_count.alias("facts"), F.sum("amount").alias("amount")
    )
    return (
        join_dimension(per_day, dim_dates, "date_key")
        .groupingSets([["year", "month"], ["year"]], "year", "month")
        .agg(
            when(grouping("month") == 1, "year").otherwise("month").alias("grain"),
            F.sum("facts").alias("transaction_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .select("grain", "year", "month", "transaction_count", "total_amount")
    )


def _first_customer_row_flags() -> list[Column]:
    """Return one boolean column per grouping ID that flags each customer's first row in each group."""
    flags = {}
    for sort_order in _CUBE_SORT_ORDERS:
        window = Window.partitionBy("customer_key").orderBy(*sort_order)
        grouping_id, is_first = _GRAND_TOTAL_GROUPING_ID, row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for name in sort_order:
            grouping_id -= _CUBE_GROUPING_BITS[name]
            flags[grouping_id] = is_first = is_first | ~lag(name).over(
                window
            ).eqNullSafe(col(name))
    return [flags[grouping_id] for grouping_id in range(_GRAND_TOTAL_GROUPING_ID + 1)]


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of fact counts, total amounts and distinct customer counts.

    The dimensions are year, account type, transaction type and device type. ``fact`` must include
    ``account_type``; use :func:`join_dimension` to add it to a stored fact table. ``rolled_up`` is the
    grouping ID: a bitmask of the rolled-up dimensions, from 8 for year down to 1 for device type, that
    distinguishes subtotals from null dimension values.

    Using ``cube`` with a distinct count would replicate each customer's rows across all 16 grouping sets.
    Instead, rows are aggregated per customer once, and each customer's first row in each group is flagged.
    The flag counts are additive, so only the few finest-grain aggregates are replicated 16 times.
    """
    aggs = [
        F.sum("fact_count").alias("fact_count"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
    ]
    flags = {
        f"_first_{grouping_id}": is_first
        for grouping_id, is_first in enumerate(_first_customer_row_flags())
    }
    per_customer = (
        fact.withColumn("year", year_of_key(col("date_key")))
        .groupBy(*_CUBE_GROUPING_BITS, "customer_key")
        .agg(count("*").alias("fact_count"), F.sum("amount").alias("total_amount"))
    )
    masked_dims = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in _CUBE_GROUPING_BITS.items()
    }
    return (
        repartition_by_size(per_customer, "customer_key")
        .withColumns(flags)
        .groupBy(*_CUBE_GROUPING_BITS)
        .agg(
            *aggs,
            array(
                *[count_if(col(flag) & all_not_null("customer_key")) for flag in flags]
            ).alias("firsts"),
        )
        .select("*", posexplode("firsts").alias("rolled_up", "customer_count"))
        .withColumns(masked_dims)
        .groupBy("rolled_up", *_CUBE_GROUPING_BITS)
        .agg(*aggs, F.sum("customer_count").alias("customer_count"))
    )


def top_customers_by_month(
    fact: DataFrame, dim_customers: DataFrame, places: int = 10
) -> DataFrame:
    """Return each month's top ``places`` customers by total amount, with their share of the monthly total.

    Spark applies the rank limit within each task before the shuffle, so a month's window partition
    receives only a few rows per task rather than all of that month's customers.
    """
    per_customer = (
        fact.filter(all_not_null("date_key", "amount"))
        .groupBy(month_of_key(col("date_key")).alias("month_start"), "customer_key")
        .agg(F.sum("amount").alias("total_amount"))
    )
    matched_totals = materialize(
        per_customer.join(dim_customers, "customer_key", "left_semi"), "monthly-totals"
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("total_amount"), "customer_key"
    )
    top_customers = matched_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    monthly_totals = matched_totals.groupBy("month_start").agg(
        F.sum("total_amount").cast(DOUBLE).alias("month_total")
    )
    return join_dimension(
        top_customers.join(monthly_totals, "month_start"), dim_customers, "customer_key"
    ).select(
        "month_start",
        "place",
        "customer_key",
        "name",
        "total_amount",
        try_divide(col("total_amount").cast(DOUBLE), "month_total").alias(
            "month_share"
        ),
    )


def daily_totals(transactions: DataFrame, *group_cols: str) -> tuple[DataFrame, range]:
    """Materialize the transaction count and total amount per ``booking_date`` and ``group_cols``.

    Return the totals and the range of epoch days they span.
    """
    totals = (
        transactions.filter(all_not_null("transaction_ts"))
        .groupBy(
            transaction_date(col("transaction_ts")).alias("booking_date"), *group_cols
        )
        .agg(count("*").alias("transaction_count"), F.sum("amount").alias("amount"))
    )
    day = unix_date("booking_date")
    materialized, bounds = materialize_with_metrics(
        totals, "daily-totals", start=F.min(day), stop=F.max(day) + 1
    )
    return materialized, range(bounds["start"] or 0, bounds["stop"] or 0)


def build_date_spine(spark: SparkSession, epoch_days: range) -> DataFrame:
    """Build a date spine with one ``booking_date`` row for each day in ``epoch_days``."""
    return spark.range(epoch_days.start, epoch_days.stop).select(
        date_from_unix_date(col("id").cast("int")).alias("booking_date")
    )


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Return gap-filled daily transaction counts and amounts, with rolling seven-day and year-to-date totals."""
    day = col("booking_date")
    per_day, epoch_days = daily_totals(transactions)
    rolling_7d = (
        per_day.select(
            explode(sequence(day, date_add(day, 6))).alias("booking_date"), "amount"
        )
        .groupBy(day)
        .agg(F.sum("amount").alias("total_7d"))
    )
    ytd_window = Window.partitionBy(year(day)).orderBy(day)
    return (
        build_date_spine(transactions.sparkSession, epoch_days)
        .join(per_day, "booking_date", "left")
        .join(rolling_7d, "booking_date", "left")
        .select(
            day,
            coalesce("transaction_count", lit(0)).alias("transaction_count"),
            total_or_zero(col("amount")).alias("total_amount"),
            total_or_zero(col("total_7d")).alias("total_7d"),
            total_or_zero(F.sum("amount").over(ytd_window)).alias("total_ytd"),
        )
    )
