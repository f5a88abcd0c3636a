"""A backtested forecast of daily transaction counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    explode,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
)

from ledgerflow.analytics.reports import build_date_spine, daily_totals
from ledgerflow.schemas import TRANSACTION_TYPES


def _build_daily_series(transactions: DataFrame, horizon_days: int) -> DataFrame:
    """Count transactions per type and day, filling gaps with 0. ``day`` is 1 on the first day of the horizon."""
    valid_transactions = transactions.filter(
        col("transaction_type").isin(*TRANSACTION_TYPES)
    )
    counts, days = daily_totals(valid_transactions, "transaction_type")
    horizon_start = days.stop - horizon_days
    return (
        build_date_spine(
            transactions.sparkSession,
            days and range(min(days.start, horizon_start), days.stop),
        )
        .withColumn("transaction_type", explode(lit(list(TRANSACTION_TYPES))))
        .join(counts, ["transaction_type", "booking_date"], "left")
        .select(
            "transaction_type",
            col("booking_date").alias("forecast_date"),
            coalesce("transaction_count", lit(0)).alias("actual_count"),
            (unix_date("booking_date") - horizon_start + 1.0).alias("day"),
        )
    )


def forecast_daily_volume(
    transactions: DataFrame, horizon_days: int = 28, half_life_days: float = 56
) -> DataFrame:
    """Forecast the last ``horizon_days`` per type from all earlier days, returning predicted and actual counts.

    The model is a linear trend with multiplicative day-of-week seasonality, fitted by weighted least squares.
    Weights decay exponentially with a half-life of ``half_life_days``. Transactions are first aggregated
    to one count per type and day, so the size of the fit depends only on the date range.
    """
    day = col("day")
    count = col("actual_count")
    factor = col("weekday_factor")
    decay_weight = when(day <= 0, F.pow(2.0, day / half_life_days))

    def weighted_mean(value: Column, weight: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("transaction_type", *partition_cols)
        return try_divide(
            F.sum(value * weight).over(window), F.sum(weight).over(window)
        )

    weekday_factor = try_divide(
        weighted_mean(count, decay_weight, dayofweek("forecast_date")),
        weighted_mean(count, decay_weight),
    )
    # High-volume weekdays estimate the level more reliably, so they get more weight. Always-empty ones get none.
    level = try_divide(count, factor)
    fit_weight = decay_weight * factor
    offset = col("offset")
    slope = coalesce(
        try_divide(
            weighted_mean(offset * level, fit_weight),
            weighted_mean(offset * offset, fit_weight),
        ),
        lit(0.0),
    )
    return (
        _build_daily_series(transactions, horizon_days)
        .withColumn("weekday_factor", coalesce(weekday_factor, lit(1.0)))
        .withColumn("offset", F.round(day - weighted_mean(day, fit_weight), 9))
        .withColumn(
            "predicted_count",
            greatest(
                (weighted_mean(level, fit_weight) + slope * offset) * factor, lit(0.0)
            ),
        )
        .filter(day > 0)
        .select("transaction_type", "forecast_date", "actual_count", "predicted_count")
    )
