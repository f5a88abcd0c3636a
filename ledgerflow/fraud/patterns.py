"""Detect suspicious patterns within each account's transactions.

All checks use skew-aware windows, so an account with a large share of the rows is still distributed
across the cluster. None performs a pairwise comparison of all of an account's rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, inline, lit, struct, when

from ledgerflow.functions.numbers import cents
from ledgerflow.functions.text import normalise_text
from ledgerflow.functions.times import epoch_micros, to_micros
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.skew import HotKeys, skew_join
from ledgerflow.operators.windows import (
    group_size,
    lag,
    add_window_measures,
    row_number,
    running_sum,
)
from ledgerflow.schemas import MONEY_TOTAL
from ledgerflow.sources.storage import materialize

VELOCITY_WINDOWS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}


def _get_timestamped_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null account and timestamp, with the timestamp as epoch microseconds in ``at``."""
    valid_df = transactions.filter(all_not_null("account_id", "transaction_ts"))
    return valid_df.withColumn("at", epoch_micros(col("transaction_ts"))).drop(
        "transaction_ts"
    )


def _filter_within_interval_of_previous(
    df: DataFrame, keys: list[str], max_gap: timedelta, *lag_cols: str
) -> DataFrame:
    """Return rows at most ``max_gap`` after the previous row in their group, with that row's values attached."""
    previous = lag(struct("transaction_id", "at", *lag_cols))
    lagged_df = add_window_measures(
        df, keys, ["at", "transaction_id"], previous=previous
    ).withColumns(
        {
            "previous_transaction_id": col("previous.transaction_id"),
            "gap_microseconds": col("at") - col("previous.at"),
        }
    )
    return lagged_df.filter(col("gap_microseconds") <= to_micros(max_gap))


def double_postings(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find transactions posted at most ``max_gap`` after another with the same account, type and amount."""
    match_keys = ["account_id", "transaction_type", "amount"]
    duplicates = _filter_within_interval_of_previous(
        _get_timestamped_transactions(transactions.filter(all_not_null("amount"))),
        match_keys,
        max_gap,
    )
    return duplicates.select(
        "transaction_id", "previous_transaction_id", *match_keys, "gap_microseconds"
    )


def country_hops(
    transactions: DataFrame, events: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find transactions within ``max_gap`` of the account's previous geolocated one, but in a different country.

    Countries are lowercased and trimmed before comparison. If a transaction's events have several
    countries, the lexicographically smallest is used.
    """
    countries = (
        events.select(
            "transaction_id",
            normalise_text(col("geolocation.country")).alias("country"),
        )
        .filter(col("country") != "")
        .groupBy("transaction_id")
        .agg(F.min("country").alias("country"))
    )
    geolocated_df = (
        _get_timestamped_transactions(transactions)
        .select("transaction_id", "account_id", "at")
        .join(countries, "transaction_id")
    )
    return (
        _filter_within_interval_of_previous(
            materialize(geolocated_df, "located"), ["account_id"], max_gap, "country"
        )
        .filter(col("country") != col("previous.country"))
        .select(
            "transaction_id",
            "account_id",
            "country",
            "previous_transaction_id",
            col("previous.country").alias("previous_country"),
            "gap_microseconds",
        )
    )


def account_velocity(
    transactions: DataFrame, windows: Mapping[str, timedelta] = VELOCITY_WINDOWS
) -> DataFrame:
    """Compute the account's transaction count and total amount over trailing windows ending at each transaction.

    Spark recomputes a sliding range frame for every row, which is quadratic for a high-volume account,
    so the measures are derived from running sums instead.
    """
    timestamped_df = _get_timestamped_transactions(transactions)
    hot_keys = HotKeys.find(timestamped_df, "account_id")
    totals = _velocity_single_window(timestamped_df.filter(~hot_keys.is_hot), windows)
    if hot_keys.values:
        totals = totals.unionByName(
            _velocity_for_skewed_accounts(
                timestamped_df.filter(hot_keys.is_hot), windows
            )
        )
    return totals.withColumns(
        {f"amount_{name}": col(f"amount_{name}").cast(MONEY_TOTAL) for name in windows}
    )


def _velocity_single_window(
    df: DataFrame, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Compute each measure as the current running total minus the running total at the window start."""
    account_window = Window.partitionBy("account_id").orderBy("at")

    def running_total_at(lookback: timedelta, agg_expr: Column) -> Column:
        return coalesce(
            agg_expr.over(
                account_window.rangeBetween(
                    Window.unboundedPreceding, -to_micros(lookback)
                )
            ),
            lit(0),
        )

    measures = [
        (
            running_total_at(timedelta(0), agg_expr)
            - running_total_at(duration, agg_expr)
        ).alias(f"{metric}_{name}")
        for name, duration in windows.items()
        for metric, agg_expr in {
            "count": F.count("*"),
            "amount": F.sum("amount"),
        }.items()
    ]
    return df.select("transaction_id", "account_id", *measures)


def _velocity_for_skewed_accounts(
    df: DataFrame, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Compute velocity for accounts too large for one task, where a window may cross partition boundaries.

    Each transaction emits a +1 event for all windows at its timestamp, a -1 event as it expires from each window,
    and a read event ordered after all deltas in the same microsecond. The running sum at the read event is the result.
    """

    def build_event(
        offset: timedelta, signs: Mapping[str, int], is_reading: bool = False
    ) -> Column:
        return struct(
            (col("at") + to_micros(offset)).alias("moved_at"),
            lit(is_reading).cast("byte").alias("is_reading"),
            *[
                lit(signs.get(name, 0)).cast("byte").alias(f"sign_{name}")
                for name in windows
            ],
        )

    window_events = array(
        build_event(timedelta(0), dict.fromkeys(windows, 1)),
        *[build_event(duration, {name: -1}) for name, duration in windows.items()],
        build_event(timedelta(0), {}, is_reading=True),
    )
    timeline = df.select(
        "transaction_id", "account_id", "amount", inline(window_events)
    )

    measures = {}
    for name in windows:
        sign = col(f"sign_{name}")
        measures[f"count_{name}"] = running_sum(sign)
        measures[f"amount_{name}"] = running_sum(
            when(sign > 0, col("amount")).when(sign < 0, -col("amount"))
        )
    totals = add_window_measures(
        timeline,
        ["account_id"],
        ["moved_at", "is_reading", "transaction_id"],
        **measures,
    )
    return totals.filter(col("is_reading") == 1).select(
        "transaction_id", "account_id", *measures
    )


def amount_outliers(
    transactions: DataFrame, min_amounts: int = 8, fence: int | Decimal = 3
) -> DataFrame:
    """Find transactions more than ``fence`` interquartile ranges above their account's upper quartile.

    Quartiles are exact and use the nearest-rank method: ranks ceil(n / 4) and ceil(3n / 4) of the account's
    sorted amounts. Accounts with fewer than ``min_amounts`` non-null amounts are skipped.
    """
    amount = col("amount")
    count = col("amount_count")
    amounts = transactions.select("transaction_id", "account_id", amount).filter(
        all_not_null("account_id", "amount")
    )
    ranked_df = add_window_measures(
        amounts,
        ["account_id"],
        [cents(amount), "transaction_id"],
        place=row_number(),
        amount_count=group_size(),
    )
    quartiles = (
        ranked_df.filter(
            (count >= min_amounts)
            & col("place").isin(ceil(count / 4), ceil(count * 3 / 4))
        )
        .groupBy("account_id")
        .agg(
            F.max(count).alias("amount_count"),
            F.min(amount).alias("lower_quartile"),
            F.max(amount).alias("upper_quartile"),
        )
    )
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    return (
        skew_join(amounts, quartiles, "account_id")
        .filter(amount > upper + (upper - lower) * fence)
        .select(*amounts.columns, count, lower, upper)
    )
