"""Ranking new payments by how far they depart from their user's habits."""

from __future__ import annotations

from datetime import date, datetime, time
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    signum,
    struct,
    var_pop,
    when,
    xxhash64,
)

from ledgerflow.functions.text import normalise_text
from ledgerflow.functions.times import transaction_date, utc_clock_time
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.windows import add_window_measures, row_number
from ledgerflow.schemas import TIMESTAMP_NTZ, DOUBLE
from ledgerflow.session import run_concurrently
from ledgerflow.sources.storage import materialize
from ledgerflow.streaming.messages import EVENT_TIME_COL, get_accepted_payments

# Every user starts with this many payments' worth of the population's habits, so that a short
# history, or none, does not make everything look unusual.
_SMOOTHING_PAYMENTS = 5
_SURPRISE_FEATURES = {"shop": "merchant_surprise", "hours": "hour_surprise"}
_HOURS_PER_BUCKET = 4
_MIN_VARIANCE = 0.01


def _get_latest_payments(deliveries: DataFrame) -> DataFrame:
    """Each payment that has a user, as its latest message states it, with the measures that habits are made of.

    A message counts from its first delivery, and a payment's ``arrival`` is that of its first message.
    So a redelivery changes nothing.
    """
    stated = struct("user_id", "amount", "merchant", EVENT_TIME_COL)
    payments = (
        get_accepted_payments(deliveries)
        .groupBy("transaction_id", "message_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min("received_at").alias("arrival"),
            min_by(stated, "seq").alias("stated"),
        )
        .groupBy("transaction_id")
        .agg(F.min("arrival").alias("arrival"), max_by("stated", "seq").alias("stated"))
        .select("transaction_id", "arrival", "stated.*")
    )
    amount = col("amount").cast(DOUBLE)
    measures = {
        "size": signum(amount) * log1p(F.abs(amount)),
        "shop": normalise_text(col("merchant")),
        "hours": floor(hour(utc_clock_time(col(EVENT_TIME_COL))) / _HOURS_PER_BUCKET),
    }
    return payments.filter(all_not_null("user_id")).withColumns(measures)


def _get_last_day_start(payments: DataFrame) -> datetime:
    """The latest midnight since which a hundredth of the payments arrived. A few stragglers do not move it."""
    # The calendar keeps this list short.
    days = (
        payments.groupBy(transaction_date(col("arrival")).alias("day"))
        .count()
        .orderBy(desc("day"))
        .collect()
    )
    since = list(accumulate(count for _, count in days))
    busy = (
        day
        for (day, _), count in zip(days, since, strict=True)
        if 100 * count >= since[-1]
    )
    return datetime.combine(next(busy, date.max), time.min)


def _add_history_frequencies(new: DataFrame, history: DataFrame) -> DataFrame:
    """Add how often each payment's user, shop and hours occur in the history, alone and together."""
    summaries = {
        ("user_id",): [
            F.count("*").alias("user_payments"),
            F.count("size").alias("user_sizes"),
            F.sum("size").alias("user_size_sum"),
            (var_pop("size") * F.count("size")).alias("user_size_scatter"),
        ]
    }
    for habit in _SURPRISE_FEATURES:
        summaries[("user_id", habit)] = [F.count("*").alias(f"user_{habit}")]
        summaries[(habit,)] = [F.count("*").alias(f"all_{habit}")]

    # Once stored, the small summaries are broadcast and the joins to the large ones can be split on skew.
    tables = run_concurrently(
        new.sparkSession,
        lambda keys: materialize(
            history.groupBy(*keys).agg(*summaries[keys]), "habits"
        ),
        summaries,
    )
    known = new
    for keys, table in zip(summaries, tables, strict=True):
        known = known.join(table, list(keys), "left")
    return known.fillna(
        0, subset=[name for name in known.columns if name not in new.columns]
    )


def rank_anomalous_payments(
    deliveries: DataFrame, new_since: datetime | None = None
) -> DataFrame:
    """Score and rank the payments that first arrived from ``new_since`` on, against the habits shown before.

    ``new_since`` is a UTC clock time, by default the start of the last day that had a real share of arrivals.

    ``anomaly_score`` adds three surprises, each a negative log-likelihood: of the amount under the
    user's log-normal distribution, and of the merchant and the time of day under the user's own
    frequencies. A missing value surprises nobody. Rank 1 is the most unusual payment.
    """
    payments = materialize(_get_latest_payments(deliveries), "payments")
    is_new = col("arrival") >= lit(
        (new_since or _get_last_day_start(payments)).isoformat()
    ).cast(TIMESTAMP_NTZ)
    history = payments.filter(~is_new)
    population = history.agg(
        F.count("*").alias("payments"),
        coalesce(avg("size"), lit(0.0)).alias("mean"),
        greatest(var_pop("size"), lit(_MIN_VARIANCE)).alias("variance"),
    ).first()

    weight = col("user_sizes") + _SMOOTHING_PAYMENTS
    mean = (col("user_size_sum") + _SMOOTHING_PAYMENTS * population.mean) / weight
    variance = (
        col("user_size_scatter") + _SMOOTHING_PAYMENTS * population.variance
    ) / weight
    surprises = {
        "amount_surprise": coalesce(
            (col("size") - mean) ** 2 / (2 * variance), lit(0.0)
        )
    }
    for habit, name in _SURPRISE_FEATURES.items():
        usual = (col(f"all_{habit}") + 1) / (population.payments + 1)
        likelihood = (col(f"user_{habit}") + _SMOOTHING_PAYMENTS * usual) / (
            col("user_payments") + _SMOOTHING_PAYMENTS
        )
        surprises[name] = when(col(habit).isNull(), 0.0).otherwise(-log(likelihood))

    scored = _add_history_frequencies(payments.filter(is_new), history).select(
        "transaction_id",
        "user_id",
        "amount",
        "merchant",
        EVENT_TIME_COL,
        col("user_payments").alias("earlier_payments"),
        *[surprise.alias(name) for name, surprise in surprises.items()],
        F.round(sum(surprises.values()), 6).alias("anomaly_score"),
    )
    most_unusual_first = [
        F.round(col("anomaly_score") * -1e6).cast("long"),
        xxhash64("transaction_id"),
    ]
    return add_window_measures(
        materialize(scored, "scored"), [], most_unusual_first, anomaly_rank=row_number()
    )
