"""Streaming views of user activity in event time: sessions and bursts of high-value payments.

Both count distinct transaction ids and must accept arbitrarily late data. With streaming state, all the ids
of a high-volume user would end up in one row. Instead, each batch is aggregated by user, time bucket
(``slot``) and transaction into a log, where later batches look up only the buckets and ids they need.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from ledgerflow.functions.tiers import DEFAULT_TIERS, HIGH_VALUE, Tiers, amount_category
from ledgerflow.functions.times import to_micros, period_start
from ledgerflow.operators.rows import all_not_null, union_all
from ledgerflow.schemas import COUNT, HIGH_PRECISION_DECIMAL, ID, TEXT, record
from ledgerflow.sources.storage import materialize
from ledgerflow.streaming.messages import EVENT_TIME_COL, get_accepted_payments
from ledgerflow.streaming.runtime import StreamingMaterializedView, MicroBatch
from ledgerflow.streaming.sinks import AppendTable, KeyedTable

_PAYMENT_KEY_COLUMNS = ["user_id", "transaction_id"]


def _get_user_payments(deliveries: DataFrame) -> DataFrame:
    """Return accepted payments that have a user and an event time, with ``at`` as the time in epoch microseconds."""
    payments = get_accepted_payments(deliveries).filter(
        all_not_null("user_id", EVENT_TIME_COL)
    )
    return payments.select(
        "user_id", "transaction_id", "amount", unix_micros(EVENT_TIME_COL).alias("at")
    )


class _ActivityLog:
    """Log of per-batch aggregates by user, time bucket and transaction. Times are in epoch microseconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slot: timedelta,
        **aggregate_types: DataType,
    ):
        self._slot = slot
        schema = record(user_id=TEXT, slot=ID, transaction_id=TEXT, **aggregate_types)
        self._log = AppendTable(spark, path, schema, lookup_by=["user_id", "slot"])

    def record(self, batch: MicroBatch, *aggregates: Column) -> DataFrame:
        bucket = period_start(col("at"), self._slot).alias("slot")
        return self._log.put(
            batch.name,
            batch.rows.groupBy("user_id", bucket, "transaction_id").agg(*aggregates),
        )

    def between(self, intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        """Join each user's time intervals to the logged activity in the buckets they overlap."""
        buckets = sequence(
            period_start(start, self._slot), end, lit(to_micros(self._slot))
        )
        interval_buckets = intervals.withColumn("slot", explode(buckets))
        return self._log.read(interval_buckets.select("user_id", "slot")).join(
            interval_buckets, ["user_id", "slot"]
        )


class UserSessions(StreamingMaterializedView):
    """Per-user payment sessions, split by inactivity longer than ``gap``. A late payment can merge two sessions.

    Counts are incremental: an extended or merged session starts from the count of the largest stored session
    it contains and adds only the ids missing from that one, so a long-running session is never fully recounted.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self.gap = gap
        # The bucket size equals the gap, so all of a user's payments in one bucket belong to the same session.
        self._activity = _ActivityLog(spark, f"{root}/activity", gap, start=ID, end=ID)
        occurrence_schema = record(user_id=TEXT, transaction_id=TEXT, start=ID)
        self._sightings = AppendTable(
            spark,
            f"{root}/sightings",
            occurrence_schema,
            lookup_by=_PAYMENT_KEY_COLUMNS,
        )
        session_schema = record(
            user_id=TEXT, start=ID, end=ID, payment_count=COUNT, batch=ID
        )
        self._sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            session_schema,
            ["user_id", "start"],
            ["batch"],
            lookup_by=["user_id"],
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return _get_user_payments(deliveries).drop("amount")

    def store(self, batch: MicroBatch) -> None:
        activity = self._activity.record(
            batch, F.min("at").alias("start"), F.max("at").alias("end")
        )
        self._sightings.put(batch.name, activity)
        incoming = activity.groupBy("user_id", "slot").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        existing = self._sessions.read(
            activity.select("user_id"), without=batch.name
        ).filter(all_not_null("end"))

        changed = materialize(self._merge(incoming, existing), "sessions")
        parts = changed.select("user_id", "session", explode("parts").alias("part"))
        # A row with a null end is a tombstone for a stored session that was merged into another.
        tombstones = parts.filter("part.start != session.start").select(
            "user_id", "part.start"
        )
        updates = union_all([self._count(changed, parts, activity, batch), tombstones])
        self._sessions.put(batch.name, updates.withColumn("batch", lit(batch.number)))

    def _merge(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Merge incoming intervals with existing sessions and return the sessions that have new activity.

        Each row has the merged ``session``, its incoming buckets (``slots``) and the existing sessions it
        contains (``parts``). The window runs over intervals rather than individual payments.
        """
        user_window = Window.partitionBy("user_id").orderBy("start")
        max_previous_end = F.max("end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        part = when(col("slot").isNull(), struct("payment_count", "start", "end"))
        session = struct(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(part).alias("largest"),
        )
        return (
            union_all([incoming, existing])
            .withColumn("opens", col("start") - max_previous_end > to_micros(self.gap))
            .withColumn("number", count_if("opens").over(user_window))
            .groupBy("user_id", "number")
            .agg(
                session.alias("session"),
                collect_list("slot").alias("slots"),
                collect_list(part).alias("parts"),
            )
            .filter(size("slots") > 0)
        )

    def _count(
        self,
        changed: DataFrame,
        parts: DataFrame,
        activity: DataFrame,
        batch: MicroBatch,
    ) -> DataFrame:
        in_batch = activity.join(
            changed.withColumn("slot", explode("slots")), ["user_id", "slot"]
        )
        smaller_parts = parts.filter("part != session.largest")
        in_smaller_parts = self._activity.between(
            smaller_parts, col("part.start"), col("part.end")
        )
        candidates = materialize(
            union_all([in_batch, in_smaller_parts])
            .select(*_PAYMENT_KEY_COLUMNS, "session")
            .distinct(),
            "ids",
        )

        is_counted = col("start").between(
            col("session.largest.start"), col("session.largest.end")
        )
        new_id_count = count_if(~col("is_counted").eqNullSafe(True))
        return (
            candidates.join(
                self._sightings.read(
                    candidates.select(*_PAYMENT_KEY_COLUMNS), without=batch.name
                ),
                _PAYMENT_KEY_COLUMNS,
                "left",
            )
            .groupBy(*_PAYMENT_KEY_COLUMNS, "session")
            .agg(bool_or(is_counted).alias("is_counted"))
            .groupBy("user_id", "session.start", "session.end")
            .agg(
                (
                    zeroifnull(F.max("session.largest.payment_count")) + new_id_count
                ).alias("payment_count")
            )
        )

    def read(self) -> DataFrame:
        sessions = self._sessions.read().filter(all_not_null("end"))
        return sessions.select(
            "user_id",
            timestamp_micros("start").alias("session_start"),
            timestamp_micros("end").alias("session_end"),
            "payment_count",
        )


class HighValueBursts(StreamingMaterializedView):
    """Alerts for sliding windows in which a user made at least ``min_payments`` high-value payments.

    Windows have duration ``length`` and start every ``slide``. Later corrections do not retract alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_payments: int = 3,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        tiers: Tiers = DEFAULT_TIERS,
    ):
        if length % slide:
            raise ValueError("the window's length must be a multiple of its slide")
        super().__init__(spark, root)
        self.min_payments = min_payments
        self.length = length
        self.slide = slide
        self.tiers = tiers
        self._activity = _ActivityLog(
            spark, f"{root}/activity", slide, amount=HIGH_PRECISION_DECIMAL
        )
        alert_schema = record(
            user_id=TEXT,
            start=ID,
            payment_count=COUNT,
            max_amount=HIGH_PRECISION_DECIMAL,
        )
        self._alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            alert_schema,
            ["user_id", "start"],
            ["payment_count", "max_amount"],
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return _get_user_payments(deliveries).filter(
            amount_category(col("amount"), self.tiers) == HIGH_VALUE
        )

    def store(self, batch: MicroBatch) -> None:
        activity = self._activity.record(batch, F.max("amount").alias("amount"))
        overlap_micros = to_micros(self.length - self.slide)
        window_starts = sequence(
            col("slot") - overlap_micros, "slot", lit(to_micros(self.slide))
        )
        affected_windows = activity.select(
            "user_id", explode(window_starts).alias("start")
        ).distinct()
        window_stats = (
            self._activity.between(
                affected_windows, col("start"), col("start") + overlap_micros
            )
            .groupBy("user_id", "start")
            .agg(
                count_distinct("transaction_id").alias("payment_count"),
                F.max("amount").alias("max_amount"),
            )
        )
        self._alerts.put(
            batch.name, window_stats.filter(col("payment_count") >= self.min_payments)
        )

    def read(self) -> DataFrame:
        window_start = timestamp_micros("start").alias("window_start")
        return self._alerts.read().select(
            "user_id", window_start, "payment_count", "max_amount"
        )
