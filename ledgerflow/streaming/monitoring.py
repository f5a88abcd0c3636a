"""Consumer monitoring: hourly outcome counts, batch sizes, latency and throughput."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from ledgerflow.analytics.sketches import QUANTILE_ACCURACY
from ledgerflow.functions.times import (
    epoch_micros,
    hour_start,
    to_micros,
    transaction_date,
)
from ledgerflow.schemas import TIMESTAMP_NTZ, COUNT, DOUBLE, ID, TIMESTAMP, record
from ledgerflow.sources.storage import materialize_with_metrics
from ledgerflow.streaming.aggregates import StoredAggregate
from ledgerflow.streaming.consumer import BatchReport
from ledgerflow.streaming.messages import (
    EVENT_TIME_COL,
    REJECT_REASONS,
    get_accepted_payments,
    is_accepted,
    outcome_counts,
    parse_messages,
)
from ledgerflow.streaming.runtime import DEFAULT_INTERVAL, MicroBatch
from ledgerflow.streaming.sinks import PART_COLUMN, KeyedTable, WriteLog, parts_of

_LOG = logging.getLogger(__name__)

# Service-level objectives: latency per payment, and throughput in payments per second.
TARGET_LATENCY = timedelta(milliseconds=100)
TARGET_THROUGHPUT = 1000

# This many items per sketch level keeps the normalized rank error below 0.04%.
_LAG_SKETCH_SIZE = 8192
_OUTCOMES = dict.fromkeys(("received", "stored", *REJECT_REASONS), COUNT)


def log_counts(batch_number: int, counts: Mapping[str, int]) -> None:
    _LOG.info("batch %d: %s", batch_number, counts)


class _ObservationReporter(StreamingQueryListener):
    """Reports a query's observed metrics after each batch, and unregisters itself when the query terminates."""

    def __init__(
        self,
        spark: SparkSession,
        observation: str,
        report: Callable[[int, Mapping[str, int]], None],
    ):
        self._streams = spark.streams
        self._observation = observation
        self._report = report
        self.run_id: str | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: no metrics are available yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        counts = event.progress.observedMetrics.get(self._observation)
        if counts:
            self._report(event.progress.batchId, counts.asDict())

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self.run_id:
            self._streams.removeListener(self)


class DeliveryCounters(StoredAggregate):
    """Counts of deliveries received, stored and rejected (by reason), per arrival hour.

    The ``report`` callback receives the same counts for each completed micro-batch. They are also
    included in the query's progress events, so any monitoring listener can read them.
    """

    schema = record(hour_start=TIMESTAMP_NTZ, **_OUTCOMES)
    keys = ("hour_start",)
    version = "received"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        report: Callable[[int, Mapping[str, int]], None] = log_counts,
    ):
        super().__init__(spark, root)
        self._report = report
        self._observation = f"deliveries-{uuid.uuid4().hex}"

    def start(
        self, *streams: DataFrame, interval: timedelta | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        reporter = _ObservationReporter(self.spark, self._observation, self._report)
        self.spark.streams.addListener(reporter)
        query = super().start(*streams, interval=interval)
        reporter.run_id = query.runId
        return query

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        hour = hour_start(col("received_at")).alias("hour_start")
        outcomes = parse_messages(deliveries).select(hour, "reject_reason")
        return (
            outcomes.observe(self._observation, *outcome_counts())
            .groupBy("hour_start")
            .agg(*outcome_counts())
        )


def _queue_lag_micros() -> Column:
    return epoch_micros(col("received_at")) - unix_micros(EVENT_TIME_COL)


class BatchLog:
    """A log of rows for each consumer batch, with a sequential ``batch_id`` starting at 0."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._log = WriteLog(spark, path, StructType([*record(batch_id=ID), *schema]))
        self._last_name, self._next_id = "", 0

    def put(self, batch: MicroBatch, df: DataFrame) -> None:
        """Write the rows with their ``batch_id``. Stored batches are only recounted on startup or on a replay."""
        is_later_batch = "" < self._last_name < batch.name
        first_id = (
            self._next_id
            if is_later_batch
            else sum(parts_of(name) for name in self._log.names() if name < batch.name)
        )
        self._log.put(
            batch.name, df.withColumn("batch_id", batch.part.cast(ID) + first_id)
        )
        self._last_name, self._next_id = batch.name, first_id + batch.parts

    def read(self) -> DataFrame:
        return self._log.read()


class BatchSizes(BatchLog):
    """A log of each batch's start time, write duration and delivery counts by outcome."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, record(started_at=TIMESTAMP, seconds=DOUBLE, **_OUTCOMES)
        )

    def record(self, report: BatchReport) -> None:
        """Record a batch's metrics. Pass this to the consumer as its ``after_commit`` callback."""
        timing_cols = F.min("processed_at_utc").alias("started_at"), lit(
            report.seconds
        ).alias("seconds")
        batches = report.batch.rows.groupBy(report.batch.part.alias(PART_COLUMN))
        self.put(report.batch, batches.agg(*timing_cols, *outcome_counts()))


class LatencyMonitor:
    """Tracks the latency of each stored payment: its delivery lag plus the time from enqueue to commit.

    Time spent in the archive between delivery and enqueue is excluded. Pass the consumer the
    deliveries from :meth:`timed`, and :meth:`record` as its ``after_commit`` callback.
    """

    _SCHEMA = record(
        seq=ID,
        **{EVENT_TIME_COL: TIMESTAMP},
        queue_lag_us=COUNT,
        enqueued_at=TIMESTAMP,
        stored_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, ["seq"], ["stored_at"])

    @staticmethod
    def timed(deliveries: DataFrame) -> DataFrame:
        """Add ``enqueued_at``, the source file's modification time, to deliveries from a file-based queue."""
        return deliveries.withColumn(
            "enqueued_at", col("_metadata.file_modification_time")
        )

    def record(self, report: BatchReport) -> None:
        timing_cols = {
            "queue_lag_us": _queue_lag_micros(),
            "stored_at": timestamp_micros(lit(time.time_ns() // 1000)),
        }
        self._table.put(
            report.batch.name,
            report.batch.rows.filter(is_accepted()).withColumns(timing_cols),
        )

    def delays(
        self,
        target_latency: timedelta = TARGET_LATENCY,
        target_throughput: float = TARGET_THROUGHPUT,
    ) -> DataFrame:
        """Return each payment's latency and the run's throughput, with flags for whether they meet their targets.

        Current measurements are materialized in a scratch table, so rereading the result needs no shuffle.
        """
        enqueued_us = unix_micros("enqueued_at")
        stored_us = unix_micros("stored_at")
        throughput_expr = try_divide(
            count("*") * 1e6, F.max(stored_us) - F.min(enqueued_us)
        )
        payments, metrics = materialize_with_metrics(
            self._table.read(), "payment-delays", rate=throughput_expr
        )
        latency = col("queue_lag_us") + stored_us - enqueued_us
        throughput = lit(metrics["rate"]).cast(DOUBLE)
        return payments.withColumns(
            {
                "delay_us": latency,
                "meets_delay_target": latency < to_micros(target_latency),
                "payments_per_second": throughput,
                "meets_rate_target": throughput >= target_throughput,
            }
        )


def summarise_latency(latencies: DataFrame) -> dict[str, float | bool | None]:
    """Summarise a run's latency and throughput against their targets, from :meth:`LatencyMonitor.delays` output."""
    summary = latencies.agg(
        percentile_approx("delay_us", 0.5, QUANTILE_ACCURACY).alias("median_delay_us"),
        avg(col("meets_delay_target").cast("int")).alias("share_within_delay_target"),
        *[
            F.max(name).alias(name)
            for name in ("payments_per_second", "meets_rate_target")
        ],
    )
    return summary.first().asDict()


def compute_delivery_lag(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the lag from event time to delivery, in microseconds, per delivery date.

    The KLL sketch stores exact 64-bit integers, so each estimate is an observed lag, even for extreme outliers.
    """
    daily_stats = (
        get_accepted_payments(deliveries)
        .select(
            transaction_date(col("received_at")).alias("received_date"),
            _queue_lag_micros().alias("lag"),
        )
        .groupBy("received_date")
        .agg(
            count("lag").alias("delivery_count"),
            count_if(col("lag") < to_micros(TARGET_LATENCY)).alias("under_100ms"),
            kll_sketch_agg_bigint("lag", _LAG_SKETCH_SIZE).alias("lags"),
        )
    )
    percentile_cols = {
        f"p{p}_lag": kll_sketch_get_quantile_bigint("lags", lit(p / 100))
        for p in percentiles
    }
    return (
        daily_stats.filter(col("delivery_count") > 0)
        .withColumns(percentile_cols)
        .drop("lags")
    )
