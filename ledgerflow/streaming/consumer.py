"""Consume payments from the queue and upsert them into a table keyed by transaction id."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.tiers import DEFAULT_TIERS, Tiers
from ledgerflow.schemas import TIMESTAMP_NTZ, COUNT, ID, TEXT, extend_schema, record
from ledgerflow.session import run_concurrently
from ledgerflow.sources.files import export_csv
from ledgerflow.streaming.messages import (
    PAYMENT_SCHEMA,
    get_accepted_payments,
    enrich,
    is_accepted,
    outcome_counts,
    parse_messages,
)
from ledgerflow.streaming.publisher import BULK_MESSAGES, publish
from ledgerflow.streaming.queue import read_queue
from ledgerflow.streaming.runtime import (
    DEFAULT_INTERVAL,
    UNTIL_DRAINED,
    MicroBatch,
    limit_batch_size,
    create_stream_writer,
    start_foreach_batch,
)
from ledgerflow.streaming.sinks import KeyedTable, WriteLog

_LOG = logging.getLogger(__name__)
_ACCEPTED_COL = "_accepted"

# Sized for low throughput. A commit holds at most 256 batches, so increase this for high volumes.
DEFAULT_MAX_MESSAGES = 10

# `revision` counts later rewrites of the same delivery, such as a tier change.
STORED_PAYMENT_SCHEMA = extend_schema(PAYMENT_SCHEMA, message_id=TEXT, revision=COUNT)
QUARANTINE_SCHEMA = record(
    seq=ID, message_id=TEXT, received_at=TIMESTAMP_NTZ, reject_reason=TEXT, body=TEXT
)

# The columns of the CSV export, in order.
EXPORT_COLUMNS = (
    "transaction_id",
    "amount",
    "currency",
    "merchant",
    "processed_at_utc",
    "transaction_category",
    "transaction_timestamp_utc",
    "user_id",
)


class PaymentStore:
    """The consumer's persistent output under one root folder: the keyed payment table and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        key = ["transaction_id"]
        delivery_key_schema = record(seq=ID, message_id=TEXT)
        self.table = KeyedTable(
            spark,
            f"{root}/items",
            STORED_PAYMENT_SCHEMA,
            key,
            ["seq", "revision"],
            lookup_by=key,
        )
        self.rejected = KeyedTable(
            spark,
            f"{root}/quarantine",
            QUARANTINE_SCHEMA,
            delivery_key_schema.names,
            ["received_at"],
        )
        self.released = WriteLog(spark, f"{root}/released", delivery_key_schema)

    def items(self, transaction_ids: DataFrame | None = None) -> DataFrame:
        """Return the current payments, optionally filtered to any number of transaction ids."""
        return self.table.read(
            None
            if transaction_ids is None
            else transaction_ids.select("transaction_id")
        )

    def upsert(self, write_name: str, payments: DataFrame) -> None:
        """Upsert enriched payments. Each replaces the whole record unless a later delivery is already stored."""
        self.table.upsert(write_name, payments.withColumn("revision", lit(0)))

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries that have not yet been repaired."""
        return self.rejected.read().join(
            self.released.read(), self.released.schema.names, "left_anti"
        )

    def export(self, path: str) -> DataFrame:
        """Overwrite ``path`` with the current payments as quoted CSV, and return the exported data."""
        payments = self.items().select(*EXPORT_COLUMNS)
        # Casting to variant gives plain decimal notation without trailing zeros: 998, not 998.000000000000000000.
        export_csv(
            payments.withColumn("amount", to_json(col("amount").cast("variant"))), path
        )
        return payments


class BatchReport(NamedTuple):
    """Metrics for a batch that is written but not yet acknowledged. ``batch.rows`` is readable until the hook returns.

    ``seconds`` is the elapsed time until the commit, so batches written in parallel report the same value.
    """

    batch: MicroBatch
    counts: Mapping[str, int]
    seconds: float

    def per_batch(self) -> list[BatchReport]:
        """Return one report for each batch in the commit, in batch order."""
        if self.batch.parts == 1:
            return [self]
        counts = (
            self.batch.rows.groupBy(self.batch.part)
            .agg(struct(*outcome_counts()))
            .collect()
        )
        return [
            BatchReport(self.batch.only(part), row.asDict(), self.seconds)
            for part, row in sorted(counts)
        ]


def start_consumer(
    deliveries: DataFrame,
    store: PaymentStore,
    checkpoint: str,
    *,
    tiers: Tiers = DEFAULT_TIERS,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    interval: timedelta | None = DEFAULT_INTERVAL,
    after_batch: Callable[[BatchReport], None] | None = None,
    after_commit: Callable[[BatchReport], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts valid payments, however late, and quarantines invalid deliveries.

    Every ``interval``, new deliveries are written in batches of at most ``max_messages``. Each batch's counts
    are logged and passed to ``after_batch``. A batch that fails at any point is replayed on restart,
    overwriting its earlier writes.

    When there is a backlog, small batches are written in parallel, one task each, and committed together.
    ``after_commit`` receives one report per commit, so prefer it for hooks that run Spark jobs.
    """
    outcome_metrics = outcome_counts()

    def write_batch(batch: MicroBatch) -> None:
        start_time = time.monotonic()
        observation = Observation()
        accepted = col(_ACCEPTED_COL)
        writes = [
            partial(store.upsert, batch.name, batch.rows.filter(accepted)),
            partial(
                store.rejected.put,
                batch.name,
                batch.rows.filter(~accepted).observe(observation, *outcome_metrics),
            ),
        ]
        run_concurrently(batch.rows.sparkSession, lambda write: write(), writes)
        reject_counts = observation.get
        counts = reject_counts | {
            "received": batch.size,
            "stored": batch.size - reject_counts["received"],
        }
        commit_report = BatchReport(
            batch._replace(rows=batch.rows.drop(_ACCEPTED_COL)),
            counts,
            time.monotonic() - start_time,
        )
        if after_commit:
            after_commit(commit_report)
        for report in (
            commit_report.per_batch()
            if after_batch or _LOG.isEnabledFor(logging.INFO)
            else ()
        ):
            _LOG.info("batch %s: %s", report.batch.name, report.counts)
            if after_batch:
                after_batch(report)

    enriched = enrich(parse_messages(deliveries), tiers)
    pruned = enriched.withColumn("body", when(~is_accepted(), col("body"))).drop(
        "document"
    )
    batch_handler = limit_batch_size(
        write_batch, max_messages, side_by_side=True, split_by=_ACCEPTED_COL
    )
    return start_foreach_batch(
        pruned.withColumn(_ACCEPTED_COL, is_accepted()),
        batch_handler,
        checkpoint,
        interval,
    )


def consume_queue(
    spark: SparkSession,
    queue_path: str,
    store_root: str,
    checkpoint: str,
    *,
    tiers: Tiers = DEFAULT_TIERS,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    max_files: int | None = None,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run :func:`start_consumer` on a file-based queue, reading at most ``max_files`` files per trigger."""
    deliveries = read_queue(spark, queue_path, max_files)
    store = PaymentStore(spark, store_root)
    return start_consumer(
        deliveries,
        store,
        checkpoint,
        tiers=tiers,
        max_messages=max_messages,
        interval=interval,
    )


def start_enrichment(
    deliveries: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    tiers: Tiers = DEFAULT_TIERS,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Enrich accepted deliveries and append them to a Parquet sink that downstream jobs can read as a stream."""
    payments = enrich(get_accepted_payments(deliveries), tiers).select(
        *PAYMENT_SCHEMA.names
    )
    return (
        create_stream_writer(payments, checkpoint, interval)
        .format("parquet")
        .start(output_path)
    )


def run_payment_pipeline(
    payments: DataFrame,
    queue_path: str,
    store_root: str,
    export_path: str,
    max_messages: int = BULK_MESSAGES,
) -> DataFrame:
    """Run the pipeline once end to end (publish, consume, store, export) and return the exported data."""
    spark = payments.sparkSession
    batch_options = {"max_messages": max_messages, "interval": UNTIL_DRAINED}
    publish(
        payments,
        queue_path,
        f"{store_root}/unsent",
        max_messages=max_messages,
        counter_path=f"{store_root}/seq",
    )
    consume_queue(
        spark, queue_path, store_root, f"{store_root}/checkpoint", **batch_options
    ).awaitTermination()
    return PaymentStore(spark, store_root).export(export_path)
