"""Batch and streaming publishers that write rows to the queue as JSON messages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    rint,
    spark_partition_id,
    struct,
    to_json,
    typeof,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.binding import let
from ledgerflow.functions.numbers import has_non_finite, map_floats, shortest_decimal
from ledgerflow.functions.times import ISO_FORMATS, utc_clock_time
from ledgerflow.schemas import DELIVERY_SCHEMA, DOUBLE, ID
from ledgerflow.sources.files import append_idempotent
from ledgerflow.streaming.runtime import (
    DEFAULT_INTERVAL,
    MicroBatch,
    start_foreach_batch,
)
from ledgerflow.streaming.sequence import reserve_sequence_numbers

BULK_MESSAGES = 1_000_000

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


def _to_json_number(number: Column) -> Column:
    """Convert a float to a variant holding its shortest decimal, or the float itself if no decimal round-trips."""

    def to_variant(decimal_value: Column) -> Column:
        is_lossless = (decimal_value.cast(DOUBLE) == number) & (number != 0)
        return when(is_lossless, decimal_value.cast("variant")).otherwise(
            number.cast("variant")
        )

    # Decimals of up to 15 digits map to distinct doubles, so whole-cent amounts can skip the string conversion.
    cents = rint(number * 100)
    is_whole_cents = (
        (typeof(number) == "double")
        & F.abs(cents).between(1, 10**15 - 1)
        & (cents / 100 == number)
    )
    decimal_amount = cents.cast("long").cast("decimal(15,0)") * Decimal("0.01")
    return when(is_whole_cents, decimal_amount.cast("variant")).otherwise(
        let(shortest_decimal(number), to_variant)
    )


def encode_messages(rows: DataFrame, key_col: str | None = None) -> DataFrame:
    """Serialize each row to a JSON ``body`` with explicit nulls, microsecond UTC timestamps and exact numbers.

    If ``key_col`` is given, that column is also returned as ``key``.
    """
    message = map_floats(col("row"), rows.schema, _to_json_number)
    body = to_json(message, {**ISO_FORMATS, "ignoreNullFields": "false"}).alias("body")
    key_exprs = [col("row")[key_col].cast("string").alias("key")] if key_col else []
    return rows.select(struct("*").alias("row")).select(*key_exprs, body)


def _quarantine_non_finite(
    rows: DataFrame, quarantine_path: str, name: str
) -> DataFrame:
    """Append rows containing NaN or infinity to ``quarantine_path``, and return the remaining rows."""
    struct_df = rows.select(struct("*").alias("row"))
    is_invalid = has_non_finite(col("row"), rows.schema)
    append_idempotent(
        rows.sparkSession,
        quarantine_path,
        name,
        lambda: struct_df.filter(is_invalid).select("row.*"),
    )
    return struct_df.filter(~is_invalid).select("row.*")


def _build_deliveries(rows: DataFrame, name: str, counter_path: str) -> DataFrame:
    """Encode rows as deliveries with newly reserved sequence numbers, one contiguous range per partition."""
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % 2**_ROW_BITS
    bounds = rows.select(partition_id.alias("partition"), row_index.alias("place")).agg(
        F.max("partition"), F.max("place")
    )
    num_partitions, partition_size = [
        (max_index or 0) + 1 for max_index in bounds.first()
    ]
    seq_range = reserve_sequence_numbers(
        rows.sparkSession, counter_path, num_partitions * partition_size
    )

    is_reserved = (col("partition") < num_partitions) & (col("place") < partition_size)
    seq = when(
        is_reserved,
        seq_range.start + col("partition").cast(ID) * partition_size + col("place"),
    )
    return (
        encode_messages(rows)
        .withColumns({"partition": partition_id, "place": row_index})
        .withColumn(
            "seq",
            seq.otherwise(raise_error("the rows changed while they were being sent")),
        )
        .withColumn("message_id", concat_ws("-", lit(name), "seq"))
        .withColumn("received_at", utc_clock_time(current_timestamp()))
        .select(*DELIVERY_SCHEMA.names)
    )


def publish(
    rows: DataFrame,
    queue_path: str,
    quarantine_path: str,
    *,
    max_messages: int = BULK_MESSAGES,
    counter_path: str | None = None,
    name: str | None = None,
) -> None:
    """Append each row to a file-based queue as a JSON message, with at most ``max_messages`` per file.

    Each ``seq`` is greater than any published before, even if the queue was emptied or is a different one.
    Concurrent publishers writing to *different* queues that feed the same store must share a ``counter_path``.

    Retrying with the same ``name`` is idempotent: it completes the write without duplicates. Rows containing
    NaN or infinity, which JSON cannot represent, go to ``quarantine_path`` instead. A failed write raises;
    nothing is dropped silently.
    """
    name, counter_path = (
        name or uuid.uuid4().hex,
        counter_path or f"{queue_path}/_counter",
    )
    valid_rows = _quarantine_non_finite(rows, quarantine_path, name)
    append_idempotent(
        rows.sparkSession,
        queue_path,
        name,
        lambda: _build_deliveries(valid_rows, name, counter_path),
        max_messages,
    )


def start_publisher(
    stream: DataFrame,
    queue_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    max_messages: int = BULK_MESSAGES,
    counter_path: str | None = None,
    interval: timedelta | None = DEFAULT_INTERVAL,
    after_send: Callable[[MicroBatch], None] | None = None,
) -> StreamingQuery:
    """Run :func:`publish` on each micro-batch of a stream, with exactly-once semantics across restarts.

    Message ids have the form ``<batch name>-<seq>``.
    """

    def publish_batch(batch: MicroBatch) -> None:
        options = {
            "max_messages": max_messages,
            "counter_path": counter_path,
            "name": batch.name,
        }
        publish(batch.rows, queue_path, quarantine_path, **options)
        if after_send:
            after_send(batch)

    return start_foreach_batch(stream, publish_batch, checkpoint, interval)


def start_kafka_publisher(
    stream: DataFrame,
    options: Mapping[str, str],
    quarantine_path: str,
    checkpoint: str,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish a stream to a Kafka topic at least once, keyed by transaction id. Requires Spark's Kafka connector."""

    def publish_batch(batch: MicroBatch) -> None:
        records = encode_messages(
            _quarantine_non_finite(batch.rows, quarantine_path, batch.name),
            "transaction_id",
        )
        records.toDF("key", "value").write.format("kafka").options(**options).save()

    return start_foreach_batch(stream, publish_batch, checkpoint, interval)
