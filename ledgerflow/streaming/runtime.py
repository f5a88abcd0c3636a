"""Utilities for starting Structured Streaming jobs.

Every job takes an ``interval``: the trigger interval between micro-batches, or ``UNTIL_DRAINED`` to process
all available data and then stop. No job sets a watermark, because late rows must never be dropped.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.operators.ordering import POSITION_COL, NumberedRows, SortedRows
from ledgerflow.operators.rows import cached
from ledgerflow.session import SHUFFLE_PARTITIONS, default_settings, get_parallelism
from ledgerflow.sources.storage import scratch_scope
from ledgerflow.streaming.sinks import PART_COLUMN, build_multipart_write_name, parts_of

DEFAULT_INTERVAL = timedelta(seconds=5)
UNTIL_DRAINED = None

_MOST_BATCHES_SIDE_BY_SIDE = 256
# A batch above this size is too large for one task, and large enough to justify its own Spark jobs.
_MAX_MESSAGES_PER_TASK = 100_000
# A backlog below this size is sorted in one task, which costs about as much as checking whether it is already sorted.
_SMALL_BACKLOG = 10_000
# Without a sorted copy, each commit scans the whole cached backlog, so the number of commits must be bounded.
_MOST_COMMITS_FROM_CACHE = 16

# State is never evicted, so store it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Batches are cached only briefly and mostly hold high-cardinality strings, which the cache cannot compress.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class MicroBatch(NamedTuple):
    """A single micro-batch of a stream.

    ``name`` is stable when the batch is retried after a failure and unique across checkpoints,
    so writing under that name makes retries idempotent.

    If ``parts`` is greater than one, the batch consists of that many sub-batches that run in parallel.
    ``size`` is the row count, which is set for batches produced by :func:`limit_batch_size`.
    """

    number: int
    name: str
    rows: DataFrame
    size: int | None = None

    @property
    def parts(self) -> int:
        return parts_of(self.name)

    @property
    def part(self) -> Column:
        """The zero-based sub-batch index of each row."""
        return col(PART_COLUMN) if self.parts > 1 else lit(0)

    def only(self, part: int) -> MicroBatch:
        """Return the given sub-batch as a standalone micro-batch."""
        return MicroBatch(
            self.number,
            f"{self.name}-{part:010d}",
            self.rows.filter(self.part == part).drop(PART_COLUMN),
        )


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Create a stream writer with the given checkpoint location and trigger interval."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is UNTIL_DRAINED:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch. For aggregations, a batch holds only updated rows."""
    query_id: Future[str] = Future()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                MicroBatch(batch_id, f"{query_id.result()}-{batch_id:010d}", batch_df)
            )

    spark = stream.sparkSession
    with default_settings(
        spark,
        {
            **_STATE_SETTINGS,
            **_CACHE_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_parallelism(spark)),
        },
    ):
        query = (
            create_stream_writer(stream, checkpoint, interval)
            .outputMode("update")
            .foreachBatch(on_batch)
            .start()
        )
    query_id.set_result(query.id)
    return query


def drain(query: StreamingQuery) -> None:
    """Block until all available data is processed. Waits twice, as the first wait may end on a stale file listing."""
    for _ in range(2):
        query.processAllAvailable()


def limit_batch_size(
    handler: Callable[[MicroBatch], None],
    max_messages: int,
    *,
    side_by_side: bool = False,
    split_by: str | None = None,
) -> Callable[[MicroBatch], None]:
    """Wrap ``handler`` so that it receives sub-batches of at most ``max_messages`` deliveries, in ``seq`` order.

    The limit applies regardless of how many messages the source files contain. Rows are computed only once, and
    empty batches are skipped. Sub-batches share their parent's batch number, and their names sort in processing order.

    Running small batches sequentially underutilizes the cluster. With ``side_by_side``, up to 256 pending sub-batches
    are passed in one call, for ``handler`` to write in parallel and commit together. They are split without
    sorting when ``seq`` is found to increase in contiguous ranges, as it does in the publisher's output.

    If ``handler`` splits the rows on a boolean column, pass it as ``split_by`` so each side reads only its own files.
    """
    if max_messages < 1:
        raise ValueError("a batch must have room for one message")
    parts_per_commit = (
        _MOST_BATCHES_SIDE_BY_SIDE
        if side_by_side and max_messages <= _MAX_MESSAGES_PER_TASK
        else 1
    )

    def process_backlog(batch: MicroBatch, backlog: NumberedRows | SortedRows) -> None:
        for sub_batch in _split_batch(batch, backlog, max_messages, parts_per_commit):
            handler(sub_batch)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            row_count = _cache_and_count(batch.rows)
            if row_count <= max_messages:
                if row_count:
                    handler(batch._replace(size=row_count))
                return
            can_use_cache = (
                parts_per_commit > 1
                and _SMALL_BACKLOG
                <= row_count
                <= _MOST_COMMITS_FROM_CACHE * parts_per_commit * max_messages
            )
            if can_use_cache and (
                numbered_rows := NumberedRows.find(batch.rows, "seq")
            ):
                process_backlog(batch, numbered_rows)
                return
            backlog = SortedRows.store(
                batch.rows, ["seq", xxhash64("message_id")], row_count, split_by
            )
        process_backlog(batch, backlog)

    return process_batch


def _cache_and_count(rows: DataFrame) -> int:
    """Populate the cache and count rows in one stage. ``count()`` would populate it, scan it, then shuffle the counts."""
    observation = Observation()
    rows.observe(observation, count("*").alias("count")).select().write.format(
        "noop"
    ).mode("append").save()
    return observation.get["count"]


def _split_batch(
    batch: MicroBatch,
    backlog: NumberedRows | SortedRows,
    size: int,
    parts_per_commit: int,
) -> Iterator[MicroBatch]:
    total_parts = math.ceil(backlog.count / size)
    for first_part in range(0, total_parts, parts_per_commit):
        num_parts = min(parts_per_commit, total_parts - first_part)
        start = first_part * size
        stop = min((first_part + num_parts) * size, backlog.count)
        slice_df = backlog.between(start, stop)
        part_cols = (
            [expr(f"int({POSITION_COL} DIV {size} - {first_part})").alias(PART_COLUMN)]
            if num_parts > 1
            else []
        )
        name = build_multipart_write_name(f"{batch.name}-{first_part:010d}", num_parts)
        yield MicroBatch(
            batch.number,
            name,
            slice_df.select(*batch.rows.columns, *part_cols),
            stop - start,
        )


class StreamingMaterializedView(ABC):
    """A table maintained incrementally by a stream, with its data and checkpoint stored under ``root``.

    Restarting with the same ``root`` resumes from the checkpoint. The final result is independent
    of how the input is split into micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self, *streams: DataFrame, interval: timedelta | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(
            self.prepare(*streams), self.store, f"{self.root}/checkpoint", interval
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(*streams, interval=UNTIL_DRAINED).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Apply one prepared micro-batch to the table. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""
