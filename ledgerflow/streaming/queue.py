"""Message queue sources: read a directory of Parquet files or a Kafka topic as a stream of deliveries.

A delivery is ``(seq, message_id, received_at, body)``. ``seq`` records the delivery order, which files
alone do not preserve, and determines which write is the latest.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, make_valid_utf8, shiftleft
from pyspark.sql.types import StructType

from ledgerflow.functions.times import utc_clock_time
from ledgerflow.schemas import DELIVERY_SCHEMA, TEXT
from ledgerflow.session import get_parallelism
from ledgerflow.sources.files import read_parquet
from ledgerflow.sources.storage import qualify_path, make_folder, create_scratch_folder

_KAFKA_PARTITION_BITS = 16
_MAX_FILES_PER_TASK = 16


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, at most ``max_files`` per micro-batch."""
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_queue(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream deliveries from a file-based queue, creating it if needed, at most ``max_files`` files per trigger."""
    make_folder(spark, path)
    return stream_files(
        spark,
        path,
        DELIVERY_SCHEMA,
        max_files or _MAX_FILES_PER_TASK * get_parallelism(spark),
    )


def read_kafka_queue(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream deliveries from a Kafka topic keyed by transaction id. Requires Spark's Kafka connector."""
    return kafka_deliveries(spark.readStream.format("kafka").options(**options).load())


def kafka_deliveries(records: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries. ``seq`` is unique across the topic and increases within each partition."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("seq"),
        concat_ws("-", "topic", "partition", "offset").alias("message_id"),
        utc_clock_time(col("timestamp")).alias("received_at"),
        make_valid_utf8(col("value").cast(TEXT)).alias("body"),
    )


def _spool_to_temp_dir(df: DataFrame, rows_per_file: int) -> str:
    """Write ``df`` to a scratch directory with at most ``rows_per_file`` rows per file, and return the path."""
    path = f"{create_scratch_folder(df.sparkSession, 'spool')}/files"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path


def replay_table(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 1
) -> DataFrame:
    """Stream a stored table (file or directory) in about ``num_batches`` micro-batches, or more if it is large.

    The table is read in place, unless it has too few files to produce that many batches.
    """
    df = read_parquet(spark, path, schema)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        # Without rebalancing, a task with no input rows would write an empty file, producing an empty batch.
        path = _spool_to_temp_dir(
            df.hint("rebalance"), math.ceil(df.count() / num_batches)
        )
        num_files = len(read_parquet(spark, path, schema).inputFiles())
    files_per_batch = min(
        num_files // num_batches or 1, _MAX_FILES_PER_TASK * get_parallelism(spark)
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return stream_files(spark, f"{parent}/{{{name}}}", schema, files_per_batch)
