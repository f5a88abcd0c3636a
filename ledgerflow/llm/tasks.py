"""Helpers for running Python in Spark tasks in bounded batches and checkpointing the steps of long jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.session import default_settings
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import create_scratch_folder, scratch_scope

_ROW_BATCH_SIZE = 256
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. NumPy is ten times faster for integers but cannot represent their nulls."""
    return (
        column.to_numpy().tolist()
        if pa.types.is_integer(column.type) and not column.null_count
        else column.tolist()
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *map(_column_to_list, batch.slice(start, _ROW_BATCH_SIZE).columns),
                strict=True,
            )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows, in order, through ``transform`` as tuples. Uses Arrow for JVM data transfer."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(iter_rows(batches))
        while batch := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch, strict=True)], schema=schema
            )

    return df.mapInArrow(process_partition, ddl)


def run_step(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build`` to shared storage, then clean up intermediate tables and shuffle files.

    A job built from these steps needs scratch disk space for only one step at a time and does not recompute
    completed steps when an executor is lost.
    """
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return overwrite_parquet(build(), path)
