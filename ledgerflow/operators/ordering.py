"""Positional slicing of ordered rows, with at most one sort."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    try_subtract,
)
from pyspark.sql.types import StructType

from ledgerflow.session import default_settings, run_concurrently
from ledgerflow.sources.storage import count_parquet_rows, create_scratch_folder

POSITION_COL = "_position"

_RANGE_COL = "_range"
_INDEX_COL = "_index"
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_INDEX_BITS = 33
_LEAST_ROWS_PER_FILE = 5_000
_USUAL_ROWS_PER_FILE = 50_000
# Caps the file list collected on the driver, regardless of input size.
_MAX_FILES = 16_384
# Write one file per folder. The files are short-lived, so dictionary encoding is not worth its cost.
_PARQUET_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "parquet.enable.dictionary": "false",
}
# Concurrent writers keep a task's one or two files open, avoiding another sort by the partition columns.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_RUN_COL = "_run"
# Capped because each run is collected to the driver and becomes a branch of one CASE expression.
_MAX_RUNS = 256
_PROBED_ROWS = 4_096


@dataclass(frozen=True)
class SortedRows:
    """A sorted scratch table, range-partitioned into ``folders``. ``starts`` has their offsets, then the row count."""

    spark: SparkSession
    schema: StructType
    root: str
    folders: Sequence[tuple[int, str]]
    starts: Sequence[int]

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        count: int,
        split_by: str | None = None,
    ) -> SortedRows:
        """Sort and write about ``count`` rows with one shuffle. The input is read twice, so cache it if expensive.

        ``split_by`` names a boolean column to also partition by, so that filters on it get partition pruning.
        """
        spark = rows.sparkSession
        cores = rows.sparkSession.sparkContext.defaultParallelism
        target_partitions = math.ceil(count / _USUAL_ROWS_PER_FILE / cores) * cores
        num_partitions = (
            min(target_partitions, count // _LEAST_ROWS_PER_FILE, _MAX_FILES) or 1
        )
        sorted_df = rows.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
        index = monotonically_increasing_id() % 2**_INDEX_BITS
        indexed_df = sorted_df.withColumns(
            {_INDEX_COL: index, _RANGE_COL: spark_partition_id()}
        )
        root = f"{create_scratch_folder(spark, 'sorted')}/rows"
        partition_cols = [_RANGE_COL, split_by] if split_by else [_RANGE_COL]
        with default_settings(spark, _WRITER_SETTINGS):
            indexed_df.write.partitionBy(*partition_cols).options(
                **_PARQUET_WRITE_OPTIONS
            ).parquet(root)
        folders = [
            f"{root}/{_RANGE_COL}={partition_id}"
            for partition_id in range(num_partitions)
        ]
        file_glob = "*/part-*" if split_by else "part-*"
        row_counts = run_concurrently(
            spark,
            lambda folder: count_parquet_rows(spark, f"{folder}/{file_glob}"),
            folders,
        )
        non_empty_folders = {
            folder: row_count
            for folder, row_count in zip(enumerate(folders), row_counts, strict=True)
            if row_count
        }
        return cls(
            spark,
            indexed_df.schema,
            root,
            list(non_empty_folders),
            [0, *accumulate(non_empty_folders.values())],
        )

    @property
    def count(self) -> int:
        return self.starts[-1]

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows in ``[start, stop)`` with their zero-based ``POSITION_COL``. ``start`` must be in bounds.

        Only the files that contain these rows are read.
        """
        folder_slice = slice(
            bisect_right(self.starts, start) - 1,
            bisect_left(self.starts, min(stop, self.count)),
        )
        partition_ids, paths = zip(*self.folders[folder_slice], strict=True)
        offset_entries = ", ".join(
            f"{partition_id}, {offset}L"
            for partition_id, offset in zip(
                partition_ids, self.starts[folder_slice], strict=True
            )
        )
        position = expr(f"map({offset_entries})[{_RANGE_COL}] + {_INDEX_COL}")
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        return (
            rows.withColumn(POSITION_COL, position)
            .filter(col(POSITION_COL).between(start, stop - 1))
            .drop(_RANGE_COL, _INDEX_COL)
        )


@dataclass(frozen=True)
class NumberedRows:
    """Rows whose ``number`` column forms a few contiguous runs, so positions can be computed without a sort.

    ``firsts`` has the first number of each run. ``starts`` has each run's offset, then the total row count.
    """

    rows: DataFrame
    number: str
    firsts: Sequence[int]
    starts: Sequence[int]

    @classmethod
    def find(cls, rows: DataFrame, number: str) -> NumberedRows | None:
        """Detect runs in the existing row order. Return None for too many runs, or null or duplicate numbers."""
        # Gaps and islands: this difference is constant within a run, and rows that share it have distinct numbers.
        with_run_id = rows.select(
            try_subtract(number, monotonically_increasing_id()).alias(_RUN_COL), number
        )
        # Non-contiguous numbers usually show up in the first rows, so check those before a full aggregation.
        if len({run_id for run_id, _ in with_run_id.take(_PROBED_ROWS)}) > _MAX_RUNS:
            return None
        run_aggregates = (
            F.min(number).alias("low"),
            F.max(number).alias("high"),
            F.count("*").alias("size"),
        )
        runs = (
            with_run_id.groupBy(_RUN_COL)
            .agg(*run_aggregates)
            .orderBy("low")
            .take(_MAX_RUNS + 1)
        )
        if (
            len(runs) > _MAX_RUNS
            or any(
                run[_RUN_COL] is None or run.size != run.high - run.low + 1
                for run in runs
            )
            or any(
                next_run.low <= prev_run.high for prev_run, next_run in pairwise(runs)
            )
        ):
            return None
        return cls(
            rows,
            number,
            [run.low for run in runs],
            [0, *accumulate(run.size for run in runs)],
        )

    @property
    def count(self) -> int:
        return self.starts[-1]

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows in ``[start, stop)`` with their zero-based ``POSITION_COL``. ``start`` must be in bounds.

        Cache the input: each call filters on ``number``, and Spark skips cached batches that cannot match.
        """
        stop = min(stop, self.count)
        run_slice = slice(
            bisect_right(self.starts, start) - 1, bisect_left(self.starts, stop)
        )
        runs = list(zip(self.firsts[run_slice], self.starts[run_slice], strict=True))
        cases = [
            f"WHEN `{self.number}` >= {first}L THEN `{self.number}` - ({first}L) + {offset}L"
            for first, offset in runs
        ]
        rows = self.rows.filter(
            col(self.number).between(self._number_at(start), self._number_at(stop - 1))
        )
        return rows.withColumn(
            POSITION_COL, expr(f"CASE {' '.join(reversed(cases))} END")
        )

    def _number_at(self, position: int) -> int:
        run_index = bisect_right(self.starts, position) - 1
        return self.firsts[run_index] + position - self.starts[run_index]
