"""Exactly-once Parquet sinks for streaming jobs. Each table supports a single writer at a time."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from ledgerflow.operators.rows import get_latest_per_key, all_not_null, union_all
from ledgerflow.sources.clustering import ClusteringSpec
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import (
    list_completed_folders,
    create_empty_df,
    size_in_bytes,
)

PART_COLUMN = "_part"

_BASE = "base"
_TASK_COLUMN = "_task"
# Above this many tasks, task startup and file commit overhead outweighs the cost of writing a small part.
_TASKS_PER_WRITE = 32


def build_multipart_write_name(name: str, num_parts: int) -> str:
    """Build the name of a write whose parts are committed together. Its rows carry a zero-based ``PART_COLUMN``."""
    return f"{name}-parts{num_parts}" if num_parts > 1 else name


def parts_of(name: str) -> int:
    """Parse the number of parts from a write name."""
    match = re.search(r"-parts(\d+)$", name)
    return int(match[1]) if match else 1


def repartition_by_part(name: str, df: DataFrame) -> DataFrame:
    """Repartition a multipart write so that each part goes to a single task, and therefore a single file.

    The task count depends on the number of cores. If there are more parts than tasks, adjacent parts share a task.
    """
    num_parts = parts_of(name)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_parts == 1:
        return df
    num_tasks = min(num_parts, math.ceil(_TASKS_PER_WRITE / num_cores) * num_cores)
    return df.withColumn(
        _TASK_COLUMN, expr(f"int({PART_COLUMN} * {num_tasks} DIV {num_parts})")
    ).repartitionById(num_tasks, col(_TASK_COLUMN))


@dataclass(frozen=True)
class WriteLog:
    """A table made of named writes, each in a ``write=<name>`` folder.

    Reusing a name overwrites that write, and readers skip incomplete writes. If ``lookup_by`` is set, the
    files are clustered by those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    lookup_by: Sequence[str] = ()

    def folder(self, name: str) -> str:
        return f"{self.path}/write={name}"

    def names(self, without: str | None = None) -> list[str]:
        names = [
            folder.rpartition("=")[2]
            for folder in list_completed_folders(self.spark, self.folder("*"))
        ]
        return [name for name in names if name != without]

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and return the written rows."""
        typed_df = df.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )
        overwrite = (
            ClusteringSpec(self.schema, self.lookup_by).overwrite
            if self.lookup_by
            else overwrite_parquet
        )
        return overwrite(typed_df, self.folder(name))

    def read(
        self, names: Sequence[str] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given writes (all by default), optionally filtered by a null-safe semi join on all ``keys_df`` columns.

        ``keys_df`` may be large. If it contains the ``lookup_by`` columns, pages that cannot match are skipped.
        """
        folders = [
            self.folder(name) for name in (self.names() if names is None else names)
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        if (
            keys_df is not None
            and self.lookup_by
            and set(self.lookup_by) <= set(keys_df.columns)
        ):
            df = ClusteringSpec(self.schema, self.lookup_by).read_near(
                self.spark, folders, keys_df
            )
        else:
            df = self.spark.read.schema(self.schema).parquet(*folders)
        if keys_df is None:
            return df
        distinct_keys_df = keys_df.distinct()
        return df.join(
            distinct_keys_df,
            [df[name].eqNullSafe(distinct_keys_df[name]) for name in keys_df.columns],
            "left_semi",
        )


@dataclass(frozen=True)
class AppendTable:
    """A table of named writes that uses compaction to keep reads fast for long-running streams.

    Writes are periodically compacted into the base of a new ``generation=<n>`` folder. Earlier
    generations are no longer read and can be cleaned up by the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    lookup_by: Sequence[str] = field(default=(), kw_only=True)
    writes_per_compaction: int = field(default=64, kw_only=True)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and return the written rows. Only the latest write may be retried."""
        log = self._log()
        if self._is_worth_compacting(log, name):
            log = self.compact(without=name)
        return log.put(name, df)

    def read(
        self, keys_df: DataFrame | None = None, *, without: str | None = None
    ) -> DataFrame:
        """Read the rows matching ``keys_df`` (all by default), optionally excluding the write named ``without``."""
        log = self._log()
        names = log.names(without)
        df = log.read(names, keys_df)
        return self.combine(df) if sum(map(parts_of, names)) > 1 else df

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple writes. Returns them unchanged by default."""
        return df

    def compact(self, without: str | None = None) -> WriteLog:
        """Compact the current rows into a new generation. Readers switch to it once it is complete."""
        next_log = self._log(self._generation() + 1)
        df = self.read(without=without)
        next_log.put(
            _BASE,
            (
                ClusteringSpec(self.schema, self.lookup_by).in_ranges(df)
                if self.lookup_by
                else df
            ),
        )
        return next_log

    def _is_worth_compacting(self, log: WriteLog, without: str) -> bool:
        """Check every ``writes_per_compaction`` writes for 25% growth over the base, which bounds write amplification."""
        num_writes = len(log.names(without))
        if not num_writes or num_writes % self.writes_per_compaction:
            return False
        return size_in_bytes(self.spark, log.path) >= 1.25 * size_in_bytes(
            self.spark, log.folder(_BASE)
        )

    def _generation(self) -> int:
        base_paths = list_completed_folders(
            self.spark, f"{self.path}/generation=*/write={_BASE}"
        )
        return max(
            (
                int(base_path.split("/")[-2].partition("=")[2])
                for base_path in base_paths
            ),
            default=0,
        )

    def _log(self, generation: int | None = None) -> WriteLog:
        generation = self._generation() if generation is None else generation
        return WriteLog(
            self.spark,
            f"{self.path}/generation={generation}",
            self.schema,
            self.lookup_by,
        )


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table that returns the full row with the highest ``version`` for each key.

    Writes only append, so their cost is independent of table size; readers deduplicate by key.
    Writes are therefore idempotent and order-independent. Rows passed to :meth:`put` must have
    unique keys within each part; :meth:`upsert` deduplicates them automatically.
    """

    keys: Sequence[str]
    version: Sequence[str]

    def upsert(self, name: str, df: DataFrame) -> DataFrame:
        """Write the latest row per key within each part, and return the written rows."""
        if parts_of(name) == 1:
            return self.put(
                name,
                get_latest_per_key(
                    df.select(*self.schema.names), self.keys, self.version
                ),
            )
        repartitioned_df = repartition_by_part(
            name, df.select(PART_COLUMN, *self.schema.names)
        )
        # Put the keys first, because sorting is only fast when the leading column has high cardinality.
        return self.put(
            name,
            get_latest_per_key(
                repartitioned_df, [*self.keys, PART_COLUMN, _TASK_COLUMN], self.version
            ),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.version)

    def changes(self, name: str, written_df: DataFrame) -> DataFrame:
        """Return a write's changelog: newly current rows with ``sign`` 1, and the rows they superseded with -1."""
        row = struct(*self.schema.names)
        version = struct(*self.version)
        previous_df = self.read(written_df.select(*self.keys), without=name).withColumn(
            "_earlier_version", version
        )
        rows_by_sign = create_map(lit(-1), col("before"), lit(1), col("after"))
        return (
            union_all([previous_df, written_df])
            .groupBy(*self.keys)
            .agg(
                max_by(row, "_earlier_version").alias("before"),
                max_by(row, version).alias("after"),
            )
            .filter(~col("before").eqNullSafe(col("after")))
            .select(explode(rows_by_sign).alias("sign", "row"))
            .filter(all_not_null("row"))
            .select("row.*", "sign")
        )
