"""Scale shuffle and scan partition counts with input size to keep per-task memory bounded."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import SHUFFLE_PARTITIONS, default_settings

TASK_BYTES_SETTING = "spark.ledgerflow.inputBytesPerTask"

# Compressed Parquet expands roughly 20x in a hash table or sort.
_DEFAULT_TASK_BYTES = 8 * 1024 * 1024
_MAX_TASKS = 65_536


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def tasks_for(rows: DataFrame) -> int:
    """Estimate the task count for ``rows`` from its source sizes and the per-task budget, without running a job.

    The planner estimates a join's size as the product of its sides, so the plan's leaf sizes are summed instead.
    Sources of unknown size are ignored.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    ]
    known_bytes = sum(size for size in leaf_sizes if size < 2**63 - 1)
    return min(math.ceil(known_bytes / _get_bytes_per_task(spark)), _MAX_TASKS)


def is_large(rows: DataFrame) -> bool:
    """Return whether running one task per core would exceed the per-task input budget."""
    return tasks_for(rows) > rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with source size."""
    return (
        rows.repartition(tasks_for(rows), *keys)
        if is_large(rows)
        else rows.repartition(*keys)
    )


def bounded_shuffles(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Size shuffles within the block from the source sizes of ``dfs``. Explicit session settings take precedence.

    Unlike :func:`repartition_by_size`, this still lets Spark broadcast a small join side and split skewed partitions.
    """
    spark = dfs[0].sparkSession
    num_partitions = max(
        min(sum(map(tasks_for, dfs)), _MAX_TASKS),
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # Shuffle data is roughly twice the size of the same rows in Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            2 * _get_bytes_per_task(spark)
        ),
    }
    return default_settings(spark, settings)


def bounded_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap scan partitions within the block to fit an in-memory sort. An explicit session setting takes precedence.

    The cap is twice the per-task budget, because a scan task holds one sort while a join task holds several.
    """
    return default_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(2 * _get_bytes_per_task(spark))},
    )
