"""File system utilities and DataFrame materialization on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ledgerflow.session import is_local

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``root``, excluding those Spark treats as hidden."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    names = [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {path}")


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder, or move it into ``target`` if that is a folder. Return True on success."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    return file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1])


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    return sorted(
        marker.rpartition("/")[0] for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_parquet_rows(spark: SparkSession, pattern: str) -> int:
    """Sum the footer row counts of the Parquet files that match a glob pattern, without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    row_count = 0
    for status in file_system.globStatus(hadoop_path) or []:
        with closing(
            reader_cls.open(input_file_cls.fromStatus(status, file_system.getConf()))
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size, for a scan) without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`scratch_scope` ends, or else when the application does.
    """
    folder = f"{_get_checkpoint_root(spark)}/ledgerflow-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scope = _SCRATCH_SCOPE.get()
    if scope:
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    the actual size of the result.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregates, computed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed during the write."""
    materialized_df, metrics = materialize_with_metrics(df, label, count=count("*"))
    return materialized_df, metrics["count"]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
