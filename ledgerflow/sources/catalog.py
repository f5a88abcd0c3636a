"""Register Parquet directories as catalog tables, and read and query them by name."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from ledgerflow.operators.rows import union_all
from ledgerflow.schemas import COUNT, INTEGER, TEXT, extend_schema, record
from ledgerflow.sources.files import validate_schema
from ledgerflow.sources.storage import (
    qualify_path,
    create_empty_df,
    create_scratch_folder,
    list_subfolders,
)

_LOG = logging.getLogger(__name__)
_CURRENT_DATABASE_LOCK = threading.Lock()
_DESCRIBE_SCHEMA = record(
    table_name=TEXT,
    column_name=TEXT,
    column_position=INTEGER,
    data_type=TEXT,
    row_count=COUNT,
)


def qualified(*names: str) -> str:
    """Join names into a qualified, backtick-quoted SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _build_location_clause(spark: SparkSession, path: str) -> str:
    return (
        "LOCATION '"
        + qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} {_build_location_clause(spark, location) if location else ''}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database to isolate work from existing tables."""
    location = create_scratch_folder(spark, "database")
    database = "ledgerflow_" + location.rpartition("-")[2]
    create_database(spark, database, location)
    return database


def register_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    path: str,
    schema: StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register the Parquet files at ``path`` as an external table, replacing any previous registration.

    Passing ``schema`` skips inference, and declared columns missing from the files are read as null.
    If ``strict`` is also set, missing columns and type mismatches raise an error before registration.
    """
    if schema is None:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    elif strict:
        validate_schema(spark, path, schema)
    create_database(spark, database)
    qualified_name = qualified(database, table_name)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table; replacing it would delete its contents"
            )
        spark.sql(f"DROP TABLE {qualified_name}")

    partition_cols = _discover_partition_columns(spark, path)
    table_schema = extend_schema(
        schema,
        **{column: TEXT for column in partition_cols if column not in schema.names},
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(qualified, partition_cols))})"
        if partition_cols
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({table_schema.toDDL()}) USING parquet {partition_clause} {_build_location_clause(spark, path)}"
    )
    if partition_cols:
        spark.catalog.recoverPartitions(qualified_name)
    return spark.table(qualified_name)


def _discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns from the ``name=value`` directories under ``path``, outermost first."""
    partition_dir = next(
        (name for name in list_subfolders(spark, path) if "=" in name), None
    )
    return (
        [
            partition_dir.partition("=")[0],
            *_discover_partition_columns(spark, f"{path}/{partition_dir}"),
        ]
        if partition_dir
        else []
    )


def crawl(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register each subdirectory of ``root`` with data files as a table of the same name; return the names."""
    create_database(spark, database)
    registered = []
    for table_name in list_subfolders(spark, root):
        try:
            register_table(spark, database, table_name, f"{root}/{table_name}")
            registered.append(table_name)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            _LOG.warning(
                "%s/%s holds no data files and is not registered", root, table_name
            )
    return registered


def scan_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    """Read a full catalog table by name."""
    return spark.table(qualified(database, table_name))


def preview_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    limit: int = 10,
    order_by: str | None = None,
) -> DataFrame:
    """Return up to ``limit`` rows of a table. Rows are arbitrary unless ``order_by`` is set, which needs a full scan."""
    df = scan_table(spark, database, table_name)
    return (df.orderBy(order_by) if order_by else df).limit(limit)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table and column in a database, with the column's type and the table's row count."""

    def describe_table(table_name: str) -> DataFrame:
        df = scan_table(spark, database, table_name)
        column_metadata = [
            struct(
                lit(column.name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(column.dataType.simpleString()).alias("data_type"),
            )
            for position, column in enumerate(df.schema, start=1)
        ]
        row_count_df = df.agg(count("*").alias("row_count"))
        return row_count_df.select(
            lit(table_name).alias("table_name"),
            inline(array(*column_metadata)),
            "row_count",
        )

    entries = spark.sql(f"SHOW TABLES IN {qualified(database)}").collect()
    descriptions = [
        describe_table(entry.tableName) for entry in entries if not entry.isTemporary
    ]
    return union_all([create_empty_df(spark, _DESCRIBE_SCHEMA), *descriptions])


def run_sql(
    spark: SparkSession,
    database: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against ``database``, binding ``parameters`` to ``:name`` markers."""
    with _CURRENT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(qualified(database))
        try:
            return spark.sql(query, args=dict(parameters or {}))
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
