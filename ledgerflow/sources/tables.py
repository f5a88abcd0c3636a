"""Readers for the input tables, each stored as a ``NAME.parquet`` file or folder in one data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import EVENTS_TABLE, INPUT_SCHEMAS, RELATIONAL_TABLES
from ledgerflow.sources.storage import size_in_bytes

BANK_TABLE_NAMES = (*(table.name for table in RELATIONAL_TABLES), EVENTS_TABLE)

_MIN_BYTES_PER_TASK = 256 * 1024
_SPARK_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class BankTables(NamedTuple):
    """The four source tables of the warehouse, in the order of ``BANK_TABLE_NAMES``."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    events: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(BANK_TABLE_NAMES, self, strict=True))


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bank_tables(spark: SparkSession, data_dir: str) -> BankTables:
    """Read the customers, accounts, transactions and events tables from ``data_dir``."""
    return BankTables(*(read_table(spark, data_dir, name) for name in BANK_TABLE_NAMES))


def read_next_bank_snapshot(spark: SparkSession, data_dir: str) -> BankTables:
    """Read the next snapshot of the relational tables in ``data_dir``, along with the same events table."""
    names = (*(table.later_name for table in RELATIONAL_TABLES), EVENTS_TABLE)
    return BankTables(*(read_table(spark, data_dir, name) for name in names))


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work, such as JSON parsing.

    Spark reads a few megabytes with a single task. Larger inputs already have enough partitions.
    """
    spark = df.sparkSession
    input_bytes = size_in_bytes(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 + input_bytes // _SPARK_MIN_SPLIT_BYTES
        else df
    )


def read_json_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for JSON parsing, repartitioning it if it is small."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
