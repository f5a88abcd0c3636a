"""Shared helpers for building small test tables and comparing results."""

import json
import os
import re
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.schemas import DELIVERY_SCHEMA, INPUT_SCHEMAS
from ledgerflow.sources.tables import BANK_TABLE_NAMES, BankTables
from ledgerflow.streaming.queue import stream_files

# This local time does not exist in the test session's time zone (DST gap).
T0 = datetime(2024, 3, 10, 2, 30)


def after(**duration):
    return T0 + timedelta(**duration)


def create_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples in column order. Missing fields are null."""
    dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def create_df(spark, schema, records):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def table(spark, name, records):
    return create_df(spark, INPUT_SCHEMAS[name], records)


def create_bank(spark, customers=(), accounts=(), transactions=(), events=()):
    table_records = (customers, accounts, transactions, events)
    return BankTables(
        *[
            table(spark, name, records)
            for name, records in zip(BANK_TABLE_NAMES, table_records, strict=True)
        ]
    )


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def _arrow_to_tuples(arrow_table):
    """Convert an Arrow table to row tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in arrow_table.columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    ]


def _sort_key(row):
    """Return a nulls-first sort key. Floats are compared last because they may differ by rounding error."""
    comparable = [
        repr(value) if isinstance(value, (dict, list)) else value for value in row
    ]
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in comparable
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def sort_rows(records):
    return sorted(records, key=_sort_key)


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def evaluate(spark, data_type, values, expression):
    """Evaluate a column expression on each value and return the results in input order."""
    input_df = create_df(spark, f"id int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(input_df.select("id", expression(input_df["value"])))
    ]


def parse_strict_json(text):
    """Parse strict JSON with all numbers as Decimal. Raise ValueError on invalid input, including NaN and Infinity."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
    )


def get_max_task_share(df):
    """Return the fraction of rows in the largest partition, as a measure of task skew."""
    partition_sizes = Counter(
        partition for (partition,) in rows(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def count_scanned_records(spark, action):
    """Return the number of rows output by Parquet scans during ``action``, according to Spark SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_execution_id = get_latest_execution_id()
    action()
    counts = {}
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString(";"),
            )
        )
        scans = [
            node
            for node in as_list(status_store.planGraph(execution_id).allNodes())
            if "Scan parquet" in node.name()
        ]
        metrics = [
            metric
            for scan in scans
            for metric in as_list(scan.metrics())
            if metric.name() == "number of output rows"
        ]
        counts |= {
            metric.accumulatorId(): metric_values.get(str(metric.accumulatorId()), "0")
            for metric in metrics
        }
    return sum(int(count.replace(",", "")) for count in counts.values())


def run_with_write_failures(monkeypatch, root, job):
    """Retry ``job`` until it succeeds, injecting a failure into the first write to each table under ``root``.

    A failed write deletes the data it would have overwritten and leaves no new data behind.
    """
    original_write = DataFrameWriter.parquet
    failed_paths = set()

    def write_or_fail(writer, path):
        existing_files = set(Path(path).rglob("part-*"))
        original_write(writer, path)
        if path.startswith(root) and path not in failed_paths:
            failed_paths.add(path)
            for file in {
                *Path(path).rglob("part-*"),
                *Path(path).glob("_SUCCESS"),
            } - existing_files:
                file.unlink()
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        while True:
            with suppress(InterruptedError):
                return job()


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return sort_rows(_arrow_to_tuples(run_duckdb_query(data_dir, sql)))


def assert_matches_sql(df, data_dir, sql, ignored_columns=()):
    """Assert that ``df``, excluding ``ignored_columns``, has the same columns and rows as the DuckDB query result."""
    expected_table = run_duckdb_query(data_dir, sql)
    assert [
        name for name in df.columns if name not in ignored_columns
    ] == expected_table.column_names
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-12, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sort_rows(_arrow_to_tuples(expected_table))
    ]
    assert rows(df, *expected_table.column_names) == expected_rows


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_payment_message(
    seq, transaction_id, amount=1, at=T0, message_id=None, received_at=T0, **fields
):
    """Build a delivery record with a synthetic payment as its JSON body."""
    body = {
        "transaction_id": transaction_id,
        "amount": amount,
        "transaction_timestamp_utc": at and at.isoformat(),
    }
    return seq, message_id or f"m{seq}", received_at, json.dumps({**body, **fields})


class Inbox:
    """File-based streaming source for tests, with one Parquet file per micro-batch."""

    def __init__(self, spark, path, schema=DELIVERY_SCHEMA):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        os.makedirs(self.path)

    def add(self, *batches):
        for records in batches:
            batch_index = len(os.listdir(self.path))
            file_path = f"{self.path}/{batch_index:04d}.parquet"
            pq.write_table(create_arrow_table(self.schema, records), file_path)
            os.utime(file_path, (1_700_000_000 + batch_index,) * 2)
        return self

    def stream(self):
        return stream_files(self.spark, self.path, self.schema, max_files=1)
