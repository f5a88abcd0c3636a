"""Read and write Parquet tables and CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.functions.times import ISO_FORMATS
from ledgerflow.session import run_concurrently
from ledgerflow.sources.storage import is_write_complete, glob_paths, move

# (stored, declared) type pairs that the Parquet reader can widen losslessly.
_ALLOWED_TYPE_WIDENINGS = {
    ("tinyint", "bigint"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_FORMATS,
}


class SchemaMismatchError(ValueError):
    """Raised when declared columns are missing or have incompatible types. ``problems`` lists each mismatch."""

    def __init__(self, path: str, problems: Sequence[str]):
        super().__init__(
            f"{path} departs from its declared schema: {'; '.join(problems)}"
        )
        self.problems = list(problems)


def _find_schema_mismatches(
    declared: StructType, stored: StructType, prefix: str = ""
) -> Iterator[str]:
    stored_types = {column.name: column.dataType for column in stored}
    for column in declared:
        name = prefix + column.name
        expected = column.dataType
        actual = stored_types.get(column.name)
        if actual is None:
            yield f"{name} is missing"
        elif isinstance(expected, StructType) and isinstance(actual, StructType):
            yield from _find_schema_mismatches(expected, actual, f"{name}.")
        elif (
            actual != expected
            and (actual.simpleString(), expected.simpleString())
            not in _ALLOWED_TYPE_WIDENINGS
        ):
            yield f"{name} is {actual.simpleString()}, not {expected.simpleString()}"


def validate_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Validate the merged schema from the Parquet footers against ``declared``, without reading any rows."""
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    mismatches = list(_find_schema_mismatches(declared, stored))
    if mismatches:
        raise SchemaMismatchError(path, mismatches)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, strict: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema. Missing columns are read as null, or raise an error if ``strict``."""
    if strict:
        validate_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the entire table at ``path``, write a ``_SUCCESS`` marker, and read the table back."""
    writer = rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.options(**(options or {})).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def append_idempotent(
    spark: SparkSession,
    path: str,
    name: str,
    make_rows: Callable[[], DataFrame],
    rows_per_file: int = 0,
) -> None:
    """Append rows to an unpartitioned Parquet table. Retrying with the same ``name`` creates no duplicates.

    Files are written to a hidden staging directory and then moved into ``path``. Once staging is complete,
    a retry only moves the remaining files.
    """
    staging_path = f"{path}/_appends/{name}"
    if not is_write_complete(spark, staging_path):
        overwrite_parquet(
            make_rows(), staging_path, options={"maxRecordsPerFile": str(rows_per_file)}
        )
    for file in glob_paths(spark, f"{staging_path}/part-*"):
        if not move(spark, file, f"{path}/{file.rpartition('/')[2]}"):
            raise OSError(f"cannot move {file} to {path}")


def rewrite_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    copy_path: str,
    change: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite a table by applying ``change`` via a staging copy, and return that copy with all its columns.

    If a previous run was interrupted while overwriting the table, it is first restored from that run's copy.
    """
    if is_write_complete(spark, copy_path) and not is_write_complete(spark, path):
        overwrite_parquet(read_parquet(spark, copy_path, schema), path)
    transformed_df = overwrite_parquet(
        change(read_parquet(spark, path, schema)), copy_path
    )
    overwrite_parquet(transformed_df.select(*schema.names), path)
    return transformed_df


def overwrite_tables(
    tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently, each at ``root/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: overwrite_parquet(tables[name], f"{root}/{name}"), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def export_csv(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Overwrite ``path`` with UTF-8 CSV, including a header and quoting every field, and read it back.

    Nulls and empty strings are both written as ``""``. Multiline CSV files are not splittable
    across tasks, so each file is capped at ``rows_per_file`` rows.
    """
    writer = rows.write.mode("overwrite").options(**_CSV_DIALECT)
    writer.options(quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`export_csv`, failing on malformed records."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
