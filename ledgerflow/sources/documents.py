"""Ingest JSON document exports with a declared schema, and append to document collections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from ledgerflow.functions.json_values import json_as, with_json
from ledgerflow.functions.numbers import convert_floats, is_finite
from ledgerflow.operators.rows import cached
from ledgerflow.sources.files import overwrite_parquet


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines collection as text: one ``doc`` per line."""
    return spark.read.text(path).toDF("doc")


def parse_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``doc`` with ``schema`` into a ``record`` column, which is null if ``doc`` is not a JSON object."""
    return with_json(documents, "doc", "record").withColumn(
        "record", json_as(col("record"), schema)
    )


def land_documents(
    documents: DataFrame, schema: StructType, path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the snapshot at ``path`` with the documents as nested Parquet, and read it back.

    Columns other than ``doc``, such as the source document ID, are preserved. Documents that are not
    JSON objects are written unchanged to ``quarantine_path``.
    """
    passthrough_cols = [name for name in documents.columns if name != "doc"]
    is_valid = col("record").isNotNull()
    parsed_df = parse_documents(documents, schema).withColumn(
        "doc", when(~is_valid, col("doc"))
    )
    with cached(parsed_df):
        overwrite_parquet(parsed_df.filter(~is_valid).drop("record"), quarantine_path)
        return overwrite_parquet(
            parsed_df.filter(is_valid).select(*passthrough_cols, "record.*"), path
        )


def nest_columns(
    df: DataFrame, struct_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Move flat columns into structs; ``struct_fields`` maps each struct's name to its columns."""
    for name, columns in struct_fields.items():
        df = df.withColumn(name, struct(*columns)).drop(*columns)
    return df


def append_documents(
    df: DataFrame,
    struct_fields: Mapping[str, Sequence[str]],
    path: str | None = None,
    data_source: str = "json",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append one nested document per row to JSON Lines, or to any store that has a Spark connector.

    NaN and infinite values are written as null because JSON cannot represent them.
    """
    documents = convert_floats(
        nest_columns(df, struct_fields), lambda value: when(is_finite(value), value)
    )
    documents.write.format(data_source).options(**(options or {})).mode("append").save(
        path
    )
