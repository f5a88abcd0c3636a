"""What tables and JSON texts really hold, before anything relies on their declared shape."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    first,
    length,
    lit,
    schema_of_variant,
    sha2,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from ledgerflow.functions.json_values import (
    json_decimal,
    json_entries,
    json_size,
    json_type,
    with_json,
)
from ledgerflow.operators.grouping import aggregate_high_cardinality
from ledgerflow.operators.rows import union_all
from ledgerflow.schemas import COUNT, INTEGER, TEXT
from ledgerflow.session import run_concurrently
from ledgerflow.sources.catalog import qualified
from ledgerflow.sources.storage import materialize_with_count

_JSON_TYPES = (
    (StructType, "object"),
    (ArrayType, "array"),
    (NumericType, "number"),
    (BooleanType, "boolean"),
    (DataType, "string"),
)


def _walk_schema(
    schema: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """The path and type of every field of a schema, structs and their members alike."""
    for member in schema:
        path = (*parents, member.name)
        yield path, member.dataType
        if isinstance(member.dataType, StructType):
            yield from _walk_schema(member.dataType, path)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Nulls, exact distinct values and, for text, blanks and greatest length of each column.

    The members of a struct are profiled in its place, under dotted names. Each column is read and counted by
    itself, so that no task holds the values of all. Materialise ``rows`` first if it is costly to compute.
    """

    def profile(leaf: tuple[tuple[str, ...], DataType]) -> DataFrame:
        (path, data_type), value = leaf, col("value")
        values = rows.select(col(qualified(*path)).alias("value"))
        is_text = data_type == TEXT
        return aggregate_high_cardinality(
            values, ["value"], count("*").alias("copies")
        ).agg(
            lit(".".join(path)).alias("column_name"),
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            (
                _count_rows_where(trim(value) == "")
                if is_text
                else lit(None).cast(COUNT)
            ).alias("blank_count"),
            (F.max(length(value)) if is_text else lit(None).cast(INTEGER)).alias(
                "max_length"
            ),
        )

    leaves = [
        field
        for field in _walk_schema(rows.schema)
        if not isinstance(field[1], StructType)
    ]
    return union_all(run_concurrently(rows.sparkSession, profile, leaves))


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("copies"))))


def explode_top_level_fields(rows: DataFrame, text_column: str) -> DataFrame:
    """One row per field of each JSON object in ``text_column``, with its type and exact value.

    The other columns of ``rows`` are kept; text that is no JSON object gives no row.
    """
    identity = [name for name in rows.columns if name != text_column]
    value, kind = col("_value"), col("json_type")
    return (
        with_json(rows, text_column, "_json")
        .select(
            *identity, explode(json_entries(col("_json"))).alias("field_name", "_value")
        )
        .withColumn("json_type", json_type(value))
        .select(
            *identity,
            "field_name",
            kind,
            when(kind.isin("string", "boolean"), value.cast(TEXT)).alias("text_value"),
            when(kind == "number", json_decimal(value)).alias("number_value"),
            when(kind.isin("array", "object"), json_size(value)).alias("element_count"),
        )
    )


def discover_fields(
    documents: DataFrame, text_column: str, declared: StructType
) -> DataFrame:
    """Count the documents per field path and JSON type, at any depth, and mark what ``declared`` covers.

    The documents are read once and reduced to one example per shape. Only the examples are then
    opened, one level of nesting after the other. Arrays are not entered.
    """
    shapes = (
        with_json(documents.select(text_column), text_column, "_json")
        .groupBy(sha2(schema_of_variant("_json"), 256).alias("shape"))
        .agg(count("*").alias("documents"), first("_json").alias("value"))
    )
    objects, remaining = materialize_with_count(
        shapes.withColumn("path", lit(None).cast(TEXT)), "shapes"
    )
    levels = [_expand_json_objects(objects)]
    while remaining:
        objects, remaining = materialize_with_count(
            levels[-1].filter(col("json_type") == "object"), "objects"
        )
        levels.append(_expand_json_objects(objects))

    expected = [
        f"{next(name for family, name in _JSON_TYPES if isinstance(data_type, family))} {'.'.join(path)}"
        for path, data_type in _walk_schema(declared)
    ]
    # A name that holds a dot can give a document the same path twice; it still counts once.
    return (
        union_all(levels)
        .drop("value")
        .distinct()
        .groupBy("path", "json_type")
        .agg(F.sum("documents").alias("doc_count"))
        .withColumn("declared", concat_ws(" ", "json_type", "path").isin(expected))
    )


def _expand_json_objects(objects: DataFrame) -> DataFrame:
    fields = objects.select(
        "*", explode(json_entries(col("value"))).alias("name", "member")
    )
    return fields.select(
        "shape",
        "documents",
        concat_ws(".", "path", "name").alias("path"),
        json_type(col("member")).alias("json_type"),
        col("member").alias("value"),
    )
