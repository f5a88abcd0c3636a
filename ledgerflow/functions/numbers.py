"""Exact numeric helpers: decimal parsing, monetary totals and float conversion in nested types."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    map_values,
    reflect,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from ledgerflow.schemas import HIGH_PRECISION_DECIMAL, MONEY_TOTAL

_FLOAT_TYPES = (FloatType, DoubleType)

# Before Java 19, casting a float to a string can produce extra digits (2.82879384806159008E17).
# Jackson, which ships with Spark, always prints the shortest representation.
_FLOAT_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def is_plain_decimal(text: Column) -> Column:
    """Check that a string is an optional sign, digits and an optional fraction, ignoring surrounding spaces."""
    return text.rlike(r"\A *[+-]?\d+(\.\d+)? *\z")


def parse_plain_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a plain decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return when(is_plain_decimal(text), text.try_cast(target_type))


def total_or_zero(total: Column) -> Column:
    """Cast a monetary total to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return (amount * 100).cast("long")


def shortest_decimal(number: Column) -> Column:
    """Convert a float to the shortest decimal that round-trips, so 0.1 becomes exactly 0.1.

    Returns null for NaN, infinities and magnitudes of 1e20 or more.
    """
    text = reflect(lit(_FLOAT_FORMATTER_CLASS), lit("toString"), number, lit(True))
    return when(F.abs(number) < 1e20, text.try_cast(HIGH_PRECISION_DECIMAL))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    return isinstance(data_type, _FLOAT_TYPES)


def map_floats(
    value: Column, data_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Apply ``convert`` to every float in a nested value, in a single expression. Map keys are unchanged."""
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = [
            map_floats(value[f.name], f.dataType, convert).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: map_floats(item, data_type.elementType, convert)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: map_floats(item, data_type.valueType, convert)
        )
    return convert(value)


def has_non_finite(value: Column, data_type: DataType) -> Column:
    """Check whether a nested value contains NaN or infinity at any depth. Never returns null."""
    if not _contains_floats(data_type):
        return lit(False)
    if isinstance(data_type, StructType):
        return reduce(
            or_, [has_non_finite(value[f.name], f.dataType) for f in data_type]
        )
    if isinstance(data_type, MapType):
        return has_non_finite(map_values(value), ArrayType(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return value.isNotNull() & exists(
            value, lambda item: has_non_finite(item, data_type.elementType)
        )
    return value.isNotNull() & ~is_finite(value)


def convert_floats(
    df: DataFrame, convert: Callable[[Column], Column] = shortest_decimal
) -> DataFrame:
    """Convert every float in a DataFrame, by default to an exact decimal. Other values are unchanged."""
    packed_df = df.select(struct("*").alias("row"))
    return packed_df.select(
        map_floats(col("row"), df.schema, convert).alias("row")
    ).select("row.*")
