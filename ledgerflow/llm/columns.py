"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, lit, struct

ROW_STRUCT_COLUMN = "row"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result is exact even beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def pack_row_struct(df: DataFrame, excluded_columns: Sequence[str]) -> Column:
    """Pack all columns except ``excluded_columns`` into a struct to avoid name collisions with temporary columns."""
    quoted_names = [
        "`{}`".format(name.replace("`", "``"))
        for name in df.drop(*excluded_columns).columns
    ]
    return struct(*quoted_names).alias(ROW_STRUCT_COLUMN)


def unpack_row_struct(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Select the columns packed by :func:`pack_row_struct`, followed by ``added_columns``."""
    return df.select(f"{ROW_STRUCT_COLUMN}.*", *added_columns)
