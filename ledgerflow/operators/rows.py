"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet reader."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``version_cols`` values.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    latest_df = rows.groupBy(*keys).agg(
        max_by(value_struct, struct(*version_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def attach_metrics(
    rows: DataFrame, column: str, metrics: Mapping[str, object]
) -> DataFrame:
    """Log dataset-level metrics to stderr and attach them to a column's metadata.

    The metadata is preserved when the result is written as Parquet.
    """
    print(f"{column}: {json.dumps(metrics)}", file=sys.stderr)
    return rows.withMetadata(column, {"report": json.dumps(metrics)})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
