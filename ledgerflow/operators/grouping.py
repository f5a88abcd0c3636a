"""High-cardinality aggregations, with about as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from ledgerflow.operators.rows import union_all
from ledgerflow.operators.sizing import repartition_by_size, is_large
from ledgerflow.operators.skew import HotKeys


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` with a bounded number of groups per task.

    Map-side aggregation of rare keys fills task memory without shrinking the shuffle, so they are repartitioned
    first. Only hot values of the first key are aggregated map-side. These are detected eagerly by sampling
    ``df`` or ``skewed_like``, a DataFrame that has the same hot keys and is cheaper to read.
    """
    if not is_large(df):
        return df.groupBy(*keys).agg(*aggregates)
    # Hashes round-trip through Python unchanged for any key type, and null keys have a hash too.
    key_hash = xxhash64(keys[0])
    sample_source = df if skewed_like is None else skewed_like
    is_hot_key = key_hash.isin(
        list(HotKeys.find(sample_source.select(key_hash.alias("hash")), "hash").values)
    )
    parts = [df.filter(is_hot_key), repartition_by_size(df.filter(~is_hot_key), *keys)]
    return union_all(part.groupBy(*keys).agg(*aggregates) for part in parts)
