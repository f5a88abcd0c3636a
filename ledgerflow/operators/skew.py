"""Salted joins that distribute hot keys across multiple tasks.

Adaptive query execution (AQE) handles most skewed joins automatically. It cannot when the hot key is
on the nullable side of an outer join, or when the other side comes directly from an aggregate on the
join key. :func:`skew_join` covers those two cases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from ledgerflow.operators.sizing import is_large, tasks_for
from ledgerflow.session import get_parallelism
from ledgerflow.sources.storage import estimate_size_bytes

SALT_COL = "_salt"
HOT_KEY_ROWS_SETTING = "spark.ledgerflow.hotKeyRows"

_MATCHED_COL = "_matched"
_TYPICAL_ROW_BYTES = 32
_SAMPLED_ROWS_PER_HOT_KEY = 32
_MIN_CANDIDATE_KEYS = 1000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key is worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "50000"))


@dataclass(frozen=True)
class HotKeys:
    """High-frequency values of a join key. They affect only partitioning, never the join result."""

    column: str
    values: tuple
    salts: int

    @classmethod
    def find(cls, df: DataFrame, column: str) -> HotKeys:
        """Detect hot keys, including null, from a small sample. Small tables are treated as having none."""
        threshold = hot_key_rows(df.sparkSession)
        num_salts = 4 * get_parallelism(df.sparkSession)
        if estimate_size_bytes(df) <= threshold * _TYPICAL_ROW_BYTES:
            return cls(column, (), num_salts)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        counts_df = df.select(column).sample(fraction, seed=0).groupBy(column).count()
        hot_keys_df = counts_df.filter(col("count") >= threshold * fraction).orderBy(
            desc("count")
        )
        # A key outside the top `num_salts` has under a quarter of an average task's rows, so it needs no salting.
        return cls(
            column,
            tuple(
                row[column]
                for row in hot_keys_df.take(max(_MIN_CANDIDATE_KEYS, num_salts))
            ),
            num_salts,
        )

    @property
    def is_hot(self) -> Column:
        key = col(self.column)
        return key.isNotNull() & key.isin(
            [value for value in self.values if value is not None]
        )

    def spread(self, skewed_df: DataFrame) -> DataFrame:
        """Salt hot and null keys by input partition ID, which distributes even exact duplicates."""
        needs_salt = self.is_hot | col(self.column).isNull()
        return skewed_df.withColumn(
            SALT_COL, when(needs_salt, spark_partition_id() % self.salts).otherwise(0)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt value."""
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COL, explode(sequence(lit(0), max_salt)))


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys. ``join_key`` must be unique in ``lookup_df``.

    ``how`` must be inner, left or right. Hot key detection eagerly scans the key column of ``skewed_df``;
    pass ``hot_keys`` to reuse an earlier result for the same table.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"cannot spread a {how} join")
    if how != "left":
        skewed_df = skewed_df.filter(col(join_key).isNotNull())
    hot_keys = hot_keys or HotKeys.find(skewed_df, join_key)
    if not hot_keys.values:
        return skewed_df.join(lookup_df, join_key, how)
    if how != "right":
        return (
            hot_keys.spread(skewed_df)
            .join(hot_keys.replicate(lookup_df), [join_key, SALT_COL], how)
            .drop(SALT_COL)
        )
    # Every hot key exists in `skewed_df`, so its unmatched replicas from `lookup_df` must be dropped.
    joined_df = (
        hot_keys.spread(skewed_df)
        .withColumn(_MATCHED_COL, lit(True))
        .join(hot_keys.replicate(lookup_df), [join_key, SALT_COL], how)
    )
    return joined_df.filter(col(_MATCHED_COL).isNotNull() | ~hot_keys.is_hot).drop(
        SALT_COL, _MATCHED_COL
    )


def bounded_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, scaling the partition count with the source size of ``df``.

    AQE does not split partitions when their count is explicit, so hot keys are detected eagerly and salted.
    """
    if not is_large(df):
        return df.join(lookup_df, join_key, "left")
    hot_keys = HotKeys.find(df, join_key)
    num_partitions = max(tasks_for(df), get_parallelism(df.sparkSession))
    if not hot_keys.values:
        return df.repartition(num_partitions, join_key).join(
            lookup_df, join_key, "left"
        )
    return (
        hot_keys.spread(df)
        .repartition(num_partitions, join_key, SALT_COL)
        .join(hot_keys.replicate(lookup_df), [join_key, SALT_COL], "left")
        .drop(SALT_COL)
    )
