"""Clustered Parquet layout that enables data skipping for point lookups.

Rows are sorted within each file by a numeric clustering key. A Bloom filter on that key prunes most
row groups, and Parquet's page index prunes most pages in the rest. Tables with many files are also
range-partitioned on the clustering key, so a lookup reads one page in total rather than one per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from ledgerflow.operators.rows import union_all
from ledgerflow.schemas import ID, extend_schema
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import estimate_size_bytes

_CLUSTER_COL = "_cluster"
# Parquet prunes OR-chained equalities per value, but an IN list only by its min/max. Longer chains compile poorly.
_KEYS_PER_CHAIN = 512
_MAX_PUSHDOWN_KEYS = 64 * _KEYS_PER_CHAIN
# Each pushed-down key adds planning overhead, which is only worthwhile if it avoids scanning many pages.
_LEAST_BYTES_PER_KEY = 2**18
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    f"parquet.bloom.filter.enabled#{_CLUSTER_COL}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.bloom.filter.candidates.number#{_CLUSTER_COL}": "10",
}


@dataclass(frozen=True)
class ClusteringSpec:
    """Clustering layout for a table with the given ``schema``, optimized for lookups by ``keys``."""

    schema: StructType
    keys: Sequence[str]

    @property
    def _is_by_id(self) -> bool:
        return [self.schema[name].dataType for name in self.keys] == [ID]

    def _number(self) -> Column:
        """Build the clustering key. A single ID is used directly to preserve locality; other keys are hashed."""
        key_cols = [col(name).cast(self.schema[name].dataType) for name in self.keys]
        return (
            coalesce(*key_cols, lit(0)) if self._is_by_id else xxhash64(*key_cols)
        ).alias(_CLUSTER_COL)

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows so that output files cover disjoint clustering key ranges. Requires a shuffle."""
        return rows.repartitionByRange(self._number())

    def overwrite(self, rows: DataFrame, path: str) -> DataFrame:
        """Overwrite the table at ``path`` and read it back."""
        sorted_df = rows.select(
            *self.schema.names, self._number()
        ).sortWithinPartitions(_CLUSTER_COL)
        return overwrite_parquet(sorted_df, path, options=_PARQUET_WRITE_OPTIONS).drop(
            _CLUSTER_COL
        )

    def read_near(
        self, spark: SparkSession, paths: Sequence[str], wanted: DataFrame
    ) -> DataFrame:
        """Read all rows matching the keys in ``wanted``. The result may also include non-matching rows.

        Each pushed-down key reads one page. A few hundred keys can always be pushed down, and up to 32,768 if
        the table is large enough to make that cheaper than a scan. Above the limit, IDs fall back to a min/max
        range filter and hashed keys to a full scan.
        """
        df = spark.read.schema(
            extend_schema(self.schema, **{_CLUSTER_COL: ID})
        ).parquet(*paths)
        keys_df = wanted.select(self._number())
        max_keys = min(
            max(estimate_size_bytes(df) // _LEAST_BYTES_PER_KEY, _KEYS_PER_CHAIN),
            _MAX_PUSHDOWN_KEYS,
        )
        predicates = [
            f"{_CLUSTER_COL} = {key}L"
            for (key,) in sorted(keys_df.distinct().take(max_keys + 1))
        ] or ["false"]
        if len(predicates) <= max_keys:
            chains = [
                predicates[start : start + _KEYS_PER_CHAIN]
                for start in range(0, len(predicates), _KEYS_PER_CHAIN)
            ]
            df = union_all([df.filter(" OR ".join(chain)) for chain in chains])
        elif self._is_by_id:
            df = df.filter(
                col(_CLUSTER_COL).between(
                    *keys_df.agg(F.min(_CLUSTER_COL), F.max(_CLUSTER_COL)).first()
                )
            )
        return df.drop(_CLUSTER_COL)
