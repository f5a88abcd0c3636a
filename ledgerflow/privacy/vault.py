"""Reversible tokenization, with the token-to-value mapping stored only in a separate vault."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.serial import highest_id
from ledgerflow.operators.skew import skew_join
from ledgerflow.operators.windows import lead, add_window_measures, row_number
from ledgerflow.schemas import ID, TEXT, record
from ledgerflow.sources.files import read_parquet
from ledgerflow.sources.storage import (
    create_empty_df,
    materialize_with_count,
    size_in_bytes,
)

_MAX_TOKEN = 2**63 - 1


@dataclass(frozen=True)
class TokenVault:
    """An append-only Parquet table of ``(token, <column>)`` mappings. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    column: str = "email"

    @property
    def token_column(self) -> str:
        return f"{self.column}_token"

    def entries(self) -> DataFrame:
        schema = record(token=ID, **{self.column: TEXT})
        if not size_in_bytes(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return read_parquet(self.spark, self.path, schema)

    def extend(self, df: DataFrame) -> range:
        """Issue a token for each non-null value in ``df`` not yet in the vault, and return the new token range."""
        entries = self.entries()
        values = df.select(self.column).filter(all_not_null(self.column)).distinct()
        existing_values = entries.select(self.column).distinct()
        new_values, token_count = materialize_with_count(
            values.join(existing_values, self.column, "left_anti"), "unseen"
        )
        if not token_count:
            return range(0)
        offset = self._room_after(entries, token_count)
        # Order by hash so that tokens do not leak the alphabetical order of the values.
        numbered = add_window_measures(
            new_values, [], [xxhash64(self.column)], number=row_number()
        )
        new_entries = numbered.select(
            (col("number") + offset).alias("token"), self.column
        )
        new_entries.write.mode("append").parquet(self.path)
        return range(offset + 1, offset + 1 + token_count)

    def _room_after(self, entries: DataFrame, token_count: int) -> int:
        """Find an offset followed by ``token_count`` unused tokens: the highest token, or a gap's start on overflow."""
        highest_token = highest_id("token", entries)
        if highest_token + token_count <= _MAX_TOKEN:
            return highest_token
        tokens = (
            entries.select("token").filter(col("token") > 0).union(self.spark.range(1))
        )
        gaps = add_window_measures(tokens, [], ["token"], following=lead(col("token")))
        return (
            gaps.filter(col("following") - col("token") > token_count)
            .agg(F.min("token"))
            .first()[0]
        )

    def tokenize(self, df: DataFrame) -> DataFrame:
        """Replace each value with its token, using the lowest if there are several. Call :meth:`extend` first."""
        token_lookup = (
            self.entries()
            .groupBy(self.column)
            .agg(F.min("token").alias(self.token_column))
        )
        return skew_join(df, token_lookup, self.column, "left").drop(self.column)

    def restore(self, df: DataFrame) -> DataFrame:
        """Detokenize by joining each row's token to its original value."""
        value_lookup = self.entries().withColumnRenamed("token", self.token_column)
        return skew_join(df, value_lookup, self.token_column, "left")
