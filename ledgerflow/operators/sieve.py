"""Bloom filters that keep non-matching rows out of a join's shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words per filter. Ten million keys give a false positive rate of about 6%.
_WORDS = 2**20
_BITS_PER_KEY = 3


def _bloom_word_and_mask(keys: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_offsets = [
        shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [call_function("shiftleft", one, offset) for offset in bit_offsets]
    return pmod(key_hash, lit(_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )


def split_by_bloom_filter(
    rows: DataFrame, key_dfs: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for any of ``key_dfs`` and definite non-matches.

    Each key DataFrame is broadcast as a Bloom filter of bounded size. More keys only raise the false positive rate.
    """
    flagged_df = rows.withColumn("_may_match", lit(False))
    for key_df in key_dfs:
        word_index, mask = _bloom_word_and_mask(
            [col(name).cast(rows.schema[name].dataType) for name in key_df.columns]
        )
        bloom_df = key_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        may_match = col("_may_match") | col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = flagged_df.join(
            broadcast(bloom_df), word_index == col("_word"), "left"
        )
        flagged_df = joined_df.select(*rows.columns, may_match.alias("_may_match"))
    return flagged_df.filter("_may_match").drop("_may_match"), flagged_df.filter(
        "NOT _may_match"
    ).drop("_may_match")
