"""Deterministic stratified sampling of transactions, which auditors can reproduce from the seed alone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    least,
    lit,
    row_number,
    sha2,
    struct,
)

from ledgerflow.functions.times import month_start
from ledgerflow.schemas import TEXT
from ledgerflow.sources.storage import materialize

_NUM_HASH_BUCKETS = 16**4


def audit_sample(transactions: DataFrame, seed: str, one_in: int = 100) -> DataFrame:
    """Sample one in ``one_in`` rows, rounded up, from each (month, transaction type) stratum.

    The rows with the smallest SHA-256 digests of ``<seed>:<transaction_id>`` are selected. Digests are
    uniformly distributed, so their first four hex digits split each stratum into similarly sized buckets.
    Bucket row counts determine each bucket's quota, and only buckets with a positive quota are ranked.
    """
    digest = sha2(concat(lit(f"{seed}:"), col("transaction_id").cast(TEXT)), 256)
    stratum = struct(
        month_start(col("transaction_ts")).alias("month_start"), "transaction_type"
    )
    # Digests beyond twice the sampling fraction share one overflow bucket, which only small strata sample from.
    overflow_bucket = (
        f"{min(_NUM_HASH_BUCKETS - 1, math.ceil(2 * _NUM_HASH_BUCKETS / one_in)):04x}"
    )
    bucket = least(digest.substr(1, 4), lit(overflow_bucket))
    bucketed = transactions.withColumns(
        {"stratum": stratum, "digest": digest, "bucket": bucket}
    )

    stratum_window = Window.partitionBy("stratum")
    stratum_size = F.sum("count").over(stratum_window)
    preceding_row_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    quotas = (
        bucketed.groupBy("stratum", "bucket")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "quota": ceil(stratum_size / one_in) - preceding_row_count,
            }
        )
        .filter(col("quota") > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("digest")
    )
    return (
        bucketed.join(materialize(quotas, "quotas"), ["stratum", "bucket"])
        .withColumn("place", rank_in_bucket)
        .filter(col("place") <= col("quota"))
        .select(
            "transaction_id",
            "account_id",
            "transaction_type",
            "amount",
            "stratum.month_start",
            "stratum_size",
        )
    )
