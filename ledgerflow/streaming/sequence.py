"""Allocate sequence number ranges to publishers from a durable counter on shared storage."""

from __future__ import annotations

import time
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from ledgerflow.sources.storage import exists, make_folder, move, list_subfolders


def _count_reservations(spark: SparkSession, counter_path: str) -> int:
    """Count reservations by exponential search, which relies on them being numbered from 1 without gaps."""

    def is_free(reservation_id: int) -> bool:
        return not exists(spark, f"{counter_path}/{reservation_id}")

    upper_bound = 1
    while not is_free(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_free)


def reserve_sequence_numbers(
    spark: SparkSession, counter_path: str, count: int
) -> range:
    """Reserve ``count`` numbers above all previous reservations, starting no lower than the epoch time in nanoseconds.

    Later sends therefore get higher numbers even with a new counter, subject to clock skew between publishers.

    Reservation ``n`` is stored as the folder ``<n>/<end>-<owner>``. Publishers race to acquire it by renaming their
    own staging folder, and only the first succeeds. This requires a file system with atomic renames.
    """
    while True:
        latest_id = _count_reservations(spark, counter_path)
        range_ends = (
            [
                int(name.partition("-")[0])
                for name in list_subfolders(spark, f"{counter_path}/{latest_id}")
            ]
            if latest_id
            else []
        )
        start = max([time.time_ns(), *range_ends])
        owner = uuid.uuid4().hex
        staging_path = f"{counter_path}/_{owner}"
        reservation_path = f"{counter_path}/{latest_id + 1}"
        marker = f"{start + count}-{owner}"
        make_folder(spark, f"{staging_path}/{marker}")
        # If another publisher won the race, this folder moves inside theirs, where its underscore prefix hides it.
        move(spark, staging_path, reservation_path)
        if exists(spark, f"{reservation_path}/{marker}"):
            return range(start, start + count)
