"""Skew-resistant ordered window functions that split large groups across tasks.

A standard Spark window sorts each group in a single task. Here, large groups are range-partitioned
into slices at sampled boundaries. Each slice is aggregated to one summary row, the summaries give
each slice a carry value from the rest of its group, and the window runs per slice. The data is
still shuffled only once, and the result is exact regardless of the boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerflow.operators.skew import hot_key_rows
from ledgerflow.session import get_parallelism

_SAMPLED_ROWS_PER_SLICE = 16
# Limits the size of the collected sample and the broadcast summaries, regardless of input size.
_MAX_SLICES = 16_384


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three phases.

    ``summarise(position)`` aggregates one slice, ``carry(summary, slices)`` combines the summaries
    of the group's other slices, and ``finish(rows, carry_value)`` computes the result for each row.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within a group, as a 64-bit integer."""
    return WindowMeasure(
        summarise=lambda _: count("*"),
        carry=_sum_preceding_slices,
        finish=lambda rows, preceding_count: F.row_number().over(rows).cast("long")
        + coalesce(preceding_count, lit(0)),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in each group."""
    return WindowMeasure(
        summarise=lambda _: count("*"),
        carry=lambda summary, slices: F.sum(summary).over(_unbounded_frame(slices)),
        finish=lambda rows, total: coalesce(
            total, count("*").over(_unbounded_frame(rows))
        ),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row. Nulls count as zero."""
    value_or_zero = coalesce(value, lit(0))

    def finish(rows: WindowSpec, preceding_sum: Column) -> Column:
        cumulative_window = rows.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value_or_zero).over(cumulative_window) + coalesce(
            preceding_sum, lit(0)
        )

    return WindowMeasure(
        summarise=lambda _: F.sum(value_or_zero),
        carry=_sum_preceding_slices,
        finish=finish,
    )


def lag(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the previous row, or null for the first row of a group."""
    return _build_offset_measure(value, max_by, F.lag)


def lead(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the next row, or null for the last row of a group."""
    return _build_offset_measure(value, min_by, F.lead)


def _build_offset_measure(
    value: Column, boundary_agg: Callable[..., Column], offset_fn: Callable[..., Column]
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    value_struct = struct(value.alias("value"))
    return WindowMeasure(
        summarise=lambda position: struct(boundary_agg(value, position).alias("value")),
        carry=lambda summary, slices: offset_fn(summary).over(slices),
        finish=lambda rows, carry_value: coalesce(
            offset_fn(value_struct).over(rows), carry_value
        )["value"],
    )


def add_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order_by``.

    The ``order_by`` columns must be non-null integers that together are unique within a group. If
    ``keys`` is empty, the whole table is one group. ``rows`` is scanned several times, so materialise
    it first if it is expensive to compute.
    """
    order_columns = {
        f"_order_{i}": col(c) if isinstance(c, str) else c
        for i, c in enumerate(order_by)
    }
    positioned_df = rows.withColumns(
        {"_group": xxhash64(lit(0), *keys), **order_columns}
    )
    positioned_df = positioned_df.withColumn(
        "_position", array("_group", *order_columns)
    )
    boundaries = _compute_slice_boundaries(positioned_df.select("_position"))

    if boundaries:
        sliced_df = _add_carry_columns(
            _assign_slices(positioned_df, boundaries), keys, measures
        )
    else:
        sliced_df = positioned_df.withColumns(
            {"_slice": lit(0), **{f"_carry_{name}": lit(None) for name in measures}}
        )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_columns)
    measure_columns = [
        measure.finish(window, col(f"_carry_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return sliced_df.select(*rows.columns, *measure_columns)


def _compute_slice_boundaries(positions_df: DataFrame) -> list[list[int]]:
    """Return the sorted positions at which new slices start. Groups that fit in one slice have no boundaries."""
    spark = positions_df.sparkSession
    row_count = positions_df.count()
    if row_count <= hot_key_rows(spark):
        return []
    rows_per_slice = max(
        hot_key_rows(spark) / 4,
        row_count / min(_MAX_SLICES, 16 * get_parallelism(spark)),
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    step = max(1, round(rows_per_slice * fraction))
    sample = sorted(row[0] for row in positions_df.sample(fraction, seed=0).collect())
    return [
        boundary
        for _, group in groupby(sample, key=itemgetter(0))
        for boundary in list(group)[step::step]
    ]


def _assign_slices(positioned_df: DataFrame, boundaries: list[list[int]]) -> DataFrame:
    """Flag split groups with ``_is_cut`` and set their ``_slice`` to the number of boundaries at or before the row.

    Uses a binary search, unrolled into one projection per bit so that it runs as generated code.
    """
    slice_index = col("_slice")
    sliced_df = positioned_df.withColumn("_slice", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = from_json(
            lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])),
            "array<array<bigint>>",
        )
        is_at_or_after_pivot = get(pivots, slice_index) <= col("_position")
        sliced_df = sliced_df.withColumn(
            "_slice", slice_index * 2 + when(is_at_or_after_pivot, 1).otherwise(0)
        )
    is_split_group = expr(
        f"_group IN ({', '.join(sorted({str(boundary[0]) for boundary in boundaries}))})"
    )
    return sliced_df.withColumns(
        {
            "_is_cut": is_split_group,
            "_slice": when(is_split_group, slice_index).otherwise(0),
        }
    )


def _add_carry_columns(
    sliced_df: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Add a ``_carry_<name>`` column per measure with the contribution of the group's other slices."""
    slice_keys = [*keys, "_slice"]
    summaries_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *[
                measure.summarise(col("_position")).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = summaries_df.select(
        *[col(name).alias(f"_of_{name}") for name in slice_keys],
        *[
            measure.carry(col(name), slice_window).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ],
    )
    join_conditions = [col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_keys]
    # Safe to broadcast: at most two summaries per boundary, and at most roughly _MAX_SLICES boundaries.
    return sliced_df.join(broadcast(carry_df), join_conditions, "left")
