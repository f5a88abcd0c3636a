"""Interleaving sources by target weights with a proportionate-fair (Pfair) schedule.

Each source is shuffled and cut into blocks of equal size. With weight ``w``, its block ``j`` is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Every slot takes the released block
that is due first, so no source is ever a whole block ahead of its share or behind it.

The slots are filled in stretches, side by side. How many blocks wait at any time follows from the releases
alone, and which ones wait follows from those counts. So each stretch starts from the very queue that a
single pass over all slots would have there. All work on documents and blocks is native expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from ledgerflow.functions.binding import let
from ledgerflow.llm.columns import (
    pack_row_struct,
    null_to_empty,
    integer_divide,
    unpack_row_struct,
)
from ledgerflow.session import get_parallelism
from ledgerflow.sources.storage import materialize, materialize_with_count

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "source_offset",
    "in_mix",
)

# This bounds the shares, which are collected and broadcast, and the queue of waiting blocks.
MAX_SOURCES = 4096

_SLOTS_PER_CHUNK = 512
# Any slot number times this fits the 38 digits of a decimal.
_MAX_DENOMINATOR = 10**19

Weights = Callable[[Column, Column], Column]


def fixed_weights(weights: Mapping[str, float]) -> Weights:
    """Weights by the name of the source, in any unit. A source that is not named has none."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(weight) for weight in weights.values()]).cast("array<double>")
    return lambda source, _: try_element_at(map_from_arrays(names, values), source)


def capped_weights(times_average: float = 1.0) -> Weights:
    """Weights by size, except that no source counts for more than a multiple of the average source."""
    return lambda _, size: least(
        size, times_average * avg(size).over(Window.partitionBy())
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents (``doc_id``, ``source``) so that the sources arrive in proportion to their weights.

    ``size`` is what the weights measure, by default the characters of ``text``. It counts as 1 where it is
    null or lower, and a document belongs to the block in which it starts. Every row stays and gains these
    columns, which replace any of the same names:

    - ``weight``: its source's target share, among the sources that are present;
    - ``source_offset`` and ``block``: its place in its shuffled source;
    - ``release``, ``deadline`` and ``slot``: its block's window, and place in the mix;
    - ``in_mix``: whether it is part of the largest mix that has the target shares and repeats nothing.

    Order by ``slot`` and ``source_offset`` to read the mix. Equal deadlines go to the source whose name sorts
    first. A null source is the source with the empty name, and repeated rows follow one another. Rows of a
    source without weight are not in the mix and have no slot. Once a source has run out, the others keep their
    pace, so some slots stay empty. The result does not depend on partitioning.
    """
    size = length("text") if size is None else size
    draw = xxhash64(lit(seed), "doc_id")
    # A stretch is a range of draws, which spreads even a single source over all tasks.
    stretch_bits = (16 * get_parallelism(docs.sparkSession)).bit_length()
    drawn = docs.select(
        pack_row_struct(docs, SCHEDULE_COLUMNS),
        null_to_empty("source").alias("source"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        draw.alias("draw"),
        shiftright(draw, 64 - stretch_bits).alias("stretch"),
        "doc_id",
    )
    stretches = materialize(
        drawn.groupBy("source", "stretch").agg(F.sum("size").alias("size")), "stretches"
    )
    shares, count = materialize_with_count(
        _compute_source_shares(stretches, weights, block_size), "shares"
    )
    # A stretch of slots takes over up to one block of each source, so it is no shorter than their number.
    slots = materialize(_assign_slots(shares, max(_SLOTS_PER_CHUNK, count)), "slots")

    scheduled = (
        _with_source_offsets(drawn, stretches)
        .withColumn("block", integer_divide(col("source_offset"), block_size))
        .join(broadcast(shares), "source", "left")
        .join(slots, ["number", "block"], "left")
        .withColumns(
            {
                "release": _release_slot(col("block")),
                "deadline": _deadline_slot(col("block")),
                "in_mix": coalesce(col("source_offset") < col("quota"), lit(False)),
            }
        )
    )
    return unpack_row_struct(scheduled, SCHEDULE_COLUMNS)


def _release_slot(block: Column) -> Column:
    return integer_divide(block * col("period"), col("turns"))


def _deadline_slot(block: Column) -> Column:
    return integer_divide((block + 1) * col("period") - 1, col("turns")) + 1


def _with_source_offsets(drawn: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add ``source_offset``: the size of the earlier stretches, plus that of the earlier rows in the row's own."""

    def size_before(keys: list[str], order: list[str]) -> Column:
        so_far = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(so_far) - col("size")

    keys = ["source", "stretch"]
    starts = stretches.select(
        *keys, size_before(["source"], ["stretch"]).alias("start")
    )
    offset = col("start") + size_before(keys, ["draw", "doc_id", "size"])
    return drawn.join(starts, keys).withColumn("source_offset", offset)


def _compute_source_shares(
    stretches: DataFrame, weights: Weights, block_size: int
) -> DataFrame:
    """``(source, number, blocks, weight, turns, period, quota)`` for each source that has weight.

    Sources are numbered by name. ``turns / period`` is the weight as a fraction, because dividing by a double
    can miss a whole number, and so move a release or a deadline by a slot.
    """
    sources, count = materialize_with_count(
        stretches.groupBy("source").agg(F.sum("size").alias("size")), "sources"
    )
    if count > MAX_SOURCES:
        raise ValueError(
            f"{count} sources are more than a schedule holds; group them into {MAX_SOURCES} or fewer"
        )
    weighted = (
        sources.withColumn("given", weights(col("source"), col("size")))
        .filter(col("given") > 0)
        .withColumn("number", row_number().over(Window.orderBy("source")) - 1)
        .withColumn("blocks", integer_divide(col("size") - 1, block_size) + 1)
    )
    listed = sorted(weighted.select("number", "given", "blocks").collect())
    total = sum(Fraction(str(given)) for _, given, _ in listed)
    exact = []
    for _, given, blocks in listed:
        share = Fraction(str(given)) / total
        if blocks / share > 2**63 - 1:
            raise ValueError(
                f"a weight of {given} is so small that its source's slots cannot be numbered"
            )
        period, turns = (
            (1 / share).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()
        )
        exact.append({"weight": float(share), "turns": turns, "period": period})

    schema = (
        "array<struct<weight: double, turns: decimal(38, 0), period: decimal(38, 0)>>"
    )
    weight = col("weight")
    return (
        weighted.withColumn(
            "share", from_json(lit(json.dumps(exact)), schema)[col("number")]
        )
        .select("source", "number", "blocks", "size", "share.*")
        .withColumn(
            "quota",
            F.round(weight * F.min(col("size") / weight).over(Window.partitionBy())),
        )
        .drop("size")
    )


def _blocks(shares: DataFrame, stretch_slots: int) -> DataFrame:
    """Every block's ``release``, the ``stretch`` of slots that it falls in, and an ``entry`` that sorts by urgency."""
    first = col("first")
    last = col("blocks") - 1
    block = col("block")
    return (
        shares.withColumn("first", explode(sequence(lit(0), last, lit(stretch_slots))))
        .repartition(get_parallelism(shares.sparkSession), "number", "first")
        .withColumn(
            "block", explode(sequence(first, least(first + stretch_slots - 1, last)))
        )
        .select(
            _release_slot(block).alias("release"),
            struct(_deadline_slot(block).alias("deadline"), "number", "block").alias(
                "entry"
            ),
        )
        .withColumn("stretch", integer_divide(col("release"), stretch_slots))
    )


def _with_backlog(blocks: DataFrame) -> DataFrame:
    """Add each block's ``rank`` by release, the ``next_stretch`` that has blocks, and the ``backlog``.

    That is how many blocks still wait when the next one is released. It is the same in whatever order they
    are served, and in order of release a block's slot is its rank plus the slots that stayed idle before it.
    """
    within = Window.partitionBy("stretch").orderBy("release", "entry")
    across = Window.orderBy("stretch")
    release, rank = col("release"), col("rank")
    ranked = blocks.withColumn("rank", row_number().over(within) - 1)
    stretches = (
        ranked.groupBy("stretch")
        .agg(
            F.count("*").alias("count"),
            F.min(release).alias("first"),
            F.max(release - rank).alias("idle"),
        )
        .withColumn("before", F.sum("count").over(across) - col("count"))
        .withColumn("idle", F.max(col("idle") - col("before")).over(across))
        .select(
            "stretch",
            "before",
            lag("idle").over(across).alias("idle_before"),
            lead("stretch").over(across).alias("next_stretch"),
            lead("first").over(across).alias("next_first"),
        )
    )
    idle = greatest("idle_before", F.max(release - rank).over(within))
    next_release = coalesce(lead(release).over(within), "next_first")
    backlog = greatest(rank + idle + 1 - next_release, lit(0)).cast("int")
    return (
        ranked.join(stretches, "stretch")
        .withColumn("rank", rank + col("before"))
        .select(
            "stretch",
            "next_stretch",
            "rank",
            "release",
            "entry",
            backlog.alias("backlog"),
        )
    )


def _find_carryover_blocks(
    blocks: DataFrame, shares: DataFrame, stretch_slots: int
) -> DataFrame:
    """For each ``stretch``, the earlier blocks that may still wait, with the least ``backlog`` since their release.

    Only the last released block of a source can, as the one before it was due by then.
    """
    backwards = Window.partitionBy("stretch").orderBy(desc("rank"))
    latest = (
        blocks.withColumn("backlog", F.min("backlog").over(backwards))
        .groupBy("stretch", col("entry.number").alias("number"))
        .agg(F.max(struct("rank", "entry", "backlog")).alias("latest"))
    )
    ends = shares.select("number", _deadline_slot(col("blocks") - 1).alias("end"))
    of_source = Window.partitionBy("number").orderBy("stretch")
    of_block = Window.partitionBy("number", "rank").orderBy("stretch")
    return (
        blocks.groupBy("stretch", "next_stretch")
        .agg(F.min("backlog").alias("backlog"))
        .join(broadcast(ends), col("next_stretch") * stretch_slots < col("end"))
        .join(latest, ["stretch", "number"], "left")
        .withColumn("backlog", coalesce("latest.backlog", "backlog"))
        .withColumn("latest", F.last("latest", ignorenulls=True).over(of_source))
        .select(
            col("next_stretch").alias("stretch"),
            "number",
            "latest.rank",
            "latest.entry",
            "backlog",
        )
        .select(
            "stretch", "rank", "entry", F.min("backlog").over(of_block).alias("backlog")
        )
        .filter(col("backlog") > 0)
    )


def _assign_slots(shares: DataFrame, stretch_slots: int) -> DataFrame:
    """``(number, block, slot)`` for all blocks, by earliest deadline first.

    Blocks join a queue in order of release, and each time the most urgent leave until the backlog is left.
    Those carried over have no release here: one that leaves on their joining had its slot in an earlier stretch.
    """

    def join_queue(state: Column, block: Column) -> Column:
        def place(entry: Column, i: Column) -> Column:
            slot = block["release"] + i
            return struct(
                entry["number"].alias("number"),
                entry["block"].alias("block"),
                slot.alias("slot"),
            )

        def serve(queue: Column) -> Column:
            leaving = greatest(F.size(queue) - block["backlog"], lit(0))
            served = concat(
                state["served"], transform(F.slice(queue, 1, leaving), place)
            )
            return struct(
                F.slice(queue, leaving + 1, F.size(queue)).alias("queue"),
                served.alias("served"),
            )

        return let(sort_array(array_append(state["queue"], block["entry"])), serve)

    start = struct(
        array()
        .cast("array<struct<deadline: long, number: int, block: long>>")
        .alias("queue"),
        array()
        .cast("array<struct<number: int, block: long, slot: long>>")
        .alias("served"),
    )
    blocks = materialize(_with_backlog(_blocks(shares, stretch_slots)), "blocks")
    return (
        blocks.unionByName(
            _find_carryover_blocks(blocks, shares, stretch_slots),
            allowMissingColumns=True,
        )
        .repartition(get_parallelism(shares.sparkSession), "stretch")
        .groupBy("stretch")
        .agg(
            sort_array(
                collect_list(struct("rank", "release", "entry", "backlog"))
            ).alias("blocks")
        )
        .select(inline(aggregate("blocks", start, join_queue)["served"]))
        .filter(col("slot").isNotNull())
    )
