"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders' DC3).

Each recursion level has three steps:

1. Sort the symbol triples at positions 1 and 2 modulo 3 and use their ranks as lexicographic names.
2. Sort the suffixes at those positions by recursing on the strings of names.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after a common shift of
   0, 1 or 2 symbols, so a few symbols and one rank determine their order.

Suffixes are sorted by exactly their first ``depth`` bytes. This limits the recursion to a few levels and
allows the text to be split into independent blocks. Every sort is a shuffle: blocks emit fixed-width records
that are range-partitioned and ranked, and the ranks are regrouped by block. Names preserve the order of the
bytes they encode, so a single sample of the text provides the range boundaries for all levels.

When only ties are requested, suffixes that the sorted names already prove unique are discarded at the
deepest recursion level and skip all subsequent merges.

At every level, positions are byte offsets within a block. When a symbol spans ``3**n`` bytes, position
``p`` has residue ``p // 3**n % 3``, and the next symbol is at ``p + 3**n``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.llm.tasks import run_step
from ledgerflow.operators.rows import union_all
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import create_scratch_folder

# Recursion base case: suffixes with at most this many symbols are no wider than merge records, so sort them directly.
_BASE_DEPTH = 7
_RANGE_BYTES = 2**19
_TASK_BYTES = 2**22
_SAMPLES_PER_RANGE = 16
# Limits the size of the collected sample and the broadcast splitters.
_MAX_RANGES = 2**16
_STRING_BATCH_SIZE = 2**15

# Maximum text size per suffix array before its ranges exceed their target size.
SHARD_BYTES = _MAX_RANGES * _RANGE_BYTES


@dataclass(frozen=True)
class _SortKeySpec:
    """Sort key definition: ``width``-byte strings at the positions of the level with ``span``-byte symbols."""

    span: int
    width: int
    is_suffixes: bool

    @property
    def label(self) -> str:
        return f"{'suffixes' if self.is_suffixes else 'names'}-{self.span}"

    def positions(self, weights: np.ndarray) -> np.ndarray:
        """Return this level's positions: all of them for names, or only those the parent level needs for suffixes."""
        mask = (
            weights > 0
            if self.is_suffixes
            else np.arange(len(weights)) <= len(weights) - self.width
        )
        span = 1
        while span < self.span:
            for _ in range(2 if self.is_suffixes else 0):
                mask[span:] |= mask[:-span]
            mask &= _residues(len(mask), span) > 0
            span *= 3
        return np.flatnonzero(mask)


def _residues(size: int, span: int) -> np.ndarray:
    """Return the residue modulo 3 of each block position at the level with ``span``-byte symbols."""
    return np.frombuffer(
        (b"\0" * span + b"\1" * span + b"\2" * span) * (size // (3 * span) + 1),
        np.uint8,
        size,
    )


def _sliding_word_view(text: bytes, dtype: str | np.dtype) -> np.ndarray:
    """Return a view of the ``dtype`` value starting at each byte offset of the zero-padded text."""
    return np.ndarray(
        (len(text),), dtype, text + bytes(np.dtype(dtype).itemsize), strides=(1,)
    )


class _Splitters:
    """Range partition boundaries for strings of ``width`` bytes.

    Each splitter gets its own odd-numbered range. Strings between two splitters go to an even-numbered range.
    """

    def __init__(self, sample: np.ndarray, width: int):
        self._strings = np.unique(sample.astype(f"S{width}"))
        self._mask = np.uint64(2**64 - 256 ** max(8 - width, 0))
        prefixes = self._strings.astype("S8").view(">u8").astype(np.uint64)
        bucket_counts = np.bincount((prefixes >> 48).view(np.int64), minlength=2**16)
        self._below_pair = np.cumsum(bucket_counts) - bucket_counts
        self._halvings = _bits(bucket_counts)
        self._leads = np.append(
            prefixes, np.full(2**self._halvings, 2**64 - 1, np.uint64)
        )

    def _leads_below(self, prefixes: np.ndarray) -> np.ndarray:
        """Count the splitter prefixes smaller than each given prefix.

        A lookup on the first two bytes plus a vectorised binary search is three times as fast as ``searchsorted``.
        """
        lower_bounds = self._below_pair.take((prefixes >> 48).view(np.int64))
        for step in 2 ** np.arange(self._halvings)[::-1]:
            lower_bounds += (
                self._leads[step - 1 :].take(lower_bounds) < prefixes
            ) * step
        return lower_bounds

    def ranges(self, text: bytes, positions: np.ndarray) -> np.ndarray:
        """Return the range id of the string at each position. Comparing eight-byte prefixes is usually enough."""
        word_view = _sliding_word_view(text, ">u8")
        string_view = _sliding_word_view(text, self._strings.dtype)
        ranges = np.empty(len(positions), np.min_scalar_type(2 * len(self._strings)))
        for start in range(0, len(positions), _STRING_BATCH_SIZE):
            batch_positions, batch_ranges = (
                values[start : start + _STRING_BATCH_SIZE]
                for values in (positions, ranges)
            )
            prefixes = word_view[batch_positions] & self._mask
            lower_bounds = self._leads_below(prefixes)
            ambiguous = np.flatnonzero(self._leads.take(lower_bounds) == prefixes)
            batch_ranges[:] = 2 * lower_bounds
            strings = string_view[batch_positions[ambiguous]]
            batch_ranges[ambiguous] = self._strings.searchsorted(
                strings
            ) + self._strings.searchsorted(strings, "right")
        return ranges


class _RangeAssignment(NamedTuple):
    """A block's positions and their range ids, sorted by range.

    Strings equal to a splitter are deduplicated per block: only the first is shuffled, and it represents the
    duplicates in ``copies``. Frequent strings end up as splitters, so this prevents skew from hot keys.
    ``stand_ins`` holds the index in ``positions`` of each duplicate's representative.
    """

    positions: np.ndarray
    ranges: np.ndarray
    copies: np.ndarray
    stand_ins: np.ndarray


class _Block:
    """A block of text and its ranks from earlier sorts."""

    def __init__(self, rows: pa.Table, splitters: np.ndarray):
        self.shard = rows["shard"][0].as_py()
        self.id = rows["block"][0].as_py()
        self._data = rows["data"]
        self._splitters = splitters
        self._labels = rows["label"].to_pylist()
        self._order = pc.sort_indices(rows["range"]).to_pylist()
        self.text, self.weights = self.read("text"), np.frombuffer(
            self.read("weights"), np.uint8
        )

    def read(self, label: str) -> bytes:
        return b"".join(
            self._data[row].as_buffer()
            for row in self._order
            if self._labels[row] == label
        )

    def route(self, strings: _SortKeySpec) -> _RangeAssignment:
        positions = strings.positions(self.weights)
        ranges = _Splitters(self._splitters, strings.width).ranges(self.text, positions)
        ranges, positions = _sort_pairs(ranges, positions)
        keep_mask = (ranges & 1 == 0) | _differs_from_previous(ranges)
        duplicates = np.flatnonzero(~keep_mask)
        return _RangeAssignment(
            positions[keep_mask],
            ranges[keep_mask],
            positions[duplicates],
            duplicates - np.arange(len(duplicates)) - 1,
        )


@dataclass(frozen=True)
class _PackedBytes:
    """Symbols for the first two levels, where one or three bytes are packed into an integer name without sorting."""

    span: int

    @property
    def greatest(self) -> int:
        return 256**self.span - 1

    def values(self, block: _Block) -> np.ndarray:
        return (_sliding_word_view(block.text, ">u4") >> 8 * (4 - self.span)).astype(
            np.min_scalar_type(self.greatest), copy=False
        )


@dataclass(frozen=True)
class _Ranks:
    """The result of a sort, with ``per_range`` rank values reserved for each of the ``ranges``."""

    strings: _SortKeySpec
    ranges: int
    per_range: int

    @property
    def greatest(self) -> int:
        return self.ranges * self.per_range

    def ranks_with_ties(self, block: _Block) -> np.ndarray:
        """Return ``2 * rank + is_tied`` for the string at each byte offset of the block."""
        assignment = block.route(self.strings)
        dtype = np.min_scalar_type(2 * self.greatest)
        encoded_ranks = np.zeros(len(block.text), dtype)
        local_ranks = np.frombuffer(block.read(self.strings.label), np.uint32)
        encoded_ranks[assignment.positions] = (
            assignment.ranges.astype(dtype) * (2 * self.per_range) + local_ranks
        )
        representatives = assignment.positions[assignment.stand_ins]
        encoded_ranks[representatives] |= 1
        encoded_ranks[assignment.copies] = encoded_ranks[representatives]
        return encoded_ranks

    def values(self, block: _Block) -> np.ndarray:
        return self.ranks_with_ties(block) >> 1


class _RecordLayout:
    """A fixed-width layout for unsigned integer records that omits each field's unused high bytes."""

    def __init__(self, max_values: Sequence[int]):
        self._types = [np.min_scalar_type(value) for value in max_values]
        self._sizes = [math.ceil(value.bit_length() / 8) for value in max_values]
        self._record = np.dtype([("", f"V{size}") for size in self._sizes])
        self.width = self._record.itemsize

    def to_records(self, columns: Iterable[np.ndarray], count: int) -> np.ndarray:
        records = np.empty(count, self._record)
        for name, dtype, column in zip(
            self._record.names, self._types, columns, strict=True
        ):
            values = column.astype(dtype, copy=False)
            records[name] = np.ndarray(
                (count,), self._record[name], values, strides=(dtype.itemsize,)
            )
        return records

    def to_columns(self, data: memoryview) -> list[np.ndarray]:
        count = len(data) // self.width
        padded = b"".join([data, bytes(8)])
        return [
            np.ndarray((count,), dtype, padded, end - size, (self.width,))
            & 256**size - 1
            for dtype, size, end in zip(
                self._types, self._sizes, accumulate(self._sizes), strict=True
            )
        ]


@dataclass(frozen=True)
class _TupleOrder:
    """Orders strings lexicographically by all ``count`` symbols. Used for triples and base-case suffixes."""

    symbols: _PackedBytes | _Ranks
    span: int
    count: int

    @property
    def greatest(self) -> list[int]:
        return [self.symbols.greatest] * self.count

    def columns(self, block: _Block, positions: np.ndarray) -> Iterator[np.ndarray]:
        symbols = self.symbols.values(block)
        return (
            symbols[step * self.span :].take(positions) for step in range(self.count)
        )

    def rank(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return _dense_rank_rows(columns)


@dataclass(frozen=True)
class _MergeOrder:
    """Orders ``depth``-symbol suffixes using the ranks of the two sampled suffixes in their first three positions.

    Each record also holds the two symbols that can precede a sampled suffix and the few that can follow it.
    """

    symbols: _PackedBytes | _Ranks
    sample: _Ranks
    span: int
    depth: int

    @property
    def _steps(self) -> list[int]:
        return [0, 1, *range(self.sample.strings.width // self.span, self.depth)]

    @property
    def greatest(self) -> list[int]:
        return [
            2,
            self.sample.greatest,
            self.sample.greatest,
            *[self.symbols.greatest] * len(self._steps),
        ]

    def columns(self, block: _Block, positions: np.ndarray) -> Iterator[np.ndarray]:
        symbols = self.symbols.values(block)
        sample_ranks = self.sample.values(block)
        residues = _residues(len(block.text), self.span).take(positions)
        yield residues
        for target_residue in (1, 2):
            shifts = (target_residue - np.arange(3)) % 3 * self.span
            yield sample_ranks.take(positions + shifts.take(residues))
        for step in self._steps:
            yield symbols[step * self.span :].take(positions)

    def rank(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Compute dense ranks by counting smaller suffixes. Each shift compares two of the three residue classes."""
        residues = columns[0]
        samples = columns[1:3]
        symbols = columns[3:]
        num_smaller = np.zeros(len(residues), np.int64)
        for shift in range(3):
            mod1, mod2 = (
                np.flatnonzero(residues == (target_residue - shift) % 3)
                for target_residue in (1, 2)
            )
            indices, sample_ranks = np.concatenate([mod1, mod2]), np.concatenate(
                [samples[0][mod1], samples[1][mod2]]
            )
            leading, trailing = (
                [column[indices] for column in part]
                for part in (symbols[:shift], symbols[2 + shift :])
            )
            ranks = _dense_rank_rows([*leading, sample_ranks, *trailing])
            mod1_ranks, mod2_ranks = np.split(ranks, [len(mod1)])
            num_smaller[mod1] += _count_below(ranks, len(ranks))[mod1_ranks]
            num_smaller[mod2] += _count_below(mod1_ranks, len(ranks))[mod2_ranks]
        return (np.cumsum(np.bincount(num_smaller) > 0) - 1)[num_smaller]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _count_below(ranks: np.ndarray, size: int) -> np.ndarray:
    counts = np.bincount(ranks, minlength=size)
    return np.cumsum(counts) - counts


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _sort_pairs(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned ``keys`` together with their indices, ``places``, which must be ascending.

    This is several times faster when each pair can be packed into a single integer.
    """
    index_bits = _bits(places[-1:])
    total_bits = _bits(keys) + index_bits
    if total_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], places[order]
    packed = np.left_shift(
        keys, index_bits, dtype=np.uint32 if total_bits <= 32 else np.uint64
    )
    packed |= places.astype(packed.dtype, copy=False)
    packed.sort()
    return packed >> index_bits, (packed & (2**index_bits - 1)).astype(np.int64)


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks: equal keys share a rank, and there are no gaps."""
    (sorted_keys, order), ranks = _sort_pairs(
        keys, np.arange(len(keys), dtype=np.uint64)
    ), np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(_differs_from_previous(sorted_keys), dtype=np.uint32) - 1
    return ranks.astype(np.uint64)


def _dense_rank_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Apply :func:`_dense_rank` to a composite key, packing as many columns as fit into a single integer."""
    keys, *rest = [
        (column - column.min(initial=np.iinfo(column.dtype).max)).astype(np.uint64)
        for column in columns
    ]
    for column in rest:
        if _bits(keys) + _bits(column) + len(keys).bit_length() > 64:
            keys = _dense_rank(keys)
            column = _dense_rank(column) if _bits(keys) + _bits(column) > 64 else column
        keys <<= _bits(column)
        keys |= column
    return _dense_rank(keys).view(np.int64)


def _pack(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``records`` at ``starts`` and pack each slice into one Arrow binary value."""
    offsets = (np.append(starts, len(records)) * records.strides[0]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
    )


def _unpack(values: pa.ChunkedArray) -> memoryview:
    combined = values.combine_chunks()
    _, offsets, data = combined.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if combined.type == pa.large_binary() else np.int32
    )[combined.offset :]
    return memoryview(data)[bounds[0] : bounds[len(combined)]]


def _partition_block_records(
    strings: _SortKeySpec,
    order: _TupleOrder | _MergeOrder,
    layout: _RecordLayout,
    block: _Block,
) -> pa.Table:
    positions, ranges, *_ = block.route(strings)
    starts = np.flatnonzero(_differs_from_previous(ranges))
    block_keys = {
        "shard": np.full(len(starts), block.shard),
        "block": np.full(len(starts), block.id),
    }
    records = layout.to_records(order.columns(block, positions), len(positions))
    return pa.table(
        block_keys
        | {"range": ranges[starts].astype(np.int32), "data": _pack(records, starts)}
    )


def _rank_range_records(
    order: _TupleOrder | _MergeOrder, layout: _RecordLayout, range_table: pa.Table
) -> pa.Table:
    """Rank the records within one range, encoding each result as ``2 * rank + is_tied``."""
    ranks = order.rank(layout.to_columns(_unpack(range_table["data"])))
    encoded_ranks = 2 * ranks.astype(np.uint32) + (np.bincount(ranks) > 1)[ranks]
    sizes = pc.binary_length(range_table["data"]).to_numpy() // layout.width
    rank_columns = {
        "data": _pack(encoded_ranks, np.cumsum(sizes) - sizes),
        "distinct": np.full(len(sizes), ranks.max() + 1),
    }
    return pa.table(
        {name: range_table[name] for name in ("shard", "block", "range")} | rank_columns
    )


def _weights_of_possible_ties(names: _Ranks, depth: int, block: _Block) -> pa.Table:
    """Return the block's weights, zeroed for suffixes that the deepest level's ``names`` prove unique.

    Two equal suffixes reach that level's positions after a common shift shorter than one of its symbols.
    From there they share ``depth`` consecutive names, so none of those names can be unique.
    """
    may_tie = names.ranks_with_ties(block) & 1 == 1
    span = names.strings.span
    for _ in range(depth - 1):
        may_tie[:-span] &= may_tie[span:]
    is_candidate = may_tie.copy()
    for shift in range(1, span):
        is_candidate[:-shift] |= may_tie[shift:]
    return pa.table(
        {
            "shard": [block.shard],
            "block": [block.id],
            "weights": [bytes(block.weights * is_candidate)],
        }
    )


def _unpivot_block_columns(blocks_df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot block columns into labelled rows that :meth:`_Block.read` can look up by column name."""
    return blocks_df.unpivot(
        ["shard", "block"], list(columns), "label", "data"
    ).withColumn("range", lit(0))


def _sample_splitters(
    blocks_df: DataFrame, total_bytes: int, num_ranges: int, depth: int
) -> np.ndarray:
    step = lit(max(1, math.ceil(total_bytes / (num_ranges * _SAMPLES_PER_RANGE)))).cast(
        "long"
    )
    first = pmod(xxhash64("block"), step) + 1
    last = length("text").cast("long") - depth + 1
    starts = when(first <= last, sequence(first, last, step))
    sample_df = blocks_df.select(
        explode(transform(starts, lambda start: substring("text", start, depth)))
    )
    sorted_sample = sorted(bytes(row[0]) for row in sample_df.collect())
    return np.array(
        [b"", *sorted_sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]], f"S{depth}"
    )


class _SuffixSorter:
    """Runs the DC3 recursion. Each sort is a Spark job that materializes a table of ranks."""

    def __init__(self, blocks_df: DataFrame, depth: int, only_ties: bool):
        self._spark = blocks_df.sparkSession
        self._only_ties = only_ties
        shard_sizes_df = blocks_df.groupBy("shard").agg(
            F.sum(length("text")).alias("bytes")
        )
        total_bytes, max_shard_bytes = shard_sizes_df.agg(
            zeroifnull(F.sum("bytes")), zeroifnull(F.max("bytes"))
        ).first()
        parallelism = self._spark.sparkContext.defaultParallelism
        num_ranges = min(
            max(math.ceil(max_shard_bytes / _RANGE_BYTES), 2 * parallelism), _MAX_RANGES
        )
        self._tasks = max(math.ceil(total_bytes / _TASK_BYTES), parallelism)
        self._splitters = self._spark.sparkContext.broadcast(
            _sample_splitters(blocks_df, total_bytes, num_ranges, depth)
        )
        self._texts = _unpivot_block_columns(blocks_df, "text")
        self._blocks = _unpivot_block_columns(blocks_df, "text", "weights")
        # Create the folder here because the table must outlive the step that writes it.
        self._weights_path = f"{create_scratch_folder(self._spark, 'weights')}/rows"
        self._replies: dict[_SortKeySpec, DataFrame] = {}

    def map_blocks(
        self,
        func: Callable[[_Block], pa.Table],
        ddl: str,
        *needs: _PackedBytes | _Ranks,
        extras: Sequence[DataFrame] = (),
    ) -> DataFrame:
        splitters = self._splitters
        rank_dfs = [
            self._replies[dependency.strings]
            for dependency in needs
            if isinstance(dependency, _Ranks)
        ]
        by_block = (
            union_all([self._blocks, *rank_dfs, *extras])
            .repartition(self._tasks, "block")
            .groupBy("block")
        )
        return by_block.applyInArrow(
            lambda block: func(_Block(block, splitters.value)), ddl
        )

    def _sort(
        self, strings: _SortKeySpec, order: _TupleOrder | _MergeOrder, *needs: _Ranks
    ) -> DataFrame:
        ddl = "shard long, block long, range int, data binary"
        layout = _RecordLayout(order.greatest)
        records_df = self.map_blocks(
            partial(_partition_block_records, strings, order, layout),
            ddl,
            order.symbols,
            *needs,
        )
        by_range = records_df.repartition(self._tasks, "shard", "range").groupBy(
            "shard", "range"
        )
        return by_range.applyInArrow(
            lambda rows: _rank_range_records(order, layout, rows),
            f"{ddl}, distinct long",
        )

    def _keep(self, strings: _SortKeySpec, sort: Callable[[], DataFrame]) -> _Ranks:
        ranks_df = run_step(self._spark, strings.label, sort)
        self._replies[strings] = ranks_df.drop("distinct").withColumn(
            "label", lit(strings.label)
        )
        return _Ranks(
            strings,
            2 * len(self._splitters.value) + 1,
            ranks_df.agg(F.max("distinct")).first()[0] or 1,
        )

    def _name_triples(
        self, span: int, parent_symbols: _PackedBytes | _Ranks | None
    ) -> _PackedBytes | _Ranks:
        if span <= 3:
            return _PackedBytes(span)
        key_spec = _SortKeySpec(span, span, is_suffixes=False)
        return self._keep(
            key_spec,
            lambda: self._sort(
                key_spec, _TupleOrder(parent_symbols, span // 3, count=3)
            ),
        )

    def _discard_unique_suffixes(self, names: _Ranks, depth: int) -> None:
        ddl = "shard long, block long, weights binary"
        weights_df = self.map_blocks(
            partial(_weights_of_possible_ties, names, depth), ddl, names
        )
        self._blocks = self._texts.unionByName(
            _unpivot_block_columns(
                overwrite_parquet(weights_df, self._weights_path), "weights"
            )
        )

    def rank_suffixes(
        self, span: int, depth: int, parent_symbols: _PackedBytes | _Ranks | None = None
    ) -> _Ranks:
        key_spec = _SortKeySpec(span, span * depth, is_suffixes=True)

        def sort_level() -> DataFrame:
            symbols = self._name_triples(span, parent_symbols)
            if depth <= _BASE_DEPTH:
                if self._only_ties and isinstance(symbols, _Ranks):
                    self._discard_unique_suffixes(symbols, depth)
                return self._sort(key_spec, _TupleOrder(symbols, span, depth))
            sample_ranks = self.rank_suffixes(3 * span, (depth - 2) // 3, symbols)
            return self._sort(
                key_spec, _MergeOrder(symbols, sample_ranks, span, depth), sample_ranks
            )

        return self._keep(key_spec, sort_level)


def sort_suffixes(
    blocks_df: DataFrame, depth: int, with_ranks: bool = True
) -> DataFrame:
    """Rank the suffixes of a materialized ``(shard, block, text, weights)`` table by their first ``depth`` bytes.

    The blocks of a ``shard`` form one suffix array of at most ``SHARD_BYTES``. ``block`` is a unique id and
    ``text`` is roughly a megabyte. ``weights`` has one byte per text byte: the occurrence count of the suffix at
    that offset, or 0 to exclude it. The weight must be 0 wherever fewer than ``depth`` bytes remain.

    The result has, per ``block`` and byte, ``ranks`` (little-endian 64-bit: the inverse suffix array, with gaps,
    where equal prefixes share a rank) and ``is_repeated`` (one byte: whether that prefix occurs more than once).
    If ``with_ranks`` is false, ``ranks`` is empty and suffixes known to be unique are pruned early.
    """
    sorter = _SuffixSorter(blocks_df, depth, only_ties=not with_ranks)
    suffix_ranks = sorter.rank_suffixes(span=1, depth=depth)

    def build_result(block: _Block) -> pa.Table:
        encoded_ranks = suffix_ranks.ranks_with_ties(block)
        rank_bytes = (encoded_ranks >> 1).astype("<i8").tobytes() if with_ranks else b""
        is_repeated = (encoded_ranks & 1 == 1) | (
            np.frombuffer(block.read("occurrences"), np.uint8) > 1
        )
        return pa.table(
            {
                "block": [block.id],
                "ranks": [rank_bytes],
                "is_repeated": [bytes(is_repeated)],
            }
        )

    occurrences_df = _unpivot_block_columns(
        blocks_df.withColumnRenamed("weights", "occurrences"), "occurrences"
    )
    return sorter.map_blocks(
        build_result,
        "block long, ranks binary, is_repeated binary",
        suffix_ranks,
        extras=[occurrences_df],
    )
