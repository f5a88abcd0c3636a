"""Exact substring deduplication: use a suffix array to remove every long string that repeats in a corpus.

A *window* is a substring of the minimum length that counts as a repeat. Identical windows are adjacent in
the suffix array, which is how all repeats are detected. Sorting costs dozens of bytes per suffix,
so the input is first reduced in two ways, neither of which misses a repeat:

- A window's *anchor* (its minimizer) is the minimum hash over its substrings of two thirds its length.
  Identical windows have the same anchor, so a window whose anchor occurs only once can skip the sort.
- Consecutive windows that share an anchor form a *run*. Runs are deduplicated by anchor and 64-bit digest,
  then sorted once, weighted by occurrence count, so a million copies cost no more to sort than two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    explode,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerflow.functions.binding import let
from ledgerflow.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_row_struct,
    null_to_empty,
    unpack_row_struct,
)
from ledgerflow.llm.suffix_array import SHARD_BYTES, sort_suffixes
from ledgerflow.llm.tasks import map_rows, run_step
from ledgerflow.session import default_settings
from ledgerflow.sources.storage import materialize, materialize_with_metrics

REPEAT_COLUMNS = ("removed_spans", "kept_bytes", "kept_text")

_DOCUMENT_KEYS = ["document", "checksum"]
_RUN_KEYS = ["anchor", "digest"]
_RUNS_SCHEMA = "document long, checksum long, anchor array<long>, digest array<long>, start array<int>, length array<int>"
_BLOCK_SCHEMA = "shard long, block long, text binary, weights binary, anchors array<long>, digests array<long>, offsets array<int>"
_BLOCK_BYTES = 2**20
_WINDOW_BATCH_SIZE = 2**16
_BATCH_BYTES = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Compress intermediate tables, and let AQE use a shuffled hash join when the smaller side fits.
_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the shifts for pairwise combinations that grow a range from ``width`` to ``target`` positions."""
    while width < target:
        step = min(width, target - width)
        yield step
        width += step


def _anchor_runs(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it starts a run. ``text`` must be at least ``window`` bytes long."""
    ngram_size = max(2 * window // 3, 1)
    width = 8 if ngram_size >= 8 else 1
    hashes = (
        np.ndarray((len(text) - width + 1,), f"<u{width}", text, strides=(1,))
        * _ODD_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(29)
    for step in _doubling_steps(width, ngram_size):
        hashes = (
            hashes[:-step] * np.uint64(pow(int(_ODD_MULTIPLIER), step + 1, 2**64))
            + hashes[step:]
        )
    minima = hashes
    num_ngrams = window - ngram_size + 1
    for step in _doubling_steps(1, num_ngrams):
        minima = np.minimum(minima[:-step], minima[step:])
    # Also start a new run when a hash equal to the anchor enters the window, so no run contains duplicate windows.
    return minima.view(np.int64), np.append(
        True, (minima[1:] != minima[:-1]) | (minima[1:] == hashes[num_ngrams:])
    )


def _batch_text_chunks(window: int, rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Split long texts into chunks and combine short ones to produce moderately sized batches for hashing."""
    batch, batch_bytes = [], 0
    for document, checksum, text in rows:
        for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
            chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
            batch.append((document, checksum, offset, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _list_runs(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for batch in _batch_text_chunks(window, rows):
        documents, checksums, chunk_offsets, chunks = zip(*batch, strict=True)
        text = b"".join(chunks)
        boundaries = np.cumsum([0, *map(len, chunks)])
        anchors, is_run_start = _anchor_runs(text, window)
        for boundary in boundaries[1:-1]:
            is_run_start[boundary - window + 1 : boundary], is_run_start[boundary] = (
                False,
                True,
            )
        starts = np.flatnonzero(is_run_start)
        chunk_indices = np.searchsorted(boundaries, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:] + window - 1, len(text)), boundaries[chunk_indices + 1]
        )
        substrings = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
        ).view(np.int64)
        doc_offsets = starts + (chunk_offsets - boundaries[:-1])[chunk_indices]
        runs = (
            anchors[starts],
            digests,
            doc_offsets.astype(np.int32),
            (ends - starts).astype(np.int32),
        )
        run_ranges = pairwise(np.searchsorted(starts, boundaries).tolist())
        for document, checksum, (first, last) in zip(
            documents, checksums, run_ranges, strict=True
        ):
            yield document, checksum, *[column[first:last] for column in runs]


def _find_recurring_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of a run whose anchor is not unique, with its ``start`` and ``length`` in the document."""
    fields = [*_RUN_KEYS, "start", "length"]
    all_runs = materialize(
        map_rows(texts, partial(_list_runs, window), _RUNS_SCHEMA), "all-runs"
    )
    anchor_counts = (
        all_runs.select(explode("anchor").alias("anchor")).groupBy("anchor").count()
    )
    dup_anchors = run_step(
        texts.sparkSession, "anchors", lambda: anchor_counts.filter("count > 1")
    )
    return all_runs.select(*_DOCUMENT_KEYS, inline(arrays_zip(*fields))).join(
        dup_anchors, "anchor", "left_semi"
    )


def _build_blocks(
    window: int, block_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Pack runs into blocks. Runs that overlap in their document also share those bytes in the block.

    A run received twice because of duplicate rows fully overlaps its first copy and is skipped.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    for shard, runs in groupby(rows, key=itemgetter(0)):
        for first_run in runs:
            text = bytearray()
            weights = bytearray()
            run_entries = []
            copied_until = {}
            for _, document, checksum, start, anchor, digest, copies, run_text in chain(
                [first_run], runs
            ):
                overlap = max(copied_until.get((document, checksum), 0) - start, 0)
                if overlap == len(run_text):
                    continue
                offset, copied_until[document, checksum] = len(
                    text
                ) - overlap, start + len(run_text)
                text += run_text[overlap:]
                weights[offset:] = bytes([min(copies, 255)]) * (
                    len(run_text) - window + 1
                ) + bytes(window - 1)
                run_entries.append((anchor, digest, offset))
                if len(text) >= block_bytes:
                    break
            yield shard, next(block_ids), bytes(text), bytes(weights), *zip(
                *run_entries, strict=True
            )


def _blocks(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Pack the first occurrence of each distinct run into blocks for the suffix sort.

    Input too large for one suffix array is sharded by anchor, which keeps identical windows in the same shard.
    """
    first = F.min(struct(*_DOCUMENT_KEYS, "start", "length")).alias("first")
    distinct = (
        runs.groupBy(*_RUN_KEYS)
        .agg(first, F.count("*").alias("copies"))
        .select("first.*", *_RUN_KEYS, "copies")
    )
    distinct, metrics = materialize_with_metrics(
        distinct, "distinct-runs", bytes=zeroifnull(F.sum("length"))
    )
    shard = pmod(xxhash64("anchor"), lit(metrics["bytes"] // SHARD_BYTES + 1)).alias(
        "shard"
    )

    def add_substrings(text: Column) -> Column:
        return transform(
            "runs",
            lambda r: r.withField(
                "string", substring(text, r["start"] + 1, r["length"])
            ),
        )

    run_list = collect_list(struct("start", "length", *_RUN_KEYS, "copies")).alias(
        "runs"
    )
    texts_with_runs = texts.join(
        distinct.groupBy(*_DOCUMENT_KEYS).agg(run_list), _DOCUMENT_KEYS
    )
    run_texts = texts_with_runs.select(
        *_DOCUMENT_KEYS, inline(let(col("text"), add_substrings))
    )
    sort_keys = ["shard", *_DOCUMENT_KEYS, "start"]
    sorted_runs = run_texts.select(
        shard, *sort_keys[1:], *_RUN_KEYS, "copies", "string"
    ).sortWithinPartitions(*sort_keys)
    return map_rows(
        sorted_runs, partial(_build_blocks, window, _BLOCK_BYTES), _BLOCK_SCHEMA
    )


def _list_repeats(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for flags, anchors, digests, offsets in rows:
        positions = np.flatnonzero(np.frombuffer(flags, bool))
        if len(positions):
            run_indices = np.searchsorted(offsets, positions, side="right") - 1
            breaks = (np.diff(positions) > 1) | (np.diff(run_indices) > 0)
            is_start = np.append(True, breaks)
            is_end = np.append(breaks, True)
            rel_pos = positions - np.take(offsets, run_indices)
            span_runs = run_indices[is_start]
            yield np.take(anchors, span_runs), np.take(digests, span_runs), rel_pos[
                is_start
            ], rel_pos[is_end] + window


def _repeats_within_runs(blocks: DataFrame, window: int) -> DataFrame:
    """Return the byte ranges ``(lower, upper)`` covered by repeated windows in each distinct run."""
    flagged = sort_suffixes(blocks, window, with_ranks=False).join(blocks, "block")
    flagged = flagged.select("is_repeated", "anchors", "digests", "offsets")
    fields = [*_RUN_KEYS, "lower", "upper"]
    ranges = map_rows(
        flagged,
        partial(_list_repeats, window),
        ", ".join(f"{name} array<long>" for name in fields),
    )
    return ranges.select(inline(arrays_zip(*fields)))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """

    def merge(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def _find_spans_to_remove(texts: DataFrame, window: int) -> DataFrame:
    spark, start = texts.sparkSession, col("start")
    runs = run_step(spark, "runs", lambda: _find_recurring_runs(texts, window))
    blocks = run_step(spark, "blocks", lambda: _blocks(texts, runs, window))
    repeats = run_step(spark, "repeats", lambda: _repeats_within_runs(blocks, window))
    span = struct(
        (start + col("lower")).alias("start"), (start + col("upper")).alias("end")
    )
    doc_spans = (
        runs.join(repeats, _RUN_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(span).alias("spans"))
    )
    return doc_spans.select(
        *_DOCUMENT_KEYS, _merge_spans(col("spans")).alias("removed_spans")
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    def extract_kept_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text_bytes, extract_kept_segments), "").cast("binary")


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that also occurs at another position.

    Texts are processed in full as UTF-8, with null treated as empty. Matches may be in the same text and may
    overlap, but no substring crosses a document boundary. All occurrences in the original input are removed.

    All rows are preserved, with three added columns: ``removed_spans`` (maximal byte ranges with ``start`` and
    exclusive ``end``), ``kept_bytes``, and ``kept_text``, where partially removed characters become U+FFFD. These
    overwrite existing columns of the same name. Each row counts as a separate text, even if its ``doc_id`` is
    null or not unique, so duplicate rows count as repeats of each other.
    """
    if window < 1:
        raise ValueError("a window holds one byte at least")
    text_bytes = null_to_empty("text").cast("binary")
    document = coalesce(col("doc_id").cast("long"), xxhash64(text_bytes))
    join_keys = document.alias("document"), crc32(text_bytes).alias("checksum")
    texts = docs.select(*join_keys, text_bytes.alias("text")).filter(
        length("text") >= window
    )
    with default_settings(docs.sparkSession, _STEP_SETTINGS):
        doc_spans = run_step(
            docs.sparkSession,
            "removed-spans",
            lambda: _find_spans_to_remove(texts, window),
        )

    spans = coalesce("removed_spans", array())
    kept_bytes = _remove_spans(
        null_to_empty(f"{ROW_STRUCT_COLUMN}.text").cast("binary"), spans
    )
    results = {
        "removed_spans": spans,
        "kept_bytes": kept_bytes,
        "kept_text": make_valid_utf8(kept_bytes.cast("string")),
    }
    joined = docs.select(pack_row_struct(docs, REPEAT_COLUMNS), *join_keys).join(
        doc_spans, _DOCUMENT_KEYS, "left"
    )
    return unpack_row_struct(joined.withColumns(results), REPEAT_COLUMNS)
