"""Tests for suffix sorting against Python's sort, and for repeat removal against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from ledgerflow.llm import repeats, suffix_array
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.suffix_array import sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, collect_dicts
from tests.support import create_df, rows


@pytest.mark.parametrize("depth", [1, 8, 31, 200])
def test_ranks_match_sorted_prefix_order(spark, depth):
    rng = random.Random(depth)
    base_text = bytes(rng.choices(b"ab\0\xff", k=260))
    variants = [
        base_text[:pos] + b"c" + base_text[pos + 1 :]
        for pos in rng.sample(range(260), 12)
    ]
    texts = [
        b"".join(variants[:6]),
        b"!".join(variants[6:]),
        bytes(300),
        b"abc" * 90,
        rng.randbytes(400),
        b"a",
    ]
    weights = [
        bytes(
            rng.choice([0, 1, 1, 1, 3]) * (i + depth <= len(t)) for i in range(len(t))
        )
        for t in texts
    ]
    schema = "shard long, block long, text binary, weights binary"
    blocks_df = create_df(
        spark, schema, [(0, block, texts[block], weights[block]) for block in range(6)]
    )

    suffix_starts = [
        (block, pos)
        for block in range(6)
        for pos, weight in enumerate(weights[block])
        if weight
    ]
    occurrences = Counter()
    for block, pos in suffix_starts:
        occurrences[texts[block][pos : pos + depth]] += weights[block][pos]
    expected = {
        prefix: (rank, occurrences[prefix] > 1)
        for rank, prefix in enumerate(sorted(occurrences))
    }

    result = collect_dicts(sort_suffixes(blocks_df, depth), "block")
    ranks = [
        np.frombuffer(result[block]["ranks"], "<i8")[pos]
        for block, pos in suffix_starts
    ]
    for (block, pos), dense_rank in zip(
        suffix_starts, np.unique(ranks, return_inverse=True)[1], strict=True
    ):
        assert (dense_rank, result[block]["is_repeated"][pos]) == expected[
            texts[block][pos : pos + depth]
        ]


@pytest.mark.parametrize("depth", [26, 200])
def test_unique_suffixes_skip_merge_and_duplicates_are_detected_at_every_alignment(
    spark, monkeypatch, depth
):
    rng = random.Random(depth)
    shared_substrings = [rng.randbytes(depth) for _ in range(27 * 27)]

    def embed_substrings(offset_fn):
        offsets = [offset_fn(index) for index in range(len(shared_substrings))]
        pairs = zip(offsets, shared_substrings, strict=True)
        return b"".join(
            rng.randbytes(offset) + substring + rng.randbytes(540 - offset - depth)
            for offset, substring in pairs
        )

    texts = [
        embed_substrings(lambda index: index // 27),
        embed_substrings(lambda index: index % 27),
        bytes(depth + 1),
        b"a",
    ]
    weights = [
        bytes((2 if i % 97 == 96 else 1) * (i + depth <= len(t)) for i in range(len(t)))
        for t in texts
    ]
    schema = "shard long, block long, text binary, weights binary"
    blocks_df = create_df(
        spark, schema, [(0, block, texts[block], weights[block]) for block in range(4)]
    )
    original_run_step = suffix_array.run_step
    ranked_counts = {}

    def run_and_count(session, label, build):
        step_df = original_run_step(session, label, build)
        ranked_counts[label] = step_df.agg(F.sum(length("data"))).first()[0] // 4
        return step_df

    monkeypatch.setattr(suffix_array, "run_step", run_and_count)
    result = collect_dicts(sort_suffixes(blocks_df, depth, with_ranks=False), "block")

    occurrences = Counter()
    for text, text_weights in zip(texts, weights, strict=True):
        for pos, weight in enumerate(text_weights):
            occurrences[text[pos : pos + depth]] += weight
    for text, row in zip(texts, result, strict=True):
        assert row["is_repeated"] == bytes(
            occurrences[text[pos : pos + depth]] > 1 for pos in range(len(text))
        )
    assert ranked_counts["suffixes-1"] < len(occurrences) / 4


def remove_repeats_brute_force(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[pos : pos + window]
        for encoded in encoded_texts
        for pos in range(len(encoded) - window + 1)
    )
    for encoded in encoded_texts:
        is_removed = np.zeros(len(encoded), bool)
        for pos in range(len(encoded) - window + 1):
            is_removed[pos : pos + window] |= counts[encoded[pos : pos + window]] > 1
        removed_runs = [
            list(positions)
            for removed, positions in groupby(
                range(len(encoded)), is_removed.__getitem__
            )
            if removed
        ]
        spans = [
            {"start": positions[0], "end": positions[-1] + 1}
            for positions in removed_runs
        ]
        yield spans, np.frombuffer(encoded, np.uint8)[~is_removed].tobytes()


def run_repeat_removal(spark, texts, window):
    result = collect_dicts(remove_repeats(documents(spark, texts), window), "doc_id")
    return [(row["removed_spans"], row["kept_bytes"]) for row in result]


def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(spark):
    passage = generate_text(80, seed=0)
    long_text = generate_text(20_000, seed=1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(30, seed)} {passage[seed:]} é {generate_text(seed, -seed)}"
            for seed in range(2, 40)
        ],
        *[generate_text(50, seed=50)] * 30,
        *[
            f"<{long_text[5000 * n :][:size]}>"
            for n, size in enumerate([199, 200, 201])
        ],
        long_text,
        long_text[65_400:65_900],
        f"{generate_text(40, seed=51)} | {generate_text(40, seed=51)}",
        *["a" * 200, "b" * 201, "cd" * 101, "字" * 70, "x" * 100_000],
        *[
            generate_text(60, seed=52),
            generate_text(60, seed=52)[:150],
            generate_text(60, seed=52)[150:340],
        ],
    ]
    assert run_repeat_removal(spark, texts, 200) == list(
        remove_repeats_brute_force(texts, 200)
    )


@pytest.mark.parametrize("window", [1, 9, 16])
def test_random_repeats_across_small_blocks_and_shards_match_brute_force(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 50)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(4 * window)
    ] + ["z"]
    assert run_repeat_removal(spark, texts, window) == list(
        remove_repeats_brute_force(texts, window)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    input_rows = [
        (1, "twice told"),
        (1, "twice told"),
        (1, "another"),
        (None, "é12345é"),
        (None, "ê12345ê"),
        (2, None),
    ]
    docs = create_df(spark, "doc_id long, text string", input_rows)
    colliding_df = docs.withColumns(
        {name: lit(7) for name in ("row", "checksum", "kept_text", "a.b")}
    )
    result_df = remove_repeats(colliding_df, window=5)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "checksum",
        "a.b",
        *repeats.REPEAT_COLUMNS,
    ]
    assert set(rows(result_df, "row", "checksum", "`a.b`")) == {(7, 7, 7)}
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    expected = [
        (None, f"é{replacement_char}"),
        (None, f"ê{replacement_char}"),
        (1, ""),
        (1, ""),
        (1, "another"),
        (2, ""),
    ]
    assert rows(result_df, "doc_id", "kept_text") == expected


def test_handles_edge_case_rows_when_no_suffixes_need_merging(spark):
    duplicate_text, null_id_text, unique_text = (
        random.Random(seed).randbytes(200).hex() for seed in range(3)
    )
    input_rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (None, null_id_text),
        (2, None),
        (3, ""),
    ]
    result_df = remove_repeats(create_df(spark, "doc_id long, text string", input_rows))
    expected = [
        (None, ""),
        (None, ""),
        (1, ""),
        (1, ""),
        (1, unique_text),
        (2, ""),
        (3, ""),
    ]
    assert rows(result_df, "doc_id", "kept_text") == expected


def test_empty_input_yields_no_rows(spark):
    assert run_repeat_removal(spark, [], 200) == []
