"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import near_duplicates
from ledgerflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgerflow.llm.shingles import Document, SimilaritySettings
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import create_df, rows


def shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def deduplicate_brute_force(texts, threshold):
    shingle_sets, group_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(tokens, edits, seed):
    edited_tokens = list(tokens)
    for i in random.Random(seed).sample(range(len(edited_tokens)), edits):
        edited_tokens[i] = f"edit{seed}"
    return " ".join(edited_tokens)


def corpus():
    source_words = words(700, seed=1)
    shared_prefix = generate_text(120, seed=2)
    boundary_words = words(104, seed=3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two  WORDS", "two\twords", "É a", "é a"],
        *[" ".join(source_words[start : start + 200]) for start in range(0, 500, 12)],
        *[
            apply_random_edits(words(200, seed=4), edits=1 + seed % 5, seed=seed)
            for seed in range(60)
        ],
        *[
            f"{shared_prefix} {generate_text(4 + seed // 2, seed=100 + seed)}"
            for seed in range(50)
        ],
        *[" ".join(boundary_words[:count]) for count in (104, 89)],
        *[" ".join(reversed(boundary_words[:count])) for count in (104, 88)],
        *[
            generate_text(30_000, seed=5),
            apply_random_edits(words(30_000, seed=5), edits=100, seed=0),
        ],
        *[generate_text(60, seed=6)] * 40,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, tile_shingles", [(0.8, 256_000), (0.85, 256_000), (0.85, 8000)]
)
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, threshold, tile_shingles
):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", tile_shingles)
    groups_df = near_duplicate_groups(
        documents(spark, corpus()), SimilaritySettings(threshold)
    )
    assert rows(groups_df) == deduplicate_brute_force(corpus(), threshold)


def test_union_sketch_estimates_jaccard_similarity():
    settings = SimilaritySettings(sketch_size=512)
    source_words = words(3004, seed=0)
    texts = [
        " ".join(tokens).encode()
        for tokens in (source_words[:2004], source_words[1000:])
    ]
    left, right = (
        Document(settings, settings.sorted_hashes(text)[:512].tolist(), text)
        for text in texts
    )
    assert left.estimate(right) == pytest.approx(1 / 3, abs=0.06)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(50, seed=0)
    other_text = generate_text(50, seed=1)
    input_rows = [
        (5, text),
        (5, text),
        (7, text.upper()),
        (7, other_text),
        (9, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = create_df(spark, "doc_id long, text string", input_rows).withColumns(
        {"kept": lit("no"), "row": lit(0)}
    )
    expected = [(None, text), (1, None), (2, None), (5, text)]
    assert rows(drop_near_duplicates(docs_df)) == [(*row, "no", 0) for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
