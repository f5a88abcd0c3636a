"""Tests for text quality metrics against a Python reference, and for cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, length, lit, raise_error, repeat, sha2, when

from ledgerflow.llm.quality import (
    QualityRule,
    CascadeStep,
    apply_cascade,
    evaluate_quality,
    evaluate_quality_with_metrics,
    plan_cascade,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, uses_python_udf
from tests.support import create_df, rows


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, parts = random.Random(0), [
        "a ",
        "b ",
        "ab",
        "𝔘",
        "\n",
        "\r\n",
        " ",
        "#",
        "<",
        "\x0b",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(50_000, seed=0),
        "spam " * 50_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    result_df = evaluate_quality_with_metrics(documents(spark, texts))
    metrics = rows(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert metrics == [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert not uses_python_udf(result_df)


def test_low_quality_documents_are_rejected_by_expected_rule(spark):
    lines = [generate_text(12, seed) for seed in range(20)]
    cases = {
        "\n".join(lines): None,
        generate_text(49, seed=0): "too_short",
        " ".join(lines[:5] * 2): "repeated_phrases",
        " ### ".join(lines): "symbols",
        " ".join(
            generate_text(4, seed).replace(" ", "") for seed in range(60)
        ): "word_length",
        "\n".join([generate_text(400, seed=0), *["menu"] * 9]): "repeated_lines",
        "\n".join(f"- {line}" for line in lines): "bullet_list",
        "...\n".join(lines): "trailing_off",
        " ".join(f"{number:,}" for number in range(10_000, 10_060)): "few_letters",
        "\n".join(lines).upper(): "shouting",
        "\n".join([*lines, "Lorem ipsum"]): "placeholder",
    }
    actual = rows(
        evaluate_quality(documents(spark, cases)), "doc_id", "rejected_by", "kept"
    )
    assert actual == [
        (doc_id, rule, rule is None) for doc_id, rule in enumerate(cases.values())
    ]


def test_rules_are_ordered_by_marginal_selectivity_per_cost(spark):
    id_col = col("id")
    slow_id_col = (
        id_col + length(sha2(repeat(id_col.cast("string"), 300_000), 256)) - 64
    )
    rules = [
        QualityRule("slow", slow_id_col % 10 < 7),
        QualityRule("overlapping", id_col % 100 == 0),
        QualityRule("cheap", id_col % 10 < 6),
    ]
    steps = [
        (step.rule.name, step.selectivity)
        for step in plan_cascade(spark.range(500), rules)
    ]
    assert steps == [("cheap", 0.6), ("slow", 0.25), ("overlapping", 0)]


def test_cascade_short_circuits_on_rejected_rows(spark):
    raise_if_evaluated = when(col("id") < 5, raise_error("evaluated").cast("boolean"))
    steps = [
        CascadeStep(QualityRule("first", col("id") < 5), 1, 0.5),
        CascadeStep(QualityRule("trap", raise_if_evaluated), 1, 0),
    ]
    assert rows(apply_cascade(spark.range(10), steps).filter("kept"), "id") == [
        (row_id,) for row_id in range(5, 10)
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(None, None), (1, ""), (1, "")]
    )
    colliding_df = docs.withColumns(
        {name: lit("own") for name in ("kept", "n_words", "trials")}
    )
    actual = rows(
        evaluate_quality(colliding_df), "n_words", "trials", "rejected_by", "kept"
    )
    assert actual == [("own", "own", "too_short", False)] * 3
    assert (
        rows(evaluate_quality_with_metrics(colliding_df), "n_words", "kept")
        == [(0, False)] * 3
    )
    assert rows(evaluate_quality(docs.limit(0))) == []
