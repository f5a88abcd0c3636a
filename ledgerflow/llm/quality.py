"""Quality filters, applied as a cascade that short-circuits at the first rule to reject a document.

Rule order affects the cost but not which documents are kept. Each rule is therefore profiled on a
sample, and the cascade greedily picks the rule that rejects the most remaining documents per unit of
cost. All rules are native Spark expressions, and only the sample aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    java_method,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerflow.functions.binding import let
from ledgerflow.llm.columns import null_to_empty

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_PHRASE_WORDS = 3


class QualityRule(NamedTuple):
    """A named condition under which a document is rejected. Null counts as not rejected."""

    name: str
    rejects: Column


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its cost per document and its rejection rate on the sample rows that reached it."""

    rule: QualityRule
    nanoseconds: float
    selectivity: float


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))


def _fraction_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return let(
        items,
        lambda values: try_divide(size(F.filter(values, condition)), size(values)),
    )


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words in repeated phrases, sorting (phrase, position) pairs so that duplicates are adjacent."""
    num_phrases = size(words) - (_PHRASE_WORDS - 1)

    def phrase_at(position: Column) -> Column:
        phrase = concat_ws(
            " ", *[words[position + offset] for offset in range(_PHRASE_WORDS)]
        )
        return struct(phrase.alias("phrase"), position.alias("place"))

    def count_covered_words(phrases: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                get(phrases, i - 1)["phrase"], get(phrases, i + 1)["phrase"]
            )

        starts = F.filter(phrases, is_repeated)["place"]
        return size(
            array_distinct(
                flatten(transform(starts, lambda p: sequence(p, p + _PHRASE_WORDS - 1)))
            )
        )

    sorted_phrases = sort_array(transform(sequence(lit(0), num_phrases - 1), phrase_at))
    return when(num_phrases > 1, let(sorted_phrases, count_covered_words)).otherwise(0)


def text_metrics(text: Column) -> dict[str, Column]:
    """Return count metrics over the full text. All counts are 0 for null text.

    Words are separated by ASCII whitespace. ``word_chars`` counts the code points in words, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words inside any three-word phrase that occurs more than once.
    """
    text = null_to_empty(text)
    metrics = {
        "n_words": size(_split_words(text)),
        "word_chars": length(array_join(_split_words(text), "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            _non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": let(_split_words(text), _words_in_repeated_phrases),
    }
    return {name: count.cast("long") for name, count in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Return the baseline rules: a document needs at least 50 words, at most half of them in repeated phrases."""
    return [
        QualityRule("too_short", metrics["n_words"] < 50),
        QualityRule(
            "repeated_phrases", 2 * metrics["n_repeat_words"] > metrics["n_words"]
        ),
    ]


def prose_rules(
    text: Column, metrics: Mapping[str, Column] | None = None
) -> list[QualityRule]:
    """Return rules that filter out menus, lists, markup and spam, for any language with space-separated words.

    If the table already has the :func:`text_metrics` columns, pass them as ``metrics`` to avoid recomputing them.
    """
    metrics = metrics or text_metrics(text)
    mean_word_length = try_divide(metrics["word_chars"], metrics["n_words"])
    repeated_lines = metrics["n_dup_lines"]
    return [
        *base_rules(metrics),
        QualityRule("symbols", 10 * metrics["n_symbols"] > metrics["n_words"]),
        QualityRule("word_length", ~mean_word_length.between(3, 12)),
        QualityRule(
            "repeated_lines",
            (repeated_lines > 2) & (2 * repeated_lines > size(_non_blank_lines(text))),
        ),
        QualityRule(
            "bullet_list",
            _fraction_matching(
                _non_blank_lines(text), lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            )
            > 0.9,
        ),
        QualityRule(
            "trailing_off",
            _fraction_matching(
                _non_blank_lines(text),
                lambda line: line.endswith("...") | line.endswith("…"),
            )
            > 0.3,
        ),
        QualityRule(
            "few_letters",
            2 * regexp_count(text, lit(r"[\p{Digit}\p{Punct}]"))
            > metrics["word_chars"],
        ),
        QualityRule(
            "shouting", 2 * regexp_count(text, lit(r"\p{Lu}")) > metrics["word_chars"]
        ),
        QualityRule(
            "placeholder", text.contains("Lorem ipsum") | text.contains("lorem ipsum")
        ),
    ]


def sample_documents(
    docs: DataFrame, sample_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of approximately ``sample_rows`` documents."""
    return docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)


def _profile_rule(rule: QualityRule) -> Column:
    """Return a struct of the rule's result and its evaluation time on the executor.

    Inside a lambda, Spark evaluates the start time, rule and end time in order, and does not share
    subexpressions with other rules.
    """
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    is_rejected = coalesce(rule.rejects, lit(False))
    return let(
        clock,
        lambda start_ns: struct(
            is_rejected.alias("rejects"), (clock - start_ns).alias("nanoseconds")
        ),
    )


def plan_cascade(sample: DataFrame, rules: Sequence[QualityRule]) -> list[CascadeStep]:
    """Order the rules by rejection rate per unit of cost, profiled on a bounded sample in a single job.

    Each rejection rate is computed over the documents that passed all earlier rules. Rules that reject
    no additional documents are ordered cheapest first. An empty sample preserves the input order.
    """
    profiles = sample.select(
        array(*[_profile_rule(rule) for rule in rules]).alias("trials")
    )
    elapsed_ns = array(
        *[F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules))]
    )
    outcomes = (
        profiles.groupBy("trials.rejects")
        .agg(F.count("*").alias("docs"), elapsed_ns.alias("spent"))
        .collect()
    )

    num_sampled = max(sum(outcome.docs for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.spent[i] for outcome in outcomes) / num_sampled, 1.0)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        num_remaining = max(sum(outcome.docs for outcome in outcomes), 1)
        reject_rates = {
            i: sum(outcome.docs for outcome in outcomes if outcome.rejects[i])
            / num_remaining
            for i in costs
        }
        _, _, best = min(
            (-reject_rates[i] / cost, cost, i) for i, cost in costs.items()
        )
        steps.append(CascadeStep(rules[best], costs.pop(best), reject_rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return steps


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add ``rejected_by`` (the first rule to reject the row) and ``kept``. Later rules are not evaluated."""
    rejection_reasons = [when(step.rule.rejects, step.rule.name) for step in steps]
    evaluated = docs.withColumn(
        "rejected_by", coalesce(*rejection_reasons, lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] | None = None, sample_rows: int = 2000
) -> DataFrame:
    """Evaluate each row's full ``text`` against a cascade of ``rules``, by default :func:`prose_rules`.

    The sample only determines rule order. ``kept`` never depends on it, but ``rejected_by`` may vary between
    runs for a document that fails several rules. All rows are preserved, including duplicates, and the two new
    columns overwrite existing columns of the same name. Null and empty texts are rejected as too short.
    """
    rules = prose_rules(col("text")) if rules is None else rules
    return apply_cascade(docs, plan_cascade(sample_documents(docs, sample_rows), rules))


def evaluate_quality_with_metrics(
    docs: DataFrame, sample_rows: int = 2000
) -> DataFrame:
    """Like :func:`evaluate_quality`, but also add the :func:`text_metrics` columns and reuse them in the rules."""
    metrics = text_metrics(col("text"))
    rules = prose_rules(col("text"), {name: col(name) for name in metrics})
    steps = plan_cascade(
        sample_documents(docs, sample_rows).withColumns(metrics), rules
    )
    return apply_cascade(docs.withColumns(metrics), steps)
