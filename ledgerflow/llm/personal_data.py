"""Detect and redact personal data (PII) in text using native Spark expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower their confidence score. Distinctive formats score high enough to pass in any
context. Ambiguous formats that could be any number require a context word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from ledgerflow.functions.binding import let, running_totals
from ledgerflow.llm.columns import null_to_empty

CONTEXT_CHARACTERS = 40
HINT_POINTS = 30
NEGATIVE_HINT_POINTS = 20

# A UTF-8 character takes up to four bytes.
_CONTEXT_BYTES = 4 * CONTEXT_CHARACTERS


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of personal data.

    Matches of ``pattern`` are leftmost and non-overlapping. A match that fails the ``confirms`` validator is
    dropped, and its substrings are not retried. Valid matches have a base score of ``points`` out of 100.
    Text containing none of the characters in ``needs`` cannot match and is skipped.
    """

    kind: str
    pattern: str
    points: int
    confirms: Callable[[Column], Column] | None = None
    hints: tuple[str, ...] = ()
    doubts: tuple[str, ...] = ()
    needs: str = "0123456789"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, index)`` over a string of digits."""
    terms = transform(
        split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def passes_luhn(value: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum is 0 modulo 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _digit_sum(reverse(_extract_digits(value)), weight_digit) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        base = when(character <= "9", 10).otherwise(100)
        return (remainder * base + conv(character, 36, 10).cast("int")) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def passes_routing_check(value: Column) -> Column:
    """Validate a US (ABA) routing number: with repeating weights 3, 7, 1, the digit sum is 0 modulo 10."""
    return (
        _digit_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(value: Column) -> Column:
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn(value))


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


_PHONE_HINTS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The lookbehinds and possessive quantifiers in these four patterns do not change what matches. They keep
# matching linear and avoid JVM stack overflows on very long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        points=90,
        hints=("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        points=70,
        confirms=_is_ipv4_address,
        hints=("ip", "address", "host", "server", "client"),
        doubts=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        points=80,
        confirms=_is_card,
        hints=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "credit",
            "debit",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubts=("order", "tracking", "serial"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        points=70,
        confirms=_is_phone,
        hints=_PHONE_HINTS,
        needs="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)\b",
        points=80,
        confirms=passes_mod_97,
        hints=("iban", "account", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        points=30,
        confirms=passes_routing_check,
        hints=("routing", "aba"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        points=50,
        confirms=_is_valid_ssn,
        hints=("ssn", "social security"),
        doubts=("order", "part", "serial", "invoice"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9)]\x20)(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-])",
        points=30,
        hints=_PHONE_HINTS,
    ),
)


def _extract_context(
    text_bytes: Column, byte_start: Column, byte_end: Column
) -> Column:
    """Return the text on both sides of a span. Slices bytes because indexing a string scans from its start."""
    before_length = least(byte_start, lit(_CONTEXT_BYTES))
    before = substring(text_bytes, byte_start - before_length + 1, before_length).cast(
        "string"
    )
    after = substring(text_bytes, byte_end + 1, _CONTEXT_BYTES).cast("string")
    return concat_ws(
        " ",
        right(before, lit(CONTEXT_CHARACTERS)),
        left(after, lit(CONTEXT_CHARACTERS)),
    )


def _confidence_score(recognizer: Recognizer, context: Column) -> Column:
    points = lit(recognizer.points)
    for words, adjustment in (
        (recognizer.hints, HINT_POINTS),
        (recognizer.doubts, -NEGATIVE_HINT_POINTS),
    ):
        if words:
            points += when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"),
                adjustment,
            ).otherwise(0)
    return least(greatest(points, lit(0)), lit(100)) / 100


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, precedence: int
) -> Column:
    """Find the spans matched by one recognizer.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return running_totals(
                transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                )
            )

        def build_span(match: Column, i: Column, offsets: Column) -> Column:
            byte_start = offsets["byte_ends"][i] - octet_length(match)
            byte_end = offsets["byte_ends"][i]
            span = struct(
                (offsets["ends"][i] - length(match)).alias("start"),
                lit(precedence).alias("precedence"),
                offsets["ends"][i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _confidence_score(
                    recognizer, _extract_context(offsets["raw"], byte_start, byte_end)
                ).alias("score"),
                byte_start.alias("byte_start"),
                byte_end.alias("byte_end"),
            )
            return (
                when(recognizer.confirms(match), span) if recognizer.confirms else span
            )

        text_bytes = text.cast("binary").alias("raw")
        offsets_expr = struct(
            compute_ends(length).alias("ends"),
            compute_ends(octet_length).alias("byte_ends"),
            text_bytes,
        )
        return let(
            offsets_expr,
            lambda offsets: transform(
                matches, lambda match, i: build_span(match, i, offsets)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps_expr = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, let(gaps_expr, lambda gaps: build_spans(matches, gaps))
        )

    may_match = exists(
        lit(list(recognizer.needs)), lambda character: text.contains(character)
    )
    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(when(may_match, let(candidates, build_spans_if_matched)), array())


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the validated spans scoring at least ``threshold``, sorted by start offset and then recognizer order.

    Each span has ``kind``, ``score``, ``start`` and ``end`` (zero-based code points, end exclusive), the matching
    byte offsets, and its recognizer's ``precedence``. Spans of different kinds may overlap. Null text has no spans.
    """

    def run_recognizers(non_null_text: Column) -> Column:
        spans = concat(
            *[
                _find_recognizer_spans(non_null_text, recognizer, i)
                for i, recognizer in enumerate(recognizers)
            ]
        )
        return sort_array(F.filter(spans, lambda span: span["score"] >= threshold))

    return let(null_to_empty(text), run_recognizers)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""

    def replace_spans(state: Column) -> Column:
        text_bytes = state["raw"]
        bound_spans = state["spans"]
        ends = state["ends"]

        # With starts and ends sorted independently, span i starts a new merged interval iff i spans end before it.
        def render_gap_and_tag(span: Column, i: Column) -> Column:
            gap = substring(text_bytes, ends[i] + 1, span["byte_start"] - ends[i]).cast(
                "string"
            )
            return when(
                span["byte_start"] >= ends[i],
                concat(gap, lit("["), upper(span["kind"]), lit("]")),
            )

        tail = substring(text_bytes, element_at(ends, -1) + 1, length(text_bytes)).cast(
            "string"
        )
        return concat(array_join(transform(bound_spans, render_gap_and_tag), ""), tail)

    def build_state(bound_spans: Column) -> Column:
        ends = array_prepend(sort_array(bound_spans["byte_end"]), 0)
        return struct(
            text.cast("binary").alias("raw"),
            bound_spans.alias("spans"),
            ends.alias("ends"),
        )

    return let(let(spans, build_state), replace_spans)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``spans`` column with the result of :func:`find_spans` on each full ``text``.

    All rows, including duplicates, and all other columns are preserved. Null and empty texts have no spans.
    """
    return docs.withColumn("spans", find_spans(col("text"), recognizers, threshold))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace personal data in ``text`` with tags. Nulls stay null, and all rows and other columns are preserved."""
    return docs.withColumn(
        "text", redact(col("text"), find_spans(col("text"), recognizers, threshold))
    )
