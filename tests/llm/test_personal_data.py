"""Tests for PII detection and redaction, using reference regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_dicts, uses_python_udf
from tests.support import create_df, rows


def is_card(value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    return [
        row["spans"]
        for row in collect_dicts(find_personal_data(documents(spark, texts)), "doc_id")
    ]


def test_base_spans_match_reference_rules(spark):
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        "x@y.z",
        ".",
        "-",
        " ",
        "+1",
        "(55)",
        "255",
        "256",
        "007",
        "1.2.3",
        "𝔘",
        "é",
        "\n",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "555 0100 200",
        "version ",
        "order ",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(parts, k=60)) for _ in range(600)],
    ]
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in REFERENCE_PII_RULES
        ]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        REFERENCE_PII_RULES
    )


def test_extended_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay DE89370400440532013000": ["iban"],
        "pay DE88370400440532013000": [],
        "Routing number 123456780": ["routing"],
        "Routing number 123456781": [],
        "a population of 123456780": [],
        "it is 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call me on (202) 555-0100": ["local_phone"],
        "sizes (202) 555-0100": [],
    }
    assert [
        [span["kind"] for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_keywords_adjust_score(spark):
    texts = [
        "version 10.0.0.1",
        "at 10.0.0.1",
        f"server{' ' * 50}10.0.0.1",
        "10.0.0.1 is the server",
    ]
    assert [
        spans[0]["score"] for spans in collect_pii_spans(spark, texts)
    ] == pytest.approx([0.5, 0.7, 0.7, 1.0])


def test_context_keyword_applies_across_adjacent_matches(spark):
    cases = {
        "Phone: 202-555-0100, 202-555-0101": "Phone: [LOCAL_PHONE], [LOCAL_PHONE]",
        "202-555-0100, 202-555-0101 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        "Routing 123456781, 123456780, 123456780": "Routing 123456781, [ROUTING], [ROUTING]",
    }
    redacted_df = redact_personal_data(documents(spark, cases))
    assert [row["text"] for row in collect_dicts(redacted_df, "doc_id")] == list(
        cases.values()
    )


def test_context_window_is_forty_characters_regardless_of_byte_width(spark):
    cases = {
        text: int(length == 37)
        for filler in "~§€😀"
        for length in (37, 38)
        for text in (
            f"{'😀' * 50}fax{filler * length}202-555-0100",
            f"202-555-0100{filler * length}fax{'😀' * 50}",
        )
    }
    assert [len(spans) for spans in collect_pii_spans(spark, cases)] == list(
        cases.values()
    )


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["1" * 500_000, "1 " * 200_000, "a" * 500_000 + "@", "+1" + " " * 500_000]
    *run_spans, long_email_spans, repeated_email_spans = collect_pii_spans(
        spark, [*runs, "a@b" + ".c" * 100_000, "é x@y.z " * 20_000]
    )
    assert run_spans == [[]] * len(runs)
    assert [span["end"] for span in long_email_spans] == [200_003]
    assert [span["start"] for span in repeated_email_spans] == list(
        range(2, 160_000, 8)
    )


def test_redaction_replaces_only_pii_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "𝔘 x@example.com é, 192.0.2.1.": "𝔘 [EMAIL] é, [IP].",
        "192.0.2.1x@192.0.2.2 +1 202 555 0100+1 202 555 0101": "[EMAIL] [PHONE][PHONE]",
        "card 4111-1111-1111-1111": "card [CARD]",
    }
    redacted_df = redact_personal_data(documents(spark, cases))
    assert [row["text"] for row in collect_dicts(redacted_df, "doc_id")] == list(
        cases.values()
    )
    assert not uses_python_udf(redacted_df)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(None, "x@y.z")] * 2
    ).withColumn("spans", lit(3))
    assert rows(redact_personal_data(docs)) == [(None, "[EMAIL]", 3)] * 2
    assert rows(find_personal_data(docs), "spans.kind") == [(["email"],)] * 2
    assert rows(find_personal_data(docs.limit(0))) == []
