"""Tests for chat formatting, using round trips and custom templates. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, lit, size

from ledgerflow.llm import chat
from ledgerflow.llm.chat import Turn
from tests.llm.support import collect_dicts
from tests.support import create_df, get_max_task_share, rows
from tests.support import settings as spark_settings

DIALOGUE = [
    Turn("user", "a b"),
    Turn("assistant", "(hm) assistant: b"),
    Turn("user", ""),
    Turn("assistant", "a"),
]

adversarial_text = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "\\", "<", "|", "n", "\n", "a", "b", "𝔘"]
    )
)


def create_turns_df(spark, turns):
    return create_df(
        spark, "conv_id long, turn long, role string, text string", turns
    ).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build_expected_audit(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        digest(transcript),
        len(assistant_text),
        digest(assistant_text),
        len(chat.render_chatml(turns)),
    )


@settings(database=None, max_examples=300)
@given(
    st.lists(
        st.builds(Turn, adversarial_text.map("".join), adversarial_text.map("".join)),
        max_size=5,
    )
)
def test_chatml_escaping_prevents_turn_injection(turns):
    output, spans = chat.locate_turns(chat.render_chatml, turns)
    assert chat.parse_chatml(output) == turns
    assert output.count("<|im_start|>") == output.count("<|im_end|>") == len(turns)
    assert [
        chat.unescape(output[span.text_start : span.text_end]) for span in spans
    ] == [turn.text for turn in turns]


def test_spans_cover_output_of_template_with_prefix_and_suffix():
    def template(turns):
        return (
            "<s>"
            + "".join(f"[{role[0]}] {text.upper()} ." for role, text in turns)
            + "</s>"
        )

    output, spans = chat.locate_turns(template, DIALOGUE)
    assert [output[span.text_start : span.text_end] for span in spans] == [
        turn.text.upper() for turn in DIALOGUE
    ]
    assert "".join(output[span.start : span.end] for span in spans) == output


@pytest.mark.parametrize(
    "template",
    [
        lambda turns: "|".join(
            [*[text.replace("(hm) ", "") for _, text in turns[:-1]], turns[-1].text]
        ),
        lambda turns: f"{len(turns)} turns: " + "|".join(text for _, text in turns),
        lambda turns: "|".join(text for _, text in turns[-2:]),
    ],
    ids=["drops_old_thoughts", "counts_turns", "forgets"],
)
def test_detects_rewritten_history(template):
    assert chat.locate_turns(template, DIALOGUE) == (template(DIALOGUE), None)


def test_spans_are_null_when_history_is_rewritten(spark):
    turns_df = create_turns_df(
        spark,
        [(1, 0, "user", "hello"), *[(2, n, *turn) for n, turn in enumerate(DIALOGUE)]],
    )
    formatted_df = chat.format_conversations(
        turns_df, lambda turns: f"{len(turns)}:" + "|".join(text for _, text in turns)
    )
    assert rows(formatted_df, "conv_id", "rewrites_history", isnull("spans")) == [
        (1, False, False),
        (2, True, True),
    ]


def test_detects_rewritten_history_in_long_conversation(spark):
    def truncating_template(turns):
        return "|".join(text for _, text in turns[-1100:])

    dialogue = [Turn("assistant", f"turn {n}") for n in range(1101)]
    turns_df = create_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(dialogue)]
    )
    formatted_df = chat.format_conversations(turns_df, truncating_template)
    assert rows(formatted_df, "rewrites_history", isnull("spans"), "formatted") == [
        (True, True, truncating_template(dialogue))
    ]


def test_long_conversation_has_single_closing_token(spark):
    def template(turns):
        return (
            "<s>"
            + "".join(f"[{n}] {text} ." for n, (_, text) in enumerate(turns))
            + "</s>"
        )

    dialogue = DIALOGUE * 150
    turns_df = create_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(dialogue)]
    )
    assert rows(
        chat.format_conversations(turns_df, template), size("spans"), "formatted"
    ) == [(600, template(dialogue))]


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    turns_df = create_turns_df(
        spark,
        [
            (1, n, *turn)
            for n, turn in zip([511, 512, 10**9, None], DIALOGUE, strict=True)
        ],
    )
    assert rows(chat.format_conversations(turns_df), "is_whole", "formatted") == [
        (True, chat.render_chatml(DIALOGUE))
    ]


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text = "<|\\" * 200_000
    turns = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, -9999, None, None),
    ]
    turns += [(2, 0, "assistant", long_text)] * 2 + [(None, 0, "user", "")]
    conflicting_cols_df = create_turns_df(spark, turns).withColumns(
        {"part": lit("x"), "next": lit(1)}
    )
    assert rows(chat.audit_chatml(chat.format_conversations(conflicting_cols_df))) == [
        build_expected_audit(None, [("user", "")]),
        build_expected_audit(
            1, [("", ""), ("assistant", "a"), ("assistant", "b"), ("user", "last")]
        ),
        build_expected_audit(2, [("assistant", long_text)] * 2),
    ]


def test_large_conversation_is_split_across_tasks_and_reassembles(spark):
    dialogue = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(600)] + [
        Turn("user", "again")
    ] * 20
    turns_df = create_turns_df(
        spark, [(1, min(n, 600), *turn) for n, turn in enumerate(dialogue)]
    )
    formatted_df = chat.format_conversations(turns_df, window=8)
    chunks = collect_dicts(formatted_df, "part", "piece")
    assert max(len(chunk["spans"]) for chunk in chunks) == 8
    assert "".join(chunk["formatted"] for chunk in chunks) == chat.render_chatml(
        dialogue
    )
    assert rows(chat.audit_chatml(formatted_df)) == [build_expected_audit(1, dialogue)]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert get_max_task_share(formatted_df) < 0.5


def test_empty_input_returns_no_conversations(spark):
    assert (
        rows(chat.audit_chatml(chat.format_conversations(create_turns_df(spark, []))))
        == []
    )
