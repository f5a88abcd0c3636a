"""Tests that packing preserves all tokens, respects all three sequence limits, and adds little padding."""

import random
from collections import defaultdict
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerflow.llm.chat import Turn, escape, format_conversations, render_chatml
from ledgerflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from ledgerflow.llm.queries import SEQUENCE_LIMITS, VOCABULARY_FILE
from ledgerflow.llm.tokens import Encoder, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    collect_dicts,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(VOCABULARY_FILE)


def examples(spark, input_rows):
    return create_df(
        spark, "doc_id long, ids array<int>, loss_mask array<boolean>", input_rows
    ).coalesce(1)


def decode_token_ids(piece):
    return np.frombuffer(piece["ids"], "<u4").tolist()


def validate_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert (piece["length"], piece["loss_tokens"]) == (
            len(decode_token_ids(piece)),
            sum(piece["loss_mask"]),
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(piece["length"] for piece in sequence) <= limits.tokens
        assert sum(piece["loss_tokens"] for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


def reassemble_token_ids(pieces):
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += decode_token_ids(piece)
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    return ids_by_doc


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    encoder = Encoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    edge_cases = st.sampled_from(
        [
            "<|endoftext|>",
            "'s",
            "'LL",
            "  ",
            "\n",
            "\x1f",
            "\x85",
            "1½",
            "a" * 2500,
            " " * 2500,
        ]
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(st.lists(st.text() | edge_cases).map("".join))
    def assert_token_ids_match(text):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_pack_documents_preserves_tokens_with_little_padding(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, seed=0),
        *[generate_text(330 + seed % 40, seed) for seed in range(200)],
    ]
    docs = documents(spark, texts, partitions=2).withColumn("offset", lit("clashes"))
    pieces = collect_dicts(pack_documents(docs, vocabulary, 1, SEQUENCE_LIMITS))
    encodings = Tokenizer.from_str(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert reassemble_token_ids(pieces) == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert sum(piece["length"] for piece in pieces) > 0.98 * 2048 * len(
        validate_sequences(pieces, SEQUENCE_LIMITS)
    )


def test_long_prompts_are_paired_with_long_answers(spark):
    limits = SequenceLimits(tokens=20, segments=4, loss_tokens=10)
    masks = [[False] * 9 + [True]] * 6 + [[False] + [True] * 9] * 6
    packed_df = pack_examples(
        examples(spark, [(n, [n] * 10, mask) for n, mask in enumerate(masks)]), limits
    )
    sequences = validate_sequences(collect_dicts(packed_df), limits)
    assert [[piece["loss_tokens"] for piece in sequence] for sequence in sequences] == [
        [9, 1]
    ] * 6
    assert "Exchange" not in get_physical_plan(packed_df)


def test_only_oversized_examples_are_split(spark):
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    rng = random.Random(0)
    masks = [
        [rng.random() < 0.4 for _ in range(rng.choice([2, 10, 30, 70, 150]))]
        for _ in range(300)
    ]
    input_rows = [(n, list(range(len(mask))), mask) for n, mask in enumerate(masks)]
    pieces = collect_dicts(pack_examples(examples(spark, input_rows), limits))
    validate_sequences(pieces, limits)
    assert reassemble_token_ids(pieces) == {n: ids for n, ids, _ in input_rows}
    oversized_ids = {
        n for n, mask in enumerate(masks) if len(mask) > 64 or sum(mask) > 24
    }
    assert {piece["doc_id"] for piece in pieces if piece["start"]} == oversized_ids


def format_turns(spark, input_rows, **options):
    return format_conversations(
        create_df(
            spark, "conv_id long, turn int, role string, text string", input_rows
        ),
        **options,
    )


def test_pack_conversations_applies_loss_only_to_assistant_turns(spark, vocabulary):
    # The conversation turns are synthetic.
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=64)
    tokenizer = Tokenizer.from_str(vocabulary)
    answers = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|><|im_end|>",
        generate_text(3000, seed=0),
        *[generate_text(n, seed=n) for n in range(40)],
    ]
    chats = [
        [Turn("user", generate_text(n % 7, -n)), Turn("assistant", answer)] * 2
        for n, answer in enumerate(answers)
    ]
    input_rows = [
        (n, turn_index, *turn)
        for n, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    formatted_df = format_turns(spark, input_rows).withColumn("offset", lit("clashes"))
    pieces = collect_dicts(
        pack_conversations(formatted_df, vocabulary, limits), "doc_id", "start"
    )

    sequences = validate_sequences(pieces, limits)
    assert (
        max(sum(piece["loss_tokens"] for piece in sequence) for sequence in sequences)
        == limits.loss_tokens
    )
    decoded_texts = {
        n: tokenizer.decode(ids) for n, ids in reassemble_token_ids(pieces).items()
    }
    assert decoded_texts == {
        n: render_chatml([Turn(role, text or "") for role, text in chat])
        for n, chat in enumerate(chats)
    }
    for n, answer in enumerate(answers):
        loss_token_ids = [
            token_id
            for p in pieces
            if p["doc_id"] == n
            for token_id in compress(decode_token_ids(p), p["loss_mask"])
        ]
        assert tokenizer.decode(loss_token_ids) == escape(answer or "") * 2


def test_rewritten_history_has_no_loss_tokens_and_empty_input_yields_no_pieces(
    spark, vocabulary
):
    # The conversation turns are synthetic.
    input_rows = [
        (None, 0, "user", "why"),
        (None, 1, "assistant", "because"),
        (2, 0, "assistant", None),
    ]
    formatted_df = format_turns(
        spark, input_rows, template=lambda turns: turns[-1].text
    )
    (piece,) = collect_dicts(
        pack_conversations(formatted_df, vocabulary, SequenceLimits())
    )
    assert (piece["doc_id"], piece["length"], piece["loss_tokens"]) == (None, 1, 0)
    assert (
        collect_dicts(
            pack_conversations(formatted_df.limit(0), vocabulary, SequenceLimits())
        )
        == []
    )


def test_edge_case_examples_are_packed_and_assembled(spark):
    input_rows = [
        (1, [7], None),
        (1, [7], []),
        (None, [8, 9], [False, None, True]),
        (2, None),
        (3, []),
        (4, [None]),
    ]
    (sequence,) = collect_dicts(
        assemble_sequences(
            pack_examples(examples(spark, input_rows), SequenceLimits(6)), 6, pad_id=300
        )
    )
    assert (decode_token_ids(sequence), list(sequence["loss_mask"])) == (
        [8, 9, 7, 7, 300, 300],
        [0, 1, 1, 1, 0, 0],
    )
    assert sequence["segment_lengths"] == [2, 1, 1]


def test_empty_input_yields_no_pieces(spark, vocabulary):
    assert (
        collect_dicts(
            pack_documents(documents(spark, []), vocabulary, 1, SEQUENCE_LIMITS)
        )
        == []
    )
