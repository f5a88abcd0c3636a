"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily by choosing
the pending example that fits and whose demand has the largest dot product with the remaining
capacity. A sequence with many loss tokens therefore favours long prompts next, and vice versa.

Each task packs its own partition in pools of bounded size. There is no shuffle, and examples
stay close to their input position, which preserves the mix of sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from ledgerflow.llm.columns import null_to_empty
from ledgerflow.llm.tasks import map_rows
from ledgerflow.llm.tokens import ID_TYPE, Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "loss_tokens long, ids binary, loss_mask binary"
)
_PIECE_POOL_SIZE = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    If ``max_padding`` is set and no whole example fits, an example is split to avoid leaving more than that
    many tokens unused. Otherwise, only examples too large for an empty sequence are split.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must have room for one token of each kind")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_mask: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(np.count_nonzero(self.loss_mask))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[_Piece, _Piece]:
        """Split into the longest prefix within both limits and the remainder."""
        split_idx = int(
            np.searchsorted(
                np.cumsum(self.loss_mask[:max_tokens]), max_loss_tokens, side="right"
            )
        )
        head = self._replace(
            ids=self.ids[:split_idx], loss_mask=self.loss_mask[:split_idx]
        )
        return head, self._replace(
            start=self.start + split_idx,
            ids=self.ids[split_idx:],
            loss_mask=self.loss_mask[split_idx:],
        )


def _split_to_limits(
    examples: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[_Piece]:
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield head


def _fill_sequences(
    pool: list[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pool], float).T.copy()
    pending = np.ones(len(pool), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[1] and pending.any():
            # Normalize both vectors by capacity so that the three dimensions have equal weight.
            scores = np.einsum("d,dn->n", remaining / capacity**2, demands)
            fits = (demands[0] <= remaining[0]) & (demands[2] <= remaining[2]) & pending
            if fits.any():
                best_idx = int(np.argmax(scores * fits))
                piece, pending[best_idx] = pool[best_idx], False
            elif (
                limits.max_padding is not None
                and min(remaining[0], remaining[2]) > limits.max_padding
            ):
                best_idx = int(np.argmax(scores * pending))
                piece, pool[best_idx] = pool[best_idx].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best_idx] = pool[best_idx].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def _pack_partition(
    examples: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[tuple]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    pieces = _split_to_limits(examples, limits)
    while pool := list(islice(pieces, _PIECE_POOL_SIZE)):
        for sequence in _fill_sequences(pool, limits):
            sequence_id, offset = next(sequence_ids), 0
            for piece in sequence:
                length, _, loss_tokens = piece.demand
                placement = (
                    piece.doc_id,
                    piece.start,
                    length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
                yield *placement, loss_tokens, piece.ids.tobytes(), piece.loss_mask.tobytes()
                offset += length


def _make_example_piece(
    doc_id: int | None, ids: np.ndarray, loss_flags: list[bool | None] | None = None
) -> _Piece:
    loss_mask = np.ones(len(ids), bool)
    if loss_flags:
        loss_mask[: len(loss_flags)] = [
            flag is not False for flag in loss_flags[: len(ids)]
        ]
    return _Piece(doc_id, len(ids), 0, ids, loss_mask)


def pack_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Pack examples given as ``doc_id``, ``ids`` (array of integers) and ``loss_mask`` (array of booleans).

    Returns one row per piece: its ``start`` and ``length`` within the example's ``doc_tokens``, its ``sequence_id``
    and contiguous ``offset`` in that sequence, ``loss_tokens``, ``ids`` (little-endian 32-bit) and ``loss_mask``
    (one byte per token). Every token belongs to exactly one piece. Ties go to the earlier example, so the result
    is deterministic for a given row order within each partition.

    Each row is a separate example, even if it is a duplicate or its ``doc_id`` is null. Rows with no token ids or
    a null token id are skipped. A token contributes to the loss unless its flag is false. Other columns are ignored.
    """

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        valid_rows = (row for row in rows if row[1] and None not in row[1])
        return _pack_partition(
            (
                _make_example_piece(doc_id, np.array(ids, ID_TYPE), flags)
                for doc_id, ids, flags in valid_rows
            ),
            limits,
        )

    return map_rows(examples.select("doc_id", "ids", "loss_mask"), pack, _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and pack as :func:`pack_examples` does, in one pass.

    ``vocabulary`` is the contents of a tokenizer file. All tokens contribute to the loss. Null or empty text
    produces only the end token.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end_token = np.array([end_id], ID_TYPE)

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(broadcast_vocabulary.value)
        return _pack_partition(
            (
                _make_example_piece(doc_id, np.append(encoder.encode(text), end_token))
                for doc_id, text in rows
            ),
            limits,
        )

    return map_rows(docs.select("doc_id", null_to_empty("text")), pack, _PIECE_SCHEMA)


def pack_conversations(
    conversations: DataFrame, vocabulary: str, limits: SequenceLimits
) -> DataFrame:
    """Tokenize the result of ``chat.format_conversations``, and pack as :func:`pack_examples` does, in one pass.

    Only text in loss spans contributes to the loss. It is tokenized separately from the surrounding markup, so no
    token crosses a mask boundary. Each row is one example, with its ``conv_id`` as ``doc_id``. Rows without spans,
    such as those whose history was rewritten, have no loss tokens. Rows without text are skipped.
    """
    broadcast_vocabulary = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_conversation(
        encoder: Encoder,
        conv_id: int | None,
        text: str,
        loss_spans: list[list[int]] | None,
    ) -> _Piece:
        boundaries = [0, *chain.from_iterable(loss_spans or []), len(text)]
        chunks = [
            encoder.encode(text[start:end]) for start, end in pairwise(boundaries)
        ]
        loss_mask = np.repeat(
            np.arange(len(chunks)) % 2 == 1, [len(ids) for ids in chunks]
        )
        return _Piece(conv_id, len(loss_mask), 0, np.concatenate(chunks), loss_mask)

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(broadcast_vocabulary.value)
        return _pack_partition(
            (encode_conversation(encoder, *row) for row in rows), limits
        )

    loss_spans = transform(
        F.filter("spans", lambda s: s["loss"]),
        lambda s: array(s["text_start"], s["text_end"]),
    )
    return map_rows(
        conversations.select(
            "conv_id", null_to_empty("formatted"), loss_spans.alias("masked")
        ),
        pack,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``loss_mask`` and ``segment_lengths``.

    ``ids`` and ``loss_mask`` are padded to ``sequence_length`` tokens.
    """

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = aggregate(
            col("pieces")[field], lit(b""), lambda acc, part: concat(acc, part)
        )
        return rpad(concatenated, sequence_length * len(padding), lit(padding)).alias(
            field
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", pad_id.to_bytes(ID_TYPE.itemsize, "little")),
            concat_and_pad("loss_mask", b"\0"),
            col("pieces.length").alias("segment_lengths"),
        )
    )
