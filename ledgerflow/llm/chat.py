"""Format conversations with any chat template and locate each turn's span in the output.

The template is treated as an opaque function from a list of turns to text. Diffing the output of
successive prefixes shows what each turn added. Re-rendering with placeholder text separates the
turn's content from its markup. If a turn changes the text of an earlier one, the template rewrites
history, and a loss mask over its output would not match the context the model saw during generation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnull, lit

from ledgerflow.llm.columns import null_to_empty, integer_divide
from ledgerflow.llm.tasks import map_rows
from ledgerflow.sources.storage import materialize

_FORMATTED_SCHEMA = (
    "conv_id long, part long, piece int, is_whole boolean, formatted string, rewrites_history boolean, "
    "spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_MAX_RANGE_INDEX = 2**63 - 1


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn in the output, with and without its markup."""

    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Turn]], str]

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and the ``<|`` prefix of special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and text so that neither can inject a turn."""
    escaped = [
        (escape(role).replace("\n", "\\n"), escape(text)) for role, text in turns
    ]
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in escaped)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse ChatML into turns. This is the exact inverse of :func:`render_chatml`."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _CHATML_TURN_PATTERN.findall(formatted)
    ]


def _common_prefix_length(left: str, right: str) -> int:
    """Find the length of the longest common prefix using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[Span] | None]:
    """Return the rendered conversation and each turn's span. Spans are None if the template rewrites history.

    A preamble belongs to the first turn. A suffix that the template appends to every output does not
    count as rewriting history, and belongs to the last turn.
    """
    output, spans = "", []
    for index, turn in enumerate(turns):
        previous_output = output
        output = template(turns[: index + 1])
        start = _common_prefix_length(previous_output, output)
        if spans:
            if start < spans[-1].text_end:
                return template(turns), None
            spans[-1] = spans[-1]._replace(end=start)
        added = output[start:]
        probes = [
            template([*turns[:index], turn._replace(text=placeholder)])[start:]
            for placeholder in "ab"
        ]
        prefix_len = min(_common_prefix_length(added, probe) for probe in probes)
        suffix_len = min(
            _common_prefix_length(added[prefix_len:][::-1], probe[prefix_len:][::-1])
            for probe in probes
        )
        spans.append(
            Span(start, len(output), start + prefix_len, len(output) - suffix_len)
        )
    return output, spans


def _format_piece(
    template: Template, turns: list[Turn], loss_roles: Collection[str]
) -> tuple[str, bool, list[tuple] | None]:
    """Render ``turns`` and return ``(formatted, rewrites_history, spans)``."""
    output, spans = locate_turns(template, turns)
    if spans is None:
        return output, True, None
    return (
        output,
        False,
        [
            (turn.role, *span, turn.role in loss_roles)
            for turn, span in zip(turns, spans, strict=True)
        ],
    )


def _assign_conversation_parts(turns: DataFrame, window: int) -> DataFrame:
    """Add a ``part`` index and an ``is_whole`` flag, which is true for conversations of at most ``window`` rows.

    Rows are counted per range of turn numbers to avoid ranking a whole conversation in one task. Each range
    is assigned to a part by the rank of its first row.
    """
    bucketed_df = turns.withColumn(
        "range",
        coalesce(
            integer_divide(col("turn").cast("long"), window), lit(_MAX_RANGE_INDEX)
        ),
    )
    conversation_window = Window.partitionBy("conv_id")
    rank = F.sum("count").over(conversation_window.orderBy("range")) - col("count")
    long_parts_df = (
        bucketed_df.groupBy("conv_id", "range")
        .count()
        .withColumns(
            {
                "part": integer_divide(rank, window),
                "total": F.sum("count").over(conversation_window),
            }
        )
        .filter(col("total") > window)
        .select(
            col("conv_id").alias("long_id"), col("range").alias("long_range"), "part"
        )
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id")) & (
        col("range") == col("long_range")
    )
    return bucketed_df.join(
        materialize(long_parts_df, "parts"), join_condition, "left"
    ).select(
        *turns.columns,
        coalesce("part", lit(0)).alias("part"),
        isnull("part").alias("is_whole"),
    )


def format_conversations(
    turns: DataFrame,
    template: Template = render_chatml,
    loss_roles: Collection[str] = ("assistant",),
    window: int = 512,
) -> DataFrame:
    """Format conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has the ``formatted`` text and its ``spans``, one per turn: ``role``, the fields of
    :class:`Span`, and a ``loss`` flag marking text included in the loss mask. If ``rewrites_history`` is true,
    ``spans`` is null.

    A template may depend on any earlier turn, so each conversation is rendered from its full prefixes in a single
    task, producing one row with ``is_whole`` set. This is quadratic in the number of turns. Only
    :func:`render_chatml` is known to render turns independently. With it, conversations longer than ``window``
    rows are split by ``part`` for parallel processing, and every ``window`` rows of a part start a new ``piece``.
    Concatenating them in ``part`` and ``piece`` order reproduces the full output exactly.

    Rows are ordered by turn (nulls last), then role and text. Duplicates are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    is_splittable = template is render_chatml

    def format_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part, is_whole), group in groupby(rows, key=itemgetter(0, 1, 2)):
            turn_iter = (Turn(role, text) for *_, role, text in group)
            piece = 0
            while batch := list(islice(turn_iter, window if is_splittable else None)):
                yield conv_id, part, piece, is_whole, *_format_piece(
                    template, batch, loss_roles
                )
                piece += 1

    input_df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    unsplit_columns = {"part": lit(0), "is_whole": lit(True)}
    parts_df = (
        _assign_conversation_parts(input_df, window)
        if is_splittable
        else input_df.withColumns(unsplit_columns)
    )
    sort_keys = ["conv_id", "part", asc_nulls_last("turn"), "role", "text"]
    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(*sort_keys)
    return map_rows(
        sorted_df.select("conv_id", "part", "is_whole", "role", "text"),
        format_parts,
        _FORMATTED_SCHEMA,
    )


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, key=itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in pieces:
            turns = parse_chatml(formatted)
            loss_text = "".join(
                unescape(formatted[s["text_start"] : s["text_end"]])
                for s in spans
                if s["loss"]
            )
            turns_digest.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars


def audit_chatml(df: DataFrame) -> DataFrame:
    """Parse formatted ChatML and compute per-conversation digests of the turns and of the text in the loss mask.

    Only conversations split across multiple rows are shuffled, and those are hashed incrementally.
    """
    split_df = df.filter(~col("is_whole")).repartition("conv_id")
    ordered_df = df.filter("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "part", "piece")
    )
    return map_rows(
        ordered_df.select("conv_id", "formatted", "spans"),
        _digest_conversations,
        _DIGEST_SCHEMA,
    )
