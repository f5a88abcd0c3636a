"""Fallback parsing for valid JSON that exceeds Spark's limits on nesting depth or field name length.

Input is validated by collapsing its innermost containers until one value remains, and objects are split
on top-level commas. Both steps are slow and intended only for the rare records that Spark's parser rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from ledgerflow.functions.binding import let, running_totals

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# Shorter input cannot hit any of the parser's limits.
MIN_OVERSIZED_LENGTH = 1000

_STRICT_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = f"true|false|null|{NUMBER_PATTERN}"
_INNERMOST_CONTAINER_PATTERN = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"
# These control characters are safe delimiters because valid JSON never contains them unescaped.
_NEXT_MEMBER = "\x01"
_VALUE = "\x02"
_NEXT_ELEMENT = "\x03"


def tokenize_strict_json(text: Column) -> Column:
    """Tokenize a JSON string. Return null unless it is exactly one strictly valid JSON value."""

    def classify_token(token: Column) -> Column:
        return (
            when(token.isin(*"[]{},:"), token)
            .when(token.rlike(rf"\A{_STRICT_STRING_PATTERN}\z"), "s")
            .when(token.rlike(rf"\A(?:{_SCALAR_PATTERN})\z"), "v")
            .otherwise("?")
        )

    def validate_tokens(tokens: Column) -> Column:
        symbols = array_join(transform(tokens, classify_token), "")
        open_brackets = F.filter(tokens, lambda t: t.isin(*"[{"))
        collapsed = aggregate(
            open_brackets,
            symbols,
            lambda acc, _: regexp_replace(acc, _INNERMOST_CONTAINER_PATTERN, "v"),
        )
        return when(collapsed.isin("s", "v"), tokens)

    # On a lexical error, the last alternative captures the remaining input as one invalid token.
    token_pattern = (
        rf"{_STRICT_STRING_PATTERN}|{_SCALAR_PATTERN}|[\[\]{{}},:]|[^ \t\r\n](?s:.*)"
    )
    return let(regexp_extract_all(text, lit(token_pattern), 0), validate_tokens)


def top_level_members(tokens: Column) -> Column:
    """Split a non-empty object's tokens into members, each with raw JSON ``name`` and ``text``, and a ``size``."""

    def get_depth_delta(token: Column) -> Column:
        return when(token.isin(*"[{"), 1).when(token.isin(*"]}"), -1).otherwise(0)

    def replace_delimiter(token: Column, depth: Column) -> Column:
        return (
            when((depth == 1) & (token == ","), _NEXT_MEMBER)
            .when((depth == 1) & (token == ":"), _VALUE)
            .when((depth == 2) & (token == ","), _NEXT_ELEMENT)
            .otherwise(token)
        )

    def parse_member(member: Column) -> Column:
        name, value = (substring_index(member, _VALUE, side) for side in (1, -1))
        elements = split(value, _NEXT_ELEMENT)
        return struct(
            name.alias("name"),
            array_join(elements, ",").alias("text"),
            size(elements).alias("size"),
        )

    delimited = zip_with(
        tokens, running_totals(transform(tokens, get_depth_delta)), replace_delimiter
    )
    return transform(
        split(array_join(F.slice(delimited, 2, size(tokens) - 2), ""), _NEXT_MEMBER),
        parse_member,
    )
