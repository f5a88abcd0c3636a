"""Strict, schemaless JSON parsing built on Spark's ``variant`` type.

``from_json`` cannot distinguish a missing field from a null one and accepts ``"700"`` as a number. A variant
preserves those distinctions, but Spark's parser has three limitations that :func:`with_json` works around: it
ignores trailing content after the first value, it rounds numbers with an exponent or over 38 digits to doubles,
and it rejects very deep nesting and very long field names.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    instr,
    json_object_keys,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    rtrim,
    schema_of_variant,
    struct,
    substr,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from ledgerflow.functions.binding import let
from ledgerflow.functions.oversized_json import (
    MIN_OVERSIZED_LENGTH,
    NUMBER_PATTERN,
    top_level_members,
    tokenize_strict_json,
)
from ledgerflow.schemas import DOUBLE, HIGH_PRECISION_DECIMAL, BOOLEAN, ID, TEXT

# A number too wide for a variant is encoded as {"<this key>": "<digits>"}. The key is randomly generated
# for each run and never appears in output, so a producer cannot spoof a number with an object.
_WIDE_NUMBER_KEY = f"number{secrets.token_hex(16)}"
# Likewise, a value that exceeds the parser's size limits is encoded as {"<this key>": "<raw JSON>", "size": n}.
_RAW_JSON_KEY = f"opaque{secrets.token_hex(16)}"
_WIDE_NUMBER_PREFIX_PATTERN = r"-?(?:[\d.]{39}|[\d.]++[eE])"
_WIDE_NUMBER_PATTERN = rf"(?={_WIDE_NUMBER_PREFIX_PATTERN}){NUMBER_PATTERN}"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Maps the first three letters of a variant's schema to its JSON type name.
_TYPE_NAMES = """map(
    'OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'BOO', 'boolean', 'VOI', 'null'
)"""


def with_json(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse ``text_column`` as RFC 8259 JSON into ``output_column``, which is SQL null for invalid input.

    For duplicate keys the last value wins; this setting is enabled for the whole session. A top-level field whose
    value exceeds the parser's limits keeps its type, size and raw text, but its nested values cannot be accessed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The text is a single complete value if and only if its checksum is the second element of `[text, checksum]`.
    checksum = xxhash64(text_column)
    framed_text = concat(
        lit("["), col(text_column), lit(","), checksum.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(
        "_framed", try_parse_json(_wrap_wide_numbers(framed_text))
    )
    is_complete = try_variant_get("_framed", "$[1]", "bigint") == checksum
    value = when(is_complete, variant_get("_framed", "$[0]", "variant")).when(
        octet_length(text_column) >= MIN_OVERSIZED_LENGTH, _parse_oversized(text_column)
    )
    # Without the explode, Spark would inline the expression into each downstream filter and re-parse the text.
    return parsed_df.withColumn("_boxed", array(value)).select(
        *df.columns, explode_outer("_boxed").alias(output_column)
    )


def _wrap_wide_numbers(text: Column) -> Column:
    next_wide_number_pattern = rf'\G((?:{_STRING_PATTERN}|(?!{_WIDE_NUMBER_PATTERN})[^"])*+)({_WIDE_NUMBER_PATTERN})'
    wrapped = regexp_replace(
        text, next_wide_number_pattern, f'$1{{"{_WIDE_NUMBER_KEY}":"$2"}}'
    )
    return when(
        text.rlike(rf"[:,\[]\s*+{_WIDE_NUMBER_PREFIX_PATTERN}"), wrapped
    ).otherwise(text)


@cache
def _parse_oversized(text_column: str) -> Column:
    def wrap_raw_json(text: Column, size: Column) -> Column:
        return to_variant_object(struct(text.alias(_RAW_JSON_KEY), size.alias("size")))

    def parse_member(member: Column) -> Column:
        parsed = try_parse_json(
            _wrap_wide_numbers(concat(lit("["), member["text"], lit("]")))
        )
        value = coalesce(
            variant_get(parsed, "$[0]", "variant"),
            wrap_raw_json(member["text"], member["size"]),
        )
        return struct(
            try_parse_json(member["name"]).cast(TEXT).alias("name"),
            value.alias("value"),
        )

    def deduplicate_by_name(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: array_position(entries["name"], entry["name"]) == i + 1,
        )

    def build_variant(tokens: Column) -> Column:
        entries = let(
            reverse(transform(top_level_members(tokens), parse_member)),
            deduplicate_by_name,
        )
        as_object = when(tokens[0] == "{", to_variant_object(map_from_entries(entries)))
        return as_object.when(
            tokens[0] == "[",
            wrap_raw_json(array_join(tokens, ""), lit(None).cast("int")),
        )

    return let(tokenize_strict_json(col(text_column)), build_variant)


def _get_raw_json(value: Column) -> Column:
    return variant_get(value, f"$['{_RAW_JSON_KEY}']", "string")


def _is_placeholder(value: Column) -> Column:
    return _get_wide_number_text(value).isNotNull() | _get_raw_json(value).isNotNull()


def _get_wide_number_text(value: Column) -> Column:
    return variant_get(value, f"$['{_WIDE_NUMBER_KEY}']", "string")


def _is_narrow_number(value: Column) -> Column:
    return schema_of_variant(value).substr(1, 3).isin("BIG", "DEC")


def json_type(value: Column) -> Column:
    """Return the JSON type (object, array, string, number, boolean or null), or SQL null for a missing value."""
    schema_type = expr(_TYPE_NAMES)[schema_of_variant(value).substr(1, 3)]
    placeholder_type = when(_get_wide_number_text(value).isNotNull(), "number").when(
        _get_raw_json(value).startswith("["), "array"
    )
    return placeholder_type.otherwise(schema_type)


def is_json_object(value: Column) -> Column:
    """Check whether a value is an object. Unlike :func:`json_type`, this does not traverse its contents."""
    return value.try_cast("struct<>").isNotNull() & ~_is_placeholder(value)


def json_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or SQL null if the field is missing."""
    return variant_get(value, f"$['{name}']", "variant")


def json_entries(value: Column) -> Column:
    """Return an object's fields as a map of variants, or null if the value is not an object."""
    return when(~_is_placeholder(value), value.try_cast("map<string,variant>"))


def json_size(value: Column) -> Column:
    """Return the number of array elements or object fields, or null for any other type."""
    parsed_size = array_size(
        coalesce(value.try_cast("array<variant>"), map_values(json_entries(value)))
    )
    return when(_get_raw_json(value).isNull(), parsed_size).otherwise(
        try_variant_get(value, "$.size", "int")
    )


def json_string(value: Column, name: str) -> Column:
    """Return the unescaped text of an object's field, or null if the field is not a JSON string."""
    return json_as(value, TEXT, f"$['{name}']")


def json_decimal(value: Column) -> Column:
    """Convert a JSON number to a decimal with scale 18. Return null for magnitudes >= 1e20 and for other types."""
    number_text = _get_wide_number_text(value)
    # Rescaling a number such as 1e-999999999 digit by digit would stall the task.
    safe_text = when(F.abs(number_text.try_cast("double")) < 1e-19, "0").otherwise(
        number_text
    )
    return when(
        _is_narrow_number(value), value.try_cast(HIGH_PRECISION_DECIMAL)
    ).otherwise(safe_text.try_cast(HIGH_PRECISION_DECIMAL))


def json_as(value: Column, data_type: DataType, path: str = "$") -> Column:
    """Extract the value at a JSON path as ``data_type``. A type mismatch nulls only the affected field or element."""
    path_value = value if path == "$" else variant_get(value, path, "variant")
    if data_type == TEXT:
        # Strings are the only JSON type that can be read as binary, which is much cheaper than checking the schema.
        return try_variant_get(value, path, "binary").cast(TEXT)
    if data_type in (ID, BOOLEAN):
        type_name = data_type.simpleString()
        return when(
            schema_of_variant(path_value) == type_name.upper(),
            variant_get(value, path, type_name),
        )
    if data_type == DOUBLE:
        number_text = when(
            _is_narrow_number(path_value), variant_get(value, path, "string")
        ).otherwise(_get_wide_number_text(path_value))
        return number_text.try_cast("double")
    if isinstance(data_type, DecimalType):
        return json_decimal(path_value).try_cast(data_type)
    if isinstance(data_type, ArrayType):
        return transform(
            path_value.try_cast("array<variant>"),
            lambda item: json_as(item, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        members = [
            json_as(value, field.dataType, f"{path}['{field.name}']").alias(field.name)
            for field in data_type
        ]
        return when(is_json_object(path_value), struct(*members))
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")


def json_with_fields(
    text: Column, value: Column, fields: Mapping[str, Column]
) -> Column:
    """Return a JSON object's text with scalar ``fields`` added or replaced, preserving numeric precision.

    ``value`` is the parsed ``text``. It is only re-serialized when needed to avoid a duplicate key;
    usually the new fields are spliced directly into the text, which is several times faster.
    """

    def serialize_member(entry: Column) -> Column:
        value_json = coalesce(_get_raw_json(entry["value"]), to_json(entry["value"]))
        return concat(to_json(entry["key"].cast("variant")), lit(":"), value_json)

    new_entries = map_from_arrays(
        lit(list(fields)), array(*[field.cast("variant") for field in fields.values()])
    )
    unchanged_entries = map_filter(
        json_entries(value), lambda name, _: ~name.isin(*fields)
    )
    members = array_join(
        transform(
            map_entries(map_concat(unchanged_entries, new_entries)), serialize_member
        ),
        ",",
    )
    reserialized = regexp_replace(
        concat(lit("{"), members, lit("}")),
        rf'\{{"{_WIDE_NUMBER_KEY}":"({NUMBER_PATTERN})"\}}',
        "$1",
    )

    new_fields_json = to_json(
        struct(*[field.alias(name) for name, field in fields.items()]),
        {"ignoreNullFields": "false"},
    )
    spliced = concat(
        rtrim(new_fields_json, lit("}")), lit(","), substr(text, instr(text, "{") + 1)
    )

    def can_splice(existing_keys: Column) -> Column:
        return (F.size(existing_keys) > 0) & (
            F.size(array_except(existing_keys, lit(list(fields))))
            == F.size(existing_keys)
        )

    return when(exists(array(json_object_keys(text)), can_splice), spliced).otherwise(
        reserialized
    )
