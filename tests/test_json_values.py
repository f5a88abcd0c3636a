"""Test strict JSON parsing against Python's parser. All inputs, including malformed ones, are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from ledgerflow.functions import json_values
from ledgerflow.schemas import DATE
from tests.support import parse_strict_json, create_df, rows

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


def evaluate_json_expression(spark, texts, expression):
    parsed = json_values.with_json(
        create_df(spark, "id int, text string", enumerate(texts)), "text", "value"
    )
    return [result for _, result in rows(parsed.select("id", expression(col("value"))))]


def get_reference_json_type(text):
    try:
        return TYPE_NAMES[type(parse_strict_json(text))]
    except ValueError:
        return None


def test_only_complete_strict_json_is_parsed(spark):
    texts = [
        '{"a": 1} x',
        "{}{}",
        "{},1",
        "{}]",
        "1,2",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": +1e4}',
    ]
    texts += [
        "{1e4: 2}",
        '{"a": 1.e4}',
        '{"a": 1e4e4}',
        '{"a": "\t"}',
        "{} // note",
        "",
        " ",
        "null",
        " {}\n",
        "1e4",
    ]
    assert evaluate_json_expression(spark, texts, json_values.json_type) == [
        get_reference_json_type(text) for text in texts
    ]
    assert evaluate_json_expression(spark, [None], json_values.json_type) == [None]


def test_json_type_matches_python_parser_on_fuzzed_input(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(4000):
        characters = list(
            r'{"a": [1e4, -0.5, "x\":1e4,\\"], "b": {"c": 2.5E-3, "d": null}, "e": true}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 2)] = rng.choice(
                ['"', "\\", ",", "}", "]", "e", "0", "-", ".", ""]
            )
        texts.append("".join(characters))
    assert evaluate_json_expression(spark, texts, json_values.json_type) == [
        get_reference_json_type(text) for text in texts
    ]


def test_json_decimal_preserves_precision_across_notations(spark):
    cases = {
        "1e4": "10000",
        "1.2345678901234567890123e3": "1234.567890123456789012",
        "0." + "3" * 60: "0.333333333333333333",
        "99999999999999999999": "99999999999999999999",
        "5e-19": "1e-18",
        "1e-999999999": "0",
        "0e999": "0",
        "1e20": None,
        "1e999999999": None,
        '"700"': None,
        "true": None,
    }
    assert evaluate_json_expression(spark, cases, json_values.json_decimal) == [
        text and Decimal(text) for text in cases.values()
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = StructType.fromDDL(
        "id bigint, on boolean, at struct<x:double,tags:array<string>>, fee decimal(4,1)"
    )
    texts = [
        '{"id": 1, "id": 12, "ID": 5, "on": true, "at": {"x": 25e-2, "tags": ["a", 3]}, "fee": 0.25}',
        '{"id": "12", "on": 1, "at": {"x": "1", "tags": "a"}, "fee": 1e9}',
        '{"id": 12.0, "at": 1e4}',
        "[]",
    ]
    assert evaluate_json_expression(
        spark, texts, lambda value: json_values.json_as(value, schema)
    ) == [
        {
            "id": 12,
            "on": True,
            "at": {"x": 0.25, "tags": ["a", None]},
            "fee": Decimal("0.3"),
        },
        {"id": None, "on": None, "at": {"x": None, "tags": None}, "fee": None},
        {"id": None, "on": None, "at": None, "fee": None},
        None,
    ]
    with pytest.raises(TypeError, match="date"):
        json_values.json_as(col("value"), DATE)


def test_json_string_reads_only_string_values(spark):
    strings = ['""', '"7"', '"true"', '"é\\u0000\\n\\ud83d\\ude00"']
    non_strings = ["7", "0.5", "1e4", "9" * 30, "true", "null", '["a"]', '{"a": "b"}']
    texts = [f'{{"a": {value}}}' for value in strings + non_strings]
    actual = evaluate_json_expression(
        spark, texts, lambda value: json_values.json_string(value, "a")
    )
    assert actual == [*map(json.loads, strings), *[None] * len(non_strings)]


def add_json_field(spark, texts):
    return evaluate_json_expression(
        spark,
        texts,
        lambda value: json_values.json_with_fields(col("text"), value, {"s": lit("}")}),
    )


def test_setting_a_field_preserves_precision_and_deduplicates_keys(spark):
    high_precision_fields = (
        '"n": [1e400, 0.' + "7" * 50 + ', {"m": -1.0000000000000000001E+2}], "t": "1e4"'
    )
    long_text = '"memo": "' + r"\"x" * 30_000 + '", "n": 1e4'
    texts = [
        "{}",
        ' \n{ "s": 1 }',
        f"{{{high_precision_fields}}}",
        f'{{"s": 1, {high_precision_fields}}}',
        f'{{"n": 1, {high_precision_fields}}}',
        f'{{"s": 1, {long_text}}}',
    ]
    for text, result in zip(texts, add_json_field(spark, texts), strict=True):
        assert parse_strict_json(result) == {**parse_strict_json(text), "s": "}"}
        names = [name for name, _ in json.loads(result, object_pairs_hook=list)]
        assert len(names) == len(set(names))


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=6,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    objects=st.lists(
        st.dictionaries(st.just("s") | st.text(), VALUES, max_size=4),
        min_size=20,
        max_size=30,
    )
)
def test_setting_a_field_preserves_other_fields(spark, objects):
    texts = [json.dumps(value) for value in objects]
    assert [parse_strict_json(text) for text in add_json_field(spark, texts)] == [
        {**parse_strict_json(text), "s": "}"} for text in texts
    ]


DEEPLY_NESTED_JSON = "[" * 1100 + '{"a,b": 1e400}' + "]" * 1099 + ", 2]"
LONG_NAME = "n" * 55_000


def test_json_exceeding_parser_limits_is_validated_by_syntax_only(spark):
    valid = {
        DEEPLY_NESTED_JSON: "array",
        f'{{"x": {DEEPLY_NESTED_JSON}}}': "object",
        f'{{"{LONG_NAME}": 1}}': "object",
    }
    invalid_values = [
        "01",
        "1 2",
        "tru",
        "'a'",
        '"\t"',
        r'"\x"',
        '"open',
        "[1,]",
        "[1}",
        '{"a"}',
        "{1: 2}",
        "s",
        "",
    ]
    malformed = [
        f'{{"x": {DEEPLY_NESTED_JSON}, "y": {value}}}' for value in invalid_values
    ] + [DEEPLY_NESTED_JSON[:-1], DEEPLY_NESTED_JSON + "]", DEEPLY_NESTED_JSON * 2]
    assert evaluate_json_expression(
        spark, [*valid, *malformed], json_values.json_type
    ) == [*valid.values(), *[None] * len(malformed)]


def test_object_with_oversized_fields_is_read_and_rewritten_without_data_loss(spark):
    text = f'{{"n": 1, "s": 0, "x": {DEEPLY_NESTED_JSON}, "{LONG_NAME}": {{"{LONG_NAME}": true}}, "\\u006e": 25e-1}}'

    def describe_fields(value):
        nested = json_values.json_field(value, "x")
        number = json_values.json_field(value, "n")
        return struct(
            json_values.json_type(nested),
            json_values.json_size(nested),
            json_values.json_decimal(number),
        )

    assert [
        list(fields.values())
        for fields in evaluate_json_expression(spark, [text], describe_fields)
    ] == [["array", 2, Decimal("2.5")]]
    preserved_fields = f'"n":25e-1,"{LONG_NAME}":{{"{LONG_NAME}":true}},"x":{DEEPLY_NESTED_JSON.replace(" ", "")}'
    assert add_json_field(spark, [text]) == [f'{{{preserved_fields},"s":"}}"}}']
