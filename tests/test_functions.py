"""Tests for the datetime, numeric and tier column expressions."""

import math
import random
import struct
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerflow.functions import numbers, times
from ledgerflow.functions.tiers import Tiers, amount_category
from ledgerflow.schemas import MONEY
from tests.support import T0, evaluate, create_df, rows, settings


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Kiritimati"]
)
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    timestamps = [
        T0,
        datetime(2024, 2, 29, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 1, 1),
    ]
    iso_strings = [ts.isoformat(timespec="microseconds") for ts in timestamps]

    def evaluate_ntz(expression):
        return evaluate(spark, "timestamp_ntz", timestamps, expression)

    def evaluate_instant(expression):
        return evaluate(
            spark,
            "string",
            iso_strings,
            lambda text: expression(times.parse_iso_instant(text)),
        )

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_ntz(times.epoch_micros) == [
            times.to_micros(ts - datetime(1970, 1, 1)) for ts in timestamps
        ]
        assert evaluate_ntz(times.hour_start) == [
            ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
        ]
        assert evaluate_ntz(times.month_start) == [
            ts.date().replace(day=1) for ts in timestamps
        ]
        assert evaluate_instant(times.utc_clock_time) == timestamps
        assert evaluate_instant(times.iso_text) == iso_strings


def test_builds_date_keys_and_extracts_month_and_year(spark):
    assert evaluate(spark, "date", [date(2024, 2, 29), None], times.date_key) == [
        20240229,
        None,
    ]
    assert evaluate(spark, "int", [20241231, None], times.month_of_key) == [
        date(2024, 12, 1),
        None,
    ]
    assert evaluate(spark, "int", [20241231], times.year_of_key) == [2024]


def test_period_start_rounds_down_before_and_after_epoch(spark):
    starts = evaluate(
        spark,
        "bigint",
        [-1, 0, 999_999],
        lambda ts: times.period_start(ts, timedelta(seconds=1)),
    )
    assert starts == [-1_000_000, 0, 0]


def test_iso_timestamps_are_parsed_strictly(spark):
    valid = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.0Z",
        "2024-03-10T08:00:00+05:30",
        "2024-03-09T21:30:00-05:00",
    ]
    invalid = [
        "2024-03-10 02:30:00",
        "2024-03-10",
        "2023-02-29T00:00:00",
        "2024-03-10T24:00:00",
        "0000-01-01T00:00:00",
    ]
    invalid += [
        "2024-03-10T02:30:00.1234567",
        "2024-03-10T02:30:00\n",
        " 2024-03-10T02:30:00",
        "now",
        "",
        None,
    ]
    assert evaluate(spark, "string", valid + invalid, times.parse_iso_instant) == [
        T0
    ] * len(valid) + [None] * len(invalid)


def test_parse_plain_time_allows_spaces_and_rejects_time_zone(spark):
    valid = ["2024-03-10 02:30:00", "  2024-03-10T02:30:00.000 "]
    invalid = [
        "2024-03-10 02:30:00Z",
        "\t2024-03-10 02:30:00",
        "2024-3-10 02:30:00",
        "2024-03-10 02:30:60",
        "",
    ]
    assert evaluate(spark, "string", valid + invalid, times.parse_plain_time) == [
        T0
    ] * len(valid) + [None] * len(invalid)


def test_plain_decimals_round_half_away_from_zero(spark):
    valid = {
        " +1.005 ": "1.01",
        "-2.675": "-2.68",
        "0.004" + "9" * 60: "0",
        "0" * 50 + "7": "7",
    }
    invalid = ["9999999999.995", "1e3", ".5", "5.", "1,5", "٣", "5\n", ""]
    parsed = evaluate(
        spark,
        "string",
        [*valid, *invalid],
        lambda text: numbers.parse_plain_decimal(text, MONEY),
    )
    assert parsed == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_converts_floats_to_shortest_decimal(spark):
    rng = random.Random(1)
    floats = [
        0.1,
        0.1 + 0.2,
        2.82879384806159e17,
        5e-19,
        4.9e-19,
        -0.0,
        1e20,
        math.nan,
        -math.inf,
    ]
    floats += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 21) for _ in range(5000)]
    floats += [2.0**power for power in range(-70, 70)] + list(
        struct.unpack("200d", rng.randbytes(1600))
    )

    def to_shortest_decimal(value):
        return Decimal(repr(value)).quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(prec=38)
        )

    expected = [
        to_shortest_decimal(value) if abs(value) < 1e20 else None for value in floats
    ]
    assert evaluate(spark, "double", floats, numbers.shortest_decimal) == expected


NESTED_SCHEMA = "id int, `a.b` float, text string, deep struct<m:map<string,array<struct<x:double,s:string>>>>"


def test_converts_nested_floats_and_preserves_other_values(spark):
    records = [
        (
            1,
            0.1,
            "0.1",
            {"m": [("k", [{"x": 2.25, "s": "1.5"}, None, {"x": None, "s": None}])]},
        ),
        (2,),
    ]
    converted_df = numbers.convert_floats(create_df(spark, NESTED_SCHEMA, records))
    assert converted_df.columns == ["id", "a.b", "text", "deep"]
    assert rows(converted_df) == [
        (
            1,
            Decimal("0.1"),
            "0.1",
            {
                "m": [
                    (
                        "k",
                        [
                            {"x": Decimal("2.25"), "s": "1.5"},
                            None,
                            {"x": None, "s": None},
                        ],
                    )
                ]
            },
        ),
        (2, None, None, None),
    ]


def test_detects_non_finite_floats_at_any_depth(spark):
    records = [
        (1, math.nan),
        (2, 1.0, "NaN", {"m": [("k", [None, {"x": -math.inf}])]}),
        (3, 1.0, "NaN", {"m": []}),
        (4,),
    ]
    nested_df = create_df(spark, NESTED_SCHEMA, records)
    result_df = nested_df.select("id", F.struct("*").alias("row")).select(
        "id", numbers.has_non_finite(col("row"), nested_df.schema)
    )
    assert rows(result_df) == [(1, True), (2, True), (3, False), (4, False)]


@pytest.mark.parametrize(
    ("tiers", "standard", "medium", "high"),
    [
        (
            Tiers(),
            [None, "-1", "0", "500"],
            ["500.001", "9956.61", "10000"],
            ["10000.01", "24988.56"],
        ),
        (
            Tiers(1000, 100, inclusive=True),
            [None, "99.99"],
            ["100", "999.999"],
            ["1000"],
        ),
    ],
)
def test_tier_boundaries(spark, tiers, standard, medium, high):
    amounts = [text and Decimal(text) for text in standard + medium + high]
    expected = (
        ["standard_value"] * len(standard)
        + ["medium_value"] * len(medium)
        + ["high_value"] * len(high)
    )
    assert (
        evaluate(
            spark,
            "decimal(38,18)",
            amounts,
            lambda amount: amount_category(amount, tiers),
        )
        == expected
    )


def test_tiers_reject_medium_threshold_above_high():
    with pytest.raises(ValueError, match="medium threshold"):
        Tiers(high=1, medium=2)
