"""Test reading sorted rows by position range."""

import pytest
from pyspark.sql.functions import col

from ledgerflow.operators import ordering
from ledgerflow.operators.ordering import POSITION_COL, NumberedRows, SortedRows
from tests.support import create_df, rows, settings


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    monkeypatch.setattr(ordering, "_LEAST_ROWS_PER_FILE", 1)
    monkeypatch.setattr(ordering, "_USUAL_ROWS_PER_FILE", 10)


def test_range_read_returns_expected_rows_and_prunes_files(spark):
    unsorted_df = spark.range(120).select((col("id") * 7 % 120).alias("n"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        sorted_rows = SortedRows.store(unsorted_df, ["n"], 120)
    second_start, third_start = sorted_rows.starts[1:3]
    for start, stop, file_count in [
        (0, 1, 1),
        (second_start, third_start, 1),
        (second_start - 1, third_start + 1, 3),
        (119, 500, 1),
        (0, 120, 12),
    ]:
        range_df = sorted_rows.between(start, stop)
        assert rows(range_df, "n", POSITION_COL) == [
            (n, n) for n in range(120)[start:stop]
        ]
        assert len(range_df.inputFiles()) == file_count


def test_duplicates_and_nulls_get_unique_positions(spark):
    values = [None] * 3 + [1] * 40 + list(range(2, 9))
    sorted_rows = SortedRows.store(
        create_df(spark, "n int", [(n,) for n in reversed(values)]), ["n"], len(values)
    )
    actual = [
        row
        for start in range(0, 50, 20)
        for row in rows(sorted_rows.between(start, start + 20), POSITION_COL, "n")
    ]
    assert actual == list(enumerate(values))


def create_numbered_rows(spark, values):
    return NumberedRows.find(
        create_df(spark, "n long", [(n,) for n in values]).coalesce(1), "n"
    )


@pytest.mark.parametrize(
    "values",
    [
        [
            -(2**63),
            *range(50, 70),
            *range(2**63 - 9, 2**63),
            *range(-3, 4),
            *range(70, 75),
            1000,
        ],
        [run * 10 + offset for run in range(256, 0, -1) for offset in range(2)],
    ],
    ids=["extremes", "most_runs"],
)
def test_positions_from_contiguous_ranges_match_sort_order(spark, values):
    numbered_rows = create_numbered_rows(spark, values)
    expected = list(enumerate(sorted(values)))
    assert numbered_rows.count == len(values)
    for start, stop in [(0, 1), (1, 8), (7, 29), (30, 600), (0, 600)]:
        assert (
            rows(numbered_rows.between(start, stop), POSITION_COL, "n")
            == expected[start:stop]
        )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, None],
        [1, 2, 3, 3, 4],
        [1, 9, 3],
        range(0, 600, 2),
        [*range(5000), *range(6000, 6600, 2)],
    ],
    ids=["null", "repeat", "hole", "scattered", "scattered_late"],
)
def test_find_returns_none_when_positions_require_a_sort(spark, values):
    assert create_numbered_rows(spark, values) is None
