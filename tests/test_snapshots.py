"""Tests for snapshot diffs, incremental star schema refresh and account history. All customer data is synthetic."""

from datetime import date, datetime

import pytest
from ledgerflow.plans import star
from ledgerflow.plans.snapshots import (
    AccountHistory,
    compare_snapshots,
    refresh_star_incrementally,
)
from tests.support import T0, create_bank, create_df, rows, table

JANUARY = datetime(2024, 1, 5)
EVENTS = [(102, "atm"), (102, "atm"), (105, "web_browser")]


@pytest.fixture
def earlier(spark):
    transactions = [
        (100, 10, None, 1, JANUARY),
        (101, 10, None, 2, datetime(2023, 5, 1)),
        (102, 20, None, 3, T0),
    ]
    transactions += [
        (103, 30, None, 4, T0),
        (104, 40, None, 5, T0),
        (106, 20, None, 6, T0),
    ]
    return create_bank(
        spark,
        [(1, "Ana"), (2, "Bo")],
        [(10, 1), (20, 1), (30, 2)],
        transactions,
        EVENTS,
    )


@pytest.fixture
def later(spark):
    transactions = [
        (100, 10, None, 1, JANUARY),
        (102, 20, None, 3, T0),
        (103, 30, None, 4, T0),
        (104, 40, None, 5, T0),
    ]
    transactions += [(105, 10, None, 9, datetime(2025, 7, 2)), (106, 20, None, 7, None)]
    return create_bank(
        spark,
        [(1, "ana"), (3, "Cy")],
        [(10, 1, "savings"), (20, 3), (40, 3)],
        transactions,
        EVENTS,
    )


def collect_tables(tables):
    return [rows(df) for df in tables]


def test_compare_snapshots_uses_exact_null_safe_equality(spark):
    schema = "id int, a string, b string"
    before_df = create_df(
        spark,
        schema,
        [(1, "é", None), (2, "x", ""), (3, "same", None), (4, None, None)],
    )
    after_df = create_df(
        spark,
        schema,
        [(1, "e\N{COMBINING ACUTE ACCENT}", None), (2, "x ", None), (3, "same"), (5,)],
    )
    assert rows(
        compare_snapshots(before_df, after_df, "id"),
        "id",
        "change_kind",
        "changed_columns",
    ) == [
        (1, "updated", ["a"]),
        (2, "updated", ["a", "b"]),
        (4, "deleted", None),
        (5, "inserted", None),
    ]


def test_reinserted_account_continues_version_numbering(spark, tmp_path):
    history = AccountHistory(spark, str(tmp_path))
    days = [date(2025, 7, day) for day in (1, 2, 3)]
    snapshots = [[(1, 7), (2, 7)], [(2, 8)], [(1, 7), (2, 8)], [(1, 7), (2, 8)]]
    for accounts, day in zip(snapshots, [*days, days[-1]], strict=True):
        history.load(table(spark, "bank_accounts", accounts), day)

    assert rows(
        history.read(),
        "account_key",
        "version_no",
        "customer_key",
        "valid_from",
        "valid_to",
    ) == [
        (1, 1, 7, days[0], days[1]),
        (1, 2, 7, days[2], None),
        (2, 1, 7, days[0], days[1]),
        (2, 2, 8, days[1], None),
    ]
    with pytest.raises(ValueError, match="later than"):
        history.load(table(spark, "bank_accounts", []), days[1])
