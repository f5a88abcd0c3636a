"""Tests for star schema builds, refreshes and merges. All customer data is synthetic."""

import csv
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from ledgerflow.analytics.reports import customer_totals
from ledgerflow.plans import merges, queries, star
from ledgerflow.sources import catalog
from ledgerflow.sources.files import overwrite_parquet
from tests.support import (
    T0,
    create_bank,
    rows,
    collect_sql_rows,
    run_with_write_failures,
    table,
)

CUSTOMERS = [
    (1, "Ana", "ana@x.example", "555-01", "1 Elm St"),
    (2, "Ana", "ana@x.example", "555-02", "2 Oak St"),
    (3, "Bo", "bo@x.example"),
    (4, "Idle", "idle@x.example"),
]
ACCOUNTS = [(10, 1), (20, 2), (30, 3), (40, 404)]
TRANSACTIONS = [
    (100, 10, "deposit", 10, datetime(2024, 2, 29)),
    (101, 20, "withdrawal", 4, datetime(2024, 2, 29, 23, 59, 59, 999999)),
    (102, 30, "transfer", 50, T0),
    (103, 40, "deposit", 7, None),
    (104, 404, "deposit", 9, datetime(2025, 1, 1)),
    (105, None, "deposit", 9, T0),
]
EVENTS = [
    (102, "atm", None, None, 0.5),
    (102, "atm", None, None, 0.5),
    (404, "atm"),
    (None, "atm"),
]


@pytest.fixture
def sources(spark):
    return create_bank(spark, CUSTOMERS, ACCOUNTS, TRANSACTIONS, EVENTS)


def test_fact_table_drops_unknown_accounts_and_fans_out_per_event(sources):
    assert rows(star.build_star_schema(sources).fact_transactions) == [
        (100, 20240229, 10, 1, 10, "deposit", None, None),
        (101, 20240229, 20, 2, 4, "withdrawal", None, None),
        *[(102, 20240310, 30, 3, 50, "transfer", "atm", 0.5)] * 2,
        (103, None, 40, 404, 7, "deposit", None, None),
    ]


def test_date_dimension_contains_only_transaction_dates_and_one_null_row(sources):
    assert rows(star.build_date_dimension(sources.transactions)) == [
        (None, None, None, None, None),
        (date(2024, 2, 29), 20240229, 2024, 2, 29),
        (date(2024, 3, 10), 20240310, 2024, 3, 10),
        (date(2025, 1, 1), 20250101, 2025, 1, 1),
    ]


def test_customer_totals_group_by_name_and_email_and_add_withdrawals(sources):
    star_schema = star.build_star_schema(sources)
    report_df = customer_totals(
        star_schema.fact_transactions, star_schema.dim_customers
    )
    assert report_df.collect() == [
        ("Bo", "bo@x.example", 100),
        ("Ana", "ana@x.example", 14),
    ]


def test_customer_totals_are_sorted_descending_with_nulls_last(spark, awkward_dir):
    totals = [
        row.total_transaction_amount
        for row in queries.customer_totals(spark, awkward_dir).collect()
    ]
    assert totals == sorted(totals, key=lambda total: (total is None, -(total or 0)))


def test_table_preview_returns_ten_complete_fact_rows(spark, small_dir):
    preview_counts = Counter(rows(queries.table_preview(spark, small_dir)))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(collect_sql_rows(small_dir, queries.FACT_SQL))


def test_customer_merge_is_idempotent_and_recovers_from_interrupted_overwrite(
    spark, sources, tmp_path
):
    path = f"{tmp_path}/dim_customers"
    journal_path = f"{tmp_path}/journal"
    dimension_df = overwrite_parquet(
        star.build_customer_dimension(sources.customers), path
    )
    changes = [
        (1, 1, "Early"),
        (2, 1, "Late"),
        (3, 1, "x" * 101),
        (4, 3, "Bo", "bo@x.example"),
        (5, 8),
        (6, None),
    ]
    staged_df = table(spark, "staged_customers", changes)

    actions = rows(
        merges.merge_customers(staged_df, path, journal_path).filter(
            "merge_action <> 'unchanged'"
        )
    )
    assert actions == [
        (1, "Late", None, None, None, "updated"),
        (8, None, None, None, None, "inserted"),
    ]
    quarantine_df = spark.read.parquet(f"{journal_path}/quarantine")
    assert rows(quarantine_df, "line_no", "reject_reason") == [
        (3, "name_too_long"),
        (6, "null_key"),
    ]
    merged_rows = rows(spark.read.parquet(path))

    overwrite_parquet(dimension_df.limit(0), path)
    (tmp_path / "dim_customers" / "_SUCCESS").unlink()
    assert (
        rows(merges.merge_customers(staged_df, path, journal_path), "merge_action")
        == [("unchanged",)] * 5
    )
    assert rows(spark.read.parquet(path)) == merged_rows


def test_fact_merge_rewrites_only_changed_partitions(spark, sources, tmp_path):
    path = f"{tmp_path}/fact"
    merges.write_monthly_fact(star.build_star_schema(sources).fact_transactions, path)
    february_files = sorted((tmp_path / "fact" / "month_key=202402").iterdir())
    changes = [
        (1, 100, 10, "deposit", "10.00", "2024-02-29 12:00:00"),
        (2, 102, 30, "transfer", "51.005", "2024-05-01 00:00:00"),
        (3, 102, 30, "transfer", "unreadable"),
        (4, 103, 404),
        (5, 200, 10, None, None, "2024-06-30 00:00:00"),
    ]

    def run_merge():
        staged_df = table(spark, "staged_transactions", changes)
        return merges.merge_transactions(
            staged_df, sources.accounts, sources.events, path, f"{tmp_path}/quarantine"
        )

    assert run_merge() == [merges.UNKNOWN_MONTH_KEY, 202403, 202405, 202406]
    assert run_merge() == []
    assert sorted((tmp_path / "fact" / "month_key=202402").iterdir()) == february_files
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine"), "amount") == [
        ("unreadable",)
    ]
    assert rows(
        merges.read_monthly_fact(spark, path), "transaction_id", "month_key", "amount"
    ) == [
        (100, 202402, 10),
        (101, 202402, 4),
        *[(102, 202405, Decimal("51.01"))] * 2,
        (200, 202406, None),
    ]


def test_fact_merge_can_empty_the_only_affected_partition(spark, sources, tmp_path):
    path = f"{tmp_path}/fact"
    staged_df = table(spark, "staged_transactions", [(1, 102, 404)])
    merges.write_monthly_fact(star.build_star_schema(sources).fact_transactions, path)
    assert merges.merge_transactions(
        staged_df, sources.accounts, sources.events, path, f"{tmp_path}/bad"
    ) == [202403]
    assert rows(merges.read_monthly_fact(spark, path), "transaction_id") == [
        (100,),
        (101,),
        (103,),
    ]


def test_fact_merge_recovers_from_failure_at_each_write_without_data_loss(
    spark, sources, tmp_path, monkeypatch
):
    path = f"{tmp_path}/fact"
    staged_df = table(spark, "staged_transactions", [(1, 100, 10), (2, 102, 404)])
    merges.write_monthly_fact(star.build_star_schema(sources).fact_transactions, path)
    run_merge = partial(
        merges.merge_transactions,
        staged_df,
        sources.accounts,
        sources.events,
        path,
        f"{tmp_path}/bad",
    )
    run_with_write_failures(monkeypatch, str(tmp_path), run_merge)
    merged_rows = rows(
        merges.read_monthly_fact(spark, path), "transaction_id", "month_key"
    )
    assert merged_rows == [
        (100, merges.UNKNOWN_MONTH_KEY),
        (101, 202402),
        (103, merges.UNKNOWN_MONTH_KEY),
    ]


def test_duplicate_fact_rows_from_one_partition_are_balanced_across_write_tasks(
    spark, sources, tmp_path
):
    fact_df = (
        star.build_star_schema(sources)
        .fact_transactions.filter("transaction_id = 100")
        .coalesce(1)
    )
    merges.write_monthly_fact(
        fact_df.selectExpr("*", "explode(sequence(1, 4000))"), str(tmp_path)
    )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path)).groupBy("_metadata.file_path").count()
    )
    assert rows(rows_per_file_df, "count") == [(1000,)] * 4
