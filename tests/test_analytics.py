"""Boundary and custom-parameter tests for reports and fraud signals. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow.analytics import accounts, customers, reports, sampling
from ledgerflow.fraud import networks, patterns
from ledgerflow.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerflow.plans.star import build_star_schema
from tests.support import T0, after, create_bank, rows, settings, table


def create_transactions_df(spark, records):
    return table(spark, "bank_transactions", records)


def test_top_customers_breaks_ties_by_id_and_returns_null_share_for_zero_total(spark):
    customer_rows = [(1, "Same"), (2, "Same"), (3, "Debtor")]
    raw = create_bank(
        spark,
        customer_rows,
        [(n, n) for n in (1, 2, 3)],
        [(1, 2, None, 5, T0), (2, 1, None, 5, T0), (3, 3, None, -10, T0)],
    )
    star = build_star_schema(raw)
    top_customers_df = reports.top_customers_by_month(
        star.fact_transactions, star.dim_customers, places=2
    )
    assert rows(top_customers_df, "place", "customer_key", "month_share") == [
        (1, 1, None),
        (2, 2, None),
    ]


def test_weekly_total_spans_year_boundary_and_yearly_total_resets(spark):
    trend_df = reports.daily_trend(
        create_transactions_df(
            spark,
            [
                (1, 1, None, 5, datetime(2023, 12, 26)),
                (2, 1, None, 2, datetime(2024, 1, 2)),
            ],
        )
    )
    assert rows(trend_df)[-3:] == [
        (date(2023, 12, 31), 0, 0, 5, 5),
        (date(2024, 1, 1), 0, 0, 5, 0),
        (date(2024, 1, 2), 1, 2, 2, 2),
    ]


def test_monthly_statements_carry_closing_net_through_inactive_months(spark):
    transaction_rows = [
        (1, 1, "deposit", 10, datetime(2023, 12, 31)),
        (2, 1, "withdrawal", 3, T0),
        (3, 1, None, 4, T0),
    ]
    raw = create_bank(spark, accounts=[(1, 9)], transactions=transaction_rows)
    statements_df = accounts.monthly_statements(raw.transactions, raw.accounts)
    assert rows(
        statements_df, "month_start", "transaction_count", "other_amount", "closing_net"
    ) == [
        (date(2023, 12, 1), 1, 0, 10),
        (date(2024, 1, 1), 0, 0, 10),
        (date(2024, 2, 1), 0, 0, 10),
        (date(2024, 3, 1), 2, 4, 7),
    ]


def test_account_is_dormant_only_above_idle_threshold(spark):
    transaction_rows = [
        (1, None, None, None, T0),
        (2, 1, None, None, after(days=-30)),
        (3, 2, None, None, after(days=-31)),
        (4, 3),
    ]
    raw = create_bank(spark, accounts=[(1,), (2,), (3,)], transactions=transaction_rows)
    dormant_df = accounts.dormant_accounts(raw.accounts, raw.transactions, idle_days=30)
    assert rows(dormant_df, "account_id", "idle_days", "status") == [
        (2, 31, "dormant"),
        (3, None, "never_used"),
    ]


def test_identity_clusters_do_not_link_email_to_phone_with_same_digits(spark):
    customer_rows = [
        (5, None, " A@x ", "1-2"),
        (3, None, "a@x"),
        (9, None, "filler", "(12)"),
        (1, None, "12"),
        (2, None, "Filler"),
    ]
    clusters_df = customers.identity_clusters(
        table(spark, "bank_customers", customer_rows), placeholders=["filler"]
    )
    assert rows(clusters_df) == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_audit_sample_depends_on_label_not_partitioning(spark):
    transactions_df = create_transactions_df(
        spark, [(n, 1, "deposit" if n else None, 1, T0) for n in range(202)]
    )
    sample = rows(sampling.audit_sample(transactions_df, "one", one_in=10))
    assert len(sample) == 21 + 1
    assert (
        rows(sampling.audit_sample(transactions_df.repartition(7), "one", one_in=10))
        == sample
    )
    assert rows(sampling.audit_sample(transactions_df, "two", one_in=10)) != sample


def test_double_postings_chain_with_inclusive_max_gap(spark):
    timestamps = [T0, T0, after(seconds=5), after(seconds=10, microseconds=1)]
    duplicates_df = patterns.double_postings(
        create_transactions_df(
            spark, [(n, 1, None, 7, ts) for n, ts in enumerate(timestamps)]
        ),
        timedelta(seconds=5),
    )
    assert rows(
        duplicates_df, "transaction_id", "previous_transaction_id", "gap_microseconds"
    ) == [
        (1, 0, 0),
        (2, 1, 5_000_000),
    ]


@pytest.mark.parametrize("hot_key_rows", ["8", "1000000"], ids=["sliced", "whole"])
def test_account_velocity_matches_brute_force(spark, hot_key_rows):
    records = [
        (n, int(n > 150), None, n % 7 or None, after(seconds=max(0, n * n % 90 - 40)))
        for n in range(155)
    ]
    window = timedelta(seconds=9)
    expected = []
    for transaction_id, account, _, _, end in records:
        amounts = [
            amount or 0
            for _, other, _, amount, ts in records
            if other == account and end - window < ts <= end
        ]
        expected.append((transaction_id, account, len(amounts), sum(amounts)))
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert (
            rows(
                patterns.account_velocity(
                    create_transactions_df(spark, records), {"9s": window}
                )
            )
            == expected
        )


def test_outliers_are_strictly_above_upper_fence(spark):
    amounts = {1: [1, 2, 3, 5], 2: [1, 2, 3, Decimal("5.01")], 3: [1, 1, 999]}
    records = [
        (account * 10 + n, account, None, amount)
        for account in amounts
        for n, amount in enumerate(amounts[account])
    ]
    outliers_df = patterns.amount_outliers(
        create_transactions_df(spark, records), min_amounts=4, fence=1
    )
    assert rows(outliers_df) == [(23, 2, Decimal("5.01"), 4, 1, 3)]


def test_fraud_rings_count_each_transaction_once_and_ignore_low_score_events(spark):
    ip_scores = [
        (1, "240.0.0.1", 0.6),
        (1, "::2", 0.6),
        (2, "::2", 1.0),
        (3, "::2", 0.4),
        (3, "unknown", 0.9),
        (4, "::4", 0.5),
    ]
    events = [
        (transaction_id, None, address, None, score)
        for transaction_id, address, score in ip_scores
    ]
    raw = create_bank(
        spark,
        transactions=[(n, n, None, 10) for n in (1, 2, 3)] + [(4, 4)],
        events=events,
    )
    rings_df = networks.fraud_rings(raw.events, raw.transactions, threshold=0.5)
    assert rows(rings_df) == [(1, 1, 2, 20), (2, 1, 2, 20), (4, 4, 1, 0)]
