"""Test physical query plans for scalability regressions."""

import re

import pytest

from ledgerflow.analytics import queries as analytics
from ledgerflow.fraud import queries as fraud
from ledgerflow.plans import queries as plans
from ledgerflow.quality import queries as quality
from ledgerflow.streaming import queries as streaming
from tests.support import settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(query):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        plans.customer_totals,
        plans.fact_single_event,
        quality.check_foreign_keys,
        quality.fact_reconciliation,
        analytics.star_cube,
        analytics.daily_totals_trend,
        analytics.dormant_accounts,
        analytics.customer_profile,
        analytics.audit_sample,
        fraud.shared_ip_addresses,
        fraud.account_velocity,
        streaming.keyed_table_history,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    plan_of, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan_of(query)
    )


def test_customer_totals_prunes_unused_columns(plan_of):
    assert sorted(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of(plans.customer_totals))
    ) == [
        "account_id:bigint,customer_id:bigint",
        "customer_id:bigint,name:string,email:string",
        "transaction_id:bigint",
        "transaction_id:bigint,account_id:bigint,amount:decimal(12,2)",
    ]


def test_running_flow_pushes_down_filters_and_shuffles_once(plan_of):
    plan = plan_of(analytics.account_running_flow)
    assert "PushedFilters: [IsNotNull(account_id), IsNotNull(transaction_ts)]" in plan
    assert plan.count("Exchange") == 1


def test_top_customers_by_month_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(analytics.top_customers_by_month)
    )


def test_filters_do_not_duplicate_message_parsing(plan_of):
    body_parse_pattern = re.compile(r"parseJson\(CASE WHEN RLIKE\(concat\(\[, body")
    assert len(body_parse_pattern.findall(plan_of(streaming.amount_category))) == 1


@pytest.mark.parametrize(
    ("query", "tables"), [(plans.join_events, 2), (analytics.star_cube, 3)]
)
def test_each_table_is_scanned_once_even_with_hot_keys(
    plan_of, eager_splitting, query, tables
):
    plan = plan_of(query)
    assert "_salt" in plan and plan.count("FileScan") == tables
