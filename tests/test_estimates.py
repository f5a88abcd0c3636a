"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from ledgerflow.analytics import queries, sketches
from ledgerflow.functions.times import to_micros
from ledgerflow.streaming import queries as streaming
from ledgerflow.streaming.monitoring import compute_delivery_lag
from tests.support import T0, after, make_payment_message, rows, collect_sql_rows, table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == [
        pytest.approx(row[-1], rel=0.03) for row in exact
    ]


def assert_is_quantile(estimate, sorted_values, quantile):
    """Assert that the estimate is an input value whose rank is within tolerance of the target quantile."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / 1000 + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_active_customers_within_tolerance(spark, data_dir):
    exact = collect_sql_rows(data_dir, queries.EXACT_ACTIVE_CUSTOMERS_SQL)
    assert_distinct_counts_are_close(
        rows(queries.approx_active_customers(spark, data_dir)), exact
    )


def test_approx_paying_users_within_tolerance(spark, data_dir):
    exact = collect_sql_rows(data_dir, streaming.EXACT_PAYING_USERS_SQL)
    assert_distinct_counts_are_close(
        rows(streaming.stream_approx_users(spark, data_dir)), exact
    )


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    exact = collect_sql_rows(data_dir, queries.SORTED_AMOUNTS_SQL)
    estimated = rows(queries.approx_amount_quantiles(spark, data_dir))
    for (*group, count, estimate), (*exact_group, amounts) in zip(
        estimated, exact, strict=True
    ):
        assert (group, count) == (exact_group, len(amounts))
        assert_is_quantile(estimate, amounts, group[-1] / 100)


def test_approx_delivery_lag_within_tolerance(spark, data_dir):
    exact = collect_sql_rows(data_dir, streaming.SORTED_LAGS_SQL)
    estimated = rows(streaming.approx_delivery_lag(spark, data_dir))
    for row, (day, lags) in zip(estimated, exact, strict=True):
        assert row[:3] == (day, len(lags), bisect_left(lags, 100_000))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, lags, quantile)


def test_very_large_lag_preserves_microsecond_precision(spark):
    event_time = datetime(1, 1, 1, microsecond=3)
    ((*_, p50, p95, p99),) = rows(
        compute_delivery_lag(
            table(
                spark, "queue_messages", [make_payment_message(1, "a", at=event_time)]
            )
        )
    )
    assert p50 == p95 == p99 == to_micros(T0 - event_time)


def test_lag_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    lags = range(0, 700_000, 7)
    deliveries_df = table(
        spark,
        "queue_messages",
        [make_payment_message(lag, "a", at=after(microseconds=-lag)) for lag in lags],
    )
    ((*_, p50, p95, p99),) = rows(compute_delivery_lag(deliveries_df.repartition(4)))
    for estimate, quantile in [(p50, 0.5), (p95, 0.95), (p99, 0.99)]:
        assert_is_quantile(estimate, lags, quantile)


def test_approx_heavy_hitters_within_tolerance(spark, data_dir):
    exact = collect_sql_rows(data_dir, queries.EXACT_TRAFFIC_SQL)
    reported = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    for kind, value, count, total in exact:
        if count >= 0.002 * total or (kind, value) in reported:
            assert count >= 0.001 * total
            assert reported.pop((kind, value)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
    assert not reported


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total, bucket = 1_000_000, col("id") % 10_000
    value = (
        when(bucket < 20, -1)
        .when(bucket < 29, -2)
        .when(bucket < 3000, -3)
        .otherwise(col("id"))
    )
    result_df = sketches.heavy_hitters(
        spark.range(total, numPartitions=9).select(value.alias("value")), "value"
    )
    assert rows(result_df) == [
        ("-1", pytest.approx(2000, abs=500), total),
        ("-3", pytest.approx(297_100, abs=500), total),
    ]
