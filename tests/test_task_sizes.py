"""Tests that star schema sorts and joins scale by task count, not task size. All data is synthetic."""

import re

import pytest

from ledgerflow.operators.sizing import (
    TASK_BYTES_SETTING,
    bounded_scans,
    bounded_shuffles,
)
from ledgerflow.operators.skew import bounded_left_join
from ledgerflow.plans import merges, queries
from ledgerflow.plans.star import FACT_SCHEMA
from tests.support import assert_matches_sql, create_df, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("is_spread", [True, False])
def test_rows_per_write_task_stay_bounded_as_fact_table_grows(
    spark, tmp_path, is_spread
):
    def measure_max_rows_per_file(row_count):
        ids_df = spark.range(row_count).toDF("transaction_id")
        path = f"{tmp_path}/{row_count}"
        fact_df = ids_df.join(
            spark.range(row_count).toDF("transaction_id"), "transaction_id", "full"
        ).to(FACT_SCHEMA)
        merges.write_monthly_fact(fact_df, path, is_spread=is_spread)
        return max(
            rows(
                spark.read.parquet(path).groupBy("_metadata.file_path").count(), "count"
            )
        )[0]

    small_task_conf = {
        TASK_BYTES_SETTING: "4000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, small_task_conf | NO_BROADCAST_CONF):
        assert measure_max_rows_per_file(20_000) < 2 * measure_max_rows_per_file(4000)


@pytest.mark.parametrize(
    "key",
    ["id", "CASE WHEN id < 400 THEN 1L WHEN id > 500 THEN id END"],
    ids=["even", "hot"],
)
def test_bounded_left_join_preserves_null_duplicate_and_unmatched_keys(
    spark, eager_splitting, capsys, key
):
    left_df = spark.range(1000).selectExpr(f"{key} AS key", "id")
    right_df = create_df(
        spark,
        "key long, name string",
        [(1, "a"), (1, "b"), (None, "c"), (600, None), (600, "d"), (-1, "e")],
    )
    with settings(spark, {TASK_BYTES_SETTING: "400"} | NO_BROADCAST_CONF):
        joined_df = bounded_left_join(left_df, right_df, "key")
        joined_df.explain()
        assert re.findall(
            r"hashpartitioning\(key.*, (\d+)\)", capsys.readouterr().out
        ) == ["20", "20"]
        assert rows(joined_df) == rows(left_df.join(right_df, "key", "left"))


def test_sizing_contexts_respect_explicit_settings_and_restore_conf(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        original_conf = spark.conf.getAll
        with bounded_shuffles(spark.range(10)), bounded_scans(spark):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert spark.conf.getAll == original_conf


def test_incremental_refresh_with_many_tasks_matches_reference_sql(
    spark, awkward_dir, eager_splitting
):
    with settings(spark, {TASK_BYTES_SETTING: "2000"}):
        fact_df = queries.star_incremental_refresh(spark, awkward_dir)
    assert (
        "RepartitionByExpression [account_key"
        in fact_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_matches_sql(fact_df, awkward_dir, queries.LATER_DENORMALISED_FACT_SQL)
