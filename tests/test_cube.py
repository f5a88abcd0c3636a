"""Tests that the dashboard cube computes exact distinct customer counts without duplicating customer rows."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from ledgerflow.analytics.reports import dashboard_cube
from ledgerflow.operators.sizing import TASK_BYTES_SETTING
from tests.support import rows, settings


def facts(spark, num_rows):
    def hash_bucket(salt, num_buckets):
        return nullif(pmod(xxhash64("id", lit(salt)), lit(num_buckets)), lit(0))

    return spark.range(num_rows).select(
        hash_bucket("customer", 150).alias("customer_key"),
        (hash_bucket("year", 3) * 10_000 + 20_200_101).alias("date_key"),
        hash_bucket("amount", 9).cast("decimal(12,2)").alias("amount"),
        *[
            hash_bucket(name, 3).cast("string").alias(name)
            for name in ("account_type", "transaction_type", "device_type")
        ],
    )


def test_subtotals_match_builtin_cube_with_nulls_in_every_column(spark):
    fact_df = facts(spark, 900).withColumn("year", expr("date_key DIV 10000"))
    expected_df = fact_df.cube(
        "year", "account_type", "transaction_type", "device_type"
    ).agg(
        grouping_id().alias("rolled_up"),
        count("*").alias("fact_count"),
        F.sum("amount").alias("total_amount"),
        count_distinct("customer_key").alias("customer_count"),
    )
    with settings(spark, {TASK_BYTES_SETTING: "1000"}):
        cube_df = dashboard_cube(fact_df)
    assert rows(cube_df) == rows(expected_df, *cube_df.columns)


def test_partitions_scale_with_input_and_subtotals_do_not_group_by_customer(
    spark, capsys
):
    with settings(spark, {TASK_BYTES_SETTING: "800"}):
        for num_rows in (1000, 5000):
            dashboard_cube(facts(spark, num_rows)).explain()
    plans = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\(customer_key#\w+, (\d+)\)", plans) == [
        "10",
        "50",
    ]
    assert not re.search(r"keys=\[rolled_up[^]]*customer_key", plans)
