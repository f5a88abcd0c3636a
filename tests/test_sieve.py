"""Test that incremental merges avoid shuffling unchanged fact rows."""

import pytest
from pyspark.sql.functions import col, lit

from ledgerflow.operators import sieve
from ledgerflow.plans import merges
from ledgerflow.plans.star import FACT_SCHEMA
from tests.support import create_df, rows, settings


def facts(spark, ids, amount):
    values = {
        "transaction_id": col("id"),
        "date_key": lit(20240105),
        "amount": lit(amount),
    }
    columns = [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in FACT_SCHEMA
    ]
    return spark.range(ids.start, ids.stop, ids.step, 1).select(*columns)


@pytest.mark.parametrize("words", [1, 2**20])
def test_filter_false_positives_do_not_remove_rows(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = create_df(
        spark,
        "a bigint, b bigint",
        [(n, n % 7) for n in range(-50, 50)] + [(None, None)] * 2,
    )
    outdated_keys = [
        create_df(spark, "a int", [(n,) for n in range(-50, 50, 2)] * 2 + [(None,)]),
        create_df(spark, "b int", [(3,)]),
    ]
    assert rows(merges.exclude_outdated_facts(df, outdated_keys)) == rows(
        df.filter("a IS NULL OR a % 2 <> 0 AND b <> 3")
    )


def test_unchanged_facts_are_copied_file_by_file(spark, tmp_path):
    path = str(tmp_path)
    updates = facts(spark, range(0, 1000, 100), 2)
    facts(spark, range(1000), 1).write.parquet(f"{path}/month_key=202401")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert merges.replace_facts(
            path, [updates.select("transaction_id")], updates
        ) == [202401]
    stored = merges.read_monthly_fact(spark, path)
    assert rows(stored.groupBy("amount").count()) == [(1, 990), (2, 10)]
    assert rows(
        stored.filter("amount = 1").groupBy("_metadata.file_path").count(), "count"
    ) == [(990,)]
