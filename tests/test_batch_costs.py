"""Tests that lookup and micro-batch scan costs stay roughly constant as history grows. All data is synthetic."""

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, to_json, when

from ledgerflow.schemas import DELIVERY_SCHEMA, ID, TEXT, record
from ledgerflow.sources import clustering
from ledgerflow.streaming.activity import HighValueBursts, UserSessions
from ledgerflow.streaming.aggregates import MessageArchive
from ledgerflow.streaming.runtime import MicroBatch
from ledgerflow.streaming.sinks import KeyedTable
from ledgerflow.streaming.star_loader import StarLoader
from ledgerflow.streaming.totals import HourlyVolume, TierTotals
from tests.support import create_df, count_scanned_records, rows, settings, table

HISTORY_SIZES = (6000, 60_000)


def deliveries(spark, start, end):
    """Generate payments ten seconds apart. Every third belongs to one user, whose session therefore never closes."""
    seq = col("id")
    body = struct(
        seq.cast("string").alias("transaction_id"),
        when(seq % 3 == 0, 0).otherwise(seq).cast("string").alias("user_id"),
        lit(20_000).alias("amount"),
        seq.cast("string").alias("merchant"),
        timestamp_seconds(seq * 10).alias("transaction_timestamp_utc"),
    )
    envelope = seq, seq.cast("string"), lit(None).cast("timestamp_ntz"), to_json(body)
    return (
        spark.range(start, end, numPartitions=2)
        .select(*envelope)
        .toDF(*DELIVERY_SCHEMA.names)
    )


def assert_cost_is_bounded(short_history_cost, long_history_cost):
    assert (
        long_history_cost <= 2 * short_history_cost + 600
        and long_history_cost < HISTORY_SIZES[0]
    )


@pytest.mark.parametrize(
    "view_class",
    [TierTotals, HourlyVolume, UserSessions, HighValueBursts, MessageArchive],
)
def test_live_view_batch_scan_cost_is_bounded(spark, tmp_path, view_class):
    def measure_scan_cost(history_size):
        view = view_class(spark, f"{tmp_path}/{history_size}")
        view.store(
            MicroBatch(0, "history", view.prepare(deliveries(spark, 0, history_size)))
        )
        batch = MicroBatch(
            1,
            "next",
            view.prepare(deliveries(spark, history_size - 1, history_size + 1)),
        )
        return count_scanned_records(spark, lambda: view.store(batch))

    assert_cost_is_bounded(*map(measure_scan_cost, HISTORY_SIZES))


def test_fact_load_batch_scan_cost_is_bounded(spark, tmp_path):
    def measure_scan_cost(history_size):
        accounts_df = spark.range(history_size).selectExpr(
            "id AS account_id", "id AS customer_id"
        )
        events_df = spark.range(history_size).selectExpr(
            "id AS transaction_id", "'atm' AS device_type", "0d AS fraud_score"
        )
        loader = StarLoader(spark, f"{tmp_path}/{history_size}", accounts_df, events_df)
        batch = MicroBatch(
            0,
            "next",
            table(spark, "bank_transactions", [(5, 77), (history_size - 1, 3000)]),
        )
        cost = count_scanned_records(spark, lambda: loader.store(batch))
        assert rows(loader.read(), "customer_key", "device_type") == [
            (77, "atm"),
            (3000, "atm"),
        ]
        return cost

    assert_cost_is_bounded(*map(measure_scan_cost, HISTORY_SIZES))


def test_lookup_scan_cost_is_bounded_before_and_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        record(key=TEXT, version=ID),
        ["key"],
        ["version"],
        lookup_by=["key"],
    )
    for version in range(3):
        ids_df = spark.range(20_000 * version, 20_000 * version + 30_000)
        keyed_table.put(
            str(version),
            ids_df.selectExpr("string(id) AS key", f"{version} AS version"),
        )

    def run_lookup():
        keys_df = create_df(
            spark, "key string", [("7",), ("25000",), ("unknown",), (None,)]
        )
        assert rows(keyed_table.read(keys_df)) == [("25000", 1), ("7", 0)]

    assert 0 < count_scanned_records(spark, run_lookup) < 3000
    keyed_table.compact()
    assert 0 < count_scanned_records(spark, run_lookup) < 3000
    assert (
        keyed_table.read(spark.range(-10, 5000).selectExpr("string(id) AS key")).count()
        == 5000
    )


def test_lookup_scans_one_page_per_key_regardless_of_file_and_key_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "_LEAST_BYTES_PER_KEY", 1024)
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        record(key=TEXT, version=ID),
        ["key"],
        ["version"],
        lookup_by=["key"],
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        keyed_table.put(
            "all",
            spark.range(600_000, numPartitions=8).selectExpr(
                "string(id) AS key", "id AS version"
            ),
        )
        keyed_table.compact()

    def measure_scan_cost(num_keys):
        def run_lookup():
            keys_df = spark.range(num_keys).selectExpr("string(id) AS key")
            assert rows(keyed_table.read(keys_df), "version") == [
                (version,) for version in range(num_keys)
            ]

        return count_scanned_records(spark, run_lookup)

    for num_keys in (100, 1100):
        assert 0 < measure_scan_cost(num_keys) <= 256 * num_keys
