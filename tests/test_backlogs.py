"""Tests that small batches in a backlog run as Spark tasks, not separate jobs. All payments are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from ledgerflow.streaming import queries, runtime
from ledgerflow.streaming.consumer import PaymentStore, start_consumer
from ledgerflow.streaming.monitoring import BatchSizes, LatencyMonitor
from tests.support import Inbox, make_payment_message, rows, write_tables


@pytest.fixture
def writes(monkeypatch):
    """Record the path of every Parquet write."""
    write, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or write(writer, path),
    )
    return paths


@pytest.fixture
def backlog_dir(tmp_path):
    messages = [make_payment_message(seq, f"t{seq}") for seq in range(60)]
    outbound = [(f"t{n}", None, 1.0) for n in range(60)]
    return write_tables(
        tmp_path, {"queue_messages": messages, "outbound_payments": outbound}
    )


def count_rows_per_file(spark, *paths):
    return rows(
        spark.read.parquet(*paths).groupBy("_metadata.file_path").count(), "count"
    )


def test_backlog_writes_one_file_per_batch_in_single_commit(spark, backlog_dir, writes):
    log_df = queries.stream_micro_batches(spark, backlog_dir, max_messages=3)
    assert rows(log_df, "batch_id", "received") == [
        (batch_id, 3) for batch_id in range(20)
    ]
    (items_path,) = [path for path in writes if "/items/" in path]
    assert count_rows_per_file(spark, items_path) == [(3,)] * 20
    assert len(writes) == 4


@pytest.mark.parametrize(("together", "failing_commit"), [(2, 2), (256, 1)])
def test_multi_batch_commit_retry_is_idempotent(
    spark, tmp_path, monkeypatch, together, failing_commit
):
    monkeypatch.setattr(runtime, "_MOST_BATCHES_SIDE_BY_SIDE", together)
    inbox = Inbox(spark, tmp_path / "queue").add(
        [make_payment_message(seq, f"t{seq % 4}", seq or None) for seq in range(14)]
    )
    store = PaymentStore(spark, str(tmp_path))
    batch_sizes = BatchSizes(spark, f"{tmp_path}/log")
    commits = []

    def record_and_fail_once(report):
        batch_sizes.record(report)
        commits.append(report)
        if len(commits) == failing_commit:
            raise ConnectionError("lost before the acknowledgement")

    def consume():
        options = {
            "max_messages": 3,
            "interval": runtime.UNTIL_DRAINED,
            "after_commit": record_and_fail_once,
        }
        start_consumer(
            inbox.stream(), store, f"{tmp_path}/checkpoint", **options
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="lost before"):
        consume()
    consume()
    log_rows = rows(batch_sizes.read(), "batch_id", "received", "stored")
    assert log_rows == [(0, 3, 2), (1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 2, 2)]
    assert rows(store.items(), "transaction_id", "seq") == [
        ("t0", 12),
        ("t1", 13),
        ("t2", 10),
        ("t3", 11),
    ]
    assert rows(store.quarantine(), "seq") == [(0,)]


def test_latency_is_recorded_once_after_each_commit(spark, backlog_dir, writes):
    latency_df = queries.stream_processing_latency(spark, backlog_dir, max_messages=3)
    assert rows(latency_df, "seq") == [(seq,) for seq in range(60)]
    assert len([path for path in writes if "/delays/" in path]) == 1
    (items_path,) = [path for path in writes if "/items/" in path]
    assert max(
        rows(spark.read.parquet(items_path), "_metadata.file_modification_time")
    ) <= min(rows(latency_df, "stored_at"))


def test_send_batch_is_received_in_bounded_batches_with_single_commit(
    spark, backlog_dir, writes
):
    received_df = queries.stream_continuous_publish(spark, backlog_dir, max_messages=2)
    assert rows(received_df.groupBy("receive_batch").count()) == [
        (batch_id, 2) for batch_id in range(30)
    ]
    commit_paths = [path for path in writes if "/received/" in path]
    assert len(commit_paths) <= len(set(rows(received_df, "send_batch")))
    assert count_rows_per_file(spark, *commit_paths) == [(2,)] * 30


def test_large_backlog_caps_file_count_and_logs_every_batch(spark, backlog_dir, writes):
    log_df = queries.stream_micro_batches(spark, backlog_dir, max_messages=1)
    assert rows(log_df, "batch_id", "received") == [
        (batch_id, 1) for batch_id in range(60)
    ]
    (items_path,) = [path for path in writes if "/items/" in path]
    assert rows(spark.read.parquet(items_path), "seq") == [(seq,) for seq in range(60)]
    assert len(count_rows_per_file(spark, items_path)) == 32


def test_latency_records_are_deduplicated_once_not_on_every_read(spark, tmp_path):
    duplicates_dir = write_tables(
        tmp_path,
        {
            "queue_messages": [make_payment_message(seq, f"t{seq}") for seq in range(5)]
            * 2
        },
    )
    latency_df = queries.stream_processing_latency(
        spark, duplicates_dir, max_messages=3
    )
    assert rows(latency_df, "seq") == [(seq,) for seq in range(5)]
    assert (
        "Aggregate" not in latency_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_latency_monitor_is_empty_before_first_batch(spark, tmp_path):
    assert rows(LatencyMonitor(spark, f"{tmp_path}/delays").delays()) == []


def test_large_send_caps_file_count_without_splitting_batches(spark, tmp_path, writes):
    outbound_dir = write_tables(
        tmp_path, {"outbound_payments": [(f"t{n}", None, 1.0) for n in range(600)]}
    )
    received_df = queries.stream_continuous_publish(spark, outbound_dir, max_messages=2)
    assert rows(received_df.groupBy("receive_batch").count()) == [
        (batch_id, 2) for batch_id in range(300)
    ]
    commit_paths = [path for path in writes if "/received/" in path]
    assert (
        max(
            len(count_rows_per_file(spark, commit_path)) for commit_path in commit_paths
        )
        == 32
    )
    assert (
        spark.read.parquet(*commit_paths)
        .select("batch_id", "_metadata.file_path")
        .distinct()
        .count()
        == 300
    )


def test_large_send_is_received_in_order_without_sorted_copy(spark, tmp_path, writes):
    sent_rows = [(f"t{n:05d}",) for n in range(36_000)]
    received_df = queries.stream_continuous_publish(
        spark, write_tables(tmp_path, {"outbound_payments": sent_rows})
    )
    assert rows(received_df, "transaction_id") == sent_rows
    assert [batch for _, batch in rows(received_df, "seq", "receive_batch")] == [
        n // 2000 for n in range(36_000)
    ]
    assert not [path for path in writes if "ledgerflow-sorted-" in path]


@pytest.mark.parametrize(
    ("step", "most_commits", "copies"), [(1, 3, 0), (1, 2, 1), (0, 3, 1)]
)
def test_only_short_sequential_backlog_is_written_from_cache(
    spark, tmp_path, monkeypatch, writes, step, most_commits, copies
):
    monkeypatch.setattr(runtime, "_SMALL_BACKLOG", 1)
    monkeypatch.setattr(runtime, "_MOST_BATCHES_SIDE_BY_SIDE", 2)
    monkeypatch.setattr(runtime, "_MOST_COMMITS_FROM_CACHE", most_commits)
    messages = [
        make_payment_message(n * step, f"t{n}", message_id=f"m{n}") for n in range(14)
    ]
    log_df = queries.stream_micro_batches(
        spark, write_tables(tmp_path, {"queue_messages": messages}), max_messages=3
    )
    assert rows(log_df, "batch_id", "stored") == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 2),
    ]
    assert len([path for path in writes if "ledgerflow-sorted-" in path]) == copies
