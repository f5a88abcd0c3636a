"""Tests that the consumer scans a backlog's sorted copy once and counts every delivery. All payments are synthetic."""

import pytest

from ledgerflow.streaming import runtime
from ledgerflow.streaming.consumer import PaymentStore, start_consumer
from tests.support import T0, Inbox, make_payment_message, count_scanned_records, rows


def consume(spark, base_dir, deliveries, max_messages):
    inbox = Inbox(spark, base_dir / "queue").add(deliveries)
    store = PaymentStore(spark, str(base_dir))
    counts = []
    options = {
        "interval": runtime.UNTIL_DRAINED,
        "after_commit": lambda report: counts.append(report.counts),
    }
    start_consumer(
        inbox.stream(),
        store,
        f"{base_dir}/progress",
        max_messages=max_messages,
        **options,
    ).awaitTermination()
    return store, [
        (stats["received"], stats["stored"], stats["bad_json"], stats["bad_key"])
        for stats in counts
    ]


def test_scans_queue_and_sorted_copy_once_each(spark, tmp_path):
    deliveries = [
        make_payment_message(seq * 7, f"t{seq}" if seq % 10 else "")
        for seq in range(200)
    ]
    spark.range(1).collect()
    assert (
        200
        <= count_scanned_records(
            spark, lambda: consume(spark, tmp_path, deliveries, 100)
        )
        <= 2 * 200
    )


@pytest.mark.parametrize(
    ("max_messages", "expected"),
    [(3, [(3, 3, 0, 0), (3, 0, 2, 1), (2, 1, 0, 1)]), (8, [(8, 4, 2, 2)])],
)
def test_counts_duplicates_nulls_and_single_outcome_batches(
    spark, tmp_path, monkeypatch, max_messages, expected
):
    monkeypatch.setattr(runtime, "_MOST_BATCHES_SIDE_BY_SIDE", 1)
    # The bodies of m5 and m6 are intentionally malformed.
    deliveries = [
        make_payment_message(None, "a"),
        make_payment_message(2, "b"),
        make_payment_message(2, "b"),
        (5, "m5", T0, None),
        (6, "m6", T0, ""),
    ]
    deliveries += [
        make_payment_message(7, None),
        make_payment_message(8, "a"),
        make_payment_message(9, ""),
    ]
    store, counts = consume(spark, tmp_path, deliveries[::-1], max_messages)
    assert counts == expected
    assert rows(store.items(), "transaction_id", "seq") == [("a", 8), ("b", 2)]
    assert rows(store.quarantine(), "seq") == [(5,), (6,), (7,), (9,)]


def test_empty_file_produces_no_batches(spark, tmp_path):
    store, counts = consume(spark, tmp_path, [], 3)
    assert (counts, rows(store.items()), rows(store.quarantine())) == ([], [], [])
