"""Tests for payment consumption and maintenance. All messages are synthetic; some are intentionally malformed."""

import csv
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from ledgerflow.functions.tiers import Tiers
from ledgerflow.streaming import maintenance, messages, queue
from ledgerflow.streaming.consumer import (
    PaymentStore,
    consume_queue,
    run_payment_pipeline,
    start_consumer,
    start_enrichment,
)
from ledgerflow.streaming.publisher import publish
from ledgerflow.streaming.runtime import UNTIL_DRAINED, drain
from tests.support import (
    T0,
    Inbox,
    parse_strict_json,
    create_df,
    make_payment_message,
    rows,
    table,
)

MALFORMED_MESSAGE = (50, "m50", T0, '{"transaction_id": "cut')


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "queue")


@pytest.fixture
def store(spark, tmp_path):
    return PaymentStore(spark, f"{tmp_path}/store")


@pytest.fixture
def consume(inbox, store, tmp_path):
    def run(checkpoint="checkpoint", **options):
        query = start_consumer(
            inbox.stream(),
            store,
            f"{tmp_path}/{checkpoint}",
            interval=UNTIL_DRAINED,
            **options,
        )
        query.awaitTermination()

    return run


def create_deliveries_df(spark, bodies):
    return table(
        spark,
        "queue_messages",
        [(seq, "m", T0, body) for seq, body in enumerate(bodies)],
    )


def test_parse_messages_assigns_first_matching_reject_reason(spark):
    def make_bodies(*amounts):
        return [f'{{"transaction_id": "t", "amount": {amount}}}' for amount in amounts]

    cases = {
        None: [
            *make_bodies("-1", "1e4", "true", "9" * 20, 'null, "amount": 1'),
            '{"transaction_id": " ", "Amount": "x"}',
        ],
        "bad_json": [None, "", "{'transaction_id': 't'}", *make_bodies("NaN", "1} {")],
        "not_object": ["[]", '"text"', "1e4", "null"],
        "bad_amount": [
            *make_bodies(
                "null", '"700"', "[1]", '{"value": 1}', "1e20", "-1" + "0" * 20
            ),
            '{"amount": null}',
        ],
        "bad_key": [
            "{}",
            *[
                f'{{"transaction_id": {key}}}'
                for key in ('""', "7", "1e4", "null", '["t"]')
            ],
        ],
    }
    parsed_df = messages.parse_messages(
        create_deliveries_df(
            spark, [body for bodies in cases.values() for body in bodies]
        )
    )
    expected = [reason for reason, bodies in cases.items() for _ in bodies]
    assert rows(parsed_df, "seq", "reject_reason") == list(enumerate(expected))


def test_payload_preserves_unknown_fields_and_overwrites_enrichment_fields(spark):
    base_json = '"transaction_id": "t", "user_id": 7, "m": {"f": [0.1, 2.25]}'
    bodies = [
        f"{{{base_json}}}",
        f'{{{base_json}, "amount": true, "transaction_category": "own", "processed_at_utc": 1}}',
    ]
    clock = lit("2024-03-10T02:30:00Z").cast("timestamp")
    enriched_df = messages.enrich(
        messages.get_accepted_payments(create_deliveries_df(spark, bodies)), clock=clock
    )

    assert (
        rows(enriched_df, "user_id", "amount", "processed_at_utc")
        == [(None, None, T0)] * 2
    )
    enrichment_fields = {
        "transaction_category": "standard_value",
        "processed_at_utc": "2024-03-10T02:30:00.000000",
    }
    for body, payload in rows(enriched_df, "body", "payload"):
        assert parse_strict_json(payload) == {
            **parse_strict_json(body),
            **enrichment_fields,
        }
        assert payload.count("transaction_category") == 1


def test_enrichment_appends_every_delivery_once_across_restarts(spark, inbox, tmp_path):
    for seq in (1, 2):
        stream = inbox.add(
            [make_payment_message(seq, "t", 20), MALFORMED_MESSAGE]
        ).stream()
        paths = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        start_enrichment(
            stream, *paths, tiers=Tiers(19, 5), interval=UNTIL_DRAINED
        ).awaitTermination()
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(output_df, "seq", "transaction_category") == [
        (1, "high_value"),
        (2, "high_value"),
    ]


def test_latest_delivery_overwrites_entire_item_regardless_of_event_time(
    inbox, store, consume
):
    old_event_time = datetime(1999, 1, 1)
    inbox.add(
        [
            make_payment_message(1, "a", 600, merchant="Shop"),
            MALFORMED_MESSAGE,
            make_payment_message(9, "b", 9),
        ],
        [
            make_payment_message(3, "a", 7, at=old_event_time),
            make_payment_message(2, "a", 8),
            make_payment_message(4, "b", 4),
        ],
    )
    reports = []
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    consume(after_batch=reports.append)

    assert rows(
        store.items(),
        "transaction_id",
        "amount",
        "merchant",
        "transaction_timestamp_utc",
    ) == [
        ("a", 7, None, old_event_time),
        ("b", 9, None, T0),
    ]
    for processed_at, payload in rows(store.items(), "processed_at_utc", "payload"):
        assert (
            started_at
            <= processed_at
            <= datetime.now(timezone.utc).replace(tzinfo=None)
        )
        assert (
            datetime.fromisoformat(json.loads(payload)["processed_at_utc"])
            == processed_at
        )
    assert rows(store.quarantine()) == [
        (*MALFORMED_MESSAGE[:3], "bad_json", MALFORMED_MESSAGE[3])
    ]
    assert [
        (r.counts["received"], r.counts["stored"], r.counts["bad_json"])
        for r in reports
    ] == [(3, 2, 1), (3, 3, 0)]


def test_restart_replays_only_unacknowledged_batch_without_duplicates(
    inbox, store, consume
):
    inbox.add(
        [make_payment_message(1, "a")],
        [make_payment_message(2, "b"), MALFORMED_MESSAGE],
        [make_payment_message(3, "a", 5)],
    )
    batch_ids = []

    def fail_once(report):
        batch_ids.append(report.batch.number)
        if batch_ids == [0, 1]:
            raise ConnectionError("lost before the acknowledgement")

    with pytest.raises(StreamingQueryException, match="lost before"):
        consume(after_batch=fail_once)
    first_attempt = rows(store.items().filter("seq = 2"))
    consume(after_batch=fail_once)

    assert batch_ids == [0, 1, 1, 2]
    assert rows(store.items(), "transaction_id", "seq") == [("a", 3), ("b", 2)]
    assert rows(store.items().filter("seq = 2")) == first_attempt
    assert store.quarantine().count() == 1


def test_checkpoint_loss_does_not_overwrite_items_or_duplicate_quarantine_rows(
    inbox, store, consume, tmp_path
):
    inbox.add(
        [make_payment_message(1, "a")],
        [make_payment_message(2, "b"), MALFORMED_MESSAGE],
    )
    consume()
    (tmp_path / "queue" / "0000.parquet").unlink()
    consume(checkpoint="new checkpoint")
    assert rows(store.items(), "transaction_id") == [("a",), ("b",)]
    assert store.quarantine().count() == 1


def test_batches_are_written_with_adaptive_execution(inbox, consume):
    inbox.add([make_payment_message(1, "a")])
    aqe_flags = []
    consume(
        after_batch=lambda report: aqe_flags.append(
            report.batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
    )
    assert aqe_flags == ["true"]


def test_lookup_matches_ids_exactly_and_deduplicates_keys(spark, inbox, store, consume):
    inbox.add(
        [make_payment_message(1, "a"), make_payment_message(2, "b")],
        [make_payment_message(3, "a")],
    )
    consume()
    keys_df = create_df(
        spark, "transaction_id string", [("a",), ("a",), ("B",), (None,)]
    )
    assert rows(store.items(keys_df), "transaction_id", "seq") == [("a", 3)]


def test_redrive_repairs_text_amounts_without_overwriting_later_writes(
    inbox, store, consume
):
    unrepairable = [
        make_payment_message(4, "c", "1e3"),
        make_payment_message(5, "", "5"),
        make_payment_message(6, "d", "1" + "0" * 20),
        MALFORMED_MESSAGE,
    ]
    inbox.add(
        [
            make_payment_message(0, "a"),
            make_payment_message(1, "a", " 600.50 ", note="kept"),
            make_payment_message(2, "b", "7"),
            make_payment_message(3, "b", 8),
            *unrepairable,
        ]
    )
    consume()

    repaired_df = maintenance.redrive_text_amounts(store)
    assert rows(repaired_df, "seq", "amount", "is_current") == [
        (1, Decimal("600.5"), True),
        (2, 7, False),
    ]
    items = rows(store.items(), "seq", "payload")
    assert [seq for seq, _ in items] == [1, 3]
    assert (
        parse_strict_json(items[0][1]).items()
        >= {"amount": Decimal("600.5"), "note": "kept"}.items()
    )
    assert rows(store.quarantine().drop("reject_reason")) == unrepairable

    assert maintenance.redrive_text_amounts(store).isEmpty()
    assert rows(store.items(), "seq", "payload") == items


def test_retier_updates_only_category_and_is_superseded_by_later_deliveries(
    inbox, store, consume
):
    inbox.add(
        [
            make_payment_message(1, "a", 1000, extra={"transaction_category": "inner"}),
            make_payment_message(2, "b", 5),
        ]
    )
    consume()
    original_rows = rows(
        store.items().drop("transaction_category", "payload", "revision")
    )
    (payload,) = rows(store.items().filter("seq = 1"), "payload")[0]
    lower_tiers = Tiers(1000, 100, inclusive=True)

    assert rows(maintenance.retier(store, lower_tiers), "seq", "old_category") == [
        (1, "medium_value")
    ]
    assert (
        rows(store.items().drop("transaction_category", "payload", "revision"))
        == original_rows
    )
    ((category, updated_payload),) = rows(
        store.items().filter("seq = 1"), "transaction_category", "payload"
    )
    assert (category, parse_strict_json(updated_payload)) == (
        "high_value",
        {**parse_strict_json(payload), "transaction_category": "high_value"},
    )
    assert maintenance.retier(store, lower_tiers).isEmpty()

    inbox.add([make_payment_message(3, "a", 2)])
    consume()
    assert rows(store.items(), "seq") == [(2,), (3,)]


def test_pipeline_exports_table_and_resumes_on_second_run(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("queue", "store", "export")]
    run_payment_pipeline(
        table(spark, "outbound_payments", [("a", "u", 1.0), ("no amount",)]), *paths
    )
    run_payment_pipeline(
        table(
            spark,
            "outbound_payments",
            [("a", "u", 998.0, "USD", T0, None, {"memo": "kept"})],
        ),
        *paths,
    )

    (exported,) = [
        row
        for file in (tmp_path / "export").glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (exported["amount"], exported["transaction_timestamp_utc"]) == (
        "998",
        "2024-03-10T02:30:00.000000",
    )
    store = PaymentStore(spark, paths[1])
    assert json.loads(store.items().first().payload)["details"]["memo"] == "kept"
    assert rows(store.quarantine(), "reject_reason") == [("bad_amount",)]


def test_running_consumer_ingests_new_files_in_bounded_batches(
    spark, inbox, store, tmp_path
):
    paths = inbox.path, f"{tmp_path}/store", f"{tmp_path}/checkpoint"
    consumer = consume_queue(
        spark, *paths, max_files=1, interval=timedelta(milliseconds=100)
    )
    try:
        payments_df = table(
            spark, "outbound_payments", [(f"t{n}", None, 1.0) for n in range(5)]
        ).coalesce(1)
        publish(payments_df, inbox.path, f"{tmp_path}/unsent", max_messages=3)
        drain(consumer)
    finally:
        consumer.stop()
    assert sorted(
        size for _, size in rows(store.items().groupBy("processed_at_utc").count())
    ) == [2, 3]


def test_large_file_is_split_by_max_messages_across_restart(inbox, store, consume):
    inbox.add(
        [
            make_payment_message(seq, f"t{seq % 30}", None if seq % 7 == 0 else seq)
            for seq in reversed(range(45))
        ]
    )
    batches = []

    def fail_once(report):
        batches.append([seq for (seq,) in rows(report.batch.rows, "seq")])
        if len(batches) == 2:
            raise ConnectionError("lost before the acknowledgement")

    with pytest.raises(StreamingQueryException, match="lost before"):
        consume(max_messages=10, after_batch=fail_once)
    consume(max_messages=10, after_batch=fail_once)
    assert batches[2:] == [
        list(range(45))[start : start + 10] for start in range(0, 45, 10)
    ]
    assert dict(rows(store.items(), "transaction_id", "seq")) == {
        f"t{n % 30}": n for n in range(45) if n % 7
    }
    assert rows(store.quarantine(), "seq") == [(seq,) for seq in range(0, 45, 7)]


def test_quarantine_retains_distinct_messages_with_same_seq(inbox, store, consume):
    inbox.add(
        [make_payment_message(1, "a", "7", message_id="one queue")],
        [make_payment_message(1, "", message_id="another")],
    )
    consume()
    assert store.quarantine().count() == 2
    maintenance.redrive_text_amounts(store)
    assert rows(store.quarantine(), "message_id") == [("another",)]


def test_object_with_spoofed_number_marker_is_not_parsed_as_number(spark):
    bodies = [
        r'{"transaction_id": "t", "amount": {"\ufdd0number": "20000"}}',
        r'{"transaction_id": "t", "\ufdd0number": "text"}',
        r'{"transaction_id": "t", "x": {"\ufdd0number": "7"}, "y": 1e400, "transaction_category": 0}',
    ]
    enriched_df = messages.enrich(
        messages.parse_messages(create_deliveries_df(spark, bodies))
    )
    spoofed_row, *valid_rows = rows(enriched_df, "seq", "reject_reason", "payload")
    assert spoofed_row[1] == "bad_amount"
    for seq, reason, payload in valid_rows:
        expected = {
            **parse_strict_json(bodies[seq]),
            "transaction_category": "standard_value",
        }
        assert reason is None and parse_strict_json(payload).items() >= expected.items()


def test_accepts_extra_fields_with_deep_nesting_or_long_names(inbox, store, consume):
    extras = ['"deep":' + "[" * 1100 + "]" * 1100, f'"{"n" * 55_000}":1']
    inbox.add(
        [
            (n, "m", T0, f'{{"transaction_id": "t{n}", {extra}, "amount": 600}}')
            for n, extra in enumerate(extras)
        ]
    )
    consume()
    stored = rows(store.items(), "seq", "transaction_category", "payload")
    assert [
        (category, extras[seq] in payload) for seq, category, payload in stored
    ] == [("medium_value", True)] * 2


def test_converts_kafka_records_to_deliveries_in_partition_order(spark):
    ts = T0.replace(tzinfo=timezone.utc)
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    kafka_df = create_df(
        spark,
        schema,
        [
            ("pay", 1, 5, ts, b"{}"),
            ("pay", 0, 5, ts, None),
            ("pay", 0, 6, ts, "é".encode()),
        ],
    )
    deliveries = rows(queue.kafka_deliveries(kafka_df))
    assert [row[1:] for row in deliveries] == [
        ("pay-0-5", T0, None),
        ("pay-1-5", T0, "{}"),
        ("pay-0-6", T0, "é"),
    ]
    assert len({row[0] for row in deliveries}) == 3
