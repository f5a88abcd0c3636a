"""Test payment publishing, ordering across queues and publishers, and restarts. All payments are synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerflow.cli import main
from ledgerflow.schemas import OUTBOUND_PAYMENT_SCHEMA
from ledgerflow.sources import files
from ledgerflow.streaming import queries, sequence
from ledgerflow.streaming.consumer import PaymentStore, consume_queue
from ledgerflow.streaming.publisher import encode_messages, publish
from ledgerflow.streaming.runtime import UNTIL_DRAINED
from tests.support import (
    T0,
    Inbox,
    parse_strict_json,
    create_df,
    rows,
    table,
    write_tables,
)


def payments(spark, *records):
    return table(spark, "outbound_payments", records)


def test_published_messages_are_complete_json_with_increasing_sequence_numbers(
    spark, tmp_path
):
    details = {"fx_rate": 1e-30, "fees": [None, 0.1 + 0.2, 1e300], "memo": 'é"\n'}
    records = [
        ("t", None, 2.82879384806159e17, "", T0, None, details),
        ("u", None, 1.0, None, None, None, {"fees": [math.inf]}),
    ]
    for _ in range(2):
        publish(payments(spark, *records), f"{tmp_path}/queue", f"{tmp_path}/unsent")

    first, second = rows(
        spark.read.parquet(f"{tmp_path}/queue"),
        "received_at",
        "seq",
        "message_id",
        "body",
    )
    assert first[1] < second[1] and first[2] != second[2]
    assert parse_strict_json(first[3]) == {
        **dict.fromkeys(["user_id", "merchant"]),
        "transaction_id": "t",
        "amount": Decimal("2.82879384806159e17"),
        "currency": "",
        "transaction_timestamp_utc": "2024-03-10T02:30:00.000000",
        "details": parse_strict_json(json.dumps(details)),
    }
    assert (
        rows(spark.read.parquet(f"{tmp_path}/unsent"), "transaction_id") == [("u",)] * 2
    )


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        publish(payments(spark, ("t",)), f"{tmp_path}/file/queue", f"{tmp_path}/unsent")


def test_correction_from_new_queue_overwrites_stored_payment(spark, tmp_path):
    for name, amount in (("old", 100.0), ("fresh", 20_000.0)):
        queue = f"{tmp_path}/{name}"
        publish(payments(spark, ("a", None, amount)), queue, f"{tmp_path}/unsent")
        consume_queue(
            spark,
            queue,
            f"{tmp_path}/store",
            f"{queue}-progress",
            interval=UNTIL_DRAINED,
        ).awaitTermination()
    assert rows(PaymentStore(spark, f"{tmp_path}/store").items(), "amount") == [
        (20_000,)
    ]


def test_publish_does_not_read_the_queue(spark, tmp_path):
    (tmp_path / "unreadable.parquet").write_text("corrupted on purpose")
    publish(payments(spark, ("a",)), str(tmp_path), f"{tmp_path}/_unsent")
    assert spark.read.parquet(f"{tmp_path}/part-*").count() == 1


def test_concurrent_publishers_reserve_unique_sequence_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequence.time, "time_ns", lambda: 1000)
    with ThreadPoolExecutor(8) as pool:
        reserved = pool.map(
            lambda _: sequence.reserve_sequence_numbers(spark, str(tmp_path), 5),
            range(24),
        )
        assert sorted(number for numbers in reserved for number in numbers) == list(
            range(1000, 1120)
        )


def test_publish_retry_after_partial_failure_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def publish_batch():
        batch_df = payments(
            spark, ("a",), ("b",), ("c",), ("unsent", None, math.nan)
        ).coalesce(1)
        publish(
            batch_df,
            f"{tmp_path}/queue",
            f"{tmp_path}/unsent",
            max_messages=1,
            name="once",
        )

    original_move = files.move
    move_outcomes = iter([True, True, False])
    monkeypatch.setattr(
        files,
        "move",
        lambda *paths: next(move_outcomes, True) and original_move(*paths),
    )
    with pytest.raises(OSError, match="cannot move"):
        publish_batch()
    for _ in range(2):
        publish_batch()
        assert [
            spark.read.parquet(f"{tmp_path}/{name}").count()
            for name in ("queue", "unsent")
        ] == [3, 1]


def test_restarted_publish_stream_preserves_order_and_is_consumed_in_bounded_batches(
    spark, awkward_dir
):
    received = queries.stream_continuous_publish(spark, awkward_dir, max_messages=7)
    seq_ranges = rows(received.groupBy("send_batch").agg(F.min("seq"), F.max("seq")))
    assert len(seq_ranges) == 3 and all(
        earlier[2] < later[1] for earlier, later in pairwise(seq_ranges)
    )
    assert len(set(rows(received, "seq"))) == received.count()
    batch_ids, batch_sizes = zip(
        *rows(received.groupBy("receive_batch").count()), strict=True
    )
    assert batch_ids == tuple(range(len(batch_ids))) and max(batch_sizes) == 7


def test_cli_follow_publishes_new_files_incrementally(spark, tmp_path):
    outbox = Inbox(spark, tmp_path / "outbox", OUTBOUND_PAYMENT_SCHEMA)
    follow_args = ["--follow", f"{tmp_path}/progress", "--once"]
    for key in "ab":
        main(
            [
                "publish",
                outbox.add([(key,)]).path,
                f"{tmp_path}/queue",
                f"{tmp_path}/unsent",
                *follow_args,
            ]
        )
    queued = rows(spark.read.parquet(f"{tmp_path}/queue"), "seq", "body")
    assert [json.loads(body)["transaction_id"] for _, body in queued] == ["a", "b"]


def test_encode_messages_includes_key_and_formats_each_float_once(spark):
    encoded = encode_messages(
        payments(spark, ("t", None, 0.1)).select("transaction_id", "amount"),
        "transaction_id",
    )
    assert rows(encoded) == [("t", '{"transaction_id":"t","amount":0.1}')]
    assert encoded._jdf.queryExecution().analyzed().toString().count("reflect(") == 1


def test_each_published_file_has_contiguous_sequence_numbers(spark, tmp_path):
    publish(spark.range(10, numPartitions=3), f"{tmp_path}/queue", f"{tmp_path}/unsent")
    messages_by_file = spark.read.parquet(f"{tmp_path}/queue").groupBy(
        "_metadata.file_name"
    )
    spans = messages_by_file.agg(
        count("*").alias("size"), (F.max("seq") - F.min("seq") + 1).alias("span")
    )
    assert rows(spans, "size", "span") == [(3, 3), (3, 3), (4, 4)]


def test_cent_amounts_and_adjacent_floats_encode_as_shortest_decimal(spark):
    cent_amounts = [
        0.07,
        -0.29,
        1.1,
        945.0,
        1e7,
        19564.6,
        9999999999999.99,
        1e13,
        90071992547409.92,
    ]
    values = [
        *cent_amounts,
        *(
            math.nextafter(value, direction)
            for value in cent_amounts
            for direction in (0, math.inf)
        ),
        1.005,
    ]
    encoded = encode_messages(
        create_df(spark, "n double", [(value,) for value in values])
    )
    assert rows(encoded) == sorted(
        (f'{{"n":{Decimal(repr(value)).normalize():f}}}',) for value in values
    )
    assert rows(
        encode_messages(create_df(spark, "n double, f float", [(-0.0, 1e9)]))
    ) == [('{"n":-0.0,"f":1000000000}',)]


def test_extreme_timestamps_round_trip_through_messages(spark, tmp_path):
    timestamps = [datetime(1, 1, 2), datetime(1582, 10, 10), T0, datetime.max]
    records = [
        {"transaction_id": "t", "transaction_timestamp_utc": ts} for ts in timestamps
    ]
    received = queries.stream_publish(
        spark, write_tables(tmp_path, {"outbound_payments": records})
    )
    assert rows(received, "transaction_timestamp_utc") == [(ts,) for ts in timestamps]
