"""Streaming views of simple aggregates whose per-key results grow monotonically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit, min_by
from pyspark.sql.types import StructType

from ledgerflow.analytics.sketches import distinct_sketch
from ledgerflow.functions.risk import HIGH_RISK_SCORE, is_high_risk
from ledgerflow.functions.times import transaction_date, utc_clock_time
from ledgerflow.operators.rows import all_not_null, union_all
from ledgerflow.schemas import (
    TIMESTAMP_NTZ,
    COUNT,
    DATE,
    DOUBLE,
    ID,
    MONEY,
    TEXT,
    record,
)
from ledgerflow.streaming.messages import EVENT_TIME_COL, get_accepted_payments
from ledgerflow.streaming.runtime import StreamingMaterializedView, MicroBatch
from ledgerflow.streaming.sinks import AppendTable, KeyedTable


class StoredAggregate(StreamingMaterializedView):
    """A view whose ``prepare`` aggregates by ``keys``. ``version`` names a monotonically increasing column."""

    schema: StructType
    keys: Sequence[str]
    version: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = KeyedTable(
            spark, f"{root}/table", self.schema, self.keys, [self.version]
        )

    def store(self, batch: MicroBatch) -> None:
        self._table.put(batch.name, batch.rows)

    def read(self) -> DataFrame:
        return self._table.read()


class _ArchivedMessages(AppendTable):
    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("message_id").agg(
            F.min("first_seq").alias("first_seq"),
            *[
                min_by(name, "first_seq").alias(name)
                for name in ("received_at", "body")
            ],
            F.sum("delivery_count").alias("delivery_count"),
            F.max("last_seq").alias("last_seq"),
        )


class MessageArchive(StreamingMaterializedView):
    """Deduplicated archive of raw queue messages, with the first delivery and delivery count of each.

    Writes are stateless and read no history. Each batch stores partial aggregates per message, and
    those of a redelivered message are merged on read and during compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = record(
            message_id=TEXT,
            first_seq=ID,
            received_at=TIMESTAMP_NTZ,
            body=TEXT,
            delivery_count=COUNT,
            last_seq=ID,
        )
        self._table = _ArchivedMessages(spark, f"{root}/table", schema)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.withColumns(
            {"first_seq": col("seq"), "delivery_count": lit(1), "last_seq": col("seq")}
        )

    def store(self, batch: MicroBatch) -> None:
        self._table.put(batch.name, self._table.combine(batch.rows))

    def read(self) -> DataFrame:
        return self._table.read()


class PayingUsers(StoredAggregate):
    """Approximate distinct users per UTC day and merchant. State holds one HLL sketch per key, not the user ids."""

    schema = record(
        event_date=DATE, merchant=TEXT, delivery_count=COUNT, user_estimate=COUNT
    )
    keys = ("event_date", "merchant")
    version = "delivery_count"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return (
            get_accepted_payments(deliveries)
            .filter(all_not_null(EVENT_TIME_COL, "user_id"))
            .groupBy(
                transaction_date(utc_clock_time(col(EVENT_TIME_COL))).alias(
                    "event_date"
                ),
                "merchant",
            )
            .agg(
                count("*").alias("delivery_count"),
                hll_sketch_estimate(distinct_sketch(col("user_id"))).alias(
                    "user_estimate"
                ),
            )
        )


class FraudAlerts(StoredAggregate):
    """One alert per transaction with a high-risk event, regardless of arrival order.

    A stream-stream join would keep every duplicate of an event in one task's state, and could not
    increase an existing alert's score. Aggregating the union of both streams keeps one small row per transaction.
    """

    schema = record(
        transaction_id=ID,
        account_id=ID,
        amount=MONEY,
        transaction_ts=TIMESTAMP_NTZ,
        max_fraud_score=DOUBLE,
    )
    keys = ("transaction_id",)
    version = "max_fraud_score"

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = HIGH_RISK_SCORE
    ):
        super().__init__(spark, root)
        self.threshold = threshold

    def prepare(self, transactions: DataFrame, events: DataFrame) -> DataFrame:
        high_risk = events.filter(
            is_high_risk(col("fraud_score"), self.threshold)
        ).filter(all_not_null("transaction_id"))
        return (
            union_all([transactions.withColumn("booked", lit(True)), high_risk])
            .groupBy("transaction_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("account_id", "amount", "transaction_ts", "booked")
                ],
                F.max("fraud_score").alias("max_fraud_score"),
            )
            .filter(all_not_null("booked", "max_fraud_score"))
        )
