"""Batch audits of the payment pipeline, run over the archived deliveries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, try_subtract, when

from ledgerflow.functions.numbers import shortest_decimal
from ledgerflow.functions.tiers import DEFAULT_TIERS, Tiers, amount_category
from ledgerflow.operators.windows import lead, add_window_measures, row_number
from ledgerflow.sources.storage import materialize
from ledgerflow.streaming.messages import (
    get_accepted_payments,
    is_accepted,
    parse_messages,
)


def reconcile_payments(
    sent: DataFrame, deliveries: DataFrame, tolerance: Decimal = Decimal("0.000001")
) -> DataFrame:
    """Reconcile sent payments against deliveries, with a status of missing, rejected, matched or differs."""
    deduplicated_sent = sent.groupBy("transaction_id").agg(
        F.max("amount").alias("sent_amount")
    )
    accepted_seq = when(is_accepted(), col("seq"))
    received = (
        parse_messages(deliveries)
        .groupBy("transaction_id")
        .agg(
            max_by("amount", accepted_seq).alias("stored_amount"),
            count("*").alias("deliveries"),
            count(accepted_seq).alias("accepted"),
        )
    )
    sent_amount = col("sent_amount")
    stored_amount = col("stored_amount")
    within_tolerance = (
        F.abs(try_subtract(shortest_decimal(sent_amount), stored_amount)) < tolerance
    )
    status = (
        when(col("deliveries").isNull(), "missing")
        .when(col("accepted") == 0, "rejected")
        .when(
            within_tolerance | (sent_amount.isNull() & stored_amount.isNull()),
            "matched",
        )
        .otherwise("differs")
    )
    return deduplicated_sent.join(received, "transaction_id", "left").select(
        "transaction_id",
        sent_amount,
        stored_amount,
        coalesce("deliveries", lit(0)).alias("delivery_count"),
        status.alias("status"),
    )


def build_payment_history(
    deliveries: DataFrame, tiers: Tiers = DEFAULT_TIERS
) -> DataFrame:
    """Build the SCD Type 2 history of stored payments, with the change kind and validity period of each version."""
    writes = materialize(
        get_accepted_payments(deliveries).select(
            "transaction_id", "message_id", "seq", "amount", "received_at"
        ),
        "writes",
    )
    versions = add_window_measures(
        writes,
        ["transaction_id"],
        ["seq"],
        version_no=row_number(),
        valid_to=lead(col("received_at")),
    )
    # Use the unique `seq` as the join key to avoid skew from frequently redelivered messages.
    first_deliveries = writes.groupBy("transaction_id", "message_id").agg(
        F.min("seq").alias("first_seq")
    )
    change_kind = (
        when(col("version_no") == 1, "insert")
        .when(col("first_seq").isNull(), "redelivery")
        .otherwise("correction")
    )
    return versions.join(
        first_deliveries.select("first_seq"), col("seq") == col("first_seq"), "left"
    ).select(
        "transaction_id",
        "version_no",
        "seq",
        "amount",
        amount_category(col("amount"), tiers).alias("transaction_category"),
        change_kind.alias("change_kind"),
        col("received_at").alias("valid_from"),
        "valid_to",
    )
