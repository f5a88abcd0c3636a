"""Parse, validate and enrich payment messages in both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    variant_get,
    when,
)

from ledgerflow.functions.json_values import (
    is_json_object,
    json_decimal,
    json_field,
    json_string,
    json_type,
    json_with_fields,
    with_json,
)
from ledgerflow.functions.tiers import DEFAULT_TIERS, Tiers, amount_category
from ledgerflow.functions.times import iso_text, parse_iso_instant
from ledgerflow.schemas import HIGH_PRECISION_DECIMAL, ID, TIMESTAMP, TEXT, record

EVENT_TIME_COL = "transaction_timestamp_utc"
REJECT_REASONS = ("bad_json", "not_object", "bad_amount", "bad_key")

PAYMENT_SCHEMA = record(
    transaction_id=TEXT,
    seq=ID,
    user_id=TEXT,
    amount=HIGH_PRECISION_DECIMAL,
    currency=TEXT,
    merchant=TEXT,
    transaction_timestamp_utc=TIMESTAMP,
    transaction_category=TEXT,
    processed_at_utc=TIMESTAMP,
    payload=TEXT,
)

_TEXT_FIELDS = ("transaction_id", "user_id", "currency", "merchant")


def parse_messages(deliveries: DataFrame) -> DataFrame:
    """Parse each ``body`` and add its typed fields, the full JSON ``document`` and a ``reject_reason``.

    The reason is null for a JSON object with a non-empty string ``transaction_id`` and an amount
    that can be assigned a tier: a number below 1e20, a boolean or a missing value. Any other field
    with an unexpected type is set to null without rejecting the message.
    """
    document = col("document")
    raw_amount = col("_amount")
    # Extract these into temporary columns so they are evaluated once rather than in every branch that uses them.
    raw_fields = {
        "_amount": json_field(document, "amount"),
        "_time": variant_get(document, f"$.{EVENT_TIME_COL}", "string"),
    }
    parsed = with_json(deliveries, "body", "document").withColumns(raw_fields)
    typed = parsed.withColumns(
        {
            **{name: json_string(document, name) for name in _TEXT_FIELDS},
            "amount": json_decimal(raw_amount),
            EVENT_TIME_COL: parse_iso_instant(col("_time")),
        }
    )
    reject_reason = (
        when(document.isNull(), "bad_json")
        .when(col("transaction_id").isNull() & ~is_json_object(document), "not_object")
        .when(
            col("amount").isNull() & (json_type(raw_amount) != "boolean"), "bad_amount"
        )
        .when(coalesce("transaction_id", lit("")) == "", "bad_key")
    )
    return typed.withColumn("reject_reason", reject_reason).drop(*raw_fields)


def is_accepted() -> Column:
    """Return a predicate that is true for parsed messages that passed validation."""
    return col("reject_reason").isNull()


def get_accepted_payments(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries and return the valid ones, including redeliveries and corrections."""
    return parse_messages(deliveries).filter(is_accepted())


def add_processed_at(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``processed_at_utc``. The default timestamp is constant within a micro-batch and across its retries."""
    return df.withColumn(
        "processed_at_utc", current_timestamp() if clock is None else clock
    )


def enrich(
    parsed: DataFrame, tiers: Tiers = DEFAULT_TIERS, clock: Column | None = None
) -> DataFrame:
    """Add the value tier, the processing time and a ``payload`` holding the full message with both fields set.

    Unknown fields are preserved in the payload. Any producer-supplied tier or processing time is overwritten.
    """
    tiered = parsed.withColumn(
        "transaction_category", amount_category(col("amount"), tiers)
    )
    enrichment_fields = {
        "transaction_category": col("transaction_category"),
        "processed_at_utc": iso_text(col("processed_at_utc")),
    }
    payload = json_with_fields(col("body"), col("document"), enrichment_fields)
    return add_processed_at(tiered, clock).withColumn("payload", payload)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count parsed messages: ``received``, ``stored`` and one per reject reason."""
    reject_counts = [
        count_if(col("reject_reason") == reason).alias(reason)
        for reason in REJECT_REASONS
    ]
    return [
        count("*").alias("received"),
        count_if(is_accepted()).alias("stored"),
        *reject_counts,
    ]
