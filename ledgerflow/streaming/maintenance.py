"""Maintenance operations for the payment store. Run them only while its consumer is stopped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow.functions.json_values import json_string, json_with_fields, with_json
from ledgerflow.functions.numbers import parse_plain_decimal
from ledgerflow.functions.tiers import DEFAULT_TIERS, Tiers, amount_category
from ledgerflow.schemas import DELIVERY_SCHEMA, HIGH_PRECISION_DECIMAL
from ledgerflow.sources.storage import materialize
from ledgerflow.streaming.consumer import PaymentStore
from ledgerflow.streaming.messages import PAYMENT_SCHEMA, get_accepted_payments, enrich


def redrive_text_amounts(
    store: PaymentStore, tiers: Tiers = DEFAULT_TIERS
) -> DataFrame:
    """Reprocess payments quarantined only because their amount is a plain decimal encoded as a string.

    Payments keep their original ``seq``, so they never overwrite a later write. They are released from
    quarantine only after being upserted, so it is safe to retry after a failure. Returns the repaired
    payments, with ``is_current`` flagging those that are now the current version in the table.
    """
    document = col("document")
    amount = parse_plain_decimal(
        json_string(document, "amount"), HIGH_PRECISION_DECIMAL
    )
    corrected = (
        with_json(
            store.quarantine().filter(col("reject_reason") == "bad_amount"),
            "body",
            "document",
        )
        .filter(amount.isNotNull())
        .withColumn("body", json_with_fields(col("body"), document, {"amount": amount}))
        .select(*DELIVERY_SCHEMA.names)
    )
    repaired = materialize(
        enrich(get_accepted_payments(corrected), tiers).select(
            *PAYMENT_SCHEMA.names, "message_id"
        ),
        "repaired",
    )

    write_name = f"redrive-{uuid.uuid4()}"
    store.upsert(write_name, repaired)
    store.released.put(write_name, repaired)

    current = store.items(repaired).select(
        "seq", "message_id", lit(True).alias("is_current")
    )
    return repaired.join(current, ["seq", "message_id"], "left").fillna(
        {"is_current": False}
    )


def retier(store: PaymentStore, tiers: Tiers) -> DataFrame:
    """Update the payments whose tier changes under new thresholds, and return them with ``old_category``.

    The tier is also updated in the payload, and ``revision`` is incremented. Other fields and records are unchanged.
    """
    category = col("transaction_category")
    reclassified = (
        store.items()
        .withColumns(
            {
                "old_category": category,
                "transaction_category": amount_category(col("amount"), tiers),
            }
        )
        .filter(category != col("old_category"))
    )
    updates = with_json(reclassified, "payload", "document").withColumns(
        {
            "payload": json_with_fields(
                col("payload"), col("document"), {"transaction_category": category}
            ),
            "revision": col("revision") + 1,
        }
    )
    updates = materialize(updates.drop("document"), "retiered")
    store.table.put(f"retier-{uuid.uuid4()}", updates)
    return updates
