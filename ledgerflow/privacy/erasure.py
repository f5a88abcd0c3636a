"""Right-to-erasure processing that removes customer PII while preserving financial records."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, when

from ledgerflow.operators.skew import skew_join
from ledgerflow.schemas import PII_COLUMNS
from ledgerflow.sources.files import overwrite_tables
from ledgerflow.sources.storage import materialize
from ledgerflow.sources.tables import BankTables

_PERSONAL_EVENT_COLUMNS = ("ip_address", "geolocation")


class ErasureResult(NamedTuple):
    """Output tables of an erasure run. ``receipts`` records what was removed for each erased customer."""

    customers: DataFrame
    events: DataFrame
    vault: DataFrame
    receipts: DataFrame


def erase_customers(
    requests: DataFrame, bank: BankTables, vault: DataFrame, output_root: str
) -> ErasureResult:
    """Write copies of customers, events and the email vault without the PII of customers who requested erasure.

    All customer and event rows are preserved. A vault entry is retained if a non-erased customer
    shares the same email. ``output_root`` must differ from the input location.
    """
    requester_ids = (
        requests.filter(col("request_type") == "erase").select("customer_id").distinct()
    )
    requester_ids = materialize(
        requester_ids.join(bank.customers, "customer_id", "left_semi"),
        "erased-customers",
    )
    should_erase = col("asked").isNotNull()
    customers = bank.customers.join(
        requester_ids.withColumn("asked", lit(True)), "customer_id", "left"
    )

    requester_transactions = bank.transactions.join(
        bank.accounts.join(requester_ids, "customer_id"), "account_id"
    )
    requester_transactions = materialize(
        requester_transactions.select("transaction_id", "customer_id"),
        "erased-transactions",
    )
    events = bank.events.join(requester_transactions, "transaction_id", "left")
    should_scrub = col("customer_id").isNotNull()

    orphaned_emails = (
        customers.groupBy("email")
        .agg(bool_and(should_erase).alias("abandoned"))
        .filter("abandoned")
    )
    token_counts = vault.groupBy("email").agg(count("*").alias("tokens_removed"))
    removed_token_counts = token_counts.join(orphaned_emails, "email", "left_semi")
    event_counts = (
        requester_transactions.join(
            bank.events.groupBy("transaction_id").count(), "transaction_id"
        )
        .groupBy("customer_id")
        .agg(F.sum("count").alias("events_scrubbed"))
    )

    result = ErasureResult(
        customers=_nullify_columns(customers, PII_COLUMNS, should_erase).select(
            *bank.customers.columns
        ),
        events=_nullify_columns(events, _PERSONAL_EVENT_COLUMNS, should_scrub).select(
            *bank.events.columns
        ),
        vault=skew_join(vault, removed_token_counts, "email", "left")
        .filter("tokens_removed IS NULL")
        .select(*vault.columns),
        receipts=skew_join(
            customers.filter(should_erase), removed_token_counts, "email", "left"
        )
        .join(event_counts, "customer_id", "left")
        .select("customer_id", "events_scrubbed", "tokens_removed")
        .fillna(0),
    )
    return ErasureResult(**overwrite_tables(result._asdict(), output_root))


def _nullify_columns(
    df: DataFrame, columns: Iterable[str], condition: Column
) -> DataFrame:
    return df.withColumns({name: when(~condition, col(name)) for name in columns})
