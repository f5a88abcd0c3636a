"""Customer analytics: profiles and identity resolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.risk import valid_score
from ledgerflow.functions.text import normalise_text
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.skew import skew_join
from ledgerflow.plans.star import join_accounts
from ledgerflow.sources.tables import BankTables


def customer_profiles(bank: BankTables) -> DataFrame:
    """Return one row per customer with account and transaction totals, most-used device and maximum fraud score.

    Each level is pre-aggregated before joining to its parent. This prevents double counting from join
    fan-out and reduces each high-volume account to a single row before the joins.
    """
    per_account = bank.transactions.groupBy("account_id").agg(
        count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )
    per_customer = (
        bank.accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            F.sum("balance").alias("balance"),
            F.sum("transactions").alias("transactions"),
            F.sum("amount").alias("amount"),
            F.min("first_ts").alias("first_transaction_ts"),
            F.max("last_ts").alias("last_transaction_ts"),
        )
    )
    return (
        bank.customers.join(per_customer, "customer_id", "left")
        .join(_aggregate_customer_events(bank), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("accounts", lit(0)).alias("account_count"),
            total_or_zero(F.col("balance")).alias("total_balance"),
            coalesce("transactions", lit(0)).alias("transaction_count"),
            total_or_zero(F.col("amount")).alias("total_amount"),
            "first_transaction_ts",
            "last_transaction_ts",
            "max_fraud_score",
            "main_device",
        )
    )


def _aggregate_customer_events(bank: BankTables) -> DataFrame:
    device = F.col("device_type")
    max_score = F.max("score").alias("score")
    per_account = (
        bank.events.withColumn("score", valid_score(F.col("fraud_score")))
        .groupBy("transaction_id", device)
        .agg(max_score)
        .join(bank.transactions, "transaction_id")
        .groupBy("account_id", device)
        .agg(count("*").alias("uses"), max_score)
    )
    per_device = (
        join_accounts(per_account, bank.accounts)
        .groupBy("customer_id", device)
        .agg(F.sum("uses").alias("uses"), max_score)
    )
    device_sort_key = when(device.isNotNull(), struct(-F.col("uses"), device))
    return per_device.groupBy("customer_id").agg(
        F.max("score").alias("max_fraud_score"),
        min_by(device, device_sort_key).alias("main_device"),
    )


def identity_clusters(
    customers: DataFrame, placeholders: Iterable[str] = ()
) -> DataFrame:
    """Cluster customer records that are transitively linked by a shared email or phone number.

    Emails are lowercased and trimmed, and phone numbers are reduced to digits before matching.
    ``placeholders`` lists values shared by unrelated customers, which are excluded from matching. They
    must already be normalised in the same way. The cluster ID is the cluster's smallest ``customer_id``.
    """
    contacts = {
        "email": normalise_text(F.col("email")),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }
    excluded = ["", *placeholders]
    match_keys = [
        when(~col.isin(excluded), concat(lit(f"{field}:"), col))
        for field, col in contacts.items()
    ]
    edges = customers.select(
        F.col("customer_id").alias("node"), explode(array(*match_keys)).alias("link")
    )

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("smallest"), count("*").alias("size")
    )
    return customers.join(
        skew_join(members, clusters, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("smallest", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
