"""Star schema with a transaction fact table and customer, account and date dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from ledgerflow.functions.risk import valid_score
from ledgerflow.functions.times import date_key, date_parts, transaction_date
from ledgerflow.operators.rows import union_labelled
from ledgerflow.operators.skew import skew_join
from ledgerflow.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    DOUBLE,
    ID,
    INTEGER,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    record,
)
from ledgerflow.sources.storage import materialize
from ledgerflow.sources.tables import BankTables

# Schemas of the stored tables, in output column order.
DIM_CUSTOMERS_SCHEMA = record(
    customer_key=ID, name=TEXT, email=TEXT, address=TEXT, phone=TEXT
)
DIM_ACCOUNTS_SCHEMA = record(
    account_key=ID,
    customer_key=ID,
    account_type=TEXT,
    opened_at=TIMESTAMP_NTZ,
    balance=MONEY,
)
DIM_DATES_SCHEMA = record(
    date=DATE, date_key=INTEGER, year=INTEGER, month=INTEGER, day=INTEGER
)
FACT_SCHEMA = record(
    transaction_id=ID,
    date_key=INTEGER,
    account_key=ID,
    customer_key=ID,
    amount=MONEY,
    transaction_type=TEXT,
    device_type=TEXT,
    fraud_score=DOUBLE,
)

EVENT_COLUMNS = ("transaction_id", "device_type", "fraud_score")


class StarSchema(NamedTuple):
    """The four star schema tables. Field names match their directory and catalogue names."""

    dim_customers: DataFrame
    dim_accounts: DataFrame
    dim_dates: DataFrame
    fact_transactions: DataFrame


def build_star_schema(bank: BankTables) -> StarSchema:
    """Build the DataFrames for all four tables without writing them."""
    return StarSchema(
        dim_customers=build_customer_dimension(bank.customers),
        dim_accounts=build_account_dimension(bank.accounts),
        dim_dates=build_date_dimension(bank.transactions),
        fact_transactions=build_transaction_fact(
            bank.transactions, bank.accounts, bank.events
        ),
    )


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer, keyed by the source ID. No history is kept."""
    return customers.withColumnRenamed("customer_id", "customer_key").select(
        *DIM_CUSTOMERS_SCHEMA.names
    )


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Return one row per account, including accounts with no matching customer."""
    renamed = accounts.withColumnsRenamed(
        {"account_id": "account_key", "customer_id": "customer_key"}
    )
    return renamed.select(*DIM_ACCOUNTS_SCHEMA.names)


def get_distinct_dates(transactions: DataFrame) -> DataFrame:
    """Return the distinct transaction dates, including null if any timestamp is missing."""
    return transactions.select(
        transaction_date(col("transaction_ts")).alias("date")
    ).distinct()


def build_date_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction date. The dimension is sparse: dates without transactions are omitted."""
    date_col = col("date")
    return get_distinct_dates(transactions).select(
        date_col, date_key(date_col).alias("date_key"), *date_parts(date_col)
    )


def join_accounts(
    transactions: DataFrame, accounts: DataFrame, *attributes: str
) -> DataFrame:
    """Add the account's ``customer_id`` and ``attributes``, dropping transactions with a null or unknown account."""
    return transactions.join(
        accounts.select("account_id", "customer_id", *attributes), "account_id"
    )


def join_events(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Join transactions to their events. A transaction without events yields one row with null event columns."""
    return skew_join(events, transactions, "transaction_id", "right")


def _select_fact_columns(joined: DataFrame, *extra_columns: Column | str) -> DataFrame:
    dimension_keys = {
        "date_key": date_key(transaction_date(col("transaction_ts"))),
        "account_key": col("account_id"),
        "customer_key": col("customer_id"),
    }
    return joined.withColumns(dimension_keys).select(*FACT_SCHEMA.names, *extra_columns)


def build_transaction_fact(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame, *attributes: str
) -> DataFrame:
    """Build facts for transactions on known accounts: one row per event, or a single row if there are no events.

    The amount is therefore repeated for each event; see :func:`build_single_event_fact` for transaction grain.
    The account's ``attributes`` are included so that reports can avoid a second join to accounts.
    """
    # The fact table only needs the date, so truncate the timestamp before the joins to reduce shuffle size.
    dated = transactions.withColumn(
        "transaction_ts", transaction_date(col("transaction_ts"))
    )
    with_accounts = join_accounts(dated, accounts, *attributes)
    return _select_fact_columns(
        join_events(with_accounts, events.select(*EVENT_COLUMNS)), *attributes
    )


def build_aggregated_fact(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the ``fact_count`` and summed fact ``amount`` per transaction, with its date and customer keys.

    Reports that use no event attributes only need event counts, which are pre-aggregated before any shuffle.
    """
    event_counts = events.groupBy("transaction_id").agg(count("*").alias("events"))
    fact_count = coalesce("events", lit(1))
    return (
        join_accounts(transactions, accounts)
        .join(event_counts, "transaction_id", "left")
        .select(
            date_key(transaction_date(col("transaction_ts"))).alias("date_key"),
            col("customer_id").alias("customer_key"),
            (col("amount") * fact_count).cast(MONEY_TOTAL).alias("amount"),
            fact_count.alias("fact_count"),
        )
    )


def build_incremental_fact(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Run :func:`build_transaction_fact` on a batch of transactions that is small relative to the events table.

    The outer join would shuffle all events, whereas pre-filtering with a semi join only needs to scan them.
    """
    matching_events = events.select(*EVENT_COLUMNS).join(
        transactions, "transaction_id", "left_semi"
    )
    return build_transaction_fact(
        transactions, accounts, materialize(matching_events, "events")
    )


def build_single_event_fact(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return exactly one row per transaction on a known account, with its highest-risk event and ``event_count``."""
    score = valid_score(col("fraud_score"))
    device = col("device_type")
    risk_sort_key = struct(coalesce(-score, lit(1.0)), device.isNull(), device)
    event_summary = events.groupBy("transaction_id").agg(
        min_by(device, risk_sort_key).alias("device_type"),
        F.max(score).alias("fraud_score"),
        count("*").alias("event_count"),
    )
    joined = join_accounts(transactions, accounts).join(
        event_summary, "transaction_id", "left"
    )
    return _select_fact_columns(
        joined, coalesce("event_count", lit(0)).alias("event_count")
    )


def compute_control_totals(star: StarSchema) -> DataFrame:
    """Compute each table's row count, distinct key count and monetary total for reconciliation between runs."""

    def compute_totals(df: DataFrame, key: str, amount: Column) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            F.sum(amount).cast(MONEY_TOTAL).alias("money_total"),
        )

    null_amount = lit(None).cast(MONEY)
    table_totals = StarSchema(
        dim_customers=compute_totals(star.dim_customers, "customer_key", null_amount),
        dim_accounts=compute_totals(star.dim_accounts, "account_key", col("balance")),
        dim_dates=compute_totals(star.dim_dates, "date", null_amount),
        fact_transactions=compute_totals(
            star.fact_transactions, "transaction_id", col("amount")
        ),
    )
    return union_labelled(table_totals._asdict(), "table_name")
