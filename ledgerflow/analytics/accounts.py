"""Account analytics: running net flow, monthly statements, dormancy and cohort activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    month,
    sequence,
    unix_date,
    when,
    year,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.times import epoch_micros, month_start, transaction_date
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.windows import add_window_measures, row_number, running_sum
from ledgerflow.schemas import MONEY, MONEY_TOTAL, TRANSACTION_TYPES


def transaction_order_columns() -> list[Column]:
    """Return the sort keys for an account's transactions: microsecond timestamp, then ID as a tiebreaker."""
    return [epoch_micros(col("transaction_ts")), col("transaction_id")]


def signed_amount() -> Column:
    """Return ``amount`` for deposits, ``-amount`` for withdrawals and 0 otherwise.

    Transfers count as 0 because they have no direction.
    """
    transaction_type = col("transaction_type")
    amount = col("amount")
    signed = when(transaction_type == "deposit", amount).when(
        transaction_type == "withdrawal", -amount
    )
    return coalesce(signed, lit(0)).cast(MONEY)


def running_net_flow(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its per-account sequence number and running net flow.

    Rows with a null account ID or timestamp are excluded.
    """
    entries = transactions.filter(all_not_null("account_id", "transaction_ts")).select(
        "transaction_id",
        "account_id",
        "transaction_ts",
        signed_amount().alias("signed_amount"),
    )
    running_totals = add_window_measures(
        entries,
        ["account_id"],
        transaction_order_columns(),
        entry_no=row_number(),
        running_net=running_sum(col("signed_amount")),
    )
    return running_totals.withColumn(
        "running_net", col("running_net").cast(MONEY_TOTAL)
    )


def monthly_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per account and month from its first to its last transaction, including inactive months."""
    transaction_type = col("transaction_type")
    type_filters = {f"{name}s": transaction_type == name for name in TRANSACTION_TYPES}
    type_filters["other_amount"] = transaction_type.isNull() | ~transaction_type.isin(
        *TRANSACTION_TYPES
    )
    monthly_totals = (
        transactions.filter(all_not_null("transaction_ts"))
        .groupBy("account_id", month_start(col("transaction_ts")).alias("active_month"))
        .agg(
            count("*").alias("transaction_count"),
            F.sum(signed_amount()).alias("net"),
            *[
                F.sum(when(condition, col("amount"))).alias(name)
                for name, condition in type_filters.items()
            ],
        )
        .join(accounts.select("account_id", "customer_id"), "account_id")
    )
    # Each window partition has at most one row per month, so high-volume accounts do not cause skew.
    account_window = Window.partitionBy("account_id").orderBy("active_month")
    fill_end_month = coalesce(
        add_months(lead("active_month").over(account_window), -1), "active_month"
    )
    spans = monthly_totals.withColumns(
        {"closing_net": F.sum("net").over(account_window), "until": fill_end_month}
    )
    month_offsets = sequence(lit(0), _months_between("active_month", "until"))
    is_active = col("offset") == 0
    return spans.withColumn("offset", explode(month_offsets)).select(
        "account_id",
        add_months("active_month", col("offset")).alias("month_start"),
        "customer_id",
        when(is_active, col("transaction_count"))
        .otherwise(0)
        .alias("transaction_count"),
        *[
            total_or_zero(when(is_active, col(name))).alias(name)
            for name in type_filters
        ],
        total_or_zero(col("closing_net")).alias("closing_net"),
    )


def _months_between(start_col: str, end_col: str) -> Column:
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)


def dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return accounts that were never used or have been inactive for more than ``idle_days``.

    Inactivity is measured as of the latest date in ``transactions``.
    """
    max_date = F.max(transaction_date(col("transaction_ts")))
    last_activity = transactions.groupBy("account_id").agg(
        max_date.alias("last_transaction_date")
    )
    as_of_epoch_day = transactions.agg(unix_date(max_date)).first()[0]
    days_since_activity = lit(as_of_epoch_day).cast("int") - unix_date(
        "last_transaction_date"
    )
    status = when(days_since_activity.isNull(), "never_used").when(
        days_since_activity > idle_days, "dormant"
    )
    return (
        accounts.join(last_activity, "account_id", "left")
        .withColumns({"idle_days": days_since_activity, "status": status})
        .filter(all_not_null("status"))
        .select(
            "account_id",
            "customer_id",
            "balance",
            "last_transaction_date",
            "idle_days",
            "status",
        )
    )


def cohort_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the monthly share of active accounts in each opening-month cohort, from the opening month onward."""
    cohorts = accounts.select(
        "account_id", month_start(col("opened_at")).alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = transactions.select(
        "account_id", month_start(col("transaction_ts")).alias("month")
    ).distinct()
    active_counts = (
        activity.join(cohorts, "account_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            _months_between("cohort_month", "month").alias("months_since_opening"),
        )
        .agg(count("*").alias("active_accounts"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_opening",
        "cohort_size",
        "active_accounts",
        (col("active_accounts") / col("cohort_size")).alias("active_share"),
    )
