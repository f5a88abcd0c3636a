"""Entry points that run the analytics reports against a data directory.

The ``*_SQL`` constants are DuckDB reference queries that the tests compare with the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.analytics import accounts, customers, reports, sampling, sketches
from ledgerflow.operators.rows import union_labelled
from ledgerflow.plans.queries import FACT_SQL
from ledgerflow.plans.star import (
    build_star_schema,
    build_date_dimension,
    build_aggregated_fact,
    build_transaction_fact,
)
from ledgerflow.schemas import CUSTOMERS, MONEY_TOTAL, TRANSACTIONS
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import read_bank_tables, read_table

# Placeholder that bank branches enter when a customer provides no email.
PLACEHOLDER_CONTACTS = ("none@branch.example",)

FACT_WITH_CUSTOMERS_SQL = f"""
    SELECT fact.*, name, email FROM ({FACT_SQL}) fact JOIN bank_customers ON customer_id = customer_key
"""


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with the customer's name and email, dropping rows with no matching customer."""
    star = build_star_schema(read_bank_tables(spark, data_dir))
    joined = reports.join_dimension(
        star.fact_transactions, star.dim_customers, "customer_key"
    )
    return joined.select(*star.fact_transactions.columns, "name", "email")


ACCOUNT_TOTALS_SQL = """
    SELECT account_id, sum(amount)::DECIMAL(22, 2) AS total_transaction_amount FROM bank_transactions
    GROUP BY account_id ORDER BY total_transaction_amount DESC NULLS LAST, account_id NULLS FIRST
"""


def order_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transaction amounts per account and sort by total in descending order."""
    total = F.sum("amount").cast(MONEY_TOTAL).alias("total_transaction_amount")
    return reports.order_by_total(
        read_table(spark, data_dir, TRANSACTIONS.name).groupBy("account_id").agg(total)
    )


PERIOD_TOTALS_SQL = f"""
    WITH dated AS (
        SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, amount FROM ({FACT_SQL})
        WHERE date_key IS NOT NULL)
    SELECT 'month' AS grain, year, month, count(*) AS transaction_count,
           sum(amount)::DECIMAL(22, 2) AS total_amount FROM dated GROUP BY year, month
    UNION ALL SELECT 'year', year, NULL, count(*), sum(amount)::DECIMAL(22, 2) FROM dated GROUP BY year
"""


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact count and total amount per month and per year."""
    bank = read_bank_tables(spark, data_dir)
    fact = build_aggregated_fact(bank.transactions, bank.accounts, bank.events)
    return reports.period_totals(fact, build_date_dimension(bank.transactions))


DASHBOARD_CUBE_SQL = f"""
    SELECT grouping(year, account_type, transaction_type, device_type)::INT AS rolled_up,
           year, account_type, transaction_type, device_type, count(*) AS fact_count,
           sum(amount)::DECIMAL(22, 2) AS total_amount, count(DISTINCT customer_key) AS customer_count
    FROM (SELECT *, date_key // 10000 AS year FROM ({FACT_SQL}) JOIN bank_accounts ON account_id = account_key)
    GROUP BY CUBE (year, account_type, transaction_type, device_type) HAVING count(*) > 0
"""


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every combination of year, account type, transaction type and device."""
    bank = read_bank_tables(spark, data_dir)
    return reports.dashboard_cube(
        build_transaction_fact(
            bank.transactions, bank.accounts, bank.events, "account_type"
        )
    )


TOP_CUSTOMERS_BY_MONTH_SQL = f"""
    WITH totals AS (
        SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start, customer_key, name,
               sum(amount)::DECIMAL(22, 2) AS total_amount
        FROM ({FACT_SQL}) JOIN bank_customers ON customer_id = customer_key
        WHERE date_key IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY total_amount DESC, customer_key))::INT AS place,
           customer_key, name, total_amount,
           total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY month_start), 0) AS month_share
    FROM totals QUALIFY place <= 10
"""


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top ten customers by total amount, with their share of the monthly total."""
    star = build_star_schema(read_bank_tables(spark, data_dir))
    return reports.top_customers_by_month(
        star.fact_transactions, star.dim_customers, places=10
    )


DAILY_TREND_SQL = """
    WITH calendar AS (
        SELECT unnest(generate_series(min(transaction_ts)::DATE, max(transaction_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS booking_date FROM bank_transactions),
    daily AS (
        SELECT booking_date, count(transaction_id) AS transaction_count,
               coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
        FROM calendar LEFT JOIN bank_transactions ON transaction_ts::DATE = booking_date GROUP BY ALL)
    SELECT *, (sum(total_amount) OVER (ORDER BY booking_date ROWS 6 PRECEDING))::DECIMAL(22, 2) AS total_7d,
           (sum(total_amount) OVER (PARTITION BY year(booking_date) ORDER BY booking_date))::DECIMAL(22, 2)
           AS total_ytd
    FROM daily
"""


def daily_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily transaction volume with rolling seven-day and year-to-date totals."""
    return reports.daily_trend(read_table(spark, data_dir, TRANSACTIONS.name))


RUNNING_NET_FLOW_SQL = """
    WITH signed AS (
        SELECT transaction_id, account_id, transaction_ts,
               coalesce(CASE transaction_type WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount END, 0)
               ::DECIMAL(12, 2) AS signed_amount
        FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL)
    SELECT *, row_number() OVER ledger AS entry_no, (sum(signed_amount) OVER ledger)::DECIMAL(22, 2) AS running_net
    FROM signed WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id)
"""


def account_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running net flow (deposits minus withdrawals) after every transaction."""
    return accounts.running_net_flow(read_table(spark, data_dir, TRANSACTIONS.name))


MONTHLY_STATEMENTS_SQL = """
    WITH used AS (
        SELECT *, date_trunc('month', transaction_ts)::DATE AS month_start, coalesce(transaction_type, '') AS kind
        FROM bank_transactions WHERE transaction_ts IS NOT NULL),
    months AS (
        SELECT account_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start FROM used GROUP BY account_id),
    sums AS (
        SELECT account_id, month_start, customer_id, count(transaction_id) AS transaction_count,
               coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::DECIMAL(22, 2) AS deposits,
               coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0)::DECIMAL(22, 2) AS withdrawals,
               coalesce(sum(amount) FILTER (kind = 'transfer'), 0)::DECIMAL(22, 2) AS transfers,
               coalesce(sum(amount) FILTER (kind NOT IN ('deposit', 'withdrawal', 'transfer')), 0)::DECIMAL(22, 2)
               AS other_amount
        FROM months JOIN bank_accounts USING (account_id) LEFT JOIN used USING (account_id, month_start)
        GROUP BY ALL)
    SELECT *, (sum(deposits - withdrawals) OVER (PARTITION BY account_id ORDER BY month_start))::DECIMAL(22, 2)
           AS closing_net
    FROM sums
"""


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements per account, forward-filling the closing net through inactive months."""
    bank = read_bank_tables(spark, data_dir)
    return accounts.monthly_statements(bank.transactions, bank.accounts)


DORMANT_ACCOUNTS_SQL = """
    SELECT account_id, customer_id, balance, max(transaction_ts)::DATE AS last_transaction_date,
           ((SELECT max(transaction_ts)::DATE FROM bank_transactions) - max(transaction_ts)::DATE)::INT AS idle_days,
           if(max(transaction_ts) IS NULL, 'never_used', 'dormant') AS status
    FROM bank_accounts LEFT JOIN bank_transactions USING (account_id)
    GROUP BY account_id, customer_id, balance HAVING coalesce(idle_days > 90, true)
"""


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that were never used or have been inactive for more than 90 days."""
    bank = read_bank_tables(spark, data_dir)
    return accounts.dormant_accounts(bank.accounts, bank.transactions, idle_days=90)


COHORT_ACTIVITY_SQL = """
    WITH cohorts AS (
        SELECT account_id, date_trunc('month', opened_at)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', opened_at)) AS cohort_size FROM bank_accounts)
    SELECT cohort_month, date_diff('month', cohort_month, transaction_ts::DATE)::INT AS months_since_opening,
           cohort_size, count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS active_share
    FROM cohorts JOIN bank_transactions USING (account_id) WHERE transaction_ts >= cohort_month
    GROUP BY cohort_month, months_since_opening, cohort_size
"""


def account_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of active accounts in each opening-month cohort."""
    bank = read_bank_tables(spark, data_dir)
    return accounts.cohort_activity(bank.accounts, bank.transactions)


CUSTOMER_PROFILES_SQL = """
    WITH owned AS (FROM bank_transactions JOIN bank_accounts USING (account_id)),
    seen AS (FROM owned JOIN transaction_events USING (transaction_id)),
    holdings AS (SELECT customer_id, count(*) AS held, sum(balance) AS balances FROM bank_accounts GROUP BY ALL),
    activity AS (
        SELECT customer_id, count(*) AS booked, sum(amount) AS amounts, min(transaction_ts) AS first_transaction_ts,
               max(transaction_ts) AS last_transaction_ts FROM owned GROUP BY ALL),
    scores AS (
        SELECT customer_id, max(fraud_score) AS max_fraud_score FROM seen WHERE fraud_score BETWEEN 0 AND 1
        GROUP BY ALL),
    devices AS (
        SELECT customer_id, device_type AS main_device FROM seen WHERE device_type IS NOT NULL
        GROUP BY customer_id, device_type QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY count(DISTINCT transaction_id) DESC, device_type) = 1)
    SELECT customer_id, coalesce(held, 0) AS account_count, coalesce(balances, 0)::DECIMAL(22, 2) AS total_balance,
           coalesce(booked, 0) AS transaction_count, coalesce(amounts, 0)::DECIMAL(22, 2) AS total_amount,
           first_transaction_ts, last_transaction_ts, max_fraud_score, main_device
    FROM bank_customers LEFT JOIN holdings USING (customer_id) LEFT JOIN activity USING (customer_id)
    LEFT JOIN scores USING (customer_id) LEFT JOIN devices USING (customer_id)
"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's accounts, activity, most-used device and maximum fraud score in one row."""
    return customers.customer_profiles(read_bank_tables(spark, data_dir))


# Recursive CTE that derives reach(node, other) from links(node, link) for transitively connected nodes.
REACHABILITY_SQL = """
    reach AS (
        SELECT node, node AS other FROM links
        UNION SELECT far.node, other FROM reach JOIN links near USING (node) JOIN links far USING (link)
              WHERE other < far.node)
"""
IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE contacts AS (
        SELECT customer_id AS node,
               unnest(['e' || lower(trim(email, ' ')), 'p' || regexp_replace(phone, '[^0-9]', '', 'g')]) AS contact
        FROM bank_customers),
    links AS (SELECT node, if(contact IN ('e', 'p', 'enone@branch.example'), NULL, contact) AS link FROM contacts),
    {REACHABILITY_SQL}
    SELECT node AS customer_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
    FROM reach GROUP BY node
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by clustering records that share an email or phone number."""
    return customers.identity_clusters(
        read_table(spark, data_dir, CUSTOMERS.name), PLACEHOLDER_CONTACTS
    )


AUDIT_SAMPLE_SQL = """
    SELECT transaction_id, account_id, transaction_type, amount,
           date_trunc('month', transaction_ts)::DATE AS month_start, count(*) OVER stratum AS stratum_size
    FROM bank_transactions WINDOW stratum AS (PARTITION BY date_trunc('month', transaction_ts), transaction_type)
    QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1:' || transaction_id)) <= (stratum_size + 99) // 100
"""


def audit_sample(
    spark: SparkSession, data_dir: str, label: str = "audit-1"
) -> DataFrame:
    """Draw a deterministic one-percent transaction sample, stratified by month and type and seeded by ``label``."""
    return sampling.audit_sample(
        read_table(spark, data_dir, TRANSACTIONS.name), label, one_in=100
    )


EXACT_ACTIVE_CUSTOMERS_SQL = """
    SELECT grain, date_trunc(grain, transaction_ts)::DATE, count(*), count(DISTINCT customer_id)
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM bank_transactions)
    JOIN bank_accounts USING (account_id) WHERE transaction_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate active customers per day, month and year."""
    bank = read_bank_tables(spark, data_dir)
    daily = sketches.daily_customer_sketches(bank.transactions, bank.accounts)
    return sketches.active_customers(
        overwrite_parquet(daily, f"{create_scratch_folder(spark, 'sketches')}/daily")
    )


SORTED_AMOUNTS_SQL = """
    SELECT account_type, transaction_type, unnest([25, 50, 75, 95, 99]), list(amount ORDER BY amount)
    FROM bank_transactions JOIN bank_accounts USING (account_id) WHERE amount IS NOT NULL GROUP BY 1, 2
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper quantiles of amounts per account type and transaction type."""
    bank = read_bank_tables(spark, data_dir)
    return sketches.amount_quantiles(bank.transactions, bank.accounts)


EXACT_TRAFFIC_SQL = """
    SELECT kind, value, count(*), sum(count(*)) OVER (PARTITION BY kind)::BIGINT
    FROM (SELECT 'account' AS kind, account_id::VARCHAR AS value FROM bank_transactions
          UNION ALL SELECT 'ip', ip_address FROM transaction_events) WHERE value IS NOT NULL GROUP BY 1, 2
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and IP addresses responsible for at least 0.2% of traffic."""
    bank = read_bank_tables(spark, data_dir)
    heavy_hitters_by_kind = {
        "account": sketches.heavy_hitters(bank.transactions, "account_id"),
        "ip": sketches.heavy_hitters(bank.events, "ip_address"),
    }
    return union_labelled(heavy_hitters_by_kind, "key_kind")
