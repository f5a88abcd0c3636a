"""Fraud detection jobs that run on a data folder.

Each ``*_SQL`` constant is the DuckDB reference query that the tests compare a job's output against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics.queries import REACHABILITY_SQL
from ledgerflow.fraud import networks, patterns
from ledgerflow.schemas import TRANSACTIONS
from ledgerflow.sources.tables import read_bank_tables, read_table

DOUBLE_POSTINGS_SQL = """
    SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, account_id, transaction_type,
           amount, epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER alike AS gap_microseconds
    FROM bank_transactions WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_ts IS NOT NULL
    WINDOW alike AS (PARTITION BY account_id, amount, transaction_type ORDER BY transaction_ts, transaction_id)
    QUALIFY gap_microseconds <= 60000000
"""


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate transactions: same account, type and amount within a minute."""
    return patterns.double_postings(read_table(spark, data_dir, TRANSACTIONS.name))


VELOCITY_SQL = """
    SELECT transaction_id, account_id,
           count(*) OVER past_hour AS count_1h, coalesce(sum(amount) OVER past_hour, 0)::DECIMAL(22, 2) AS amount_1h,
           count(*) OVER past_day AS count_24h, coalesce(sum(amount) OVER past_day, 0)::DECIMAL(22, 2) AS amount_24h
    FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL
    WINDOW past_hour AS (PARTITION BY account_id ORDER BY epoch_us(transaction_ts) RANGE 3599999999 PRECEDING),
           past_day AS (PARTITION BY account_id ORDER BY epoch_us(transaction_ts) RANGE 86399999999 PRECEDING)
"""


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's trailing 1-hour and 24-hour count and total amount for each transaction."""
    return patterns.account_velocity(read_table(spark, data_dir, TRANSACTIONS.name))


COUNTRY_HOPS_SQL = """
    WITH countries AS (
        SELECT transaction_id, min(nullif(lower(trim(geolocation.country, ' ')), '')) AS country
        FROM transaction_events GROUP BY ALL)
    SELECT transaction_id, account_id, country, lag(transaction_id) OVER route AS previous_transaction_id,
           lag(country) OVER route AS previous_country,
           epoch_us(transaction_ts) - lag(epoch_us(transaction_ts)) OVER route AS gap_microseconds
    FROM bank_transactions JOIN countries USING (transaction_id)
    WHERE country IS NOT NULL AND account_id IS NOT NULL AND transaction_ts IS NOT NULL
    WINDOW route AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id)
    QUALIFY country <> previous_country AND gap_microseconds <= 3600000000
"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that are used in two different countries within an hour."""
    tables = read_bank_tables(spark, data_dir)
    return patterns.country_hops(tables.transactions, tables.events)


AMOUNT_OUTLIERS_SQL = """
    WITH quartiles AS (
        SELECT account_id, count(*) AS amount_count,
               list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
               list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
        FROM bank_transactions WHERE amount IS NOT NULL GROUP BY account_id HAVING count(*) >= 8)
    SELECT transaction_id, account_id, amount, amount_count, lower_quartile, upper_quartile
    FROM bank_transactions JOIN quartiles USING (account_id)
    WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with unusually large amounts for their account."""
    return patterns.amount_outliers(read_table(spark, data_dir, TRANSACTIONS.name))


RISK_BY_LOCATION_SQL = """
    WITH used AS (
        SELECT DISTINCT transaction_id, device_type, ip_address, geolocation.country AS country,
               geolocation.city AS city, fraud_score, amount
        FROM transaction_events JOIN bank_transactions USING (transaction_id)),
    marked AS (
        SELECT *, fraud_score BETWEEN 0 AND 1 AS scored, fraud_score BETWEEN 0.8 AND 1 AS risky,
               row_number() OVER (PARTITION BY transaction_id, country, city, device_type, risky) = 1 AS is_first
        FROM used)
    SELECT country, city, device_type, count(*) AS event_count, count(*) FILTER (scored) AS scored_count,
           avg(fraud_score) FILTER (scored) AS mean_score,
           count(*) FILTER (risky AND is_first) AS high_risk_transactions,
           coalesce(sum(amount) FILTER (risky AND is_first), 0)::DECIMAL(22, 2) AS high_risk_amount
    FROM marked GROUP BY country, city, device_type
"""


def fraud_by_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud scores and high-risk transaction amounts by country, city and device."""
    tables = read_bank_tables(spark, data_dir)
    return networks.risk_by_location(tables.transactions, tables.events)


SHARED_ADDRESSES_SQL = """
    SELECT ip_address, count(DISTINCT customer_id) AS customer_count, count(DISTINCT account_id) AS account_count,
           count(DISTINCT transaction_id) AS transaction_count, min(transaction_ts) AS first_seen,
           max(transaction_ts) AS last_seen,
           max(fraud_score) FILTER (fraud_score BETWEEN 0 AND 1) AS max_fraud_score
    FROM transaction_events JOIN bank_transactions USING (transaction_id) JOIN bank_accounts USING (account_id)
    WHERE regexp_matches(ip_address, '[.:]') AND customer_id IS NOT NULL
    GROUP BY ip_address HAVING customer_count >= 2
"""


def shared_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IP addresses used by multiple customers."""
    tables = read_bank_tables(spark, data_dir)
    return networks.shared_addresses(
        tables.events, tables.transactions, tables.accounts
    )


FRAUD_RINGS_SQL = f"""
    WITH RECURSIVE suspicious AS (
        SELECT account_id AS node, ip_address AS link, transaction_id, amount
        FROM transaction_events JOIN bank_transactions USING (transaction_id)
        WHERE fraud_score BETWEEN 0.8 AND 1 AND regexp_matches(ip_address, '[.:]') AND account_id IS NOT NULL),
    links AS (SELECT DISTINCT node, link FROM suspicious), {REACHABILITY_SQL},
    rings AS (SELECT node, min(other) AS ring_id FROM reach GROUP BY node),
    money AS (
        SELECT node, sum(amount) AS amount FROM (SELECT DISTINCT node, transaction_id, amount FROM suspicious)
        GROUP BY node)
    SELECT node AS account_id, ring_id, count(*) OVER ring AS ring_size,
           coalesce(sum(amount) OVER ring, 0)::DECIMAL(22, 2) AS ring_amount
    FROM rings JOIN money USING (node) WINDOW ring AS (PARTITION BY ring_id)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared IP addresses in high-risk transactions."""
    tables = read_bank_tables(spark, data_dir)
    return networks.fraud_rings(tables.events, tables.transactions)


RISK_DISTANCE_SQL = """
    WITH RECURSIVE uses AS (
        FROM transaction_events JOIN bank_transactions USING (transaction_id) WHERE account_id IS NOT NULL),
    links AS (SELECT DISTINCT account_id, ip_address FROM uses WHERE regexp_matches(ip_address, '[.:]')),
    reached(account_id, hops, nearest_origin) USING KEY (account_id) AS (
        SELECT DISTINCT account_id, 0, account_id FROM uses WHERE fraud_score BETWEEN 0.99 AND 1
        UNION
        SELECT links.account_id, min(hops) + 1, min(origin)
        FROM (SELECT ip_address, min(hops) AS hops, min(nearest_origin) AS origin
              FROM reached JOIN links USING (account_id) GROUP BY ip_address) JOIN links USING (ip_address)
        WHERE links.account_id NOT IN (SELECT account_id FROM recurring.reached) GROUP BY links.account_id)
    FROM reached
"""


def risk_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest account with near-certain fraud."""
    tables = read_bank_tables(spark, data_dir)
    return networks.risk_distance(tables.events, tables.transactions)
