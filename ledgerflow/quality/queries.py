"""Data quality jobs that run against a data directory.

Each ``*_SQL`` constant defines a job's expected result in DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgerflow.operators.rows import union_all, union_labelled
from ledgerflow.plans.star import build_transaction_fact
from ledgerflow.quality import checks, profile
from ledgerflow.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    EVENT_SCHEMA,
    EVENTS_TABLE,
    RELATIONAL_TABLES,
    TRANSACTIONS,
    TableSpec,
)
from ledgerflow.sources.queries import JSON_FIELDS_SQL
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import read_bank_tables, read_json_table, read_table

CONFORMED_CUSTOMERS_SQL = """
    SELECT line_no, customer_id, name, email, substr(phone, 1, 20) AS phone, address,
           CASE WHEN length(name) > 100 THEN 'name_too_long'
                WHEN length(email) > 100 THEN 'email_too_long' END AS reject_reason
    FROM staged_customers
"""


CONFORMED_MONEY_ROWS_SQL = r"""
    WITH staged AS (
        SELECT 'staged_accounts' AS source_table, line_no, account_id AS row_id, customer_id AS parent_id,
               account_type AS kind, balance AS money_text, opened_at AS time_text, 50 AS longest
        FROM staged_accounts
        UNION ALL SELECT 'staged_transactions', line_no, transaction_id, account_id, transaction_type, amount,
                         transaction_ts, 20 FROM staged_transactions),
    judged AS (
        SELECT *, try_cast(try_cast(money_text AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) AS number,
               CASE WHEN regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
                    THEN try_cast(trim(time_text) AS TIMESTAMP) END AS moment,
               CASE WHEN length(kind) > longest THEN 'type_too_long'
                    WHEN NOT regexp_full_match(money_text, ' *[+-]?\d+(\.\d+)? *') THEN 'bad_number'
                    WHEN money_text IS NOT NULL AND number IS NULL THEN 'out_of_range'
                    WHEN time_text IS NOT NULL AND moment IS NULL THEN 'bad_time' END AS reject_reason
        FROM staged)
    SELECT source_table, line_no, row_id, parent_id, kind,
           CASE WHEN reject_reason IS NULL THEN number END AS money,
           CASE WHEN reject_reason IS NULL THEN moment END AS happened_at, reject_reason
    FROM judged
"""


KEY_VIOLATIONS_SQL = """
    WITH keyed AS (
        SELECT 'staged_customers' AS table_name, customer_id AS key_value,
               to_json((name, email, phone, address)) AS content FROM staged_customers
        UNION ALL SELECT 'staged_accounts', account_id, to_json((customer_id, account_type, balance, opened_at))
                  FROM staged_accounts
        UNION ALL SELECT 'staged_transactions', transaction_id,
                         to_json((account_id, transaction_type, amount, transaction_ts)) FROM staged_transactions
        UNION ALL SELECT 'transaction_events', transaction_id, to_json(event) FROM transaction_events event)
    SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
           count(*) AS row_count, count(DISTINCT content) AS distinct_rows
    FROM keyed GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged tables and events, where keys are not enforced."""
    primary_keys = {
        **{table.staged_name: table.key for table in RELATIONAL_TABLES},
        EVENTS_TABLE: TRANSACTIONS.key,
    }
    violations = {
        name: checks.find_primary_key_violations(
            read_table(spark, data_dir, name).drop("line_no"), key
        )
        for name, key in primary_keys.items()
    }
    return union_labelled(violations, "table_name")


ORPHANS_SQL = """
    WITH orphans AS (
        SELECT 'bank_accounts' AS child_table, customer_id AS missing_id
        FROM bank_accounts ANTI JOIN bank_customers USING (customer_id)
        UNION ALL SELECT 'bank_transactions', account_id
                  FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
        UNION ALL SELECT 'transaction_events', transaction_id
                  FROM transaction_events ANTI JOIN bank_transactions USING (transaction_id))
    SELECT child_table, missing_id, count(*) AS orphan_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned accounts, transactions and events whose parent record is missing from the snapshots."""
    bank = read_bank_tables(spark, data_dir)
    violations = {
        ACCOUNTS.name: checks.find_foreign_key_violations(
            bank.accounts, bank.customers, CUSTOMERS.key
        ),
        TRANSACTIONS.name: checks.find_foreign_key_violations(
            bank.transactions, bank.accounts, ACCOUNTS.key
        ),
        EVENTS_TABLE: checks.find_foreign_key_violations(
            bank.events, bank.transactions, TRANSACTIONS.key
        ),
    }
    return union_labelled(violations, "child_table")


SERIAL_IDS_SQL = """
    WITH ids AS (SELECT transaction_id FROM staged_transactions UNION ALL SELECT transaction_id FROM bank_transactions)
    SELECT line_no,
           coalesce(transaction_id, (SELECT coalesce(max(transaction_id), 0) FROM ids)
               + row_number() OVER (PARTITION BY transaction_id IS NULL ORDER BY line_no)) AS transaction_id,
           staged.transaction_id IS NULL AS assigned
    FROM staged_transactions staged
"""


RULE_VIOLATIONS_SQL = """
    WITH judged AS (
        SELECT transaction_id, account_id, unnest([
            CASE WHEN account_id IS NULL OR transaction_type IS NULL OR amount IS NULL OR transaction_ts IS NULL
                 THEN 'missing_value' END,
            CASE WHEN transaction_type NOT IN ('deposit', 'withdrawal', 'transfer') THEN 'unknown_type' END,
            CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
            CASE WHEN transaction_ts < opened_at THEN 'before_opening' END,
            CASE WHEN device_type NOT IN ('mobile_app', 'web_browser', 'atm') THEN 'unknown_device' END,
            CASE WHEN isnan(fraud_score) OR fraud_score < 0 OR fraud_score > 1 THEN 'bad_score' END]) AS rule_name
        FROM bank_transactions LEFT JOIN bank_accounts USING (account_id)
        LEFT JOIN transaction_events USING (transaction_id))
    SELECT DISTINCT transaction_id, rule_name, account_id FROM judged WHERE rule_name IS NOT NULL
"""


def check_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with missing values or values outside the expected domain."""
    bank = read_bank_tables(spark, data_dir)
    return checks.find_transaction_rule_violations(
        bank.transactions, bank.accounts, bank.events
    )


DAILY_RECONCILIATION_SQL = """
    WITH weighed AS (
        SELECT strftime(transaction_ts, '%Y%m%d')::INT AS date_key, coalesce(amount, 0) AS money,
               CASE WHEN account_id IN (SELECT account_id FROM bank_accounts) THEN coalesce(events, 1)
                    ELSE 0 END AS facts
        FROM bank_transactions LEFT JOIN (
            SELECT transaction_id, count(*) AS events FROM transaction_events GROUP BY ALL) USING (transaction_id))
    SELECT date_key, count(*) AS source_rows, sum(money)::DECIMAL(22, 2) AS source_amount,
           count(*) FILTER (facts = 0) AS dropped_rows,
           sum(money * (facts = 0)::INT)::DECIMAL(22, 2) AS dropped_amount,
           sum(greatest(facts - 1, 0))::BIGINT AS extra_rows,
           sum(money * greatest(facts - 1, 0))::DECIMAL(22, 2) AS extra_amount,
           sum(facts)::BIGINT AS fact_rows, sum(money * facts)::DECIMAL(22, 2) AS fact_amount
    FROM weighed GROUP BY date_key
"""


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw transactions against the fact table by day."""
    bank = read_bank_tables(spark, data_dir)
    fact_df = build_transaction_fact(bank.transactions, bank.accounts, bank.events)
    return checks.reconcile_fact(bank.transactions, bank.accounts, fact_df, bank.events)


_UNPIVOT_SQL_TEMPLATE = """
    SELECT '{name}' AS table_name, column_name, cell.text AS text, cell.is_text AS is_text
    FROM (UNPIVOT (SELECT {{'text': COLUMNS(*)::VARCHAR, 'is_text': typeof(COLUMNS(*)) = 'VARCHAR'}} FROM {source})
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
"""
COLUMN_PROFILE_SQL = f"""
    WITH flat_events AS (
        SELECT * EXCLUDE (geolocation), geolocation.country AS "geolocation.country",
               geolocation.city AS "geolocation.city" FROM transaction_events),
    cells AS (
        {_UNPIVOT_SQL_TEMPLATE.format(name="bank_customers", source="bank_customers")} UNION ALL
        {_UNPIVOT_SQL_TEMPLATE.format(name="bank_accounts", source="bank_accounts")} UNION ALL
        {_UNPIVOT_SQL_TEMPLATE.format(name="bank_transactions", source="bank_transactions")} UNION ALL
        {_UNPIVOT_SQL_TEMPLATE.format(name="transaction_events", source="flat_events")})
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
           count(DISTINCT text) AS distinct_count,
           CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count,
           CASE WHEN is_text THEN max(length(text))::INT END AS max_length
    FROM cells GROUP BY table_name, column_name, is_text
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables for nulls, blanks, distinct values and string length."""
    tables = read_bank_tables(spark, data_dir).by_name()
    return union_labelled(
        {name: profile.profile_columns(df) for name, df in tables.items()}, "table_name"
    )


_JSON_TYPE_SQL = """CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                     ELSE lower(type) END"""

DOCUMENT_FIELDS_SQL = f"""
    WITH RECURSIVE texts AS (SELECT doc_id AS id, doc AS text FROM event_documents), {JSON_FIELDS_SQL},
    nested AS (
        SELECT text_id, name AS dotted, type, value FROM fields
        UNION ALL SELECT text_id, dotted || '.' || member.key, member.type, member.value
                  FROM nested, json_each(nested.value) AS member WHERE nested.type = 'OBJECT')
    SELECT dotted AS path, {_JSON_TYPE_SQL} AS json_type, count(DISTINCT text_id) AS doc_count,
           (dotted, json_type) IN (('transaction_id', 'number'), ('fraud_score', 'number'),
               ('device_type', 'string'), ('ip_address', 'string'), ('geolocation', 'object'),
               ('geolocation.country', 'string'), ('geolocation.city', 'string')) AS declared
    FROM nested GROUP BY dotted, json_type
"""


def document_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields and JSON types in the event documents and compare them with the declared schema."""
    return profile.discover_fields(
        read_json_table(spark, data_dir, "event_documents"), "doc", EVENT_SCHEMA
    )


MESSAGE_FIELDS_SQL = f"""
    WITH texts AS (SELECT seq AS id, body AS text FROM queue_messages), {JSON_FIELDS_SQL}
    SELECT text_id AS seq, name AS field_name, {_JSON_TYPE_SQL} AS json_type,
           CASE WHEN type IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value,
           try_cast(digits AS DECIMAL(38, 18)) AS number_value,
           CASE type WHEN 'ARRAY' THEN json_array_length(value)::INT
                     WHEN 'OBJECT' THEN list_unique(json_keys(value))::INT END AS element_count
    FROM fields
"""


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each queue message's top-level fields, including unknown ones, with their types and exact values."""
    return profile.explode_top_level_fields(
        read_json_table(spark, data_dir, "queue_messages").select("seq", "body"), "body"
    )
