"""Entry points for running warehouse jobs on a data directory. Each writes its tables to a new scratch folder.

Each ``*_SQL`` constant is a DuckDB reference query that the tests compare with the job's output.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from ledgerflow.analytics import reports
from ledgerflow.operators.rows import union_labelled
from ledgerflow.operators.skew import bounded_left_join
from ledgerflow.plans import merges, snapshots, star
from ledgerflow.privacy.queries import DEMO_SALT
from ledgerflow.quality.queries import CONFORMED_MONEY_ROWS_SQL
from ledgerflow.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    EVENTS_TABLE,
    RELATIONAL_TABLES,
    TRANSACTIONS,
    TableSpec,
)
from ledgerflow.sources import catalog
from ledgerflow.sources.files import export_csv, overwrite_parquet, overwrite_tables
from ledgerflow.sources.queries import LANDED_DOCUMENTS_SQL
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import (
    read_bank_tables,
    read_json_table,
    read_next_bank_snapshot,
    read_table,
    table_path,
)


class _InjectedFailure(Exception):
    """Raised to abort a refresh deliberately and exercise failure recovery."""


def _write_scratch_table(name: str, df: DataFrame) -> DataFrame:
    return overwrite_parquet(
        df, f"{create_scratch_folder(df.sparkSession, 'analytics')}/{name}"
    )


def _register_raw_zone(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Register the relational tables in ``data_dir`` as external tables and return the database and events path."""
    database = catalog.create_scratch_database(spark)
    for table in RELATIONAL_TABLES:
        catalog.register_table(
            spark, database, table.name, table_path(data_dir, table.name), table.schema
        )
    return database, table_path(data_dir, EVENTS_TABLE)


def _build_fact_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table from ``data_dir`` without writing it."""
    table_names = (TRANSACTIONS.name, ACCOUNTS.name, EVENTS_TABLE)
    return star.build_transaction_fact(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


CUSTOMER_DIMENSION_SQL = "SELECT customer_id AS customer_key, name, email, address, phone FROM bank_customers"


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and return it."""
    return _write_scratch_table(
        "dim_customers",
        star.build_customer_dimension(read_table(spark, data_dir, CUSTOMERS.name)),
    )


ACCOUNT_DIMENSION_SQL = """
    SELECT account_id AS account_key, customer_id AS customer_key, account_type, opened_at, balance
    FROM bank_accounts
"""


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension and return it."""
    return _write_scratch_table(
        "dim_accounts",
        star.build_account_dimension(read_table(spark, data_dir, ACCOUNTS.name)),
    )


DISTINCT_DATES_SQL = (
    "SELECT DISTINCT transaction_ts::DATE AS date FROM bank_transactions"
)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates."""
    return star.get_distinct_dates(read_table(spark, data_dir, TRANSACTIONS.name))


DATE_DIMENSION_SQL = f"""
    SELECT date, strftime(date, '%Y%m%d')::INT AS date_key,
           year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
    FROM ({DISTINCT_DATES_SQL})
"""


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it."""
    return _write_scratch_table(
        "dim_dates",
        star.build_date_dimension(read_table(spark, data_dir, TRANSACTIONS.name)),
    )


OWNED_TRANSACTIONS_SQL = "SELECT t.*, customer_id FROM bank_transactions t JOIN bank_accounts USING (account_id)"


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join transactions to accounts to add ``customer_id``."""
    bank = read_bank_tables(spark, data_dir)
    return star.join_accounts(bank.transactions, bank.accounts).select(
        *bank.transactions.columns, "customer_id"
    )


TRANSACTIONS_WITH_EVENTS_SQL = """
    SELECT t.*, device_type, ip_address, fraud_score
    FROM bank_transactions t LEFT JOIN transaction_events USING (transaction_id)
"""


def join_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to all of their events, keeping transactions that have none."""
    bank = read_bank_tables(spark, data_dir)
    joined_df = star.join_events(bank.transactions, bank.events.drop("geolocation"))
    return joined_df.select(
        *bank.transactions.columns, "device_type", "ip_address", "fraud_score"
    )


_FACT_SQL_TEMPLATE = """
    SELECT transaction_id, strftime(transaction_ts, '%Y%m%d')::INT AS date_key, account_id AS account_key,
           customer_id AS customer_key, amount, transaction_type, device_type, fraud_score
    FROM {transactions} JOIN bank_accounts USING (account_id) LEFT JOIN transaction_events USING (transaction_id)
"""
FACT_SQL = _FACT_SQL_TEMPLATE.format(transactions="bank_transactions")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction fact table and return it."""
    return _write_scratch_table(
        "fact_transactions", _build_fact_from_dir(spark, data_dir)
    )


SINGLE_EVENT_FACT_SQL = """
    WITH scored AS (
        SELECT transaction_id, device_type, CASE WHEN fraud_score BETWEEN 0 AND 1 THEN fraud_score END AS score
        FROM transaction_events),
    chosen AS (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS events FROM scored
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY score DESC NULLS LAST, device_type NULLS LAST) = 1)
    SELECT transaction_id, strftime(transaction_ts, '%Y%m%d')::INT AS date_key, account_id AS account_key,
           customer_id AS customer_key, amount, transaction_type, device_type, score AS fraud_score,
           coalesce(events, 0) AS event_count
    FROM bank_transactions JOIN bank_accounts USING (account_id) LEFT JOIN chosen USING (transaction_id)
"""


def fact_single_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with one row per transaction, so event fan-out cannot inflate totals."""
    bank = read_bank_tables(spark, data_dir)
    return star.build_single_event_fact(bank.transactions, bank.accounts, bank.events)


DENORMALISED_FACT_SQL = f"""
    SELECT fact.*, account_type, name, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS transaction_date
    FROM ({FACT_SQL}) fact JOIN bank_accounts ON account_id = account_key
    LEFT JOIN bank_customers customer ON customer.customer_id = customer_key
"""


def _denormalise_fact(star_schema: star.StarSchema) -> DataFrame:
    """Join facts to their dimensions. Accounts and customers are joined first, so facts shuffle once for both."""
    account_customers_df = star_schema.dim_accounts.join(
        star_schema.dim_customers, "customer_key", "left"
    ).drop("customer_key")
    return (
        bounded_left_join(
            star_schema.fact_transactions, account_customers_df, "account_key"
        )
        .join(star_schema.dim_dates, "date_key", "left")
        .select(
            *star.FACT_SCHEMA.names,
            "account_type",
            "name",
            col("date").alias("transaction_date"),
        )
    )


LATER_DENORMALISED_FACT_SQL = DENORMALISED_FACT_SQL.replace("bank_", "later_")


def star_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, incrementally refresh it to the next snapshot, and return the denormalised fact table."""
    initial_snapshot = read_bank_tables(spark, data_dir)
    root = create_scratch_folder(spark, "analytics")
    tables = star.build_star_schema(initial_snapshot)._asdict()
    merges.write_monthly_fact(
        tables.pop("fact_transactions"), f"{root}/fact_transactions", is_spread=True
    )
    overwrite_tables(tables, root)
    return _denormalise_fact(
        snapshots.refresh_star_incrementally(
            root, initial_snapshot, read_next_bank_snapshot(spark, data_dir)
        )
    )


# Change feed aliases for each table's columns, in schema order.
_FEED_COLUMNS_BY_TABLE = {
    CUSTOMERS: ["row_id", "name", "email", "phone", "address"],
    ACCOUNTS: ["row_id", "parent_id", "kind", "money", "happened_at"],
    TRANSACTIONS: ["row_id", "parent_id", "kind", "money", "happened_at"],
}
_FEED_VALUE_COLUMNS = [
    "parent_id",
    "name",
    "email",
    "phone",
    "address",
    "kind",
    "money",
    "happened_at",
]
_FEED_COLUMNS = [
    "source_table",
    "row_id",
    "row_image",
    "change_kind",
    "changed_columns",
    *_FEED_VALUE_COLUMNS,
]


def _build_changed_rows_sql(table: TableSpec, row_image: str) -> str:
    image_table = table.name
    other_table = table.later_name
    unmatched_kind = "deleted"
    if row_image == "after":
        image_table, other_table, unmatched_kind = other_table, image_table, "inserted"
    values_sql = ", ".join(
        f"own.{column} AS {alias}"
        for column, alias in zip(
            table.schema.names, _FEED_COLUMNS_BY_TABLE[table], strict=True
        )
    )
    changed_columns_sql = ", ".join(
        f"if(own.{column} IS DISTINCT FROM other.{column}, '{column}', NULL)"
        for column in table.schema.names
    )
    return f"""
        SELECT '{table.name}' AS source_table, '{row_image}' AS row_image, {values_sql},
               if(other.{table.key} IS NULL, '{unmatched_kind}', 'updated') AS change_kind,
               if(change_kind = 'updated', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns
        FROM (FROM {image_table} EXCEPT FROM {other_table}) own LEFT JOIN {other_table} other ON own.{table.key} = other.{table.key}
    """


CHANGE_FEED_SQL = "SELECT {} FROM ({})".format(
    ", ".join(_FEED_COLUMNS),
    "UNION ALL BY NAME".join(
        _build_changed_rows_sql(table, row_image)
        for table in _FEED_COLUMNS_BY_TABLE
        for row_image in ("before", "after")
    ),
)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of rows inserted, updated or deleted between two snapshots."""

    def build_change_feed(table: TableSpec) -> DataFrame:
        snapshot_dfs = [
            read_table(spark, data_dir, name) for name in (table.name, table.later_name)
        ]
        changes_df = snapshots.to_change_feed(
            snapshots.compare_snapshots(*snapshot_dfs, table.key)
        )
        value_columns = [
            col("row")[column].alias(alias)
            for column, alias in zip(
                table.schema.names, _FEED_COLUMNS_BY_TABLE[table], strict=True
            )
        ]
        changed_columns = array_join("changed_columns", ",").alias("changed_columns")
        return changes_df.select(
            "row_image", "change_kind", changed_columns, *value_columns
        )

    feeds_by_table = {
        table.name: build_change_feed(table) for table in RELATIONAL_TABLES
    }
    return union_labelled(feeds_by_table, "source_table").select(*_FEED_COLUMNS)


ACCOUNT_VERSIONS_SQL = """
    WITH versions AS (
        SELECT *, 1 AS number, DATE '2025-07-01' AS opens, NULL AS closes
        FROM (FROM bank_accounts INTERSECT FROM later_accounts)
        UNION ALL SELECT *, 1, DATE '2025-07-01', DATE '2025-07-08' FROM (FROM bank_accounts EXCEPT FROM later_accounts)
        UNION ALL SELECT *, if(account_id IN (SELECT account_id FROM bank_accounts), 2, 1), DATE '2025-07-08', NULL
        FROM (FROM later_accounts EXCEPT FROM bank_accounts))
    SELECT account_id AS account_key, number AS version_no, customer_id AS customer_key, account_type, opened_at,
           balance, opens AS valid_from, closes AS valid_to, closes IS NULL AS is_current
    FROM versions
"""


def dim_accounts_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 7, 1),
    later_day: date = date(2025, 7, 8),
) -> DataFrame:
    """Load two account snapshots in order and return the SCD Type 2 history with effective dates."""
    history = snapshots.AccountHistory(
        spark, create_scratch_folder(spark, "account-history")
    )
    for name, snapshot_date in (
        (ACCOUNTS.name, first_day),
        (ACCOUNTS.later_name, later_day),
    ):
        history.load(read_table(spark, data_dir, name), snapshot_date)
    return history.read()


CONTROL_TOTALS_SQL = f"""
    SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
           NULL::DECIMAL(22, 2) AS money_total FROM bank_customers
    UNION ALL SELECT 'dim_accounts', count(*), count(DISTINCT account_id), sum(balance)::DECIMAL(22, 2)
              FROM bank_accounts
    UNION ALL SELECT 'dim_dates', count(*), count(date), NULL FROM ({DISTINCT_DATES_SQL})
    UNION ALL SELECT 'fact_transactions', count(*), count(DISTINCT transaction_id), sum(amount)::DECIMAL(22, 2)
              FROM ({FACT_SQL})
"""


CUSTOMER_TOTALS_SQL = f"""
    SELECT name, email, sum(amount)::DECIMAL(22, 2) AS total_transaction_amount
    FROM ({FACT_SQL}) JOIN bank_customers ON customer_id = customer_key
    GROUP BY name, email ORDER BY total_transaction_amount DESC NULLS LAST
"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total transaction amount per customer name and email, largest first."""
    bank = read_bank_tables(spark, data_dir)
    fact_df = star.build_aggregated_fact(bank.transactions, bank.accounts, bank.events)
    return reports.customer_totals(
        fact_df, star.build_customer_dimension(bank.customers)
    )


HASHED_CUSTOMER_TOTALS_SQL = f"""
    SELECT sha256('{DEMO_SALT}' || name) AS name_hash, sha256('{DEMO_SALT}' || email) AS email_hash,
           total_transaction_amount
    FROM ({CUSTOMER_TOTALS_SQL})
"""


EXPORTED_CUSTOMER_TOTALS_SQL = f"""
    SELECT nullif(name, '') AS name, nullif(email, '') AS email, total_transaction_amount
    FROM ({CUSTOMER_TOTALS_SQL})
"""


CUSTOMER_RISK_SQL = f"""
    SELECT name, email, sum(amount)::DECIMAL(22, 2) AS total_transaction_amount, count(*) AS fact_count,
           max(fraud_score) AS max_fraud_score
    FROM bank_transactions JOIN bank_accounts USING (account_id) JOIN bank_customers USING (customer_id)
    LEFT JOIN ({LANDED_DOCUMENTS_SQL}) USING (transaction_id) GROUP BY name, email
"""


EXPORTED_ACCOUNTS_SQL = """
    SELECT account_id AS account_key, customer_id AS customer_key, nullif(account_type, '') AS account_type,
           opened_at, balance, nullif(name, '') AS name, nullif(address, '') AS address
    FROM bank_accounts LEFT JOIN bank_customers USING (customer_id)
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account dimension with customer names and addresses to CSV, then read it back."""
    bank = read_bank_tables(spark, data_dir)
    accounts_df = star.build_account_dimension(bank.accounts)
    customers_df = star.build_customer_dimension(bank.customers)
    export_df = accounts_df.join(customers_df, "customer_key", "left").select(
        *accounts_df.columns, "name", "address"
    )
    return export_csv(export_df, f"{create_scratch_folder(spark, 'export')}/accounts")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the fact table, then return ten arbitrary rows."""
    path = f"{create_scratch_folder(spark, 'analytics')}/fact"
    database = catalog.create_scratch_database(spark)
    overwrite_parquet(_build_fact_from_dir(spark, data_dir), path)
    catalog.register_table(spark, database, "fact_transactions", path, star.FACT_SCHEMA)
    return catalog.preview_table(spark, database, "fact_transactions", limit=10)


# An analytical query over all four tables, valid in both Spark SQL and DuckDB.
QUARTERLY_ACTIVITY_SPARK_SQL = """
    SELECT year, CAST(quarter(date) AS INT) AS quarter, account_type, count(*) AS fact_count,
           count(DISTINCT email) AS distinct_emails, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
    FROM fact_transactions
    JOIN dim_dates USING (date_key)
    JOIN dim_customers USING (customer_key)
    JOIN dim_accounts USING (account_key)
    GROUP BY ALL
"""
QUARTERLY_ACTIVITY_SQL = f"""
    WITH fact_transactions AS ({FACT_SQL}), dim_dates AS ({DATE_DIMENSION_SQL}),
         dim_customers AS ({CUSTOMER_DIMENSION_SQL}), dim_accounts AS ({ACCOUNT_DIMENSION_SQL})
    {QUARTERLY_ACTIVITY_SPARK_SQL}
"""


MERGED_CUSTOMERS_SQL = """
    WITH new AS (
        SELECT customer_id, name, email, address, substr(phone, 1, 20) AS phone FROM staged_customers
        WHERE customer_id IS NOT NULL AND coalesce(length(name), 0) <= 100 AND coalesce(length(email), 0) <= 100
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1)
    SELECT customer_id AS customer_key, new.name, new.email, new.address, new.phone,
           CASE WHEN old.customer_id IS NULL THEN 'inserted'
                WHEN [new.name, new.email, new.address, new.phone]
                     IS DISTINCT FROM [old.name, old.email, old.address, old.phone] THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM new LEFT JOIN bank_customers old USING (customer_id)
    UNION ALL SELECT customer_id, name, email, address, phone, 'unchanged'
              FROM bank_customers ANTI JOIN new USING (customer_id)
"""


def dim_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, upsert the staged customers, and return each row with its ``merge_action``."""
    root = create_scratch_folder(spark, "analytics")
    overwrite_parquet(
        star.build_customer_dimension(read_table(spark, data_dir, CUSTOMERS.name)),
        f"{root}/dim_customers",
    )
    staged_df = read_table(spark, data_dir, CUSTOMERS.staged_name)
    return merges.merge_customers(
        staged_df, f"{root}/dim_customers", f"{root}/_journal"
    )


MERGED_FACT_SQL = f"""
    WITH changes AS (
        SELECT row_id AS transaction_id, parent_id, kind, money, happened_at FROM ({CONFORMED_MONEY_ROWS_SQL})
        WHERE source_table = 'staged_transactions' AND row_id IS NOT NULL AND reject_reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY line_no DESC) = 1),
    merged AS (FROM bank_transactions ANTI JOIN changes USING (transaction_id) UNION ALL FROM changes)
    {_FACT_SQL_TEMPLATE.format(transactions="merged")}
"""


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month, merge in the staged transactions, and return the result."""
    bank = read_bank_tables(spark, data_dir)
    root = create_scratch_folder(spark, "analytics")
    fact_path = f"{root}/fact_transactions"
    staged_df = read_table(spark, data_dir, TRANSACTIONS.staged_name)
    merges.write_monthly_fact(
        star.build_transaction_fact(bank.transactions, bank.accounts, bank.events),
        fact_path,
    )
    merges.merge_transactions(
        staged_df, bank.accounts, bank.events, fact_path, f"{root}/_quarantine"
    )
    return merges.read_monthly_fact(spark, fact_path).drop(merges.MONTH_KEY_COL)
