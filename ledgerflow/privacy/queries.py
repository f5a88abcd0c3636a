"""Entry points for running the privacy jobs on a data directory.

Each ``*_SQL`` constant is a DuckDB reference query that the tests compare with the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerflow.privacy.access import export_customer_data, summarise_export
from ledgerflow.privacy.erasure import erase_customers
from ledgerflow.privacy.protection import hash_columns, mask_columns
from ledgerflow.privacy.vault import TokenVault
from ledgerflow.schemas import CUSTOMERS, PII_COLUMNS
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import read_bank_tables, read_table

# For demos only. Production deployments must pass their own secret salt.
DEMO_SALT = "demo-salt"

MASKED_CUSTOMERS_SQL = r"""
    SELECT customer_id, regexp_replace(regexp_replace(regexp_replace(COLUMNS(* EXCLUDE (customer_id)),
        '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]', 'x', 'g'), '\p{Lu}', 'X', 'g'), '\p{Nd}', 'n', 'g')
    FROM bank_customers
"""


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask customer PII while preserving its format."""
    return mask_columns(read_table(spark, data_dir, CUSTOMERS.name), PII_COLUMNS)


HASHED_CUSTOMERS_SQL = f"""
    SELECT customer_id, sha256('{DEMO_SALT}' || name) AS name_hash, sha256('{DEMO_SALT}' || email) AS email_hash,
           sha256('{DEMO_SALT}' || phone) AS phone_hash, sha256('{DEMO_SALT}' || address) AS address_hash
    FROM bank_customers
"""


def hash_pii(spark: SparkSession, data_dir: str, salt: str = DEMO_SALT) -> DataFrame:
    """Replace customer PII with salted hashes."""
    hashed = hash_columns(
        read_table(spark, data_dir, CUSTOMERS.name), PII_COLUMNS, salt
    )
    return hashed.withColumnsRenamed({name: f"{name}_hash" for name in PII_COLUMNS})


TOKEN_STATUS_SQL = """
    SELECT customer_id, min(token) AS vault_token,
           CASE WHEN email IS NULL THEN 'none' WHEN min(token) IS NULL THEN 'new' ELSE 'reused' END AS token_status,
           email AS restored_email
    FROM bank_customers LEFT JOIN email_vault USING (email) GROUP BY customer_id, email
"""


def tokenize_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize customer emails using a copy of the vault, issuing new tokens as needed, then detokenize them."""
    vault = TokenVault(spark, f"{create_scratch_folder(spark, 'vault')}/emails")
    overwrite_parquet(read_table(spark, data_dir, "email_vault"), vault.path)
    customers = read_table(spark, data_dir, CUSTOMERS.name)
    new_tokens = vault.extend(customers)
    tokenized = overwrite_parquet(
        vault.tokenize(customers),
        f"{create_scratch_folder(spark, 'tokenized')}/customers",
    )

    token = col("email_token")
    is_new = token.between(new_tokens.start, new_tokens.stop - 1)
    return vault.restore(tokenized).select(
        "customer_id",
        token,
        when(~is_new, token).alias("vault_token"),
        when(token.isNull(), "none")
        .when(is_new, "new")
        .otherwise("reused")
        .alias("token_status"),
        col("email").alias("restored_email"),
    )


ERASED_CUSTOMERS_SQL = """
    WITH marked AS (
        SELECT *, EXISTS (FROM privacy_requests r WHERE r.customer_id = c.customer_id AND request_type = 'erase')
               AS erased FROM bank_customers c),
    event_counts AS (
        SELECT customer_id, count(*) AS events FROM transaction_events JOIN bank_transactions USING (transaction_id)
        JOIN bank_accounts USING (account_id) GROUP BY ALL),
    token_counts AS (
        SELECT email, count(*) AS tokens FROM email_vault ANTI JOIN (FROM marked WHERE NOT erased) USING (email)
        GROUP BY ALL)
    SELECT customer_id, erased, if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
           if(erased, NULL, phone) AS phone, if(erased, NULL, address) AS address,
           if(erased, coalesce(events, 0), 0) AS events_scrubbed, coalesce(tokens, 0) AS tokens_removed
    FROM marked LEFT JOIN event_counts USING (customer_id) LEFT JOIN token_counts USING (email)
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process erasure requests and return the written customers with counts of scrubbed events and removed tokens."""
    requests = read_table(spark, data_dir, "privacy_requests")
    vault = read_table(spark, data_dir, "email_vault")
    result = erase_customers(
        requests,
        read_bank_tables(spark, data_dir),
        vault,
        create_scratch_folder(spark, "erased"),
    )
    return (
        result.customers.join(
            result.receipts.withColumn("erased", lit(True)), "customer_id", "left"
        )
        .fillna({"erased": False, "events_scrubbed": 0, "tokens_removed": 0})
        .select(
            "customer_id", "erased", *PII_COLUMNS, "events_scrubbed", "tokens_removed"
        )
    )


ACCESS_TOTALS_SQL = """
    WITH asked AS (
        SELECT customer_id, count(*) AS request_count, min(requested_at) AS first_requested_at
        FROM privacy_requests WHERE request_type = 'access' GROUP BY ALL),
    event_counts AS (SELECT transaction_id, count(*) AS events FROM transaction_events GROUP BY ALL)
    SELECT customer_id, request_count, first_requested_at, name, email,
           count(DISTINCT account_id) AS account_count, count(transaction_id) AS transaction_count,
           coalesce(sum(events), 0)::BIGINT AS event_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM asked JOIN bank_customers USING (customer_id) LEFT JOIN bank_accounts USING (customer_id)
    LEFT JOIN bank_transactions USING (account_id) LEFT JOIN event_counts USING (transaction_id)
    GROUP BY ALL
"""


def customer_access_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data for every customer with an access request and return per-customer control totals."""
    requests = read_table(spark, data_dir, "privacy_requests")
    path = f"{create_scratch_folder(spark, 'access')}/documents"
    return summarise_export(
        export_customer_data(requests, read_bank_tables(spark, data_dir), path)
    )
