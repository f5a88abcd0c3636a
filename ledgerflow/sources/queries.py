"""Ingestion and export jobs that run against a data directory.

Each ``*_SQL`` constant defines a job's expected result in DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    struct,
    transform,
)

from ledgerflow.functions.numbers import convert_floats
from ledgerflow.schemas import EVENT_SCHEMA, EVENTS_TABLE, TRANSACTIONS
from ledgerflow.sources import catalog, documents, files
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import (
    read_bank_tables,
    read_json_table,
    read_table,
    table_path,
)


def _flatten_events(events: DataFrame, *leading_cols: str) -> DataFrame:
    has_geolocation = col("geolocation").isNotNull().alias("has_geolocation")
    return events.select(
        *leading_cols,
        "transaction_id",
        "device_type",
        "ip_address",
        has_geolocation,
        "geolocation.*",
        "fraud_score",
    )


# Requires a texts(id, text) CTE. DuckDB's parser accepts NaN and trailing commas, and keeps duplicate keys.
JSON_FIELDS_SQL = r"""
    strict AS (
        SELECT id AS text_id, CASE WHEN json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN text END AS json
        FROM texts),
    fields AS (
        SELECT text_id, member.key AS name, member.type AS type, member.value AS value,
               CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS string,
               CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN member.value ->> '$' END AS digits
        FROM strict, json_each(CASE WHEN json_type(json) = 'OBJECT' THEN json END) AS member
        QUALIFY row_number() OVER (PARTITION BY text_id, member.key ORDER BY member.id DESC) = 1)
"""

LANDED_DOCUMENTS_SQL = f"""
    WITH texts AS (SELECT doc_id AS id, doc AS text FROM event_documents), {JSON_FIELDS_SQL},
    events AS (
        SELECT text_id,
               max(try_cast(digits AS BIGINT)) FILTER (name = 'transaction_id' AND type <> 'DOUBLE') AS id,
               max(string) FILTER (name = 'device_type') AS device_type,
               max(string) FILTER (name = 'ip_address') AS ip_address,
               max(value) FILTER (name = 'geolocation' AND type = 'OBJECT') AS place,
               max(digits::DOUBLE) FILTER (name = 'fraud_score') AS fraud_score
        FROM fields GROUP BY text_id)
    SELECT text_id AS doc_id, id AS transaction_id, device_type, ip_address,
           place IS NOT NULL AS has_geolocation,
           CASE WHEN json_type(place, '$.country') = 'VARCHAR' THEN place ->> 'country' END AS country,
           CASE WHEN json_type(place, '$.city') = 'VARCHAR' THEN place ->> 'city' END AS city, fraud_score
    FROM strict LEFT JOIN events USING (text_id) WHERE json_type(json) = 'OBJECT'
"""


def document_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported event documents as nested Parquet, and return the flattened snapshot."""
    raw_dir = create_scratch_folder(spark, "raw")
    export_df = read_json_table(spark, data_dir, "event_documents")
    snapshot_df = documents.land_documents(
        export_df, EVENT_SCHEMA, f"{raw_dir}/events", f"{raw_dir}/unreadable_events"
    )
    return _flatten_events(snapshot_df, "doc_id")


WRITTEN_EVENT_FIELDS_SQL = """
    SELECT transaction_id, device_type, ip_address, geolocation.country AS country, geolocation.city AS city,
           CASE WHEN isfinite(fraud_score) THEN fraud_score END AS fraud_score
    FROM transaction_events
"""


def document_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one nested document per event to a new collection, and read the documents back."""
    collection_path = f"{create_scratch_folder(spark, 'collection')}/events"
    flat_df = _flatten_events(read_table(spark, data_dir, EVENTS_TABLE)).drop(
        "has_geolocation"
    )
    documents.append_documents(
        flat_df, {"geolocation": ["country", "city"]}, collection_path
    )
    written_df = documents.read_documents(spark, collection_path).withColumn(
        "record", from_json("doc", EVENT_SCHEMA)
    )
    return _flatten_events(written_df.select("doc", "record.*"), "doc").select(
        *flat_df.columns, "doc"
    )


def catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four source tables to the raw zone, crawl it, and return the catalog's column metadata."""
    raw_dir = create_scratch_folder(spark, "raw")
    database = catalog.create_scratch_database(spark)
    files.overwrite_tables(read_bank_tables(spark, data_dir).by_name(), raw_dir)
    catalog.crawl(spark, raw_dir, database)
    return catalog.describe_database(spark, database)


FLAT_EVENTS_SQL = """
    SELECT transaction_id, device_type, ip_address, geolocation IS NOT NULL AS has_geolocation,
           geolocation.country AS country, geolocation.city AS city, fraud_score
    FROM transaction_events
"""


def catalog_declare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the event files with an explicit schema, then read the table by name and flatten it."""
    database = catalog.create_scratch_database(spark)
    catalog.register_table(
        spark, database, EVENTS_TABLE, table_path(data_dir, EVENTS_TABLE), EVENT_SCHEMA
    )
    return _flatten_events(catalog.scan_table(spark, database, EVENTS_TABLE))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event files against the declared schema, then read them by path and flatten them."""
    return _flatten_events(
        files.read_parquet(
            spark, table_path(data_dir, EVENTS_TABLE), EVENT_SCHEMA, strict=True
        )
    )


ALL_TRANSACTIONS_SQL = "SELECT * FROM bank_transactions"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the transaction files with an inferred schema, and read the full table by name."""
    database = catalog.create_scratch_database(spark)
    catalog.register_table(
        spark, database, TRANSACTIONS.name, table_path(data_dir, TRANSACTIONS.name)
    )
    return catalog.scan_table(spark, database, TRANSACTIONS.name)


PAYMENT_DECIMALS_SQL = """
    WITH floats AS (
        SELECT transaction_id, 'amount' AS path, amount AS number FROM outbound_payments
        UNION ALL SELECT transaction_id, 'details.fx_rate', details.fx_rate FROM outbound_payments
        UNION ALL SELECT transaction_id, 'details.fees[' || (generate_subscripts(details.fees, 1) - 1) || ']',
                         unnest(details.fees) FROM outbound_payments)
    SELECT transaction_id, path,
           CASE WHEN abs(number) < 5e-19 THEN 0 WHEN abs(number) < 1e20
                THEN number::VARCHAR::DECIMAL(38, 18) END AS decimal_value
    FROM floats WHERE number IS NOT NULL
"""


def _explode_numeric_fields(payments: DataFrame) -> DataFrame:
    def build_entry(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("number"))

    scalar_entries = array(
        *[build_entry(lit(path), col(path)) for path in ("amount", "details.fx_rate")]
    )
    fee_entries = transform(
        "details.fees",
        lambda fee, index: build_entry(format_string("details.fees[%d]", index), fee),
    )
    return payments.select(
        "transaction_id", inline(concat(scalar_entries, coalesce(fee_entries, array())))
    )


def floats_to_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments with all floats converted to exact decimals, and list those decimals by field path.

    Floats that cannot be represented as decimals are returned as null; null source values are omitted.
    """
    payments = read_table(spark, data_dir, "outbound_payments")
    written_df = files.overwrite_parquet(
        convert_floats(payments), f"{create_scratch_folder(spark, 'exact')}/payments"
    )
    # Null inputs and failed conversions are both written as null, so use the source to distinguish them.
    non_null_keys_df = (
        _explode_numeric_fields(payments)
        .filter(col("number").isNotNull())
        .drop("number")
        .distinct()
    )
    decimals_df = _explode_numeric_fields(written_df).join(
        non_null_keys_df, non_null_keys_df.columns, "left_semi"
    )
    return decimals_df.withColumnRenamed("number", "decimal_value")
