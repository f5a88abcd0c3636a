"""Test that every built-in job expressible in SQL matches its reference query in DuckDB."""

import pytest

from ledgerflow.analytics import queries as analytics
from ledgerflow.fraud import queries as fraud
from ledgerflow.plans import queries as plans
from ledgerflow.privacy import queries as privacy
from ledgerflow.quality import queries as quality
from ledgerflow.sources import queries as sources
from ledgerflow.streaming import queries as streaming
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    sources.document_full_load: sources.LANDED_DOCUMENTS_SQL,
    sources.document_write: sources.WRITTEN_EVENT_FIELDS_SQL,
    sources.catalog_declare_events: sources.FLAT_EVENTS_SQL,
    sources.catalog_scan: sources.ALL_TRANSACTIONS_SQL,
    sources.parquet_scan: sources.FLAT_EVENTS_SQL,
    sources.floats_to_decimals: sources.PAYMENT_DECIMALS_SQL,
    plans.star_incremental_refresh: plans.LATER_DENORMALISED_FACT_SQL,
    plans.snapshot_changes: plans.CHANGE_FEED_SQL,
    plans.dim_accounts_history: plans.ACCOUNT_VERSIONS_SQL,
    plans.customer_totals: plans.CUSTOMER_TOTALS_SQL,
    plans.dim_customers: plans.CUSTOMER_DIMENSION_SQL,
    plans.dim_accounts: plans.ACCOUNT_DIMENSION_SQL,
    plans.dim_dates: plans.DATE_DIMENSION_SQL,
    plans.distinct_dates: plans.DISTINCT_DATES_SQL,
    plans.join_accounts: plans.OWNED_TRANSACTIONS_SQL,
    plans.join_events: plans.TRANSACTIONS_WITH_EVENTS_SQL,
    plans.fact_transactions: plans.FACT_SQL,
    plans.fact_single_event: plans.SINGLE_EVENT_FACT_SQL,
    plans.dim_customers_merge: plans.MERGED_CUSTOMERS_SQL,
    plans.fact_incremental_merge: plans.MERGED_FACT_SQL,
    plans.csv_export: plans.EXPORTED_ACCOUNTS_SQL,
    quality.check_primary_keys: quality.KEY_VIOLATIONS_SQL,
    quality.check_foreign_keys: quality.ORPHANS_SQL,
    quality.check_transaction_values: quality.RULE_VIOLATIONS_SQL,
    quality.fact_reconciliation: quality.DAILY_RECONCILIATION_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.document_schema_discovery: quality.DOCUMENT_FIELDS_SQL,
    quality.message_fields: quality.MESSAGE_FIELDS_SQL,
    privacy.mask_pii: privacy.MASKED_CUSTOMERS_SQL,
    privacy.hash_pii: privacy.HASHED_CUSTOMERS_SQL,
    privacy.tokenize_pii: privacy.TOKEN_STATUS_SQL,
    privacy.customer_erasure: privacy.ERASED_CUSTOMERS_SQL,
    privacy.customer_access_export: privacy.ACCESS_TOTALS_SQL,
    analytics.join_dimension: analytics.FACT_WITH_CUSTOMERS_SQL,
    analytics.order_by_total: analytics.ACCOUNT_TOTALS_SQL,
    analytics.period_totals: analytics.PERIOD_TOTALS_SQL,
    analytics.star_cube: analytics.DASHBOARD_CUBE_SQL,
    analytics.top_customers_by_month: analytics.TOP_CUSTOMERS_BY_MONTH_SQL,
    analytics.daily_totals_trend: analytics.DAILY_TREND_SQL,
    analytics.account_running_flow: analytics.RUNNING_NET_FLOW_SQL,
    analytics.account_monthly_statements: analytics.MONTHLY_STATEMENTS_SQL,
    analytics.dormant_accounts: analytics.DORMANT_ACCOUNTS_SQL,
    analytics.account_cohort_activity: analytics.COHORT_ACTIVITY_SQL,
    analytics.customer_profile: analytics.CUSTOMER_PROFILES_SQL,
    analytics.customer_identity_clusters: analytics.IDENTITY_CLUSTERS_SQL,
    analytics.audit_sample: analytics.AUDIT_SAMPLE_SQL,
    fraud.double_postings: fraud.DOUBLE_POSTINGS_SQL,
    fraud.account_velocity: fraud.VELOCITY_SQL,
    fraud.country_hops: fraud.COUNTRY_HOPS_SQL,
    fraud.amount_outliers: fraud.AMOUNT_OUTLIERS_SQL,
    fraud.fraud_by_location_device: fraud.RISK_BY_LOCATION_SQL,
    fraud.shared_ip_addresses: fraud.SHARED_ADDRESSES_SQL,
    fraud.fraud_rings: fraud.FRAUD_RINGS_SQL,
    fraud.risk_distance: fraud.RISK_DISTANCE_SQL,
    streaming.payments_end_to_end: streaming.STORED_OUTBOUND_PAYMENTS_SQL,
    streaming.stream_publish: streaming.PUBLISHED_FIELDS_SQL,
    streaming.stream_continuous_publish: streaming.RECEIVED_FIELDS_SQL,
    streaming.parse_messages: streaming.PARSED_MESSAGES_SQL,
    streaming.amount_category: streaming.TIERED_AMOUNTS_SQL,
    streaming.stream_enrich: streaming.ENRICHED_PAYMENTS_SQL,
    streaming.stream_store_transactions: streaming.CURRENT_PAYMENTS_SQL,
    streaming.stream_rejects: streaming.QUARANTINE_SQL,
    streaming.stream_restart: streaming.STORE_AND_QUARANTINE_SQL,
    streaming.stream_metrics: streaming.HOURLY_OUTCOMES_SQL,
    streaming.keyed_table_lookup: streaming.REQUESTED_PAYMENTS_SQL,
    streaming.keyed_table_compaction: streaming.CURRENT_PAYMENTS_SQL,
    streaming.keyed_table_retier: streaming.RETIERED_PAYMENTS_SQL,
    streaming.keyed_table_history: streaming.ITEM_HISTORY_SQL,
    streaming.stream_reject_redrive: streaming.REPAIRED_PAYMENTS_SQL,
    streaming.stream_tier_totals: streaming.TIER_TOTALS_SQL,
    streaming.stream_hourly_volume: streaming.HOURLY_VOLUME_SQL,
    streaming.stream_user_sessions: streaming.USER_SESSIONS_SQL,
    streaming.stream_high_value_bursts: streaming.HIGH_VALUE_BURSTS_SQL,
    streaming.stream_drop_redeliveries: streaming.MESSAGE_ARCHIVE_SQL,
    streaming.stream_fact_load: plans.FACT_SQL,
    streaming.stream_fraud_alerts: streaming.FRAUD_ALERTS_SQL,
    streaming.payment_reconciliation: streaming.PAYMENT_STATUS_SQL,
}

# Non-deterministic columns, such as processing timestamps. These are covered by other tests.
IGNORED_COLUMNS_BY_QUERY = {
    sources.document_write: ["doc"],
    privacy.tokenize_pii: ["email_token"],
    streaming.payments_end_to_end: ["processed_at_utc"],
    streaming.stream_publish: ["seq", "body"],
    streaming.stream_continuous_publish: [
        "seq",
        "send_batch",
        "receive_batch",
        "batch_limit",
        "body",
    ],
    streaming.stream_enrich: ["processed_at_utc", "payload"],
    streaming.stream_store_transactions: ["processed_at_utc", "payload"],
}

pytestmark = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(
        query(spark, small_dir),
        small_dir,
        REFERENCE_SQL_BY_QUERY[query],
        IGNORED_COLUMNS_BY_QUERY.get(query, ()),
    )


def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, eager_splitting, query
):
    assert_matches_sql(
        query(spark, awkward_dir),
        awkward_dir,
        REFERENCE_SQL_BY_QUERY[query],
        IGNORED_COLUMNS_BY_QUERY.get(query, ()),
    )
