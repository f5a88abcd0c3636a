"""Snapshot-based change data capture (CDC) and incremental warehouse updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.operators.rows import get_latest_per_key, all_not_null
from ledgerflow.operators.sieve import split_by_bloom_filter
from ledgerflow.operators.sizing import bounded_shuffles
from ledgerflow.plans import merges
from ledgerflow.plans.star import (
    DIM_ACCOUNTS_SCHEMA,
    FACT_SCHEMA,
    StarSchema,
    build_account_dimension,
    build_customer_dimension,
    build_date_dimension,
    build_incremental_fact,
)
from ledgerflow.privacy.protection import pseudonymise_customers
from ledgerflow.schemas import DATE, INTEGER, extend_schema
from ledgerflow.sources.files import overwrite_parquet, read_parquet, rewrite_parquet
from ledgerflow.sources.storage import materialize
from ledgerflow.sources.tables import BankTables
from ledgerflow.streaming.sinks import KeyedTable


def compare_snapshots(
    previous_df: DataFrame, current_df: DataFrame, key: str
) -> DataFrame:
    """Return one row per ``key`` that changed between two snapshots. ``key`` must be unique in each snapshot.

    ``change_kind`` is inserted, updated or deleted. ``before`` and ``after`` hold the full row images, or null,
    and ``changed_columns`` lists an update's modified columns in schema order. Values are compared using exact,
    null-safe equality.
    """
    before, after = col("before"), col("after")
    row_struct = struct(*previous_df.columns)
    column_diffs = [
        when(~before[name].eqNullSafe(after[name]), name)
        for name in previous_df.columns
    ]
    change_kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        previous_df.select(key, row_struct.alias("before"))
        .join(current_df.select(key, row_struct.alias("after")), key, "full")
        .filter(~before.eqNullSafe(after))
        .withColumn("change_kind", change_kind)
        .withColumn(
            "changed_columns",
            when(all_not_null("before", "after"), array_compact(array(*column_diffs))),
        )
    )


def to_change_feed(changes: DataFrame) -> DataFrame:
    """Explode changes into a feed with one ``row`` per non-null image, labelled before or after in ``row_image``."""
    images = create_map(lit("before"), "before", lit("after"), "after")
    exploded = changes.select("*", explode(images).alias("row_image", "row"))
    return exploded.filter(all_not_null("row")).drop("before", "after")


def _get_after_images(changes: DataFrame) -> DataFrame:
    return changes.filter(all_not_null("after")).select("after.*")


def _update_dimension(
    previous_df: DataFrame, current_df: DataFrame, star_root: str, table_name: str
) -> DataFrame:
    spark = current_df.sparkSession
    key = current_df.columns[0]
    path = f"{star_root}/{table_name}"
    changes = materialize(compare_snapshots(previous_df, current_df, key), "changes")

    def apply_changes(target: DataFrame) -> DataFrame:
        return target.join(changes, key, "left_anti").unionByName(
            _get_after_images(changes)
        )

    rewrite_parquet(
        spark,
        path,
        current_df.schema,
        f"{star_root}/_journal/{table_name}",
        apply_changes,
    )
    return read_parquet(spark, path, current_df.schema)


def _update_fact(
    previous: BankTables, current: BankTables, star_root: str
) -> DataFrame:
    """Apply transaction and account ownership changes to the fact table. Account balance and type do not affect it."""
    spark = current.transactions.sparkSession
    path = f"{star_root}/fact_transactions"
    owner_snapshots = [
        bank.accounts.select("account_id", "customer_id")
        for bank in (previous, current)
    ]
    changed_accounts = materialize(
        compare_snapshots(*owner_snapshots, "account_id").select("account_id"),
        "changes",
    )
    transaction_changes = materialize(
        compare_snapshots(
            previous.transactions, current.transactions, "transaction_id"
        ),
        "changes",
    )

    candidates, _ = split_by_bloom_filter(current.transactions, [changed_accounts])
    on_changed_accounts = candidates.join(changed_accounts, "account_id", "left_semi")
    affected = on_changed_accounts.unionByName(
        _get_after_images(transaction_changes).join(
            changed_accounts, "account_id", "left_anti"
        )
    )
    new_facts = build_incremental_fact(
        materialize(affected, "affected"), current.accounts, current.events
    )
    outdated_keys = [
        transaction_changes.select("transaction_id"),
        changed_accounts.toDF("account_key"),
    ]
    if merges.is_partitioned_by_month(spark, path):
        merges.replace_facts(path, outdated_keys, new_facts)
    else:
        journal_path = f"{star_root}/_journal/fact_transactions"
        rewrite_parquet(
            spark,
            path,
            FACT_SCHEMA,
            journal_path,
            lambda target: merges.exclude_outdated_facts(
                target, outdated_keys
            ).unionByName(new_facts),
        )
    return read_parquet(spark, path, FACT_SCHEMA).select(*FACT_SCHEMA.names)


def refresh_star_incrementally(
    star_root: str, previous: BankTables, current: BankTables, salt: str | None = None
) -> StarSchema:
    """Update a star schema built from the ``previous`` snapshot to ``current`` and return the stored tables.

    Facts are recomputed only for changed transactions and accounts, using the events in ``current``. If the
    fact table is partitioned by month, only changed partitions are rewritten. Changed rows are replaced by key,
    so the refresh is idempotent and an interrupted run can be recovered by rerunning it.
    If the stored PII is pseudonymised, pass the original ``salt``.
    """
    if salt is not None:
        previous, current = [
            bank._replace(customers=pseudonymise_customers(bank.customers, salt))
            for bank in (previous, current)
        ]
    customer_snapshots = [
        build_customer_dimension(bank.customers) for bank in (previous, current)
    ]
    account_snapshots = [
        build_account_dimension(bank.accounts) for bank in (previous, current)
    ]
    with bounded_shuffles(*previous, *current):
        return StarSchema(
            dim_customers=_update_dimension(
                *customer_snapshots, star_root, "dim_customers"
            ),
            dim_accounts=_update_dimension(
                *account_snapshots, star_root, "dim_accounts"
            ),
            # Detecting dates with no remaining transactions requires a full timestamp scan, which also finds new dates.
            dim_dates=overwrite_parquet(
                build_date_dimension(current.transactions), f"{star_root}/dim_dates"
            ),
            fact_transactions=_update_fact(previous, current, star_root),
        )


class AccountHistory:
    """A persistent SCD Type 2 table holding every account version and its effective date range."""

    _SCHEMA = extend_schema(
        DIM_ACCOUNTS_SCHEMA, version_no=INTEGER, valid_from=DATE, valid_to=DATE
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["account_key", "version_no"], ["valid_to"]
        )

    def load(self, accounts: DataFrame, snapshot_date: date) -> None:
        """Expire the versions of changed or deleted accounts and insert versions for changed or new ones.

        Only these rows are written. The latest snapshot can be reloaded, but older snapshots are rejected.
        """
        batch_name = snapshot_date.isoformat()
        effective_date = lit(snapshot_date)
        latest_versions = materialize(
            get_latest_per_key(
                self._table.read(without=batch_name), ["account_key"], ["version_no"]
            ),
            "latest",
        )
        if not latest_versions.filter(
            greatest("valid_from", "valid_to") > effective_date
        ).isEmpty():
            raise ValueError(f"a snapshot later than {snapshot_date} has been loaded")

        active_versions = latest_versions.filter(col("valid_to").isNull()).select(
            *DIM_ACCOUNTS_SCHEMA.names
        )
        changes = compare_snapshots(
            active_versions, build_account_dimension(accounts), "account_key"
        )
        versioned_changes = changes.join(
            latest_versions.select("account_key", "version_no", "valid_from"),
            "account_key",
            "left",
        )
        is_new_version = col("row_image") == "after"
        versions = to_change_feed(versioned_changes).select(
            "row.*",
            (zeroifnull("version_no") + is_new_version.cast(INTEGER)).alias(
                "version_no"
            ),
            when(is_new_version, effective_date)
            .otherwise(col("valid_from"))
            .alias("valid_from"),
            when(~is_new_version, effective_date).alias("valid_to"),
        )
        self._table.put(batch_name, versions)

    def read(self) -> DataFrame:
        """Return all versions with an ``is_current`` flag. ``valid_to`` is exclusive, and null for current versions."""
        versions = self._table.read().withColumn("is_current", col("valid_to").isNull())
        return versions.select(
            *self._table.keys, *versions.drop(*self._table.keys).columns
        )
