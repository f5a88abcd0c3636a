"""Incrementally merge staged changes into existing star schema tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, struct, when

from ledgerflow.operators.rows import get_latest_per_key, union_all
from ledgerflow.operators.sieve import split_by_bloom_filter
from ledgerflow.operators.sizing import bounded_scans, bounded_shuffles, tasks_for
from ledgerflow.plans.star import (
    DIM_CUSTOMERS_SCHEMA,
    FACT_SCHEMA,
    build_customer_dimension,
    build_incremental_fact,
)
from ledgerflow.quality.conform import conform
from ledgerflow.schemas import (
    CUSTOMERS,
    INTEGER,
    TRANSACTIONS,
    TableSpec,
    extend_schema,
    record,
)
from ledgerflow.session import get_parallelism
from ledgerflow.sources.files import overwrite_parquet, read_parquet, rewrite_parquet
from ledgerflow.sources.storage import (
    create_empty_df,
    exists,
    is_write_complete,
    glob_paths,
    materialize,
)

MONTH_KEY_COL = "month_key"
UNKNOWN_MONTH_KEY = 0

_MONTHS_SCHEMA = record(**{MONTH_KEY_COL: INTEGER})


def _validate_and_deduplicate(
    staged: DataFrame, table: TableSpec, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid staged rows and return the latest valid row for each key."""
    valid_df, invalid_df = conform(staged, table, require_key=True)
    overwrite_parquet(invalid_df, quarantine_path)
    return get_latest_per_key(valid_df, [table.key], ["line_no"]).drop("line_no")


def merge_customers(
    staged: DataFrame, dimension_path: str, journal_root: str
) -> DataFrame:
    """Upsert the latest valid staged row for each customer into the customer dimension.

    Invalid rows are written to ``<journal_root>/quarantine``. The merged rows, tagged with ``merge_action``,
    are written to ``<journal_root>/merged`` and returned. The dimension is overwritten only after that,
    so a rerun can restore it from the journal copy if the job is interrupted.
    """
    changes_df = build_customer_dimension(
        _validate_and_deduplicate(staged, CUSTOMERS, f"{journal_root}/quarantine")
    )
    attributes = struct(*DIM_CUSTOMERS_SCHEMA.names[1:])
    old = col("old")
    new = col("new")
    merge_action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )

    def upsert(target_df: DataFrame) -> DataFrame:
        return (
            target_df.select("customer_key", attributes.alias("old"))
            .join(
                changes_df.select("customer_key", attributes.alias("new")),
                "customer_key",
                "full",
            )
            .withColumn("current", coalesce(new, old))
            .select("customer_key", "current.*", merge_action.alias("merge_action"))
        )

    return rewrite_parquet(
        staged.sparkSession,
        dimension_path,
        DIM_CUSTOMERS_SCHEMA,
        f"{journal_root}/merged",
        upsert,
    )


def _derive_month_key() -> Column:
    return coalesce(floor(col("date_key") / 100), lit(UNKNOWN_MONTH_KEY)).cast(INTEGER)


def write_monthly_fact(
    fact_df: DataFrame, path: str, *, is_spread: bool = False
) -> None:
    """Overwrite the fact table at ``path``, partitioned by ``month_key=yyyyMM``.

    Rows are repartitioned round-robin, which balances even heavily duplicated data. Set ``is_spread``
    to skip that shuffle if the input is already evenly distributed. Each write task sorts its rows by
    month, so the task count scales with source size.
    """
    output_df = fact_df.select(*FACT_SCHEMA.names)
    with bounded_shuffles(output_df), bounded_scans(output_df.sparkSession):
        overwrite_parquet(
            (
                output_df if is_spread else _repartition_round_robin(output_df)
            ).withColumn(MONTH_KEY_COL, _derive_month_key()),
            path,
            partition_by=[MONTH_KEY_COL],
        )


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    return df.repartition(max(get_parallelism(df.sparkSession), tasks_for(df)))


def is_partitioned_by_month(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, f"{path}/{MONTH_KEY_COL}=*")) or exists(
        spark, f"{path}/_pending"
    )


def read_monthly_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table with its ``month_key`` column, which supports partition pruning."""
    return read_parquet(
        spark, path, extend_schema(FACT_SCHEMA, **{MONTH_KEY_COL: INTEGER})
    )


def merge_transactions(
    staged: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    fact_path: str,
    quarantine_path: str,
) -> list[int]:
    """Merge late-arriving and corrected transactions into the monthly fact table using :func:`replace_facts`."""
    changes_df = materialize(
        _validate_and_deduplicate(staged, TRANSACTIONS, quarantine_path), "changes"
    )
    return replace_facts(
        fact_path,
        [changes_df.select("transaction_id")],
        build_incremental_fact(changes_df, accounts, events),
    )


def exclude_outdated_facts(
    fact_df: DataFrame, outdated_key_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Drop fact rows that match any of ``outdated_key_dfs``. Only possible matches are shuffled."""
    candidates_df, unaffected_df = split_by_bloom_filter(fact_df, outdated_key_dfs)
    return unaffected_df.unionByName(_anti_join_all(candidates_df, outdated_key_dfs))


def _anti_join_all(fact_df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    for key_df in key_dfs:
        fact_df = fact_df.join(key_df, key_df.columns, "left_anti")
    return fact_df


def replace_facts(
    fact_path: str, outdated_key_dfs: Sequence[DataFrame], added_df: DataFrame
) -> list[int]:
    """Replace fact rows that match ``outdated_key_dfs`` with ``added_df`` and return the rewritten month keys.

    A month partition is rewritten only if its rows change, so an identical rerun writes nothing. New partitions
    are fully staged in the table's ``_pending`` folder before existing ones are modified. If a run fails after
    staging, the next run commits them first. Rows ruled out by the Bloom filter are copied without a shuffle.
    """
    spark = added_df.sparkSession
    _commit_pending_months(spark, fact_path)
    added_df = materialize(
        added_df.withColumn(MONTH_KEY_COL, _derive_month_key()), "gained"
    )
    target_df = read_monthly_fact(spark, fact_path)
    candidates_df, unaffected_df = split_by_bloom_filter(target_df, outdated_key_dfs)
    candidates_df = materialize(candidates_df, "suspects")
    removed_dfs = [
        _anti_join_all(candidates_df, outdated_key_dfs[:i]).join(
            key_df, key_df.columns, "left_semi"
        )
        for i, key_df in enumerate(outdated_key_dfs)
    ]

    changed_months = _find_changed_months(union_all(removed_dfs), added_df)
    if changed_months:
        merged_df = unaffected_df.unionByName(
            _repartition_round_robin(
                _anti_join_all(candidates_df, outdated_key_dfs).unionByName(added_df)
            )
        )
        write_monthly_fact(
            merged_df.filter(col(MONTH_KEY_COL).isin(changed_months)),
            f"{fact_path}/_pending/rows",
            is_spread=True,
        )
        overwrite_parquet(
            spark.range(1).select(explode(lit(changed_months)).alias(MONTH_KEY_COL)),
            f"{fact_path}/_pending/months",
        )
        _commit_pending_months(spark, fact_path)
    return changed_months


def _find_changed_months(removed_df: DataFrame, added_df: DataFrame) -> list[int]:
    """Return the months whose removed and added rows differ. Months are low-cardinality, so collecting is safe."""
    signed_df = union_all(
        [removed_df.withColumn("sign", lit(-1)), added_df.withColumn("sign", lit(1))]
    )
    diff_df = (
        signed_df.groupBy(*added_df.columns)
        .agg(F.sum("sign").alias("net"))
        .filter(col("net") != 0)
    )
    return sorted(
        row[MONTH_KEY_COL] for row in diff_df.select(MONTH_KEY_COL).distinct().collect()
    )


def _commit_pending_months(spark: SparkSession, fact_path: str) -> None:
    manifest_path = f"{fact_path}/_pending/months"
    data_path = f"{fact_path}/_pending/rows"
    pending_months = (
        read_parquet(spark, manifest_path, _MONTHS_SCHEMA).collect()
        if is_write_complete(spark, manifest_path)
        else []
    )
    if not pending_months:
        return
    writer = (
        read_monthly_fact(spark, data_path)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    with bounded_scans(spark):
        writer.partitionBy(MONTH_KEY_COL).parquet(fact_path)
    # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
    for (month,) in pending_months:
        if not exists(spark, f"{data_path}/{MONTH_KEY_COL}={month}"):
            overwrite_parquet(
                create_empty_df(spark, FACT_SCHEMA),
                f"{fact_path}/{MONTH_KEY_COL}={month}",
            )
    overwrite_parquet(create_empty_df(spark, _MONTHS_SCHEMA), manifest_path)
