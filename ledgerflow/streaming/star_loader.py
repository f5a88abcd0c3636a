"""Incrementally load streaming bank transactions into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.rows import cached
from ledgerflow.plans.star import (
    DIM_DATES_SCHEMA,
    EVENT_COLUMNS,
    FACT_SCHEMA,
    build_date_dimension,
    build_incremental_fact,
)
from ledgerflow.sources.clustering import ClusteringSpec
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.streaming.runtime import StreamingMaterializedView, MicroBatch
from ledgerflow.streaming.sinks import AppendTable


class _ClusteredLookupTable:
    """A table snapshot clustered by a lookup key, so that each batch reads only the pages containing its keys."""

    def __init__(self, rows: DataFrame, key: str):
        self._clustering = ClusteringSpec(rows.schema, [key])
        self._path = f"{create_scratch_folder(rows.sparkSession, 'lookup')}/rows"
        self._clustering.overwrite(rows, self._path)

    def near(self, keys_df: DataFrame) -> DataFrame:
        return self._clustering.read_near(keys_df.sparkSession, [self._path], keys_df)


class StarLoader(StreamingMaterializedView):
    """Appends each batch's fact rows and new date dimension rows exactly once.

    Runs the batch job's transformations against snapshots of ``accounts`` and ``events`` taken when the
    loader is created, so the tables always match a full rebuild over the transactions received so far.
    """

    def __init__(
        self, spark: SparkSession, root: str, accounts: DataFrame, events: DataFrame
    ):
        super().__init__(spark, root)
        self._accounts = _ClusteredLookupTable(
            accounts.select("account_id", "customer_id"), "account_id"
        )
        self._events = _ClusteredLookupTable(
            events.select(*EVENT_COLUMNS), "transaction_id"
        )
        self._facts = AppendTable(spark, f"{root}/fact_transactions", FACT_SCHEMA)
        self._dates = AppendTable(spark, f"{root}/dim_dates", DIM_DATES_SCHEMA)

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return transactions

    def store(self, batch: MicroBatch) -> None:
        # Write the date dimension first, so that readers never see a fact row referencing a missing date.
        new_dates_df = build_date_dimension(batch.rows).subtract(
            self._dates.read(without=batch.name)
        )
        with cached(new_dates_df):
            if new_dates_df.count():
                self._dates.put(batch.name, new_dates_df.hint("rebalance"))
        accounts = self._accounts.near(batch.rows)
        events = self._events.near(batch.rows)
        self._facts.put(
            batch.name, build_incremental_fact(batch.rows, accounts, events)
        )

    def read(self) -> DataFrame:
        return self._facts.read()

    def dates(self) -> DataFrame:
        return self._dates.read()
