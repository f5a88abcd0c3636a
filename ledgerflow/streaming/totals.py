"""Running totals that count each transaction id once, regardless of redeliveries or corrections.

Spark's streaming aggregations do not support retractions. These views therefore store the
deduplicated delivery for each id and apply each batch's changes to the totals as deltas.
A batch looks up only its own ids and the totals they affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    try_sum,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from ledgerflow.functions.tiers import DEFAULT_TIERS, HIGH_VALUE, Tiers, amount_category
from ledgerflow.functions.times import period_start
from ledgerflow.operators.rows import all_not_null, union_all
from ledgerflow.schemas import (
    COUNT,
    HIGH_PRECISION_DECIMAL,
    ID,
    TIMESTAMP,
    TEXT,
    extend_schema,
    record,
)
from ledgerflow.sources.storage import materialize
from ledgerflow.streaming.messages import EVENT_TIME_COL, get_accepted_payments
from ledgerflow.streaming.runtime import StreamingMaterializedView, MicroBatch
from ledgerflow.streaming.sinks import KeyedTable

# Sum the integer and fractional parts separately, so that a few extreme amounts cannot overflow a stored
# total and fail the stream.
_SUM_COLUMN_TYPES = {
    "payment_count": COUNT,
    "high_value_count": COUNT,
    "amount_count": COUNT,
    "units": DecimalType(38, 0),
    "fractions": HIGH_PRECISION_DECIMAL,
}


class _RunningTotals(StreamingMaterializedView):
    """Per-group totals that count only the delivery with the highest ``precedence`` for each transaction id."""

    def __init__(
        self, spark: SparkSession, root: str, group_schema: StructType, tiers: Tiers
    ):
        super().__init__(spark, root)
        self.tiers = tiers
        self._groups = group_schema.names
        counted_schema = extend_schema(
            group_schema,
            transaction_id=TEXT,
            precedence=ID,
            amount=HIGH_PRECISION_DECIMAL,
        )
        key_cols = ["transaction_id"]
        self._counted = KeyedTable(
            spark,
            f"{root}/counted",
            counted_schema,
            key_cols,
            ["precedence"],
            lookup_by=key_cols,
        )
        totals_schema = extend_schema(group_schema, **_SUM_COLUMN_TYPES, revision=COUNT)
        self._totals = KeyedTable(
            spark,
            f"{root}/totals",
            totals_schema,
            self._groups,
            ["revision"],
            lookup_by=self._groups,
        )

    def store(self, batch: MicroBatch) -> None:
        changes_df = materialize(
            self._counted.changes(
                batch.name, self._counted.upsert(batch.name, batch.rows)
            ),
            "moves",
        )
        previous_totals_df = self._totals.read(
            changes_df.select(*self._groups), without=batch.name
        )
        revision = coalesce(F.max("revision") + 1, lit(0)).alias("revision")
        updated_totals_df = (
            union_all(
                [
                    previous_totals_df,
                    changes_df.select(*self._groups, *self._signed_terms()),
                ]
            )
            .groupBy(*self._groups)
            .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES], revision)
        )
        self._totals.put(batch.name, updated_totals_df)

    def _signed_terms(self) -> list[Column]:
        amount = col("amount")
        is_added = col("sign") > 0
        terms = {
            "payment_count": lit(1),
            "high_value_count": amount_category(amount, self.tiers) == HIGH_VALUE,
            "amount_count": amount.isNotNull(),
            "units": amount - amount % 1,
            "fractions": amount % 1,
        }
        typed_terms = {
            name: term.cast(_SUM_COLUMN_TYPES[name]) for name, term in terms.items()
        }
        return [
            when(is_added, term).otherwise(-term).alias(name)
            for name, term in typed_terms.items()
        ]

    def _current_totals(self) -> DataFrame:
        """Return totals for groups with payments. A total is null if all amounts are null or it overflows (1e20 or more)."""
        amount_part = explode(
            array(col("units").try_cast(HIGH_PRECISION_DECIMAL), "fractions")
        ).alias("part")
        has_valid_total = (F.max("amount_count") > 0) & (count("part") == 2)
        return (
            self._totals.read()
            .filter(col("payment_count") > 0)
            .select("*", amount_part)
            .groupBy(*self._groups, "payment_count", "high_value_count")
            .agg(when(has_valid_total, try_sum("part")).alias("total_amount"))
        )


class TierTotals(_RunningTotals):
    """Payment count and sum per merchant, currency and tier, using the latest delivery of each transaction."""

    def __init__(self, spark: SparkSession, root: str, tiers: Tiers = DEFAULT_TIERS):
        super().__init__(
            spark,
            root,
            record(merchant=TEXT, currency=TEXT, transaction_category=TEXT),
            tiers,
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        derived_cols = {
            "transaction_category": amount_category(col("amount"), self.tiers),
            "precedence": col("seq"),
        }
        return (
            get_accepted_payments(deliveries)
            .withColumns(derived_cols)
            .select(*self._counted.schema.names)
        )

    def read(self) -> DataFrame:
        return self._current_totals().drop("high_value_count")


class HourlyVolume(_RunningTotals):
    """Payment count and sum per UTC event-time hour and currency, using the first delivery of each transaction."""

    def __init__(self, spark: SparkSession, root: str, tiers: Tiers = DEFAULT_TIERS):
        super().__init__(
            spark, root, record(window_start=TIMESTAMP, currency=TEXT), tiers
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        window_start = timestamp_micros(
            period_start(unix_micros(EVENT_TIME_COL), timedelta(hours=1))
        )
        derived_cols = {"window_start": window_start, "precedence": -1 - col("seq")}
        return (
            get_accepted_payments(deliveries)
            .withColumns(derived_cols)
            .select(*self._counted.schema.names)
        )

    def read(self) -> DataFrame:
        return self._current_totals().filter(all_not_null("window_start"))
