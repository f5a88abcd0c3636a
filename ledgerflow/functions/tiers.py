"""Classification of payments into value tiers."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from operator import ge, gt

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Tier labels as written to storage.
HIGH_VALUE = "high_value"
MEDIUM_VALUE = "medium_value"
STANDARD_VALUE = "standard_value"


@dataclass(frozen=True)
class Tiers:
    """Lower bounds for the high and medium value tiers, exclusive unless ``inclusive`` is set."""

    high: int | Decimal = 10000
    medium: int | Decimal = 500
    inclusive: bool = False

    def __post_init__(self) -> None:
        if self.medium > self.high:
            raise ValueError(
                f"the medium threshold {self.medium} lies above the high one, {self.high}"
            )


DEFAULT_TIERS = Tiers()


def default_amount(amount: Column) -> Column:
    """Return the amount used for tiering, replacing null with 0."""
    return coalesce(amount, lit(0))


def amount_category(amount: Column, tiers: Tiers = DEFAULT_TIERS) -> Column:
    """Return the value tier for an amount, regardless of currency."""
    meets_threshold = ge if tiers.inclusive else gt
    value = default_amount(amount)
    return (
        when(meets_threshold(value, tiers.high), HIGH_VALUE)
        .when(meets_threshold(value, tiers.medium), MEDIUM_VALUE)
        .otherwise(STANDARD_VALUE)
    )
