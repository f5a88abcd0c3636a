"""Normalisation of user-entered text for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim


def normalise_text(text: Column) -> Column:
    """Lowercase and trim text, since variants of a value usually differ in case or surrounding spaces."""
    return lower(trim(text))
