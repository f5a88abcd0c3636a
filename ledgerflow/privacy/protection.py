"""One-way PII protection using masking and salted hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    mask,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

# Unicode character classes and their replacements. Spark's built-in `mask` is faster but skips caseless scripts.
_MASK_PATTERNS = ((r"[\p{L}\p{M}&&[^\p{Lu}]]", "x"), (r"\p{Lu}", "X"), (r"\p{Nd}", "n"))


def masked(text: Column) -> Column:
    """Mask letters and digits in any script, preserving other characters: ``Ab-7`` becomes ``Xx-n``."""
    masked_text = text
    for pattern, replacement in _MASK_PATTERNS:
        masked_text = regexp_replace(masked_text, pattern, replacement)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, mask(text)).otherwise(masked_text)


def salted_hash(text: Column, salt: str) -> Column:
    """Return the hex-encoded SHA-256 hash of ``salt`` followed by ``text``, or null for null input."""
    if not salt:
        raise ValueError(
            "a salt is required: unsalted digests of names and emails are easy to reverse"
        )
    return sha2(concat(lit(salt), text), 256)


def mask_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with their masked values."""
    return df.withColumns({name: masked(col(name)) for name in columns})


def hash_columns(df: DataFrame, columns: Iterable[str], salt: str) -> DataFrame:
    """Replace the given columns with deterministic salted hashes that still work as join and grouping keys."""
    return df.withColumns({name: salted_hash(col(name), salt) for name in columns})


def pseudonymise_customers(customers: DataFrame, salt: str) -> DataFrame:
    """Hash name and email, which reports use as grouping keys, and mask phone and address."""
    return mask_columns(
        hash_columns(customers, ["name", "email"], salt), ["phone", "address"]
    )
