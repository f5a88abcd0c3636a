"""Let bindings for column expressions, and array functions that use them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_PREFIX_SUM_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if many branches or array elements reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so long arrays are scanned in chunks, each offset by the preceding chunks' total.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_CHUNK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(chunk_totals, lit(0)), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    scan(chunk, offset), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_chunks), scan_chunks)
