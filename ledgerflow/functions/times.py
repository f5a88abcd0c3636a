"""Date and time expressions that are independent of the session time zone.

``clock_time`` arguments are ``timestamp_ntz`` values in UTC; ``instant`` arguments are ``timestamp`` values.
Spark casts between the two using the session time zone, which shifts times that fall in a daylight-saving
gap, so these expressions use offsets from the epoch instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    pmod,
    struct,
    to_csv,
    trunc,
    unix_micros,
    when,
    year,
)

from ledgerflow.schemas import TIMESTAMP_NTZ, DATE, TIMESTAMP

# JSON and CSV writer options for UTC timestamps with microsecond precision and no zone suffix.
ISO_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(\.\d{1,6})?"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def transaction_date(clock_time: Column) -> Column:
    """Return the date of a ``timestamp_ntz``."""
    return clock_time.cast(DATE)


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer, the join key between the fact table and the date dimension."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_parts(day: Column) -> list[Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns."""
    return [
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
    ]


def year_of_key(key: Column) -> Column:
    """Extract the year from a ``yyyyMMdd`` date key."""
    return floor(key / 10000).cast("int")


def month_of_key(key: Column) -> Column:
    """Return the first day of the month for a ``yyyyMMdd`` date key."""
    return make_date(
        year_of_key(key), pmod(floor(key / 100), lit(100)).cast("int"), lit(1)
    )


def month_start(clock_time: Column) -> Column:
    """Return the first day of the month for a ``timestamp_ntz``."""
    return trunc(transaction_date(clock_time), "month")


def epoch_micros(clock_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the epoch."""
    return call_function("div", clock_time - expr(_EPOCH), expr(_MICROSECOND))


def utc_clock_time(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def iso_text(instant: Column) -> Column:
    """Format a ``timestamp`` as ISO-8601 in UTC, with microsecond precision and no zone suffix."""
    return to_csv(struct(instant), ISO_FORMATS)


def hour_start(clock_time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return transaction_date(clock_time).cast(TIMESTAMP_NTZ) + make_dt_interval(
        hours=hour(clock_time)
    )


def period_start(time_micros: Column, interval: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``interval``."""
    return time_micros - pmod(time_micros, lit(to_micros(interval)))


def parse_plain_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a ``timestamp_ntz``. Return null for other formats or invalid times.

    A ``T`` separator and surrounding spaces are also accepted.
    """
    return when(
        text.rlike(rf"\A *{_DATE}[ T]{_TIME} *\z"), text.try_cast(TIMESTAMP_NTZ)
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for other formats or invalid times."""
    local_pattern = rf"\A{_DATE}T{_TIME}"
    with_offset = when(text.rlike(rf"{local_pattern}\z"), concat(text, lit("Z")))
    return with_offset.when(
        text.rlike(rf"{local_pattern}(Z|[+-]\d\d:\d\d)\z"), text
    ).try_cast(TIMESTAMP)
