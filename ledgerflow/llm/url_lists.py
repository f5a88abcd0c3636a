"""Point-in-time filtering of web captures against a URL blocklist.

The blocklist is a change log of ``(pattern, action, listed_at)`` entries. A pattern is a domain, which also
matches its subdomains, with an optional path prefix. The action is ``block``, ``allow`` (an exception to a
broader block) or ``remove``. The log is converted to validity intervals, and each capture is joined to the
intervals that contain its fetch time, using only native equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from ledgerflow.functions.binding import let
from ledgerflow.functions.times import epoch_micros
from ledgerflow.llm.columns import pack_row_struct, integer_divide, unpack_row_struct
from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.windows import lag, lead, add_window_measures
from ledgerflow.schemas import TIMESTAMP_NTZ, TIMESTAMP
from ledgerflow.sources.storage import materialize, materialize_with_metrics

VERDICT_COLUMNS = ("host", "matched_pattern", "action", "listed_at", "blocked")

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
_ACTIONS = ["remove", "allow", "block"]
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_DAY_MICROSECONDS = 86_400_000_000


def _extract_host(url: Column) -> Column:
    """Extract the lowercase host without credentials, port or leading and trailing dots. Null if missing."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _labels(url: Column) -> Column:
    """Split the host into domain labels. An IP address is a single label, since it has no parent domain."""
    return let(
        _extract_host(url),
        lambda host: when(host.rlike("^[0-9.]+$"), array(host)).otherwise(
            split(host, r"\.")
        ),
    )


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch microseconds. Dates and timestamps without a time zone are treated as UTC."""
    has_timezone = df.schema[col_name].dataType == TIMESTAMP
    return (
        unix_micros(col_name)
        if has_timezone
        else epoch_micros(col(col_name).cast(TIMESTAMP_NTZ))
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``(pattern, action, listed_at, valid_from, valid_to)``, with both bounds in epoch microseconds.

    Intervals are half-open and end when the pattern's action next changes (null if it never does). Entries that
    repeat the current action do not start a new interval. Those without a host, time or known action are ignored.
    """
    raw_pattern = col("pattern")
    valid_entries = entries.filter(
        _extract_host(raw_pattern).isNotNull()
        & col("action").isin(_ACTIONS)
        & all_not_null("listed_at")
    ).select(
        _build_pattern(_labels(raw_pattern), _extract_path_segments(raw_pattern)).alias(
            "pattern"
        ),
        "action",
        "listed_at",
        _to_epoch_micros(entries, "listed_at").alias("valid_from"),
    )
    effective_action = max_by(
        "action", array_position(lit(_ACTIONS), col("action"))
    ).alias("action")
    states = materialize(
        valid_entries.groupBy("pattern", "listed_at", "valid_from").agg(
            effective_action
        ),
        "list-states",
    )
    with_previous = add_window_measures(
        states, ["pattern"], ["valid_from"], before=lag(col("action"))
    )
    changes = materialize(
        with_previous.filter(~col("action").eqNullSafe(col("before"))), "list-changes"
    )
    intervals = add_window_measures(
        changes, ["pattern"], ["valid_from"], valid_to=lead(col("valid_from"))
    )
    return intervals.select("pattern", "action", "listed_at", "valid_from", "valid_to")


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Generate every pattern that matches the URL, up to the blocklist's maximum domain and path depth."""

    def build_candidates(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_domain_patterns(label_count: Column) -> Column:
            domain = F.slice(labels, -label_count, label_count)
            return transform(
                path_depths,
                lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
            )

        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return when(
            labels.isNotNull(), flatten(transform(label_counts, build_domain_patterns))
        )

    return let(
        struct(
            _labels(url).alias("labels"), _extract_path_segments(url).alias("segments")
        ),
        build_candidates,
    )


def _explode_intervals_by_day(intervals: DataFrame, probe_days: DataFrame) -> DataFrame:
    """Emit each interval for its start ``day`` and for each later day in ``probe_days`` that it extends into.

    Using the day as a join key limits each capture to that day's intervals, however long the pattern's
    history is. The window holds at most two rows per pattern and day.
    """
    by_start_day = intervals.withColumn(
        "day", integer_divide(col("valid_from"), _DAY_MICROSECONDS)
    )
    interval = struct("valid_from", "valid_to", "action", "listed_at")
    latest_per_day = by_start_day.groupBy("pattern", "day").agg(
        F.max(interval).alias("last")
    )
    prior_days_window = (
        Window.partitionBy("pattern")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        latest_per_day.unionByName(probe_days, allowMissingColumns=True)
        .withColumn("carried", F.max("last").over(prior_days_window))
        .filter(col("last").isNull() & all_not_null("carried"))
    )
    return by_start_day.unionByName(
        forward_filled.select("pattern", "day", "carried.*")
    ).filter(col("action") != "remove")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Check each capture (``url``, ``fetched_at``) against the blocklist as of its fetch time.

    The most specific active pattern applies: longest domain first, then longest path. All rows are kept,
    including duplicates. Adds ``host``, ``blocked`` and the matched entry's ``matched_pattern``, ``action``
    and ``listed_at``, replacing any existing columns with these names. Captures without a host or a fetch
    time never match, and unmatched captures are not blocked.
    """
    url = col("url")
    pattern = col("pattern")
    fetch_time = col("at")
    label_count = size(_labels(pattern))
    segment_count = size(_extract_path_segments(pattern))
    intervals, max_depths = materialize_with_metrics(
        validity_intervals(entries),
        "list-intervals",
        labels=F.max(label_count),
        segments=F.max(segment_count),
    )
    packed_captures = captures.select(
        pack_row_struct(captures, VERDICT_COLUMNS),
        url,
        _to_epoch_micros(captures, "fetched_at").alias("at"),
    )
    candidate_patterns = _covering_patterns(
        url, max_depths["labels"] or 1, max_depths["segments"] or 0
    )
    probes = packed_captures.filter(all_not_null("url", "at")).select(
        url,
        fetch_time,
        integer_divide(fetch_time, _DAY_MICROSECONDS).alias("day"),
        explode(candidate_patterns).alias("pattern"),
    )
    # Materialize this side so it reaches the join through a plain shuffle, where Spark can split skewed partitions.
    daily_intervals = materialize(
        _explode_intervals_by_day(
            intervals, probes.select("pattern", "day").distinct()
        ),
        "list-days",
    )
    active_matches = probes.join(daily_intervals, ["pattern", "day"]).filter(
        (col("valid_from") <= fetch_time)
        & (col("valid_to").isNull() | (fetch_time < col("valid_to")))
    )
    entry = struct(pattern.alias("matched_pattern"), "action", "listed_at")
    best_matches = active_matches.groupBy("url", "at").agg(
        max_by(entry, struct(label_count, segment_count)).alias("entry")
    )
    joined = packed_captures.join(
        materialize(best_matches.select("url", "at", "entry.*"), "url-verdicts"),
        ["url", "at"],
        "left",
    )
    verdict = {"host": _extract_host(url), "blocked": col("action").eqNullSafe("block")}
    return unpack_row_struct(joined.withColumns(verdict), VERDICT_COLUMNS)
