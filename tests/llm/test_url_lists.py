"""Tests for the point-in-time URL filter against a per-capture replay of the list. All sites are synthetic."""

import random
from datetime import timezone

from pyspark.sql.functions import col, lit

from ledgerflow.llm.url_lists import filter_urls, validity_intervals
from tests.llm.support import uses_python_udf
from tests.support import T0, after, create_df, rows

URL_LIST_SCHEMA = "pattern string, action string, listed_at timestamp_ntz"


def create_captures_df(spark, captures, timestamp_type="timestamp_ntz"):
    return create_df(
        spark,
        f"id int, url string, fetched_at {timestamp_type}",
        [(n, *row) for n, row in enumerate(captures)],
    )


def blocked(spark, captures, entries, timestamp_type="timestamp_ntz"):
    result_df = filter_urls(
        create_captures_df(spark, captures, timestamp_type),
        create_df(spark, URL_LIST_SCHEMA, entries),
    )
    return [is_blocked for _, is_blocked in rows(result_df, "id", "blocked")]


def is_blocked_reference(host, path, fetched_at, entries):
    sorted_entries = sorted(
        entries,
        key=lambda entry: (entry[3], ["remove", "allow", "block"].index(entry[2])),
    )
    latest_actions = {
        (domain, path_prefix): action
        for domain, path_prefix, action, listed_at in sorted_entries
        if listed_at <= fetched_at
    }
    matching_rules = [
        (len(domain), len(path_prefix), action)
        for (domain, path_prefix), action in latest_actions.items()
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{path_prefix}/")
    ]
    return bool(matching_rules) and max(matching_rules)[2] == "block"


def test_filter_matches_reference_replay(spark, eager_splitting):
    rng = random.Random(0)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "ba.test", "test"]
    paths = ["", "/x", "/x/y", "/xy"]

    def sample_host_and_path():
        return rng.choice(hosts), rng.choice(paths)

    def sample_timestamp():
        return after(hours=6 * rng.randrange(-40, 40))

    entries = [
        (
            *sample_host_and_path(),
            rng.choice(["block", "allow", "remove"]),
            sample_timestamp(),
        )
        for _ in range(200)
    ]
    captures = [(*sample_host_and_path(), sample_timestamp()) for _ in range(600)]
    entry_rows = [
        (host + path, action, listed_at) for host, path, action, listed_at in entries
    ]
    actual = blocked(
        spark,
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        entry_rows,
    )
    assert actual == [is_blocked_reference(*capture, entries) for capture in captures]


def test_validity_intervals_end_at_next_action_change(spark):
    actions = ["block", "block", "remove", "block"]
    entries_df = create_df(
        spark,
        URL_LIST_SCHEMA,
        [("A.test/", action, after(seconds=n)) for n, action in enumerate(actions)],
    )
    intervals = rows(
        validity_intervals(entries_df),
        "listed_at",
        "pattern",
        col("valid_to") - col("valid_from"),
    )
    assert intervals == [
        (T0, "a.test", 2e6),
        (after(seconds=2), "a.test", 1e6),
        (after(seconds=3), "a.test", None),
    ]


def test_urls_are_normalised(spark):
    cases = {
        "HTTP://name@WWW.Bad.test.:8080/a?b#c": True,
        " bad.test": True,
        f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}": True,
        "http://bad.test@good.test/bad.test": False,
        "http://good.test//ads/banner": True,
        "http://good.test/?to=/ads": False,
        "http://192.0.2.1/": False,
        "http://[2001:db8::1]:80/": True,
    }
    entries = [
        (pattern, "block", T0)
        for pattern in ("bad.test", "https://good.test/ads/", "2.1", "[2001:DB8::1]")
    ]
    assert blocked(spark, [(url, T0) for url in cases], entries) == list(cases.values())


def test_timestamp_and_timestamp_ntz_are_compared_in_utc(spark):
    captures = [
        ("a.test", after(microseconds=offset).replace(tzinfo=timezone.utc))
        for offset in (-1, 0)
    ]
    assert blocked(spark, captures, [("a.test", "block", T0)], "timestamp") == [
        False,
        True,
    ]


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    entries = [
        (None, "block", T0),
        ("", "block", T0),
        ("b.test", None, T0),
        ("b.test", "block", None),
    ]
    entries += [("a.test", "block", T0)] * 2
    captures = [
        ("a.test", T0),
        ("a.test", T0),
        ("a.test", None),
        (None, T0),
        ("", T0),
        ("b.test", T0),
    ]
    captures_df = create_captures_df(spark, captures).withColumns(
        {name: lit("own") for name in ("at", "pattern", "blocked")}
    )
    result_df = filter_urls(
        captures_df,
        create_df(spark, URL_LIST_SCHEMA, entries).withColumn("valid_from", lit("x")),
    )
    assert rows(result_df, "id", "at", "pattern", "blocked") == [
        (n, "own", "own", n < 2) for n in range(6)
    ]
    assert not uses_python_udf(result_df)


def test_handles_empty_input(spark):
    assert blocked(spark, [("a.test", T0)], []) == [False]
    assert blocked(spark, [], [("a.test", "block", T0)]) == []
