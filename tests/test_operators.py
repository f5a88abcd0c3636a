"""Test that skew-safe operators match their standard equivalents and distribute hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from ledgerflow.operators import graph, windows
from ledgerflow.operators.rows import get_latest_per_key
from ledgerflow.operators.skew import HotKeys, skew_join
from tests.support import create_df, get_max_task_share, rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_skewed_df(spark):
    ids = spark.range(300_000, numPartitions=16)
    return ids.withColumn("key", when(col("id") % 3 == 0, 7).otherwise(col("id")))


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_matches_standard_join(spark, eager_splitting, how):
    keys = (
        ["hot"] * 40
        + [None] * 20
        + ["hot, no partner"] * 20
        + ["rare", "rare, no partner"]
    )
    skewed_df = create_df(
        spark, "key string, x int", [(key, n % 3) for n, key in enumerate(keys)]
    ).repartition(5)
    lookup_df = create_df(
        spark,
        "key string, y int",
        [("hot", 1), ("hot", 2), ("rare", 3), ("alone", 4), (None, 5)],
    )
    assert set(HotKeys.find(skewed_df, "key").values) == {
        "hot",
        None,
        "hot, no partner",
    }
    assert rows(skew_join(skewed_df, lookup_df, "key", how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_distributes_hot_key_across_tasks(spark, how):
    with settings(spark, MANY_PARTITIONS_CONF):
        skewed_df = create_skewed_df(spark)
        lookup_df = spark.range(300_000).toDF("key")
        assert get_max_task_share(skewed_df.join(lookup_df, "key", how)) > 0.25
        assert get_max_task_share(skew_join(skewed_df, lookup_df, "key", how)) < 0.12


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
def test_skew_safe_windows_match_standard_windows(spark, eager_splitting, keys):
    choice = random.Random(len(keys)).choice
    records = [
        (
            n,
            choice([None, 1, 1, 1, n]),
            choice([None, "x"]),
            choice(range(-3, 4)),
            choice([None, n]),
        )
        for n in range(900)
    ]
    df = create_df(spark, "id bigint, a int, b string, at int, value int", records)
    value = col("value")
    actual_df = windows.add_window_measures(
        df,
        keys,
        ["at", "id"],
        number=windows.row_number(),
        size=windows.group_size(),
        total=windows.running_sum(value),
        before=windows.lag(value),
        following=windows.lead(value),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("at", "id")
    expected_df = df.select(
        "*",
        row_number().over(ordered_window),
        count("*").over(partition_window),
        coalesce(F.sum(value).over(ordered_window), lit(0)),
        lag(value).over(ordered_window),
        lead(value).over(ordered_window),
    )
    assert rows(actual_df) == rows(expected_df)


def test_skew_safe_windows_distribute_hot_key_across_tasks(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered = windows.add_window_measures(
            create_skewed_df(spark), ["key"], ["id"], number=windows.row_number()
        )
        assert get_max_task_share(numbered.filter("number > 0")) < 0.2
        assert numbered.agg(F.max("number")).first()[0] == 100_001


def test_latest_per_key_returns_entire_latest_row_including_nulls(spark):
    versions = create_df(
        spark,
        "key int, version int, value string",
        [(1, 2, None), (1, 1, "old"), (None, 1, "kept")],
    )
    assert rows(get_latest_per_key(versions, ["key"], ["version"])) == [
        (None, 1, "kept"),
        (1, 2, None),
    ]


def generate_membership_graph():
    """Return (node, link) pairs with a long shuffled chain, a hub, small random groups, an isolated node and nulls."""
    rng = random.Random(5)
    chain = rng.sample(range(400), 400)
    records = [
        (node, f"chain{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    records += [(node, "hub") for node in range(1000, 1200)] * 2
    records += [
        (-rng.randint(1, 150), f"link{rng.randint(1, 150)}") for _ in range(170)
    ]
    return [*records, (2**40, "alone"), (7, None), (1000, None), (None, "hub")]


def compute_hop_distances(source, records):
    nodes_by_link = defaultdict(set)
    for node, link in records:
        if node is not None and link is not None:
            nodes_by_link[link].add(node)
    hops, frontier = {}, {source}
    while frontier:
        hops.update(dict.fromkeys(frontier, max(hops.values(), default=-1) + 1))
        frontier = {
            node
            for group in nodes_by_link.values()
            if group & frontier
            for node in group
        } - hops.keys()
    return hops


def test_connected_components_match_bfs(spark, eager_splitting):
    records = generate_membership_graph()
    components = defaultdict(set)
    for node, component in rows(
        graph.connected_components(
            create_df(spark, "node bigint, link string", records)
        )
    ):
        components[component].add(node)

    assert all(
        nodes == compute_hop_distances(component, records).keys()
        for component, nodes in components.items()
    )
    unassigned_nodes = {node for node, _ in records} - set().union(*components.values())
    assert all(
        len(compute_hop_distances(node, records)) == 1 for node in unassigned_nodes
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    calls = []
    original_edges_after = graph._edges_after
    monkeypatch.setattr(
        graph,
        "_edges_after",
        lambda *args: calls.append(args) or original_edges_after(*args),
    )
    chain = spark.range(5000).select(
        col("id").alias("node"), explode(array("id", col("id") + 1)).alias("link")
    )
    assert [
        size
        for _, size in rows(
            graph.connected_components(chain).groupBy("component").count()
        )
    ] == [5000]
    assert len(calls) <= 9


def test_nearest_sources_match_bfs_from_each_source(spark, eager_splitting):
    records = [(node, f"step{node + offset}") for node in range(7) for offset in (0, 1)]
    records += [(node, "hub") for node in (3, *range(20, 40))] + [
        (25, f"own{n}") for n in range(20)
    ]
    records += [(50, "own3"), (60, "apart"), (61, "apart")]
    sources = [6, 0, 99]
    expected = {}
    for source in sources:
        for node, hops in compute_hop_distances(source, records).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))

    memberships = create_df(spark, "node bigint, link string", records)
    actual_df = graph.find_nearest_sources(
        memberships, create_df(spark, "node bigint", [(node,) for node in sources * 2])
    )
    assert rows(actual_df, "node", "hops", "origin") == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_bfs_input_shrinks_with_each_hop(spark, monkeypatch):
    row_counts, original_hop = [], graph._hop
    monkeypatch.setattr(
        graph,
        "_hop",
        lambda *args: row_counts.append(args[1].count()) or original_hop(*args),
    )
    chain = create_df(
        spark,
        "node bigint, link bigint",
        [(node, node + offset) for node in range(4) for offset in (0, 1)],
    )
    assert graph.find_nearest_sources(chain, chain.filter("node = 0")).count() == 4
    assert row_counts == [8, 5, 3, 1]
