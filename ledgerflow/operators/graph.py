"""Graph operators over *memberships*: rows that associate an integer ``node`` with a ``link``.

Nodes that share a link, such as an email or an IP address, are neighbours. Neighbour pairs are never
enumerated, so the cost of a link is linear in its rows, even if millions of nodes share it. Every step
is materialized to shared storage, which truncates lineage and tolerates executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ledgerflow.operators.rows import all_not_null
from ledgerflow.operators.skew import HotKeys, skew_join
from ledgerflow.sources.files import overwrite_parquet
from ledgerflow.sources.storage import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
)

_POINTER_JUMP_STEPS = 3


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has a neighbour.

    ``component`` is the ID of a representative node in the component. Each iteration contracts the
    graph by merging neighbouring nodes, so the number of iterations is logarithmic in the size of
    the largest component, even if it is one long chain.
    """
    path = f"{create_scratch_folder(memberships.sparkSession, 'components')}/rows"
    with scratch_scope():
        memberships = materialize(_filter_valid_memberships(memberships), "memberships")
        hubs = memberships.groupBy("link").agg(
            F.min("node").alias("other"), F.max("node").alias("_last")
        )
        star_edges = skew_join(
            memberships, hubs.filter(col("other") != col("_last")), "link"
        )
        return overwrite_parquet(connected_components_from_edges(star_edges), path)


def connected_components_from_edges(raw_edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, for ``(node, other)`` edges. The result uses the caller's scratch scope."""
    edges, edge_count = materialize_with_count(_deduplicate_edges(raw_edges), "edges")
    contractions = []
    while edge_count:
        contractions.append(_contract_edges(edges, seed=len(contractions)))
        edges, edge_count = materialize_with_count(
            _edges_after(edges, contractions[-1]), "edges"
        )

    components = edges.toDF("node", "component").limit(0)
    for contraction in reversed(contractions):
        components = contraction.join(
            components.toDF("merged", "component"), "merged", "left"
        ).select("node", coalesce("component", "merged").alias("component"))
    return components


def _filter_valid_memberships(memberships: DataFrame) -> DataFrame:
    return memberships.select("node", "link").filter(all_not_null("node", "link"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("node") != col("other"))
    return (
        without_self_loops.select(least("node", "other"), greatest("node", "other"))
        .toDF("node", "other")
        .distinct()
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, merged)``, mapping each node to the nearby node it is contracted into.

    Every node points to its neighbour with the lowest seeded hash. Following the pointers quickly reaches
    a two-node cycle, whose smaller node becomes the representative of all nodes that lead to it.
    """
    symmetric_edges = edges.union(edges.select("other", "node"))
    min_hash_neighbour = min_by("other", xxhash64(lit(seed), "other"))
    pointers = materialize(
        symmetric_edges.groupBy("node").agg(min_hash_neighbour.alias("ahead")),
        "pointers",
    )
    walks = pointers
    for _ in range(_POINTER_JUMP_STEPS):
        walks = walks.select("node", col("ahead").alias("at")).join(
            pointers.toDF("at", "ahead"), "at"
        )
    return materialize(
        walks.select("node", least("at", "ahead").alias("merged")), "mergers"
    )


def _edges_after(edges: DataFrame, merger: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = (
            edges.join(merger.toDF(endpoint, "merged"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    return _deduplicate_edges(edges)


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, origin, hops)`` for every node reachable from a ``node`` in ``sources``.

    ``hops`` is the shortest distance from any source, and ``origin`` is the smallest source at that
    distance. Uses multi-source breadth-first search. Each hop removes the traversed links and visited
    nodes, so the next one reads only unvisited memberships.
    """
    spark = memberships.sparkSession
    folder = create_scratch_folder(spark, "distances")
    reached = sources.select("node", col("node").alias("origin"))
    with scratch_scope():
        unvisited = materialize(
            _filter_valid_memberships(memberships).distinct(), "memberships"
        )
        hot_links = HotKeys.find(unvisited, "link")
        for hops in count():
            observation = Observation()
            nearest_sources = _get_min_source(reached, "node").observe(
                observation, F.count("*").alias("nodes")
            )
            frontier = overwrite_parquet(nearest_sources, f"{folder}/hops={hops}")
            if not observation.get["nodes"]:
                break
            reached, unvisited = _hop(frontier, unvisited, hot_links)
    return spark.read.schema("node bigint, origin bigint, hops int").parquet(folder)


def _get_min_source(rows: DataFrame, group_col: str) -> DataFrame:
    return rows.groupBy(group_col).agg(F.min("origin").alias("origin"))


def _hop(
    frontier: DataFrame, memberships: DataFrame, hot_links: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split non-frontier memberships into those sharing a link with the frontier (with ``origin``) and the rest."""
    frontier_links = _get_min_source(memberships.join(frontier, "node"), "link")
    remaining = memberships.join(frontier, "node", "left_anti")
    joined = materialize(
        skew_join(remaining, frontier_links, "link", "left", hot_links), "memberships"
    )
    return joined.filter(all_not_null("origin")), joined.filter(
        col("origin").isNull()
    ).drop("origin")
