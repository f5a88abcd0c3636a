"""Near-duplicate document detection using an inverted index over bottom-k MinHash sketches.

1. Deduplicate documents with identical shingle sets.
2. Apply prefix filtering. Near-duplicates share most of their sketch values, so they must share one of each
   sketch's rarest. Only those are indexed, which keeps widely quoted passages out of most posting lists.
3. Compare each posting list's members with one *pivot*, estimating similarity from the union sketch and
   verifying it on the full shingle sets. This resolves a duplicate group of any size in linear time.
4. If a posting list is still not connected, compare its unresolved members with the rest of the list in
   tiles of bounded size. No match is lost, and only edges that add connectivity are emitted.
5. Compute the connected components of the edges to get the duplicate groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby, product
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_row_struct,
    null_to_empty,
    unpack_row_struct,
)
from ledgerflow.llm.shingles import Document, SimilaritySettings
from ledgerflow.llm.tasks import map_rows, run_step
from ledgerflow.operators.graph import connected_components_from_edges
from ledgerflow.operators.rows import all_not_null, union_all
from ledgerflow.sources.storage import materialize, materialize_with_metrics

_EDGE_SCHEMA = "doc_id long, other long"
# Approximate shingles per tile side. Each document counts as at least 1,000, which also limits documents per side.
_TILE_SHINGLES = 256_000
_MIN_LOAD = 1000
_MAX_REMAINING_RATIO = 0.75


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = similarity.sorted_hashes(text)
            yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes), hashes[
                : similarity.sketch_size
            ].copy()

    return map_rows(
        texts,
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, sketch array<long>",
    )


def _find_candidates(
    shingle_sets: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the distinct shingle sets that share enough sketch values to have a match, with their texts.

    ``listed`` holds the prefix values to index. Values unique to one sketch are the rarest, so they count toward
    the prefix length without producing postings. ``centrality`` is high when a document's values are widely shared.
    """
    postings = shingle_sets.select("doc_id", explode("sketch").alias("value"))
    shared_values = materialize(
        postings.groupBy("value").count().filter("count > 1"), "shared-values"
    )
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"].alias(
        "shared"
    )
    ranked = (
        postings.join(shared_values, "value")
        .groupBy("doc_id")
        .agg(rarest_first, F.sum("count").alias("centrality"))
    )

    min_overlap = ceil(
        size("sketch") * similarity.least_matches / similarity.sketch_size
    )
    slack = (size("shared") - min_overlap).cast("int")
    load = greatest("n_shingles", lit(_MIN_LOAD)).alias("load")
    prefix = F.slice("shared", 1, slack + 1).alias("listed")
    candidates = (
        shingle_sets.join(ranked, "doc_id")
        .filter(slack >= 0)
        .select("doc_id", "centrality", load, prefix, "sketch")
    )
    return materialize(candidates, "hopeful").join(texts, "doc_id").distinct()


def _verify_pivot_edges(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (pivot_id, centrality, *pivot_content), members in groupby(
            rows, key=itemgetter(0, 1, 2, 3)
        ):
            pivot = Document(similarity, *pivot_content)
            for *_, doc_id, sketch, text in members:
                if pivot.is_linked(Document(similarity, sketch, text)):
                    yield doc_id, pivot_id, centrality

    contents = candidates.select("doc_id", "sketch", "text")
    joined = pairs.join(contents, "doc_id").join(
        contents.toDF("other", "other_sketch", "other_text"), "other"
    )
    comparisons = joined.select(
        "other",
        "other_centrality",
        "other_sketch",
        "other_text",
        "doc_id",
        "sketch",
        "text",
    )
    return map_rows(
        comparisons, verify_partition, f"{_EDGE_SCHEMA}, other_centrality long"
    )


def _find_unresolved_posting_lists(members: DataFrame) -> DataFrame:
    """Return posting lists with multiple labels, with the highest-load label (``main``) and the others' total load."""
    loads = members.groupBy("value", "label").agg(F.sum("load").alias("load"))
    main_label = max_by("label", struct("load", "label"))
    unresolved_load = F.sum("load") - F.max("load")
    return (
        loads.groupBy("value")
        .agg(main_label.alias("main"), unresolved_load.alias("open_load"))
        .filter("open_load > 0")
    )


def _find_tile_edges(
    similarity: SimilaritySettings, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (_, first, second), tile in groupby(rows, key=itemgetter(0, 1, 2)):
        buckets, group_by_label = {first: [], second: []}, {}
        for *_, bucket, doc_id, label, prefix, sketch, text in tile:
            buckets[bucket].append(
                (doc_id, label, set(prefix), Document(similarity, sketch, text))
            )
            group_by_label[label] = label
        pairs = (
            combinations(buckets[first], 2)
            if first == second
            else product(buckets[first], buckets[second])
        )
        for (doc_id, label, prefix, doc), (
            other_id,
            other_label,
            other_prefix,
            other_doc,
        ) in pairs:
            group, other_group = group_by_label[label], group_by_label[other_label]
            if (
                group != other_group
                and not prefix.isdisjoint(other_prefix)
                and doc.is_linked(other_doc)
            ):
                group_by_label = {
                    key: group if current == other_group else current
                    for key, current in group_by_label.items()
                }
                yield doc_id, other_id


def _compare_unresolved_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare the unresolved members of each posting list with all other members of that list.

    Lists with the same main label overlap heavily, so they are processed together. Their members are hashed
    into buckets (``side``), with unresolved buckets numbered first. A tile pairs an unresolved bucket with any bucket.
    """
    is_unresolved = col("label") != col("main")

    def count_buckets(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)) / _TILE_SHINGLES)

    members = materialize(
        members.select("main", "doc_id", "label", "load").distinct(),
        "unsettled-members",
    )
    layouts = members.groupBy("main").agg(
        count_buckets(is_unresolved).alias("open"),
        count_buckets(~is_unresolved).alias("settled"),
    )
    unresolved_buckets = col("open")
    resolved_buckets = col("settled")
    doc_hash = xxhash64("doc_id")
    bucket = when(is_unresolved, pmod(doc_hash, unresolved_buckets)).otherwise(
        unresolved_buckets + pmod(doc_hash, resolved_buckets)
    )
    paired_buckets = sequence(
        lit(0),
        unresolved_buckets + when(is_unresolved, resolved_buckets).otherwise(0) - 1,
    )
    tile_keys = ["main", "first", "second"]
    tile_members = (
        members.join(materialize(layouts, "tile-layouts"), "main")
        .join(candidates, "doc_id")
        .withColumns({"side": bucket, "partner": explode(paired_buckets)})
        .withColumns(
            {"first": least("side", "partner"), "second": greatest("side", "partner")}
        )
        .select(*tile_keys, "side", "doc_id", "label", "listed", "sketch", "text")
    )
    tiles = tile_members.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return map_rows(tiles, partial(_find_tile_edges, similarity), _EDGE_SCHEMA)


def _find_spanning_edges(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified edges that yield the same connected components as the full similarity graph.

    A member's ``label`` is the most central pivot it matches, or its own id. Members with the same label are
    already connected and need no comparison. Members without their posting list's main label are *unresolved*.
    New pivots are chosen from them as long as they exceed one tile side and each pass reduces their load enough.
    """
    posting_cols = ["doc_id", "centrality", "load"]
    members = unresolved_members = candidates.select(
        *posting_cols, explode("listed").alias("value")
    )
    pivot = F.max(
        struct(
            col("centrality").alias("other_centrality"), col("doc_id").alias("other")
        )
    )
    label = max_by("other", struct("other_centrality", "other")).alias("label")
    edge_dfs, previous_load = [], math.inf
    while True:
        pivots = (
            unresolved_members.groupBy("value")
            .agg(pivot.alias("pivot"))
            .select("value", "pivot.*")
        )
        non_pivots = (
            members.select("value", *posting_cols)
            .join(materialize(pivots, "pivots"), "value")
            .filter("doc_id != other")
        )
        pairs = non_pivots.select("doc_id", "other", "other_centrality").distinct()
        edge_dfs.append(
            materialize(
                _verify_pivot_edges(pairs, candidates, similarity), "pivot-links"
            )
        )

        labelled = non_pivots.join(
            union_all(edge_dfs).groupBy("doc_id").agg(label), "doc_id", "left"
        )
        labelled = labelled.select(
            "value", *posting_cols, coalesce("label", "doc_id").alias("label")
        )
        labelled = materialize(labelled, "labelled-members")
        unresolved_lists, metrics = materialize_with_metrics(
            _find_unresolved_posting_lists(labelled),
            "lists",
            open=zeroifnull(F.max("open_load")),
        )
        members = labelled.join(unresolved_lists, "value")
        if not _TILE_SHINGLES < metrics["open"] < _MAX_REMAINING_RATIO * previous_load:
            return (
                union_all(edge_dfs)
                .select("doc_id", "other")
                .union(_compare_unresolved_members(members, candidates, similarity))
            )
        unresolved_members = members.filter("label != main")
        previous_load = metrics["open"]


def _groups(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    spark = texts.sparkSession
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    first_values = [F.first(name).alias(name) for name in ("n_shingles", "sketch")]
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *first_values)
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")
    exact_duplicates = sketches.join(
        shingle_sets.select("digest", col("doc_id").alias("other")), "digest"
    ).filter("doc_id != other")

    candidates = run_step(
        spark, "candidates", lambda: _find_candidates(shingle_sets, texts, similarity)
    )
    edges = _find_spanning_edges(candidates, similarity).union(
        exact_duplicates.select("doc_id", "other")
    )
    components = run_step(
        spark,
        "components",
        lambda: connected_components_from_edges(edges.toDF("node", "other")),
    )
    components = components.withColumnRenamed("node", "doc_id")
    component_ids = materialize(
        components.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )

    component_id = coalesce("component_id", "doc_id")
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return shingle_counts.join(
        components.join(component_ids, "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings | None = None
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``doc_id``, based on its full ``text``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Text that is null or has no words matches nothing. Rows with the same id count as one document, with the
    edges of all their texts and the largest shingle count. Rows with a null id and extra columns are ignored.
    """
    docs_with_id = docs.filter(all_not_null("doc_id"))
    texts = docs_with_id.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    return run_step(
        docs.sparkSession,
        "near-duplicates",
        lambda: _groups(texts, similarity or SimilaritySettings()),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings | None = None
) -> DataFrame:
    """Keep one full row per group from :func:`near_duplicate_groups`, plus all rows with a null id.

    If several rows share the retained id, keep the one whose text sorts last.
    """
    representatives = near_duplicate_groups(docs, similarity).filter("kept")
    row = max_by(pack_row_struct(docs, ()), struct("text")).alias(ROW_STRUCT_COLUMN)
    one_per_id = docs.filter(all_not_null("doc_id")).groupBy("doc_id").agg(row)
    return unpack_row_struct(
        one_per_id.join(representatives, "doc_id", "left_semi"), ()
    ).union(docs.filter(col("doc_id").isNull()))
