"""Approximate maximum inner product search using query-aware LSH with collision counting.

The index stores one sorted array per random projection. A vector *collides* with a query in an array
if it falls within a window centred on the query's projection, so nearby vectors collide in most arrays.
Candidates that reach the collision threshold are scored exactly. Widening the windows is equivalent to
rehashing at a larger radius without rebuilding the index (virtual rehashing), and continues until the
radius covers the top ``k`` verified candidates.

Spark partitions the vectors into shards and the queries into blocks, both of bounded size, searches
every shard for every block, and merges the per-shard results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.window import Window

from ledgerflow.llm.tasks import arrow_schema
from ledgerflow.sources.storage import materialize_with_count

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"

# Window half-width as a multiple of the radius. At this value, collision probability falls fastest with distance.
_BUCKET_HALF_WIDTH = 1.4
_RADIUS_GROWTH_FACTOR = 1.5
_MIN_RADIUS = 1e-3
_PILOT_VECTORS = 32
_QUERY_BATCH_SIZE = 8


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    ``recall`` is the probability of finding a neighbour at exactly the final radius; it is higher for closer ones.
    More ``projections`` mean more collision counting but fewer candidates to verify. Each task holds about
    ``shard_rows`` vectors and ``block_rows`` queries.
    """

    recall: float = 0.95
    projections: int = 128
    shard_rows: int = 16_384
    block_rows: int = 1024
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count that a vector at exactly the search radius reaches with probability ``recall``."""
        probability = 2 * NormalDist().cdf(_BUCKET_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            self.projections * probability,
            math.sqrt(self.projections * probability * (1 - probability)),
        )
        return max(1, math.floor(collision_dist.inv_cdf(1 - self.recall)))


def _random_directions(count: int, dimension: int, seed: int) -> np.ndarray:
    """Generate Gaussian vectors, orthogonalized in batches to reduce the variance of collision counts."""
    gaussian = np.random.default_rng(seed).standard_normal((count, dimension))
    bases = [
        np.linalg.qr(gaussian[start : start + dimension].T)[0].T
        for start in range(0, count, dimension)
    ]
    return np.concatenate(bases) * np.linalg.norm(gaussian, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(0.0, 2 - 2 * cosine))


class _ShardIndex:
    """LSH index for one shard.

    Vectors are scaled into the unit ball and augmented with one coordinate that puts them on the unit sphere.
    After this transform, a larger inner product with a query corresponds to a smaller Euclidean distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self.ids = ids
        self.vectors = vectors
        self.threshold = settings.threshold
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = _random_directions(
            settings.projections, augmented.shape[1], settings.seed
        )
        self.arrays = self.directions @ augmented.T
        self.places = np.empty(self.arrays.shape, np.min_scalar_type(len(ids)))
        for projection, ranks in zip(self.arrays, self.places, strict=True):
            order = np.argsort(projection)
            projection[:], ranks[order] = projection[order], np.arange(len(ids))

    def _first_radius(self, k: int) -> float:
        """Estimate the initial radius as the median k-th neighbour distance for a sample of the shard's vectors."""
        sample = self.vectors[:: math.ceil(len(self.ids) / _PILOT_VECTORS)]
        cosines = (
            sample
            / np.linalg.norm(sample, axis=1, keepdims=True)
            @ self.vectors.T
            / self.scale
        )
        return max(
            _MIN_RADIUS,
            _cosine_to_euclidean(
                np.median(np.sort(cosines)[:, -min(k + 1, len(self.ids))])
            ),
        )

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls within the query's window."""
        counts = np.zeros(
            (len(radii), len(self.ids)), np.min_scalar_type(len(self.arrays))
        )
        all_windows = centres[:, :, None] + _BUCKET_HALF_WIDTH * np.column_stack(
            [-radii, radii]
        )
        for projection, ranks, windows in zip(
            self.arrays, self.places, all_windows, strict=True
        ):
            bounds = np.searchsorted(projection, windows).astype(ranks.dtype)
            start = bounds[:, :1]
            width = bounds[:, 1:] - bounds[:, :1]
            # Ranks below the window wrap around in unsigned subtraction, so one comparison checks both bounds.
            counts += (ranks - start < width).view(np.uint8)
        return counts

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, float]]:
        norms = np.linalg.norm(queries, axis=1)
        centres = self.directions[:, :-1] @ (queries / norms[:, None]).T
        radii = np.full(len(queries), self._first_radius(k))
        pending = list(range(len(queries)))
        while pending:
            batch = pending[:_QUERY_BATCH_SIZE]
            pending = pending[_QUERY_BATCH_SIZE:]
            for query_idx, counts in zip(
                batch, self._collisions(centres[:, batch], radii[batch]), strict=True
            ):
                meets_threshold = counts >= self.threshold
                candidates = np.flatnonzero(
                    meets_threshold & (self.ids != query_ids[query_idx])
                )
                scores = (self.vectors[candidates] * queries[query_idx]).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:k]
                kth_distance = (
                    _cosine_to_euclidean(
                        scores[top_k[-1]] / self.scale / norms[query_idx]
                    )
                    if len(top_k) == k
                    else math.inf
                )
                if kth_distance <= radii[query_idx] or meets_threshold.all():
                    yield from (
                        (query_ids[query_idx], self.ids[candidates[i]], scores[i])
                        for i in top_k
                    )
                else:
                    radii[query_idx] = min(
                        kth_distance, radii[query_idx] * _RADIUS_GROWTH_FACTOR
                    )
                    pending.append(query_idx)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a float64 matrix."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return materialize_with_count(
        valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding")),
        "vectors",
    )


def _assign_shard_and_block(
    vectors: DataFrame, shard: Column, block: Column
) -> DataFrame:
    dimension = size("embedding").alias("dimension")
    return vectors.select(
        "vec_id", "embedding", dimension, shard.alias("shard"), block.alias("block")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` vectors by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches the vector
    with its own id, and returns all others if there are at most ``k``. Scores are exact, in double precision,
    and ties are broken by the smaller id. Rows are dropped if their id is null, or their vector is null, empty or
    zero or has a null or non-finite component. Duplicate ids keep the lexicographically largest vector. Only
    vectors of the same dimension are compared.

    Every vector is indexed. A sample of 32 per shard sets the initial radius, which affects only speed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    settings, schema = settings or SearchSettings(), arrow_schema(_NEIGHBOUR_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = (
            list(
                _ShardIndex(*_to_ids_and_matrix(shard), settings).search(
                    *_to_ids_and_matrix(block), k
                )
            )
            if len(shard) and len(block)
            else []
        )
        return pa.table(
            [[row[i] for row in matches] for i in range(len(schema))], schema=schema
        )

    (valid_vectors, vector_count), (valid_queries, query_count) = (
        _materialize_valid_vectors(vectors),
        _materialize_valid_vectors(queries),
    )
    num_shards = max(1, math.ceil(vector_count / settings.shard_rows))
    num_blocks = max(1, math.ceil(query_count / settings.block_rows))
    group_keys = ["dimension", "shard", "block"]
    by_shard = _assign_shard_and_block(
        valid_vectors, _hash_bucket(num_shards), _explode_buckets(num_blocks)
    ).groupBy(*group_keys)
    by_block = _assign_shard_and_block(
        valid_queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
    ).groupBy(*group_keys)
    shard_results = by_shard.cogroup(by_block).applyInArrow(
        search_shard, _NEIGHBOUR_SCHEMA
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
