"""Approximate nearest neighbour search by cosine similarity, using query-aware collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). Unit
vectors are projected onto random directions, and each projection is stored as a sorted array. A search centres a
window on the query in every array. Vectors that fall in enough windows become candidates and are scored exactly.
The windows are widened until the top results lie within the search radius. Widening needs no rehashing and scans
only the newly covered entries.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard
for one block, and the per-shard results are merged into a global top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.workers import prepare
from starloom.runtime.scratch import materialize

_FIRST_RADIUS, _GROWTH = 0.25, 1.3

# A window's half-width equals the radius, which is one standard deviation for a vector at exactly that distance.
_COLLISION_PROBABILITY = math.erf(1 / math.sqrt(2))


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for nearest neighbour search.

    ``slack`` is how many standard deviations the collision threshold lies below the expected count at the radius;
    higher values improve recall but add candidates to verify. A shard holds about ``shard_cells`` values across its
    vectors and projections, and a block holds up to about ``block_rows`` queries.
    """

    projections: int = 64
    slack: float = 1.0
    shard_cells: int = 2**21
    block_rows: int = 8192
    seed: int = 0

    @property
    def threshold(self) -> int:
        expected = self.projections * _COLLISION_PROBABILITY
        return max(
            1,
            math.floor(
                expected
                - self.slack * math.sqrt(expected * (1 - _COLLISION_PROBABILITY))
            ),
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Generate Gaussian-like projection directions, orthogonalized to reduce the variance of collision counts."""
        rng = np.random.default_rng(self.seed)
        basis_size = min(dimension, self.projections)
        bases = np.linalg.qr(
            rng.normal(
                size=(math.ceil(self.projections / basis_size), dimension, basis_size)
            )
        ).Q
        return np.hstack(bases).T[: self.projections] * math.sqrt(dimension)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling preserves cosines and avoids over/underflow."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in descending score order."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


class IndexShard:
    """An in-memory index of sorted projections for one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids, self._threshold = ids, config.threshold
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._directions = config.directions(vectors.shape[1])
        projected = self._directions @ self._vectors.T / self._norms
        order = np.argsort(projected, axis=1)
        # Concatenate the arrays with offsets no window can span, so one binary search covers all of them.
        self._reach = 2 * math.sqrt(vectors.shape[1]) + 1
        self._shifts = 2 * self._reach * np.arange(config.projections)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        self.verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` nearest vectors found, excluding ``query_id``."""
        query, norm = _rescale_with_norms(query)
        centres = self._directions @ query / norm + self._shifts
        left = right = np.searchsorted(self._sorted, centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _FIRST_RADIUS
        while unverified.any():
            new_left, new_right = np.searchsorted(
                self._sorted, [centres - radius, centres + radius]
            ).tolist()
            new_rows = [
                self._rows[start:stop]
                for start, stop in zip(new_left + right, left + new_right)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            left, right = new_left, new_right

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            self.verified += len(candidates)
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            meets_cutoff = cosines >= (scores[-1] if len(ids) == k else -math.inf)
            ids, scores = _top_k(
                np.append(ids, self._ids[candidates[meets_cutoff]]),
                np.append(scores, cosines[meets_cutoff]),
                k,
            )

            kth_distance = (
                math.sqrt(max(0.0, 2 - 2 * scores[-1])) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _GROWTH, kth_distance, self._reach)
        return ids, scores


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return materialize(
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct(),
        "vectors",
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by cosine similarity for each query, or all if there are fewer.

    Both DataFrames have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the
    exact cosine similarity as ``score``. Ties go to the smaller id, and vectors with the query's id are excluded.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or non-finite element.
    Only vectors of the same dimension are compared. Matches are deduplicated by id, keeping the highest score.
    The result is empty if either input is empty, and other columns are ignored.
    """
    spark = prepare(vectors.sparkSession)
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    total_cells = (
        vectors.agg(F.sum(F.size("embedding") + config.projections)).first()[0] or 1
    )
    num_shards = math.ceil(total_cells / config.shard_cells)
    # Every shard is replicated per block, so use only enough blocks to bound memory and keep the cores busy.
    num_blocks = math.ceil(
        max(
            queries.count() / config.block_rows,
            2 * spark.sparkContext.defaultParallelism / num_shards,
        )
    )

    def search_shard(query_block: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(shard_vectors):
            shard = IndexShard(
                shard_vectors["vec_id"].to_numpy(),
                _to_embedding_matrix(shard_vectors),
                config,
            )
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(), _to_embedding_matrix(query_block)
            ):
                ids, scores = shard.nearest(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    cogroup_keys = ["length", "shard", "block"]
    dimension = F.size("embedding").alias("length")
    keyed_queries = queries.select(
        "*",
        dimension,
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    keyed_vectors = vectors.select(
        "*",
        dimension,
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        keyed_queries.groupBy(cogroup_keys)
        .cogroup(keyed_vectors.groupBy(cogroup_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )
