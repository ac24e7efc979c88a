import math

import numpy as np
import pytest

from starloom.llm.neighbours import SearchConfig, IndexShard, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_high_recall_and_exact_scores_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 48)) * rng.uniform(0.1, 9, (3000, 1))
    vectors = spark.createDataFrame(
        [(vec_id, point.tolist(), "extra") for vec_id, point in enumerate(points)],
        SCHEMA,
    )
    config = SearchConfig(shard_cells=120_000, block_rows=25)
    results = nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, 5, config
    ).collect()

    normed = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        (query, vec_id)
        for query in range(0, 3000, 50)
        for vec_id in np.argsort(-normed @ normed[query])[1:6]
    }
    assert len(results) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(normed[row.query_id] @ normed[row.vec_id], abs=1e-14)
        for row in results
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score)
    )


def test_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(500, 64)), 10, axis=0) + 0.3 * rng.normal(
        size=(5000, 64)
    )
    shard = IndexShard(np.arange(5000), points, SearchConfig())
    assert all(
        (shard.nearest(query, points[query], 5)[0] // 10 == query // 10).all()
        for query in range(0, 5000, 100)
    )
    assert shard.verified < 0.01 * 50 * 5000


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings, 100),
        (None, [1.0, 0.0]),
        *[(0, [1.0, 0.0])] * 2,
        *[(7, [3.0, 4.0])] * 2,
        (7, [0.0, 1.0]),
        (5, [3.0, 4.0]),
        (6, [-1e300, 0.0]),
        (9, [1e-300, 0.0]),
        (110, [1.0, 0.0, 0.0]),
    ]
    vectors = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    results = nearest_neighbours(
        vectors.where("vec_id = 0 OR vec_id >= 100"), vectors
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 9, 1.0),
        (0, 2, 5, 0.6),
        (0, 3, 7, 0.6),
        (0, 4, 6, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(vectors, vectors).collect() == []
