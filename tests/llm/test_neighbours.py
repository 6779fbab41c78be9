"""Vectors that can't be compared with the others, and how many a search passes."""

from __future__ import annotations

import numpy as np
import pytest

from tagsmith.llm import neighbours


def test_queries_of_another_length(spark):
    """Made-up vectors: most queries are shorter than the vectors searched."""
    vectors = spark.createDataFrame([(k, [1.0 * k, 1.0, 0.0, 2.0]) for k in range(1, 9)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(1, [1.0, 0.0, 0.0, 0.0]), (20, [1.0, 2.0]), (40, [3.0, 2.0])], vectors.schema)
    found = neighbours.nearest_vectors(vectors, queries, k=3, candidates=1.0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 8), (1, 2, 7), (1, 3, 6)]
    assert neighbours.nearest_vectors(vectors, queries.where("vec_id > 1")).count() == 0


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_measured_share_finds_enough(spark, spread):
    """Made-up vectors in tight and in loose groups: most true neighbours are found
    without passing half of the vectors."""
    rng = np.random.default_rng(11)
    points = rng.normal(size=(40, 32))[rng.integers(0, 40, 2000)] + rng.normal(size=(2000, 32)) * spread
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert neighbours.MultiIndex(vectors).share_for(0.95, 10) < 0.5
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    scores = points[::20] @ points.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert len(found) == 1000
    assert sum(r.vec_id in best[r.query_id // 20] for r in found) >= 900
