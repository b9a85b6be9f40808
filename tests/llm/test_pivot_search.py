"""Nearest neighbours against comparing all vectors, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmetrics.llm import pivot_search

SCHEMA = "vec_id long, embedding array<double>, rank int"


def _exact(vectors: dict[int, np.ndarray], query: int, n: int) -> list[tuple[int, float]]:
    scores = [(-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:n]]


@pytest.mark.parametrize("candidates", [0.2, 1.0])
def test_neighbours_against_all_pairs(spark, monkeypatch, request, candidates):
    """Vectors of very different lengths, in several shards and blocks of queries."""
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", 100)
    # Groups stay on partitions of their own, as in large tables.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    values = (centres[rng.integers(0, 40, 3000)] + rng.normal(scale=0.7, size=(3000, 24))) * rng.lognormal(0, 0.6, (3000, 1))
    values[2000:2100] = values[100]
    vectors = dict(enumerate(values))
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA)
    got: dict[int, list] = {}
    for r in pivot_search.nearest_neighbours(docs, F.col("vec_id") % 20 == 0, 10, candidates, least_shards=2).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert sorted(got) == list(range(0, 3000, 20))
    found = 0
    for query, rows in got.items():
        want = _exact(vectors, query, 10)
        found += len(set(rows) & set(want))
        assert all(score == float((vectors[i] * vectors[query]).sum()) for i, score in rows)
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0])) and len(rows) == 10
    assert found >= (10 if candidates == 1.0 else 9.5) * len(got)


def test_footrule_from_inverted_files():
    rng = np.random.default_rng(1)
    orders = np.array([rng.permutation(30)[:8] for _ in range(50)])
    index = pivot_search.InvertedFiles(orders, 30)
    place = lambda order, pivot: order.tolist().index(pivot) if pivot in order else 8
    for order in orders[:10]:
        assert index.footrule(order).tolist() == [sum(abs(place(order, p) - place(other, p)) for p in range(30)) for other in orders]


def test_odd_vectors(spark):
    """Few rows, equal rows, a repeated id and vectors that cannot be compared."""
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [-1.0, 0.0]), (3, [-2.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = pivot_search.nearest_neighbours(docs, F.col("vec_id").isin(0, 4, 6)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -2.0)]
    assert pivot_search.nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0
    assert pivot_search.nearest_neighbours(docs.filter("vec_id = 0"), F.lit(True)).count() == 0
