"""Largest inner products against brute force."""

import math

import numpy as np
import pytest

from clickfit.llm import inner_products


def expected(rows, queries, k, steps=256):
    whole = lambda v: [math.floor(steps * x) for x in v]
    out = []
    for query, q in queries:
        scores = {}
        for i, v in rows:
            if i != query:
                scores[i] = max(scores.get(i, -math.inf), sum(a * b for a, b in zip(whole(q), whole(v), strict=True)))
        out += [(query, rank + 1, i, s) for rank, (s, i) in enumerate(sorted(((s, i) for i, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k])]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    """Clusters, one very common vector, and rows that take no part."""
    monkeypatch.setattr(inner_products, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(inner_products, "BLOCK_QUERIES", 5)
    r = np.random.default_rng(1)
    middle = r.normal(size=(8, 12))
    rows = [(i, (middle[i % 8] + 0.2 * r.normal(size=12)).tolist()) for i in range(600)] + [(1000 + i, middle[0].tolist()) for i in range(200)]
    odd = [(None, [1.0] * 12), (5000, None), (5001, []), (5002, [math.nan] * 12), (5003, [math.inf] * 12), (5004, [None] * 12), (5005, [1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in [*rows, *odd]], "vec_id long, embedding array<double>, score int")
    found = inner_products.largest_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == expected(rows, [x for x in rows if x[0] % 50 == 0], 5)


def test_few_vectors_repeated_ids_and_zeros(spark):
    rows = [(0, [0.0, 0.0]), (1, [1.0, -1.0]), (1, [2.0, 3.0]), (1, [2.0, 3.0]), (2, [0.5, 0.25])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_products.largest_products(vectors, vectors.where("vec_id in (0, 2)"))
    assert sorted(map(tuple, found.collect())) == expected(rows, [rows[0], rows[4]], 5)
    assert inner_products.largest_products(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("size", [1e2, 2e5])
def test_large_components_are_exact(size):
    r = np.random.default_rng(2)
    x = np.floor(256 * size * r.uniform(-1, 1, size=(300, 64))).astype(np.int64)
    found = inner_products.search_block(np.arange(300), x, np.arange(3), x[:3], 4)
    for q in range(3):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(x[q], v, strict=True)), i) for i, v in enumerate(x) if i != q)
        assert [(i, s) for query, i, s in found if query == q] == [(i, -s) for s, i in scores[:4]]
