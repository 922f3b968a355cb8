import math

import numpy as np
import pytest

from changeflow.llm import impact_search


def plain(rows, every, k, scale=256):
    """Brute force over all pairs with Python's integers."""
    good = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string").repartition(3)
    return sorted(tuple(r) for r in impact_search.top_inner_products(vectors, **options).collect())


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "INDEXED", 150)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.125, (700, 24)), 3).astype(np.float32)
    vectors[100:130] = vectors[0]  # ties
    vectors[200:210] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    assert search(spark, rows) == plain([r[:2] for r in rows], 50, 5)


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(0, [0.5, -1.0]), (50, [nan, 1.0]), (100, None), (150, []), (200, [1.0, None]), (1, [inf, 1.0]), (2, [1.0]), (3, [-0.001, 0.001, 9.0]), (None, [1.0, 1.0]), (-50, [2.0, 3.0])]
    assert search(spark, [(*r, None) for r in rows]) == plain(rows, 50, 5)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(50, [1.0])]])
def test_nothing_to_find(spark, rows):
    assert search(spark, [(*r, None) for r in rows]) == []


def test_repeated_rows_are_found_again(spark):
    rows = [(50, [1.0], None), (50, [2.0], None), (1, [1.0], None), (1, [1.0], None), (2, [3.0], None)]
    assert search(spark, rows, k=2) == [(50, 1, 2, 3 * 65536), (50, 2, 1, 65536)]


def test_search_stops_early_and_stays_exact():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 40, (50, 64))
    vectors = np.floor(centres[rng.integers(0, 50, 4000)] + rng.normal(0, 8, (4000, 64))).astype(np.int64)
    index = impact_search.ImpactIndex(np.arange(4000), vectors)
    last = index.segments[-1]
    index.segments[-1] = None  # a search that needs the smallest impacts would fail
    query, found, score = index.search(np.arange(20), vectors[:20], np.full(20, -np.inf), 5)
    index.segments[-1] = last
    exact = vectors[:20] @ vectors.T
    exact[np.arange(20), np.arange(20)] = -(10**9)
    for q in range(20):
        assert found[query == q].tolist() == np.lexsort((np.arange(4000), -exact[q]))[:5].tolist()
        assert score[query == q].tolist() == sorted(exact[q].tolist(), reverse=True)[:5]
