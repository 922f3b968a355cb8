import random
from collections import defaultdict
from itertools import combinations

from changeflow.llm import packing


def padding(histogram, edges):
    return sum(n * (min(e for e in edges if e >= x) - x) for x, n in histogram.items())


def test_boundaries_are_optimal():
    rng = random.Random(7)
    for _ in range(60):
        histogram = {x: rng.randint(1, 20) for x in rng.sample(range(1, 60), rng.randint(1, 8))}
        k = rng.randint(1, 4)
        edges = packing.best_boundaries(histogram, k)
        top = max(histogram)
        best = min(padding(histogram, [*c, top]) for n in range(k) for c in combinations(histogram, n))
        assert len(edges) <= k and padding(histogram, edges) == best
    assert packing.best_boundaries({}, 3) == []


def test_every_token_is_in_one_batch_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    rng = random.Random(8)
    rows = [(i, rng.choice([1, 5, 7, 30, 99, 250])) for i in range(900)] + [(None, 5), (None, None), (3, 0), (5000, 12_345)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint").withColumn("bucket", packing.F.lit("clash"))
    got = packing.pack(docs, max_length=100, buckets=4, batch_tokens=1000).collect()
    assert sum(r["length"] for r in got) == sum(n or 0 for _, n in rows)
    places = defaultdict(list)
    for r in got:
        assert r["length"] <= r["bucket"] <= 100
        places[r["bucket"], r["batch"]].append(r["place"])
    last = {b: max(x for c, x in places if c == b) for b, _ in places}
    for (bucket, batch), found in places.items():
        room = 1000 // bucket
        assert sorted(found) == list(range(len(found)))
        assert len(found) == room or batch == last[bucket] and len(found) < room
    assert packing.pack(docs.limit(0)).count() == 0


def test_token_counts(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id bigint, text string")
    got = packing.with_token_counts(docs, vocabulary=vocabulary, keep=["doc_id"]).collect()
    assert [r["n_tokens"] for r in sorted(got)] == [3, 1, 1]
