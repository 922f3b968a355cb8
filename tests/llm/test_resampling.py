import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from changeflow.llm import resampling
from changeflow.llm.words import byte_table, word_lists


def features(text, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, size + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, size, buckets, percent, min_words):
    """Every step on the whole table with plain strings and counters."""
    bucket = lambda f: crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t, size)[1])
    t = Counter(bucket(f) for x in target for f in features(x, size)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        words, found = features(text, size)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= min_words))
    able = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {d: i + 1 for i, (_, d) in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


DOCS = [(i, " ".join(f"W{(i * j) % 37}x{'É' * (i % 3)}," for j in range(i % 60))) for i in range(300)] + [(300, None), (301, ""), (302, "one"), (303, "a_b c" * 50)]
TARGET = ["w5x w7x w5x É", None, "w1x " * 30]


@pytest.mark.parametrize("size", [1, 3])
def test_equals_plain_counts(spark, size):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, size=size, buckets=500, percent=15, min_words=10)
    assert sorted(tuple(r) for r in got.collect()) == plain(DOCS, TARGET, size, 500, 15, 10)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, rank string, weight int")
    assert resampling.resample(none, none).collect() == []
    rows = [(1, "a b c", "x", 1)] * 4 + [(None, "a b c", "x", 1)]
    got = resampling.resample(spark.createDataFrame(rows, none.schema), none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]
    assert got[0].asDict().keys() == {"doc_id", "n_features", "weight", "score", "rank"}


def test_pieces_of_long_texts_give_the_same_features(monkeypatch):
    text, table = ("Ab c_dé " * 500).encode(), byte_table(digits=True)
    assert [w for part in word_lists(text, table, piece=7) for w in part] == [w for part in word_lists(text, table) for w in part]
    counted = lambda: Counter(x for part in resampling.runs(text, 3) for x in part)
    whole = counted()
    monkeypatch.setattr(resampling, "word_lists", lambda t, table: word_lists(t, table, piece=5))
    assert counted() == whole


def test_drawn_documents_resemble_the_target(spark):
    """Of two kinds of text, the kind of the target makes up most of the sample."""
    kind = lambda i: " ".join(f"{'xy'[i % 5 > 0]}{(i + j) % 50}" for j in range(30))
    docs = spark.createDataFrame([(i, kind(i)) for i in range(1000)], "doc_id bigint, text string")
    target = spark.createDataFrame([(kind(5 * i),) for i in range(20)], "text string")
    drawn = resampling.resample(docs, target).filter("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 5 == 0 for r in drawn) > 90
