import random

import numpy as np
import pyarrow as pa

from changeflow.llm import substrings


def plain(rows):
    """Every window of every document against those of smaller ids."""
    first = {}
    for i, t in rows:
        words = (t or "").split(" ") if t else []
        for j in range(len(words) - 12):
            key = tuple(words[j : j + 13])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, t in rows:
        words = t.split(" ") if t else []
        gone = {j + k for j in range(len(words) - 12) for k in range(13) if i is not None and first[tuple(words[j : j + 13])] < i}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


def test_index_finds_the_ranges_of_repeated_windows():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 3, 400), 0)
    index = substrings.FmIndex(text)
    starts = np.arange(400 - 12)
    which, low, high = index.repeated(text, starts)
    windows = [tuple(text[i : i + 13].tolist()) for i in range(400 - 12)]
    assert which.tolist() == [i for i, w in enumerate(windows) if windows.count(w) > 1]
    for i, a, b in zip(which, low, high):
        assert sorted(index.order[a:b].tolist()) == [j for j, w in enumerate(windows) if w == windows[i]]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "INDEX_WORDS", 500)
    rng = random.Random(2)
    vocabulary = [f"wé{i}" for i in range(40)] + ["the"] * 10
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [prose(rng.randint(10, 60)) for _ in range(12)]
    rows = []
    for i in range(160):
        parts = [rng.choice(shared) if rng.random() < 0.4 else prose(rng.randint(1, 25)) for _ in range(rng.randint(1, 6))]
        rows.append((rng.randint(-50, 4000), " ".join(parts)))
    rows += [(9000 + i, rows[0][1]) for i in range(30)]
    rows += [(5000, None), (5001, ""), (5002, "a " * 40 + "a"), (5003, "a " * 30 + "a"), (None, rows[0][1]), (9001, rows[0][1]), (9001, shared[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", substrings.F.lit("clash")).repartition(6)
    got = sorted((tuple(r) for r in substrings.without_repeats(docs).collect()), key=str)
    want = plain(rows)
    assert got == want
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)


def test_a_phrase_of_every_document_is_split_into_windows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SPLIT_ABOVE", 20)
    rng = random.Random(3)
    prose = lambda n: " ".join(str(rng.randrange(30)) for _ in range(n))
    phrase, line = "all rights are reserved by the owner", prose(18)
    rows = [(i, f"{prose(rng.randint(0, 15))} {phrase} {prose(rng.randint(1, 15))} {line if i % 3 else phrase} {prose(3)}".strip()) for i in range(150)]
    rows += [(200 + i, f"made of one template number {i} and then nothing but the same old words again and again") for i in range(60)]
    rows += [(300, f"{phrase} " * 30 + "end"), (301, f"{phrase} " * 20 + "end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = sorted((tuple(r) for r in substrings.without_repeats(docs).collect()), key=str)
    assert got == plain(rows)


def test_windows_of_a_split_anchor_are_dealt_out_one_by_one():
    text = " ".join(map(str, range(40)))
    shared = substrings.anchors(text.encode().split())[1].tolist()
    columns = {"doc_id": [1], "text": [text], "text_hash": [1], "first": [1], "shared": [shared], "stock": [shared]}
    (dealt,) = substrings._stretches(iter([pa.RecordBatch.from_pydict(columns)]))
    assert len(set(dealt["anchor"].to_pylist())) == 40 - 12
    assert dealt["start"].to_pylist() == list(range(40 - 12))


def test_word_hashes_survive_packing():
    hashes = np.random.default_rng(4).integers(0, 1 << 63, 50).astype(np.uint64)
    assert (substrings.unpack_words(substrings.pack_words(hashes).tobytes()) == (hashes & np.uint64((1 << 48) - 1)).astype(np.int64)).all()


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
