import random
import time

import pytest

from changeflow.llm import decontaminate as d


def distance(pattern, text):
    """Fewest edits of the pattern against any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != c), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 9))) for _ in range(n))


def edited(rng, text, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + "z" + text[i:], text[:i] + "z" + text[i + 1 :]])
    return text


def test_finds_exactly_what_lies_within_the_edit_budget():
    rng = random.Random(3)
    passages = [(i, words(rng, 25)) for i in range(12)]
    index = d.PassageIndex(passages)
    hits = 0
    for _ in range(150):
        i, p = rng.choice(passages)
        text = words(rng, 20) + " " + edited(rng, p, rng.randint(0, 16)) + " " + words(rng, rng.randint(0, 20))
        text = text.upper() if rng.random() < 0.3 else text
        low = text.replace("É", "é").lower() if text.isupper() else text
        least = distance(p, low)
        found = index.find(low)
        allowed = min(int(len(p) * d.EDITS), len(p) // d.Q - 1)
        assert [(x[0], x[3]) for x in found] == ([(i, least)] if least <= allowed else [])
        for _, start, end, edits in found:
            assert distance(p, low[start:end]) == edits
            hits += 1
    assert hits > 50


@pytest.mark.parametrize("text", [None, "", "short", "a" * 5000, " " * 3000])
def test_odd_texts_have_no_passage(text):
    assert d.PassageIndex([(1, "the quick brown fox jumps over the lazy dog " * 3)]).find(text) == []
    assert d.PassageIndex([]).find(text) == []


def test_long_text_across_slices():
    rng = random.Random(4)
    p = words(rng, 30)
    filler = words(rng, 40000)
    cut = d.SLICE - 60
    text = filler[:cut] + p + filler[cut:]
    assert d.PassageIndex([(5, p)]).find(text)[0][:3] == (5, cut, cut + len(p))


def test_tables(spark):
    p = "Blue whales sing at night, and nobody on the old harbour wall has ever counted the verses of their song."
    bench = spark.createDataFrame([(7, p), (8, None), (9, ""), (7, p)], "item_id bigint, text string")
    rows = [(1, "Before. " + p.replace(" ", "\n") + " After.", "x"), (2, "clean text", "y"), (None, p, "z"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    found = d.find_passages(docs, bench).distinct().collect()
    assert sorted((r["doc_id"] or 0, r["item_id"], r["start"], r["edits"]) for r in found) == [(0, 7, 0, 0), (1, 7, 8, 0)]
    kept = d.without_passages(docs, bench, block_chars=60)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4]
    assert d.find_passages(docs, bench.limit(0)).count() == 0
    assert d.find_passages(docs.limit(0), bench).count() == 0


def test_passages_do_not_pass_through_the_driver(spark, monkeypatch):
    rows = [(i, f"passage {i} " * 20) for i in range(50)]
    bench = spark.createDataFrame(rows, "item_id bigint, text string")
    seen = []
    collect = type(bench).collect
    monkeypatch.setattr(type(bench), "collect", lambda self: seen.extend(out := collect(self)) or out)
    blocks = d.passage_blocks(bench, block_chars=1000)
    assert not any(isinstance(value, str) for row in seen for value in row)
    assert len(blocks) > 5
    assert sorted(row for block in blocks for row in d.read_block(block)) == rows


def test_runs_of_spaces_and_long_passages_stay_cheap():
    """Indented made-up code as passages, against texts with very many spaces."""
    rng = random.Random(7)
    code = lambda: "\n".join(" " * rng.randint(8, 40) + f"value_{rng.random()} = call({rng.random()})" for _ in range(20))
    passages = [(i, code()) for i in range(200)]
    index = d.PassageIndex(passages)
    start = time.process_time()
    assert index.find(" " * 100_000) == []
    at = 50_000
    assert index.find(" " * at + "|" + passages[7][1].strip() + "|" + " " * at) == [(7, at + 1, at + 1 + len(passages[7][1].strip()), 0)]
    assert time.process_time() - start < 20
    long = "".join(rng.choice("abcdefgh ") for _ in range(100_000))
    assert d.PassageIndex([(1, long)]).find("x. " + long + " y") == [(1, 3, 3 + len(long.strip()), 0)]


def test_passages_of_repeated_grams_are_still_found():
    passage = "ha " * 30
    assert d.PassageIndex([(1, passage)]).find("he said: " + "ha " * 29 + "ha!")[0][0] == 1
