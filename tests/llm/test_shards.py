import numpy as np
import pytest

from changeflow.llm import shards
from changeflow.llm.tokens import Tokenizer, read_vocabulary


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(n):
    one, two = (shards.slots(np.arange(n), n, key) for key in (1, 2))
    assert sorted(one) == sorted(two) == list(range(n))
    if n >= 64:
        assert (one != two).any() and (one != np.arange(n)).mean() > 0.9


def test_round_trip_and_resume(spark, tmp_path, vocabulary):
    rows = [(i, f"document {i} says\n" + "word " * (i % 40)) for i in range(300)] + [(None, None), (300, ""), (7, "document")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("shard", shards.F.lit("clash")).repartition(5)
    path = str(tmp_path / "shards")
    n = shards.write_shards(docs, path, length=16, per_shard=10, vocabulary=vocabulary)
    got = shards.read_sequences(spark, path, 16, 10, tokens=True).orderBy("slot").collect()
    assert [r["slot"] for r in got] == list(range(n))
    tokenizer = Tokenizer(read_vocabulary(vocabulary))
    ids = {d: [*np.frombuffer(tokenizer.encode(t), "<u2").tolist(), tokenizer.end] for d, t in rows if d != 7}
    real = [t for r in got for t in r["tokens"][: r["n_tokens"]]]
    want = [t for _, text in rows for t in [*np.frombuffer(tokenizer.encode(text), "<u2").tolist(), tokenizer.end]]
    assert sorted(real) == sorted(want)
    for r in got:
        if r["doc_id"] in ids:  # the record says where in its first document it begins
            rest = ids[r["doc_id"]][r["skipped"] :]
            assert r["tokens"][: len(rest)] == rest[:16]
    later = shards.read_sequences(spark, path, 16, 10, start=25).orderBy("slot").collect()
    assert [(r["slot"], r["checksum"]) for r in later] == [(r["slot"], r["checksum"]) for r in got[25:]]


def test_empty_table(spark, tmp_path, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    path = str(tmp_path / "none")
    assert shards.write_shards(docs, path, vocabulary=vocabulary) == 0
    assert shards.read_sequences(spark, path).count() == 0
