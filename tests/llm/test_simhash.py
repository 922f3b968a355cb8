import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from changeflow.llm import simhash
from changeflow.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest reachable node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("text", [None, "", "É A", "a b c", "The cat The cat sat\ton it", "x " * 100, "a b c d"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_masks_cover_every_pair_within_the_distance():
    masks = simhash.masks(2)
    for i in range(64):
        for j in range(i, 64):
            apart = 1 << i | 1 << j
            assert any(m & apart == 0 for m in masks)


def test_index_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    near = base[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    prints = np.unique(np.concatenate([base, near]))
    rng.shuffle(prints)
    found = {(int(a), int(b)) for x, y in simhash.GrayIndex(prints).links(2) for a, b in zip(x, y)}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 2)) if a < b}


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "one", "ONE"]
    for _ in range(40):
        doc = list(rng.choice(words, 120))
        texts += [" ".join(doc)] * 2
        for _ in range(4):
            doc[int(rng.integers(120))] = str(rng.choice(words))
            texts.append(" ".join(doc))
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[6]), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    prints = {plain_fingerprint(t) for _, t in rows}
    label = plain_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for i, t in rows:
        if i is not None:
            root = label[plain_fingerprint(t)]
            smallest[root] = min(i, smallest.get(root, i))
    want = sorted(((i, smallest[label[plain_fingerprint(t)]]) for i, t in rows), key=str)
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == want
    assert len({c for _, c in want}) < len(prints)  # the test has links between different fingerprints


def test_long_chain_becomes_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert all(got[i] == 0 for i in range(1, 61))
    assert got[101] == 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).collect() == []
