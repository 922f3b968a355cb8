"""Near-duplicate groups from SimHash fingerprints.

Fingerprints within a few bits of each other are linked and each document gets
the smallest document id of its group.  Links are searched in a hierarchical
index.  Its upper nodes are masked bit patterns that fingerprints share: of the
three blocks of a fingerprint, two that differ in at most two bits agree in one
whole block, and of the other bits, again cut in three, in one part.  Spark
deals the fingerprints out by these patterns.  Below a pattern they lie in Gray
order, so neighbours share most bits; nodes over runs of eight keep the bits on
which all members agree, and two nodes whose agreed bits already differ too
much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changeflow.llm.components import connected_components
from changeflow.llm.rows import annotate
from changeflow.session import materialize

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles whose bits are counted at once, which bounds memory on long texts.
BLOCK = 1 << 15
#: Children of a node of the index.
FAN = 8
#: Node pairs that are compared at once.
PAIRS = 1 << 13


def shingles(text: str | None, size: int) -> list[bytes]:
    """Runs of ``size`` words of the text in lower case, or the whole text if it is shorter."""
    words = (text or "").encode().translate(LOWER).split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: str | None, size: int = 3) -> int:
    """64-bit SimHash as a signed long; 0 for a text without words."""
    runs = shingles(text, size)
    if not runs:
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, len(runs), BLOCK):
        hashes = np.array([xxh64_intdigest(x, SEED) for x in runs[start : start + BLOCK]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add the column ``simhash``; a null text counts as empty."""
    return annotate(docs, [text], docs.columns if keep is None else keep, "simhash bigint", lambda: lambda t: (fingerprint(t, size),))


def _blocks(bits: list[int], parts: int) -> list[list[int]]:
    cut = [len(bits) * i // parts for i in range(parts + 1)]
    return [bits[a:b] for a, b in zip(cut, cut[1:])]


def masks(distance: int) -> list[int]:
    """Bit masks, as signed longs, such that two values within ``distance`` bits agree under one of them."""
    out = []
    for block in _blocks(list(range(64)), distance + 1):
        rest = [b for b in range(64) if b not in block]
        for part in _blocks(rest, distance + 1):
            value = sum(1 << b for b in block + part)
            out.append(value - (1 << 64) if value >> 63 else value)
    return out


def gray_rank(value: F.Column) -> F.Column:
    """Position of a 64-bit value in the Gray-code sequence (as a long, top bit cleared)."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return F.shiftrightunsigned(value, 1)


class GrayIndex:
    """Hierarchy of shared bit patterns over fingerprints in Gray order."""

    def __init__(self, prints: np.ndarray):
        every, some = prints, prints
        self.levels = [(prints, np.full(len(prints), ~np.uint64(0)))]
        while len(every) > FAN:
            starts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            self.levels.append((every, ~(every ^ some)))

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs i < j of fingerprints that differ in at most ``distance`` bits."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][0]))
        todo = [(top, a, b)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS:
                todo += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
                continue
            pattern, shared = self.levels[level]
            apart = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b])
            a, b = a[apart <= distance], b[apart <= distance]
            if level == 0:
                yield a[a < b], b[a < b]
            elif len(a):
                step = np.arange(FAN)
                x = (a[:, None, None] * FAN + step[None, :, None] + 0 * step).ravel()
                y = (b[:, None, None] * FAN + step[None, None, :] + 0 * step[:, None]).ravel()
                fits = (x <= y) & (y < len(self.levels[level - 1][0]))
                todo.append((level - 1, x[fits], y[fits]))


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with edges a-b, the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _search(distance: int):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(fingerprints, ids) below each pattern that at least two share."""
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
            if held and (rows[:2, 0] == held[-1][:2, -1]).all() and (rows[:2, 0] == rows[:2, -1]).all():
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], axis=1)
            cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            ends = [0, *cuts.tolist()]
            for start, end in zip(ends, ends[1:]):
                if end - start > 1:
                    yield rows[2, start:end].view(np.uint64), rows[3, start:end]
            held = [rows[:, ends[-1] :]]
        if held and (rows := np.concatenate(held, axis=1)).shape[1] > 1:
            yield np.ascontiguousarray(rows[2]).view(np.uint64), rows[3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, ids in groups(batches):
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            found = list(GrayIndex(prints).links(distance))
            a, b = (place[np.concatenate(x)] for x in zip(*found)) if found else ([], [])
            if len(a):
                root = smallest_linked(len(ids), a, b)
                far = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[order][far]), pa.array(ids[order][root[far]])], ["a", "b"])

    return run


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct fingerprints ``simhash`` with a distinct ``id``
    each.  Below a pattern the links form stars around the smallest id, so
    their number grows with the fingerprints and not with the pairs.
    """
    nodes = F.array(*[F.struct(F.lit(i).cast("bigint").alias("mask"), F.col("simhash").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(masks(distance))])
    entries = prints.select(F.explode(nodes).alias("node"), "simhash", "id").select("node.mask", "node.pattern", "simhash", "id")
    dealt = entries.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", gray_rank(F.col("simhash")))
    return dealt.mapInArrow(_search(distance), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3, distance: int = 2) -> DataFrame:
    """Return ``doc_id, simhash, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id reachable over links between
    fingerprints of at most ``distance`` differing bits.  Texts without words
    have fingerprint 0 and are linked like any other.  Repeated rows stay.
    Rows without an id are grouped too, but never name a group; a group of
    such rows alone has a null ``component_id``.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    marked = materialize(with_fingerprint(source, "text", size, ["doc_id"]))
    prints = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    # Ids need not exist or be unique, so the fingerprint itself is the node.
    links = link_fingerprints(prints.select("simhash", F.col("simhash").alias("id")), distance)
    groups = connected_components(links)
    named = prints.join(groups, prints["simhash"] == groups["node"], "left").select("simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "component").select("simhash", "component_id")
    return marked.join(by_print, "simhash").select("doc_id", "simhash", "component_id")


def one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3, distance: int = 2) -> DataFrame:
    """Of each near-duplicate group the document with the smallest id, with all its columns.

    Rows that repeat an id count as one document.  Documents without an id stay
    only if no other document of their group has one.
    """
    stand_in = F.xxhash64(text).bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 61)  # above real ids
    named = docs.withColumn("_row", F.coalesce(F.col(doc_id).cast("bigint"), stand_in))
    groups = near_duplicates(named, text, "_row", size, distance)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(first, "_row").dropDuplicates(["_row"]).select(*docs.columns)
