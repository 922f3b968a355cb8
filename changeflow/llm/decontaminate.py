"""Find benchmark passages in documents, also with small edits.

A passage of m characters that occurs with at most k edits keeps at least
m + 1 - q * (k + 1) of its runs of q characters (q-gram lemma), and all of
these lie on neighbouring diagonals of the document-passage grid.  Shared runs
are therefore counted in overlapping bands of diagonals; only bands that reach
the bound are aligned, and the alignment stays inside the band.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import annotate, expand
from changeflow.session import new_work_dir

Q = 10
#: Edits allowed per character of a passage.
EDITS = 0.08
#: Characters of passages that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Characters of a document whose q-grams are looked up at once.
SLICE = 1 << 17
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so products keep all information
TABLE_BITS = 22


def codes(text: str) -> np.ndarray:
    """Code points, A-Z in lower case and white space as spaces; positions stay."""
    return np.frombuffer(text.encode().translate(PLAIN).decode().encode("utf-32-le"), np.uint32)


def grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every run of Q = 10 code points."""
    one = points.astype(np.uint64)
    two = one[:-1] * MIX + one[1:]
    four = two[:-2] * MIX**2 + two[2:]
    eight = four[:-4] * MIX**4 + four[4:]
    return eight[:-2] * MIX**2 + two[8:]


def runs(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal hashes at consecutive places ``at`` begin, and their lengths.

    Repeated characters, such as indentation, make long runs; all else has length 1.
    """
    new = np.ones(len(at), bool)
    new[1:] = (hashes[at[1:]] != hashes[at[:-1]]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at)))


class PassageIndex:
    """Q-grams of benchmark passages, for search in texts."""

    def __init__(self, passages: Iterable[tuple[int, str]]):
        self.items, self.texts = [], []
        for item, text in passages:
            points = codes(text.strip())
            if len(points) >= Q:  # shorter ones say nothing about where a text is from
                self.items.append(item)
                self.texts.append(points)
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((sizes * EDITS).astype(np.int64), sizes // Q - 1)
        self.least = sizes + 1 - Q * (self.edits + 1)
        self.solid = np.array([np.count_nonzero(t != 32) for t in self.texts], np.int64)
        each = [grams(t) for t in self.texts]
        found = [runs(g, np.arange(len(g))) for g in each]
        hashes = np.concatenate([g[at] for g, (at, _) in zip(each, found)]) if each else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.passage = np.repeat(np.arange(len(each)), [len(at) for at, _ in found])[order]
        self.offset, self.length = (np.concatenate(x)[order] if each else np.zeros(0, np.int64) for x in (zip(*found) if each else ((), ())))
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * MIX) >> np.uint64(64 - TABLE_BITS)

    def _bands(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, band) pairs that share enough q-grams with the text.

        Band b of a passage covers the diagonals from b * (edits + 1) on, twice
        as many as edits can span, so every diagonal lies in two bands.  A run
        of equal q-grams in the text counts each one of the passage once a band.
        """
        lowest = -3 - max(len(t) for t in self.texts)
        span = len(points) - lowest + 3
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(points) - Q + 1, SLICE):
            hashes = grams(points[start : start + SLICE + Q - 1])
            at, length = runs(hashes, np.flatnonzero(self.known[self._slot(hashes)]))
            low = np.searchsorted(self.hashes, hashes[at], "left")
            n = np.searchsorted(self.hashes, hashes[at], "right") - low
            place = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage, offset, most = self.passage[place], self.offset[place], self.length[place]
            first, last = np.repeat(at + start, n), np.repeat(at + start + length - 1, n)
            width = self.edits[passage] + 1
            bottom, top = (first - offset - most + 1) // width - 1, (last - offset) // width
            n = top - bottom + 1
            pair = np.repeat(np.arange(len(n)), n)
            band = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - bottom, n)
            # The places of the passage's run that lie on a diagonal of the band.
            high = np.minimum(last[pair] - band * width[pair], (offset + most - 1)[pair])
            more = high - np.maximum(first[pair] - (band + 2) * width[pair] + 1, offset[pair]) + 1
            keys, inverse = np.unique(np.concatenate([keys, passage[pair] * span + band - lowest]), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([counts, more]), len(keys))
        keys = keys[counts >= self.least[keys // span]]
        passage, band = keys // span, keys % span + lowest
        # An edit adds or removes at most one character that is no space.
        edits, solid = self.edits[passage], np.concatenate([[0], np.cumsum(points != 32)])
        start = band * (edits + 1) - edits
        end = start + 4 * edits + 2 + np.array([len(t) for t in self.texts])[passage]
        inside = solid[np.clip(end, 0, len(points))] - solid[np.clip(start, 0, len(points))]
        enough = inside >= self.solid[passage] - edits
        return passage[enough], band[enough]

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each place where a passage occurs, in text order."""
        points = codes(text or "")
        if len(points) < Q or not self.items:
            return []
        found = []
        for p, band in zip(*(x.tolist() for x in self._bands(points))):
            edits = int(self.edits[p])
            first = band * (edits + 1)
            hit = align(self.texts[p], points, first - edits, first + 3 * edits + 2, edits)
            if hit:
                found.append((p, *hit))
        found.sort(key=lambda x: (x[0], x[3], x[1]))
        out: list[tuple[int, int, int, int]] = []
        for p, start, end, edits in found:  # of overlapping places the best stays
            if not any(q == p and start < e and s < end for q, s, e, _ in out):
                out.append((p, start, end, edits))
        return sorted(((self.items[p], s, e, d) for p, s, e, d in out), key=lambda x: (x[1], x[2], str(x[0])))


def _ends(pattern: np.ndarray, text: np.ndarray, low: int, high: int, edits: int, anchored: bool = False) -> tuple[int, int] | None:
    """(end, edits) of the best match of the whole pattern that starts on the
    diagonals from ``low`` to ``high`` and stays on them; an anchored one starts
    at the first character of the text."""
    width = high - low + 1
    ramp = np.arange(width)
    far = len(pattern) + width
    padded = np.full(len(pattern) + width, 0xFFFFFFFF, np.uint32)
    a, b = max(low, 0), min(low + len(padded), len(text))
    if b <= a:
        return None
    padded[a - low : b - low] = text[a:b]
    # Cell d of a row is the text position row + low + d; moving down keeps d, a skipped pattern character lowers d.
    begins = ramp + low == 0 if anchored else (ramp + low >= 0) & (ramp + low <= len(text))
    cost = np.where(begins, 0, far)
    for i, c in enumerate(pattern.tolist()):
        new = cost + (padded[i : i + width] != c)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - ramp) + ramp
        if cost.min() > edits:
            return None
    at = len(pattern) + low + ramp
    cost = np.where((at >= 0) & (at <= len(text)), cost, far)
    best = int(cost.argmin())
    return (int(at[best]), int(cost[best])) if cost[best] <= edits else None


def _find(text: np.ndarray, part: np.ndarray) -> int:
    """Where the code points of ``part`` first stand in ``text``, or -1."""
    whole, wanted = text.tobytes(), part.tobytes()
    at = whole.find(wanted)
    while at > 0 and at % 4:  # this one begins inside a code point
        at = whole.find(wanted, at + 1)
    return at // 4


def align(pattern: np.ndarray, text: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the pattern in the text within a band of diagonals, or None."""
    first, last = max(low, 0), min(high, len(text) - len(pattern))
    if first <= last:  # unedited passages are searched for as they are
        at = _find(text[first : last + len(pattern)], pattern)
        if at >= 0:
            return first + at, first + at + len(pattern), 0
    hit = _ends(pattern, text, low, high, edits)
    if not hit:
        return None
    end, cost = hit
    # The same search backwards from the end gives the start.
    back = _ends(pattern[::-1], text[:end][::-1], -cost, cost, cost, anchored=True)
    return (end - back[0], end, cost) if back else None


def passage_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> list[str]:
    """Write the passages in blocks of about ``block_chars`` characters; returns their paths.

    One block is searched for per pass over the documents, and the tasks read
    it from the shared checkpoint folder.  So what a task holds stays bounded
    however large the benchmark is, and no passage reaches the driver.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if not total:
        return []
    folder = new_work_dir(spark, "passages")
    part = F.pmod(F.xxhash64("item", "text"), F.lit(-(-total // block_chars)))
    rows.withColumn("block", part).repartition("block").write.partitionBy("block").parquet(folder)
    blocks = spark.read.parquet(folder).select("block").distinct().collect()
    return [f"{folder}/block={i}" for i in sorted(r["block"] for r in blocks)]


def read_block(path: str) -> list[tuple[int, str]]:
    """The (item, text) pairs of a block that :func:`passage_blocks` wrote."""
    store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    table = pyarrow.parquet.read_table(name, columns=["item", "text"], filesystem=store, partitioning=None)
    return list(zip(*(c.to_pylist() for c in table.columns)))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return ``doc_id, item_id, start, end, edits`` for each place where a passage occurs.

    ``start`` and ``end`` count code points of the text, end exclusive.
    Documents without a passage have no row; null and empty texts have none.
    Passages under ten characters are ignored.
    """
    fields = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
    out = docs.sparkSession.createDataFrame([], fields)
    for block in passage_blocks(benchmark, text="text", block_chars=block_chars):

        def make(block: str = block):
            index = PassageIndex(read_block(block))
            return lambda d, t: ((d, *hit) for hit in index.find(t))

        out = out.union(expand(docs, [doc_id, text], fields, make))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    for block in passage_blocks(benchmark, block_chars=block_chars):

        def make(block: str = block):
            index = PassageIndex(read_block(block))
            return lambda t: (bool(index.find(t)),)

        docs = annotate(docs, [text], docs.columns, "_leaked boolean", make).filter("not _leaked").drop("_leaked")
    return docs
