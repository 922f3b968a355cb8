"""Remove passages that an earlier document has already.

A passage counts from 13 words on.  Which windows of 13 words occur in a
document with a smaller id is answered by compressed FM-indexes: every shard
holds the Burrows-Wheeler transform of its word sequences in a wavelet matrix,
and backward search narrows the range of equal windows word by word.

Documents meet in a shard by content.  The anchor of a window is the smallest
hash among its runs of five words, so equal windows have equal anchors.  Only
stretches whose anchor several documents share are indexed, equal stretches
once, and what the shards hold is dealt out by anchor.  An anchor that very
many texts share, such as a stock phrase, is dealt out by whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changeflow.llm.rows import annotate

WINDOW = 13
GRAM = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words of a shard that one index covers; anchors are never split over two.
INDEX_WORDS = 2_000_000
#: Anchors that more texts share are split into their windows.
SPLIT_ABOVE = 5_000
#: Bytes of a word's hash that stretches carry.
WORD_BYTES = 6


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the anchor of every window of 13 words."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if len(words) < WINDOW:
        return hashes, np.zeros(0, np.int64)
    gram = hashes[: len(hashes) - GRAM + 1].copy()
    for i in range(1, GRAM):
        gram = gram * ODD + hashes[i : len(hashes) - GRAM + 1 + i]
    gram = (gram ^ (gram >> np.uint64(32))) * ODD
    low = gram
    for step in (1, 2, 4):  # the least of 2, 4 and 8 neighbours
        low = np.minimum(low[:-step], low[step:])
    return hashes, np.minimum(low[:-1], gram[8:]).view(np.int64)


def pack_words(hashes: np.ndarray) -> np.ndarray:
    """The first WORD_BYTES bytes of every hash, one row each."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])


def unpack_words(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // WORD_BYTES, 8), np.uint8)
    out[:, :WORD_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, WORD_BYTES)
    return out.view("<i8").ravel()


class FmIndex:
    """Finds ranges of equal windows in a sequence of symbols.

    Suffixes are sorted by their first 16 symbols, which is all that a search
    for 13 symbols needs.
    """

    def __init__(self, text: np.ndarray):
        rank = text.astype(np.int64)
        for step in (1, 2, 4, 8):
            later = np.concatenate([rank[step:], np.full(min(step, len(rank)), -1)])
            rank = np.unique(rank * (len(rank) + int(text.max()) + 2) + later + 1, return_inverse=True)[1]
        self.order = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Wavelet matrix of the transform: one packed bit row per bit of a symbol, with the ones before every 64 bits.
        symbols = text[self.order - 1]
        self.rows = []
        at = np.zeros(len(self.first) - 1, np.int64)
        every = np.arange(len(at))
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 + -len(ones) % 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            at = self._down(self.rows[-1], every, at)
        self.base = self.first[:-1] - at

    @staticmethod
    def _down(row: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, packed, before, zeros = row
        block = at >> 6
        ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(symbol >> bit & 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Border of a range of suffixes after putting ``symbol`` before them."""
        for row in self.rows:
            at = self._down(row, symbol, at)
        return self.base[symbol] + at

    def repeated(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(which, low, high): the starts whose window occurs more than once, and its range in ``order``."""
        which = np.arange(len(starts))
        last = text[starts + WINDOW - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(WINDOW - 2, -1, -1):
            more = high - low > 1
            which, low, high = which[more], low[more], high[more]
            symbol = text[starts[which] + back]
            low, high = self.extend(symbol, low), self.extend(symbol, high)
        more = high - low > 1
        return which[more], low[more], high[more]


def first_owners(words: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each stretch of words, the smallest owner of a stretch that has it.

    The stretches, ``sizes`` words long, follow each other in ``words``.
    """
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    text = np.insert(np.unique(words, return_inverse=True)[1] + 1, np.cumsum(sizes), 0)
    stretch = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
    counts = sizes - WINDOW + 1
    windows = starts[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    index = FmIndex(text)
    which, low, high = index.repeated(text, windows)
    out = owners[stretch]
    if len(which):
        ranges, back = np.unique(low, return_inverse=True)
        until = np.zeros(len(ranges), np.int64)
        until[back] = high
        by_order = np.append(np.repeat(owners, sizes + 1)[index.order], np.iinfo(np.int64).max)
        # reduceat takes borders in pairs: every second result is the range itself.
        least = np.minimum.reduceat(by_order, np.stack([ranges, until], axis=1).ravel())[::2]
        out[which] = least[back]
    return np.split(out, np.cumsum(counts)[:-1])


def _text_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, texts = (c.to_pylist() for c in batch.columns)
        found = [np.unique(anchors((t or "").encode().split())[1]) for t in texts]
        owner = np.repeat(np.array(hashes, np.int64), [len(f) for f in found])
        yield pa.record_batch([pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), pa.array(owner)], ["anchor", "text_hash"])


def _window_hash(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    whole = np.zeros(len(starts), np.uint64)
    for i in range(WINDOW):
        whole = (whole ^ hashes[starts + i]) * ODD
        whole ^= whole >> np.uint64(29)
    return whole.view(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one shared anchor, of the first document with each text.

    Windows with a split anchor are runs of their own, and their hash is their anchor.
    """
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        for doc_id, text, text_hash, first, shared, stock in zip(*(c.to_pylist() for c in batch.columns)):
            if not shared or doc_id != first:
                continue
            hashes, anchor = anchors(text.encode().split())
            packed = pack_words(hashes)
            cut = anchor[1:] != anchor[:-1]
            if stock:
                cut |= np.isin(anchor[1:], np.array(stock))
            cuts = np.flatnonzero(cut) + 1
            begin, end = np.append(0, cuts), np.append(cuts, len(anchor))
            hit = np.isin(anchor[begin], np.array(shared))
            begin, end = begin[hit], end[hit]
            dealt = anchor[begin]
            if stock:
                alone = np.isin(dealt, np.array(stock))
                dealt[alone] = _window_hash(hashes, begin[alone])
            out[0] += dealt.tolist()
            out[1] += [packed[a : b + WINDOW - 1].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
            out[2] += [doc_id] * len(begin)
            out[3] += [text_hash] * len(begin)
            out[4] += begin.tolist()
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(v, k) for v, k in zip(out, kinds)], ["anchor", "words", "doc_id", "text_hash", "start"])


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches of whole anchors, up to INDEX_WORDS at a time."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        _, words, first, last, keys = zip(*rows)
        sizes = np.array([len(w) // WORD_BYTES for w in words])
        owners = first_owners(unpack_words(b"".join(words)), sizes, np.array(first, np.int64))
        kept = [(k, o.tolist()) for k, o, x in zip(keys, owners, last) if o.min() < x]
        return pa.record_batch([pa.array([k for k, _ in kept], pa.int64()), pa.array([o for _, o in kept], pa.list_(pa.int64()))], ["stretch", "owners"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= INDEX_WORDS and row[0] != held[-1][0]:
                yield search(held)
                held, size = [], 0
            held.append(row)
            size += len(row[1]) // WORD_BYTES
    if held:
        yield search(held)


def _without(doc_id: int | None, text: str | None, first: int | None, found: list[dict] | None) -> tuple[int, int, str]:
    words = (text or "").encode().split()
    if doc_id is None or len(words) < WINDOW:
        kept = words
    elif first < doc_id:  # a copy of an earlier document
        kept = []
    else:
        gone = np.zeros(len(words) + 1, np.int64)
        for f in found or ():
            at = f["start"] + np.flatnonzero(np.array(f["owners"]) < doc_id)
            gone[at] += 1
            gone[at + WINDOW] -= 1
        keep = np.cumsum(gone[:-1]) == 0
        kept = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", digest: bool = False) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` is the text without the words that lie in a window of 13 words
    which a document with a smaller id has too, joined by single spaces (with
    ``digest`` its SHA-256 instead).  Windows are judged on the input.  Null
    texts have no words.  Rows without an id are left whole and cause no
    removal; rows that repeat an id do not affect each other.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    # Equal texts are one owner, so copies of whole documents need no search.
    owned = source.filter("doc_id is not null").select("text_hash", "text").mapInArrow(_text_anchors, "anchor bigint, text_hash bigint")
    every = owned.filter("anchor is not null and text_hash is not null").repartition("anchor")
    common = every.groupBy("anchor").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"), F.count("*").alias("n")).filter("a < b")
    stock = F.when(F.col("n") > SPLIT_ABOVE, F.col("anchor")).alias("stock")
    shared = every.join(common.select("anchor", stock), "anchor").groupBy("text_hash").agg(F.collect_set("anchor").alias("shared"), F.collect_set("stock").alias("stock"))
    firsts = source.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    # Both joins to the texts deal them out in the same way, so Spark shuffles them once.
    known = source.join(firsts.join(shared, "text_hash", "left"), "text_hash", "left")
    stretches = known.select("doc_id", "text", "text_hash", "first", "shared", "stock").mapInArrow(
        _stretches, "anchor bigint, words binary, doc_id bigint, text_hash bigint, start bigint"
    )
    key = F.xxhash64("anchor", "words").alias("stretch")
    distinct = stretches.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    dealt = distinct.repartition("anchor").sortWithinPartitions("anchor").select("*", key)
    owners = dealt.mapInArrow(_search_shard, "stretch bigint, owners array<bigint>")
    places = stretches.select(key, "text_hash", "start").join(owners, "stretch")
    found = places.groupBy("text_hash").agg(F.collect_list(F.struct("start", "owners")).alias("found"))
    joined = source.join(firsts.join(found, "text_hash", "left"), "text_hash", "left")

    def make():
        if not digest:
            return _without

        def row(*values):
            n, removed, kept = _without(*values)
            return n, removed, hashlib.sha256(kept.encode()).hexdigest()

        return row

    return annotate(joined, ["doc_id", "text", "first", "found"], ["doc_id"], "n_words bigint, n_removed bigint, kept string", make)
