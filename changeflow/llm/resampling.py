"""Draw documents so that the sample resembles a target collection.

Texts are described by counts of hashed word runs.  A bucket that is more
common in the target than in the corpus has a positive gain, and a document's
weight is the sum of its gains.  Adding seeded Gumbel noise to the weights and
keeping the highest sums draws without replacement, with chances in proportion
to how much likelier a text is in the target (importance resampling).

Runs of words are hashed by CRC-32, whose value for a run is the seed for the
next longer one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import annotate
from changeflow.llm.words import byte_table, word_lists
from changeflow.session import materialize

WORDS = byte_table(digits=True)
BUCKETS = 10_000
#: Different runs that a task counts or remembers at once.
HELD = 500_000


def runs(text: bytes | None, size: int) -> Iterator[list]:
    """The features of a text, piece by piece: its words for ``size`` 1, else
    the CRC-32 of every run of 1 to ``size`` words joined by a space."""
    before: list[bytes] = []
    for words in word_lists(text, WORDS):
        if size == 1:
            yield words
            continue
        joined = before + words
        hashes = list(map(crc32, joined))
        yield hashes[len(before) :]
        spaced = [b" " + w for w in joined]
        for n in range(2, size + 1):
            hashes = list(map(crc32, spaced[n - 1 :], hashes))
            # Runs that end in the words before were counted with the last piece.
            yield hashes[max(0, len(before) - n + 1) :]
        before = joined[-(size - 1) :]


def _bucket(feature: bytes | int, buckets: int) -> int:
    return (crc32(feature) if isinstance(feature, bytes) else feature) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", size: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket.  Each task sends at most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(buckets, np.int64), Counter()

        def add() -> None:
            np.add.at(total, np.fromiter(map(_bucket, held, repeat(buckets)), np.int64, len(held)), np.fromiter(held.values(), np.int64, len(held)))
            held.clear()

        for batch in batches:
            for value in batch.column(0):
                for part in runs(value.as_py(), size):
                    held.update(part)
                    if len(held) > HELD:
                        add()
        add()
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """1000 times the log of how much more common each bucket is in the target, rounded down."""
    size, corpus_size, target_size = len(corpus), float(corpus.sum()), float(target.sum())
    return [
        math.floor(1000 * math.log((t + 1.0) * (corpus_size + size) / ((s + 1.0) * (target_size + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]


class _Gain(dict):
    """The gain of each feature, computed when first asked for."""

    def __init__(self, by_bucket: list[int]):
        self.by_bucket = by_bucket

    def __missing__(self, feature: bytes | int) -> int:
        gain = self.by_bucket[_bucket(feature, len(self.by_bucket))]
        if len(self) < HELD:
            self[feature] = gain
        return gain


def with_weights(docs: DataFrame, by_bucket: list[int], text: str = "text", size: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""

    def make() -> Callable[[str | None], tuple[int, int, int]]:
        gain = _Gain(by_bucket)

        def row(value: str | None) -> tuple[int, int, int]:
            utf8 = (value or "").encode()
            n = weight = 0
            for part in runs(utf8, size):
                n += len(part)
                weight += sum(map(gain.__getitem__, part))
            words = n if size == 1 else sum(map(len, word_lists(utf8, WORDS)))
            return words, n, weight

        return row

    return annotate(docs, [text], docs.columns if keep is None else keep, "n_words bigint, n_features bigint, weight bigint", make)


def gumbel(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel number that only the seed and the id decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    size: int = 1,
    buckets: int = BUCKETS,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` percent of the documents that have at least ``min_words`` words.

    Returns ``doc_id, n_features, weight, score, rank`` for every document;
    ``rank`` counts the drawn ones from 1, highest score first and the smaller
    id first among equal scores, and is null for the rest.  Null and empty
    texts have no features and weight 0; a null id sorts first and is hashed as
    an empty one.  Repeated rows are drawn separately.  ``target`` needs only
    the column ``text``; without any text in it all gains rest on the corpus.
    """
    by_bucket = gains(bucket_counts(docs, text, size, buckets), bucket_counts(target, "text", size, buckets))
    source = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    weighed = with_weights(source, by_bucket, "text", size, ["doc_id"])
    score = F.col("weight") + gumbel(F.col("doc_id"), seed)
    # Written first, because dealing rows out by range reads them twice.
    scored = materialize(weighed.select("doc_id", "n_features", "weight", score.alias("score"), (F.col("n_words") >= min_words).alias("able")))
    # One sort over all tasks; the number of a row is its place in its task after the rows of the tasks before.
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed.select("*", F.shiftright("at", 33).alias("task"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("row")))
    sizes = placed.groupBy("task").agg(F.count("*").alias("n"), F.count_if("able").alias("able")).orderBy("task").collect()  # one row a task
    starts, total = [], 0
    for r in sizes:
        starts.append((r["task"], total))
        total += r["n"]
    drawn = sum(r["able"] for r in sizes) * percent // 100
    offsets = docs.sparkSession.createDataFrame(starts, "task bigint, start bigint")
    number = F.col("start") + F.col("row") + 1
    return placed.join(F.broadcast(offsets), "task").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("able") & (number <= drawn), number).alias("rank")
    )
