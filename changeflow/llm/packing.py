"""Group token sequences of similar length into batches with little padding.

All sequences of a batch are padded to the upper length of their bucket.  The
bucket boundaries come from a dynamic program over the exact histogram of all
lengths, which finds the boundaries with the least padding for a given number
of buckets.  A batch takes as many sequences as its token budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.rows import annotate
from changeflow.llm.tokens import read_vocabulary, tokenizer
from changeflow.session import materialize

#: Sequences of a bucket that are numbered together.
GROUP = 8192


def with_token_counts(docs: DataFrame, text: str = "text", vocabulary: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of each text and one for its end."""
    content = read_vocabulary(vocabulary)

    def make():
        encode = tokenizer(content).encode
        return lambda t: (len(encode(t)) // 2 + 1,)

    return annotate(docs, [text], docs.columns if keep is None else keep, "n_tokens bigint", make)


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    below = np.concatenate([[0], np.cumsum(counts)])
    n = len(lengths)
    # cost[j]: padded tokens of the j shortest lengths; the real tokens are the same for every choice.
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            padded = cost[:j] + lengths[j - 1] * (below[j] - below[:j])
            cut[j] = padded.argmin()
            new[j] = padded[cut[j]]
        cost = np.concatenate([[0.0], new[1:]])
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        out.append(int(lengths[j - 1]))
        j = int(cut[j])
    return out[::-1]


def pack(
    docs: DataFrame,
    doc_id: str = "doc_id",
    n_tokens: str = "n_tokens",
    max_length: int = 2048,
    buckets: int = 12,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every document's tokens to a batch.

    Returns ``doc_id, part, length, bucket, batch, place``: documents longer
    than ``max_length`` tokens go on in further parts, so no token is lost;
    ``bucket`` is the padded length, ``batch`` counts from 0 inside the bucket
    and ``place`` is the row in the batch.  Only the last batch of a bucket may
    be short.  A null or zero ``n_tokens`` gives one part of length 0.

    Sequences are numbered in small groups dealt out by a hash, and the sizes
    of the groups before give the offset, so a bucket with most of the rows is
    spread like any other.
    """
    total = F.coalesce(F.col(n_tokens), F.lit(0)).cast("bigint")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), total.alias("total"))
    parts = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / max_length), F.lit(1)) - 1)
    sequences = source.select("doc_id", "total", F.explode(parts).alias("part")).select(
        "doc_id", F.col("part").cast("bigint").alias("part"), F.least(F.lit(max_length), F.col("total") - F.col("part") * max_length).cast("bigint").alias("length")
    )
    sequences = materialize(sequences)
    # At most max_length + 1 rows, whatever the number of documents.
    histogram = {r["length"]: r["count"] for r in sequences.groupBy("length").count().collect()}
    edges = best_boundaries(histogram, buckets)
    if not edges:
        return sequences.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("bucket", "batch", "place")])
    bucket, groups, low = F.lit(None), F.lit(None), -1
    sizes = {}
    for edge in edges:
        sizes[edge] = sum(n for x, n in histogram.items() if low < x <= edge)
        low = edge
    for edge in reversed(edges):
        bucket = F.when(F.col("length") <= edge, edge).otherwise(bucket)
        groups = F.when(F.col("length") <= edge, -(-sizes[edge] // GROUP)).otherwise(groups)
    mixed = F.xxhash64("doc_id", "part")
    dealt = sequences.select("*", bucket.cast("bigint").alias("bucket"), F.pmod(mixed, groups.cast("bigint")).alias("group"))
    before = Window.partitionBy("bucket").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("bucket", "group").count().select("bucket", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("bucket", "group").orderBy("doc_id", "part", "length")
    numbered = dealt.withColumn("row", F.row_number().over(inside)).join(offsets, ["bucket", "group"])
    rank = F.col("offset") + F.col("row") - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket"), F.lit(1)))).cast("bigint")
    return numbered.select("doc_id", "part", "length", "bucket", F.floor(rank / room).alias("batch"), (rank % room).alias("place"))
