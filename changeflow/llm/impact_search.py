"""Exact search for the vectors with the greatest inner products.

Vectors are indexed by the impact of their components: all components of one
magnitude (a power of two) form a posting segment.  A search adds the segments
to the scores one at a time, greatest impact first.  What the segments still
to come can add is bounded by their norm (Cauchy-Schwarz), so once few vectors
can still reach the best scores known, the search stops and computes the
scores of these few exactly.  Many queries go through an index together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import new_work_dir

#: Posting segments of an index; the last one takes all smaller impacts.
SEGMENTS = 7
#: Vectors of an index, and queries that search it together.
INDEXED, QUERIES = 32_768, 256
#: The search stops when one in this many vectors can still be among the best.
FEW = 64
#: Pairs whose exact scores are computed at once.
PAIRS = 1 << 18


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, components times ``scale`` rounded down) of the valid vectors.

    Vectors that are null or hold a null or non-finite component are left out;
    shorter vectors end in zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    values = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    good = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    start = np.cumsum(sizes) - sizes
    use = good[row]
    out[row[use], (np.arange(len(values)) - start[row])[use]] = np.floor(scale * values[use])
    return ids.to_numpy()[good], out[good]


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64))


class ImpactIndex:
    """Posting segments of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.top = float(np.abs(self.vectors).max(initial=1)) or 1.0
        scaled = self.vectors / self.top
        # Impact 0 is the greatest: components above half the maximum, then above a quarter, and so on.
        impact = np.minimum(-np.frexp(scaled)[1], SEGMENTS - 1)
        impact = np.where(scaled == 0, SEGMENTS, np.maximum(impact, 0))
        self.segments, self.rest = [], []
        for i in range(SEGMENTS):
            self.segments.append(np.where(impact == i, scaled, 0).astype(np.float32))
            self.rest.append(_norms(np.where((impact > i) & (impact < SEGMENTS), scaled, 0)))

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, vector id, score) of each query's ``k`` best vectors but
        those with its own id, as far as they reach the query's floor."""
        width = min(queries.shape[1], self.vectors.shape[1])
        queries = queries[:, :width]
        largest = np.maximum(np.abs(queries).max(axis=1, initial=1), 1).astype(np.float64)
        scaled = queries / largest[:, None]
        reach = _norms(scaled)[:, None]
        # Scores are first added up in single precision; this covers all rounding.
        slack = reach * ((width + SEGMENTS + 8) * 2.0**-22 * (self.rest[0] + np.sqrt(width)))
        single = scaled.astype(np.float32)
        least = (floors / (largest * self.top))[:, None]
        score = np.zeros((len(queries), len(self.ids)), np.float32)
        for i, (a, b) in enumerate(zip(np.searchsorted(self.ids, ids, "left").tolist(), np.searchsorted(self.ids, ids, "right").tolist())):
            score[i, a:b] = -np.inf
        for segment, rest in zip(self.segments, self.rest):
            score += single @ segment[:, :width].T
            room = reach * rest + slack
            possible = score + room >= least
            if FEW * np.count_nonzero(possible) > possible.size and score.shape[1] > k:
                # The k-th best of the least possible scores is one that k vectors reach.
                lowest = score - room
                least = np.maximum(least, np.partition(lowest, -k, axis=1)[:, -k, None])
                possible = score + room >= least
            if FEW * np.count_nonzero(possible) <= possible.size:
                break
        query, vector = np.nonzero(possible & np.isfinite(score))
        exact = np.zeros(len(query), np.int64)
        for i in range(0, len(query), PAIRS):
            part = slice(i, i + PAIRS)
            exact[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[vector[part], :width])
        order = np.lexsort((self.ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = (place < k) & (exact >= floors[query])
        return query[best], self.ids[vector[best]], exact[best]


def _read(path: str) -> Iterator[pa.RecordBatch]:
    """The written queries, a block at a time."""
    store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    yield from pyarrow.dataset.dataset(name, format="parquet", filesystem=store).to_batches(batch_size=QUERIES)


def _search(vectors: DataFrame, path: str, k: int, scale: int) -> DataFrame:
    """The ``k`` best of ``vectors`` for each query below ``path``, ranked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def found() -> Iterator[pa.RecordBatch]:
            width = max(x.shape[1] for _, x in held)
            rows = [np.pad(x, ((0, 0), (0, width - x.shape[1]))) for _, x in held]
            index = ImpactIndex(np.concatenate([i for i, _ in held]), np.concatenate(rows))
            for block in _read(path):
                ids, queries = whole_vectors(block["id"], block["vector"], scale)
                floors = block["floor"].to_numpy(zero_copy_only=False).astype(np.float64)
                query, vector, score = index.search(ids, queries, np.nan_to_num(floors, nan=-np.inf), k)
                yield pa.record_batch([pa.array(x) for x in (ids[query], vector, score)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(0, len(batch), INDEXED):
                part = batch.slice(i, INDEXED)
                held.append(whole_vectors(part["id"], part["vector"], scale))
                n += len(held[-1][0])
                if n >= INDEXED:
                    yield from found()
                    held, n = [], 0
        if n:
            yield from found()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products(
    vectors: DataFrame, every: int = 50, k: int = 5, vector: str = "embedding", vec_id: str = "vec_id", scale: int = 256
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: for each vector whose id is
    divisible by ``every`` the ``k`` others with the greatest inner products.

    Components count as whole numbers, ``floor(scale * x)``; products must fit
    64 bits.  Equal scores follow in the order of the id; a query with fewer
    than ``k`` others has them all.  Vectors without an id, null ones and those
    with a null or non-finite component take no part; where lengths differ, the
    shorter vector ends in zeros.  Repeated rows are found as often as they
    occur, but of rows that repeat a query's id one is the query, the least
    vector, and none is a result for it.

    Queries are written to the checkpoint folder and read in blocks by the
    tasks.  They first search one another: their k-th best scores are floors
    that keep most other vectors out of the search over all.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).filter("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    queries = rows.filter(F.col("id") % every == 0).filter(finite).groupBy("id").agg(F.min("vector").alias("vector"))
    first, path = new_work_dir(spark, "queries"), new_work_dir(spark, "queries")
    queries.withColumn("floor", F.lit(None).cast("bigint")).write.parquet(first)
    queries = spark.read.parquet(first).drop("floor")
    floors = _search(queries, first, k, scale).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    queries.join(floors, "id", "left").write.parquet(path)
    return _search(rows, path, k, scale)
