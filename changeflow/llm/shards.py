"""Token sequences on disk in the order in which training reads them.

Documents are cut into sequences of equal length.  A keyed Feistel network
permutes the numbers 0..N-1 of the sequences; numbers that fall outside are
permuted again until they fall inside (cycle walking), so each sequence gets
its own slot without any sort key or random state.  Slots are divided into
ranges, one shard each, and every record has the same size: a reader that
stopped at slot s goes on at byte ``s % per_shard * stride`` of shard
``s // per_shard``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from changeflow.llm.rows import expand
from changeflow.llm.tokens import Tokenizer, read_vocabulary, tokenizer
from changeflow.session import new_work_dir

ROUNDS = 6
#: Layout of what a record has before its tokens.
HEAD = "<qii"


def record_type(length: int) -> np.dtype:
    """Layout of a record: the document of the first token, how many of its
    tokens came before, how many tokens are no padding, the ids, a newline."""
    return np.dtype([("doc_id", "<i8"), ("skipped", "<i4"), ("n_tokens", "<i4"), ("tokens", "<u2", (length,)), ("end", "u1")])


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slot of each sequence number: a permutation of 0..n-1 chosen by ``key``."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for i in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + i & 0xFFFFFFFFFFFFFFFF) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sequences(rows: Iterator[tuple[int | None, str | None]], coder: Tokenizer, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut the joined tokens of all rows, each closed by an end token, into (doc_id, skipped, n_tokens, ids)."""
    end = coder.end.to_bytes(2, "little")
    held, first = bytearray(), (-1, 0)
    for doc_id, text in rows:
        ids = coder.encode(text) + end
        doc_id = -1 if doc_id is None else doc_id
        if not held:
            first = (doc_id, 0)
        before = len(held)
        held += ids
        at = 0
        while len(held) - at >= 2 * length:
            yield *first, length, bytes(held[at : at + 2 * length])
            at += 2 * length
            first = (doc_id, (at - before) // 2)
        del held[:at]
    if held:
        n = len(held) // 2
        yield *first, n, bytes(held) + end * (length - n)


def write_shards(
    docs: DataFrame,
    path: str,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = 2048,
    per_shard: int = 2048,
    key: int = 1,
    vocabulary: str | None = None,
) -> int:
    """Write all documents as token sequences into the new folder ``path``; returns their number.

    Documents are joined per task, in the order read, and only the last
    sequence of a task is padded (with end tokens).  Texts are encoded once:
    their sequences wait, compressed, in the checkpoint folder until all tasks
    have told how many they have, which gives every sequence its number.  Null
    and empty texts contribute their end token; a missing id is written as -1.
    """
    spark = docs.sparkSession
    content = read_vocabulary(vocabulary)
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        sequences = _sequences(rows(batches), tokenizer(content), length)
        while held := [struct.pack(HEAD, *head) + ids for *head, ids in islice(sequences, 256)]:
            yield pa.record_batch([pa.repeat(pa.scalar(task, pa.int64()), len(held)), pa.array(range(n, n + len(held)), pa.int64()), pa.array(held)], ["task", "n", "record"])
            n += len(held)

    waiting = new_work_dir(spark, "sequences")
    source.mapInArrow(encode, "task bigint, n bigint, record binary").write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": 9}).parquet(waiting)
    sequences = spark.read.parquet(waiting)
    # One row per task.
    counts = {r["task"]: r["count"] for r in sequences.groupBy("task").count().collect()}
    starts, total = {}, 0
    for task in sorted(counts):
        starts[task], total = total, total + counts[task]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(6).compress  # records are shuffled one by one
        for batch in batches:
            first = np.fromiter(map(starts.__getitem__, batch["task"].to_pylist()), np.int64, len(batch))
            slot = slots(first + batch["n"].to_numpy(), total, key)
            yield pa.record_batch([pa.array(slot), pa.array((compress(r.as_buffer()) for r in batch["record"]), pa.binary())], ["slot", "record"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand_one = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                yield pa.record_batch([part["shard"], pa.array(map(expand_one, part["record"].to_pylist()), pa.binary())], ["shard", "record"])

    placed = sequences.mapInArrow(place, "slot bigint, record binary").withColumn("shard", F.floor(F.col("slot") / per_shard))
    # One task for each range of slots, so that none grows with the input.
    dealt = placed.repartitionById(max(1, -(-total // per_shard)), F.col("shard").cast("int")).sortWithinPartitions("slot")
    lines = dealt.select("shard", "record").mapInArrow(unpack, "shard bigint, record binary")
    lines.select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(path)  # the writer adds the newline
    return total


def read_sequences(spark: SparkSession, path: str, length: int = 2048, per_shard: int = 2048, start: int = 0, tokens: bool = False) -> DataFrame:
    """The sequences from slot ``start`` on, read from their shards.

    Returns ``slot, shard, position, doc_id, skipped, n_tokens, checksum`` and,
    if asked for, the ``tokens``.  ``position`` is the record's first byte in
    the shard and ``checksum`` the XXH64 of the token ids.
    """
    layout = record_type(length)
    fields = "slot bigint, shard bigint, position bigint, doc_id bigint, skipped bigint, n_tokens bigint, checksum string, tokens array<int>"

    def records(shard: int, content: bytes) -> Iterator[tuple]:
        base = shard * per_shard
        for i, r in enumerate(np.frombuffer(content, layout)):
            if base + i >= start:
                doc = int(r["doc_id"])
                ids = r["tokens"].tolist() if tokens else None
                yield base + i, shard, i * layout.itemsize, None if doc == -1 else doc, int(r["skipped"]), int(r["n_tokens"]), xxh64_hexdigest(r["tokens"].tobytes()), ids

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(0))
    found = expand(files.filter(F.col("shard") >= start // per_shard), ["shard", "content"], fields, lambda: records)
    return found if tokens else found.drop("tokens")
