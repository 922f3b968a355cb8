"""How the sources of each language differ in their words.

Each task folds whole documents into stripes, one per (language, term): the
number of documents with the term and its occurrences by source.  Stripes are
handed on when memory fills up, merged by key, and read once more to compare
the term shares of all sources at the same time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.words import byte_table, word_lists
from changeflow.session import materialize

TERMS = byte_table(digits=False)
#: (source, term) counts that a task holds before it hands its stripes on.
HELD = 1_000_000
#: Terms that a task compares at once.
BLOCK = 2048
#: Terms dealt to one group of rows; small vocabularies are cut finer, into up to PARTS groups.
GROUP, PARTS = 65_536, 64
#: Shares are counted in parts of this number, with ``SMOOTH`` added to each count.
SCALE_HIGH, SCALE_LOW = 100_000, 10_000
SMOOTH = 5

STRIPE = "lang string, term string, docs bigint, sources array<string>, counts array<bigint>"


def fold(batches: Iterator[pa.RecordBatch], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents (lang, source, text) in ``batches``."""
    docs: dict[str, Counter] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    size = 0

    def stripes() -> Iterator[pa.RecordBatch]:
        for lang, with_term in docs.items():
            sources = counts[lang]
            if not with_term:
                continue
            coded = pa.array(chain.from_iterable(sources.values()), pa.binary()).dictionary_encode()
            term, sizes = coded.indices.to_numpy(), [len(c) for c in sources.values()]
            order = np.argsort(term, kind="stable")
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(term))]), pa.int32())
            source = pa.array(list(sources), pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[order]))
            n = np.fromiter(chain.from_iterable(c.values() for c in sources.values()), np.int64, len(term))[order]
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), len(coded.dictionary)), coded.dictionary.cast(pa.string()),
                pa.array(map(with_term.__getitem__, coded.dictionary.to_pylist()), pa.int64()),
                pa.ListArray.from_arrays(offsets, source), pa.ListArray.from_arrays(offsets, pa.array(n)),
            ]
            whole = pa.record_batch(columns, ["lang", "term", "docs", "sources", "counts"])
            for i in range(0, len(whole), BLOCK):
                yield whole.slice(i, BLOCK)

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            mine, seen = counts[lang.as_py()][source.as_py()], set()
            size -= len(mine)
            for terms in word_lists(text.as_py(), TERMS):
                mine.update(terms)
                seen.update(terms)
            size += len(mine)
            docs[lang.as_py()].update(seen)
            if size > held:
                yield from stripes()
                docs.clear()
                counts.clear()
                size = 0
    yield from stripes()


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), in two exact steps of long division."""
    below = total + SMOOTH * terms
    high = (counts + SMOOTH) * SCALE_HIGH
    return 1 + high // below * SCALE_LOW + high % below * SCALE_LOW // below


def _compare(top: int):
    """Turn the rows of each (lang, part), its totals first, into divergences."""

    def finish(lang: str, sources: list[str], apart: np.ndarray, best: list[tuple[np.ndarray, list[str]]]) -> pa.RecordBatch:
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = np.array(sources, object)
        source, item, value = list(names[a]), list(names[b]), apart[a, b].tolist()
        n = len(source)
        for s, (gap, terms) in zip(sources, best):
            source += [s] * len(terms)
            item += terms
            value += gap.tolist()
        kind = ["pair"] * n + ["term"] * (len(source) - n)
        columns = [pa.array(x, pa.string()) for x in ([lang] * len(source), source, kind, item)]
        return pa.record_batch([*columns, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang = None
        sources, totals, n_terms, apart, best = [], None, 0, None, []

        def take(rows: pa.RecordBatch) -> None:
            """Add up to BLOCK stripes, in the order of their terms."""
            nonlocal apart
            at = pc.index_in(rows["sources"].flatten(), pa.array(sources, pa.string())).to_numpy()
            counts = np.zeros((len(rows), len(sources)), np.int64)
            counts[np.repeat(np.arange(len(rows)), pc.list_value_length(rows["sources"]).to_numpy()), at] = rows["counts"].flatten().to_numpy()
            own = shares(counts, totals, n_terms)
            for i in range(len(sources)):
                apart[i] += np.abs(own - own[:, i : i + 1]).sum(axis=0)
            more = own - shares(counts.sum(axis=1), int(totals.sum()), n_terms)[:, None]
            for i in range(len(sources)):
                rising = np.flatnonzero((counts[:, i] > 0) & (more[:, i] > 0))
                gap = np.concatenate([best[i][0], more[rising, i]])
                terms = best[i][1] + rows["term"].take(pa.array(rising)).to_pylist()
                first = np.argsort(-gap, kind="stable")[:top]  # equal ones stay in the order of their terms
                best[i] = gap[first], [terms[j] for j in first]

        for batch in batches:
            heads = np.flatnonzero(pc.is_null(batch["term"]).to_numpy(zero_copy_only=False)).tolist()
            cuts = sorted({0, *heads, len(batch)})
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                if start in heads:
                    if lang is not None:
                        yield finish(lang, sources, apart, best)
                    lang, n_terms = rows["lang"][0].as_py(), rows["docs"][0].as_py()
                    sources, totals = rows["sources"][0].as_py(), np.array(rows["counts"][0].as_py(), np.int64)
                    apart, best = np.zeros((len(sources),) * 2, np.int64), [(np.zeros(0, np.int64), [])] * len(sources)
                    rows = rows.slice(1)
                for i in range(0, len(rows), BLOCK):
                    take(rows.slice(i, BLOCK))
        if lang is not None:
            yield finish(lang, sources, apart, best)

    return run


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, top: int = 50
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for the sources of each language.

    Only terms in at least ``min_docs`` documents of the language count, by
    their smoothed share of the words of a source, in parts of 10^9.  Rows with
    part ``pair`` hold the distance to each other source (``item``), the sum of
    all differences; rows with part ``term`` hold the up to ``top`` terms that
    the source uses most above the share in its whole language.  Rank 1 has the
    greatest value; equal ones follow in the order of the item.

    A null text, language or source counts as an empty one.  Sources without
    words have even shares; a language without frequent terms has distance 0
    everywhere, and one with a single source has no ``pair`` rows.  A task that
    compares holds one number for every two sources of a language, as many as
    the result has.
    """
    named = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]
    folded = docs.select(*named, F.col(f"`{text}`").cast("binary").alias("text")).mapInArrow(fold, STRIPE)
    # Both groupings reuse the one shuffle by term.
    dealt = folded.repartition("lang", "term").select("lang", "term", "docs", F.posexplode(F.arrays_zip("sources", "counts")).alias("i", "s"))
    by_source = dealt.groupBy("lang", "term", F.col("s.sources").alias("source")).agg(
        F.sum("s.counts").alias("n"), F.sum(F.when(F.col("i") == 0, F.col("docs"))).alias("docs")
    )
    merged = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("s"))
    kept = materialize(merged.filter(F.col("docs") >= min_docs).select("lang", "term", "docs", F.col("s.source").alias("sources"), F.col("s.n").alias("counts")))

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    found = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("n"))
    totals = docs.select(*named).distinct().join(found, ["lang", "source"], "left").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))).alias("s")
    )
    # Each part of a language gets its own copy of the totals, sorted before its stripes.
    n_terms = kept.count()
    parts = max(-(-n_terms // GROUP), min(-(-n_terms // BLOCK), PARTS), 1)
    heads = totals.join(terms, "lang", "left").select(
        "lang", F.explode(F.sequence(*[F.lit(i).cast("bigint") for i in (0, parts - 1)])).alias("part"), F.lit(None).cast("string").alias("term"),
        F.coalesce("terms", F.lit(0).cast("bigint")).alias("docs"), F.col("s.source").alias("sources"), F.col("s.n").alias("counts"),
    )
    stripes = kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    ordered = heads.unionByName(stripes).repartition("lang", "part").sortWithinPartitions("lang", "part", F.asc_nulls_first("term"))
    compared = ordered.mapInArrow(_compare(top), "lang string, source string, part string, item string, value bigint")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top))
