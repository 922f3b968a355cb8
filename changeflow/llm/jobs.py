"""The operators applied to the stored tables ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels``: each job takes the session and the folder of the
tables and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (
    decontaminate, divergence, html, impact_search, licenses, packing, quality, resampling, secrets, shards, simhash, substrings, warc,
)
from changeflow.session import materialize, new_work_dir
from changeflow.sources.tables import read_table


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements of every document and how freely it may be reused (``score``)."""
    found = licenses.with_licenses(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    joined = [F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *joined, F.col("freedom").alias("score"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages")
    found = html.with_main_text(pages, html.learn_weights(pages), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and list the sequences as read back."""
    path = new_work_dir(spark, "shards")
    shards.write_shards(read_table(spark, base_dir, "documents"), path)
    return shards.read_sequences(spark, path)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC packages, and list the records as read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places, and a digest of the announced ones."""
    found = secrets.with_secrets(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document an earlier document has already, and a digest of the rest."""
    return substrings.without_repeats(read_table(spark, base_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the certified rules."""
    scored = materialize(quality.with_signals(read_table(spark, base_dir, "documents"), keep=["doc_id", "lang"]))
    cutoffs = quality.fit_cutoffs(quality.good_holdout(scored, read_table(spark, base_dir, "labels")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *counts, quality.base_failed().alias("base_failed"), quality.verdict(cutoffs).alias("kept"))


def packed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch and place of every document's token sequences."""
    return packing.pack(packing.with_token_counts(read_table(spark, base_dir, "documents"), keep=["doc_id"]))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places in documents where a benchmark passage occurs."""
    return decontaminate.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each one off."""
    return divergence.source_divergence(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every 50th embedding the five others with the greatest inner products."""
    return impact_search.top_inner_products(read_table(spark, base_dir, "embeddings"))


def target_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that it resembles the benchmark texts."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
