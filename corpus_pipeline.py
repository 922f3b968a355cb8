"""From raw documents to training batches in five stages.

Each stage takes ``(spark, docs, base_dir)``, works on all documents that the
stage before kept, and returns them with the same columns; the last returns the
batches.  :func:`run` writes every stage's result as Parquet, so a lost executor
or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import decontaminate, packing, quality, secrets, simhash
from changeflow.session import new_work_dir
from changeflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, read_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs, size=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate.without_passages(docs, read_table(spark, base_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Blank out secrets; every document stays."""
    done = secrets.redact(docs)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def pack_batches(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assign the token sequences of every document to batches."""
    return packing.pack(packing.with_token_counts(docs, keep=["doc_id"]))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
