"""Readers for the landed tables.

Every table is read with its fixed schema: the record and line tables are
what a Kafka or file sink lands, and the snapshot tables are what the serving
layer stores.  Times are UTC timestamps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kafka-shaped records of a topic, as the Kafka source or a file sink lands them.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)
# One row per received server-sent-event line.
LINE_SCHEMA = "line_id long, conn_id long, received_at timestamp, value string"
STATS_SNAPSHOT_SCHEMA = (
    "id long, window_start timestamp, window_end timestamp, total_edits long, unique_users long, "
    "edits_per_minute double, avg_edit_size double, recorded_at timestamp"
)
BOT_SNAPSHOT_SCHEMA = "id long, bot_edits long, human_edits long, bot_percentage double, recorded_at timestamp"

SCHEMAS = {
    "change_records": RECORD_SCHEMA,
    "result_records": RECORD_SCHEMA,
    "sse_lines": LINE_SCHEMA,
    "edit_stats_snapshot": STATS_SNAPSHOT_SCHEMA,
    "bot_ratio_snapshot": BOT_SNAPSHOT_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``) with its fixed schema."""
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream, files in landing order.

    ``base_dir`` may hold one parquet file or a folder of them per table.
    """
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_shared_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared ``events`` table with its naive timestamps read as UTC."""
    df = spark.read.parquet(table_path(base_dir, "events"))
    return df.withColumn("ts", F.col("ts").cast("timestamp"))
