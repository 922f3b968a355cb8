"""The live jobs run over the landed tables read as streams, to the end of
the input.  Checkpoints, sinks and state go into the folder ``root``; a job that is
started again with the same one goes on where it stopped.  Without it a run
gets a fresh folder below the session's checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import history, results
from changeflow.plans.events import use_utc
from changeflow.session import hadoop_path
from changeflow.sources.stored import stored_table
from changeflow.sources.tables import read_table, read_table_stream
from changeflow.streaming import jobs
from changeflow.streaming.runner import BatchVersions, work_dirs


def _records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table_stream(spark, base_dir, name)


def stream_decode(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_decode(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_decode", root))


def stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_ingest(_records(spark, base_dir, "sse_lines"), work_dirs(spark, "stream_ingest", root))


def stream_ingest_progress(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_ingest_progress(_records(spark, base_dir, "sse_lines"), work_dirs(spark, "stream_ingest_progress", root))


def stream_edit_stats(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_edit_stats(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_edit_stats", root))


def stream_top_wikis(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_top_wikis(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_top_wikis", root))


def stream_bot_ratio(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_bot_ratio(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_bot_ratio", root))


def stream_spike_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_spike_alerts(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_spike_alerts", root))


def stream_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_feed(_records(spark, base_dir, "change_records"), work_dirs(spark, "stream_feed", root))


def stream_snapshots(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_snapshots(_records(spark, base_dir, "result_records"), work_dirs(spark, "stream_snapshots", root))


def stream_latest_values(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_latest_values(_records(spark, base_dir, "result_records"), work_dirs(spark, "stream_latest_values", root))


def stream_expiry_alarms(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_expiry_alarms(_records(spark, base_dir, "result_records"), work_dirs(spark, "stream_expiry_alarms", root))


ANALYTICS = {
    "edit_stats": jobs.stream_edit_stats,
    "top_wikis": jobs.stream_top_wikis,
    "bot_ratio": jobs.stream_bot_ratio,
    "spike_alerts": jobs.stream_spike_alerts,
}


def _run_analytics(spark: SparkSession, base_dir: str, root: str | None, live: str | None) -> dict:
    """Decode the event topic once into a decoded-events table and run each
    analytic as a stream over that table, with its own watermark, checkpoint and sink."""
    root = work_dirs(spark, "start_analytics", root)["root"]
    decode_dirs = work_dirs(spark, "decode", f"{root}/decode")
    table = f"{decode_dirs['sink']}/events"
    fs, folder = hadoop_path(spark, table)
    fs.mkdirs(folder)  # the streams may start before the first events are decoded
    done = {"decode": jobs.stream_decode(_records(spark, base_dir, "change_records"), decode_dirs, live)}
    for name, job in ANALYTICS.items():
        decoded = spark.readStream.schema(f"{jobs.EVENT_SCHEMA}, batch_id int").parquet(table)  # one folder per batch
        done[name] = job(decoded, work_dirs(spark, name, f"{root}/{name}"), live=live)
    return done


def start_live_analytics(spark: SparkSession, base_dir: str, root: str, every: str = "5 seconds") -> dict[str, StreamingQuery]:
    """Start the decoder and the four live analytics side by side, and return the running queries by name."""
    return _run_analytics(spark, base_dir, root, every)


def start_analytics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the four live analytics to the end of the landed input and report the rows each one wrote."""
    results = _run_analytics(spark, base_dir, root, None)
    parts = [results[name].select(F.lit(name).alias("analytic"), "window_start") for name in ANALYTICS]
    return reduce(DataFrame.unionByName, parts).groupBy("analytic").agg(
        F.count(F.lit(1)).alias("rows"), F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window")
    )


def _edits(record: str = "value"):
    """The events that a published result record counts."""
    number = lambda field: F.coalesce(F.get_json_object(record, f"$.{field}").cast("long"), F.lit(0).cast("long"))
    sites = F.from_json(record, "array<struct<edits bigint>>")
    return (
        F.when(F.col("topic") == results.STATS_TOPIC, number("totalEdits"))
        .when(F.col("topic") == results.TOP_SITES_TOPIC, F.aggregate(sites, F.lit(0).cast("long"), lambda a, e: a + e["edits"]))
        .when(F.col("topic") == results.BOT_RATIO_TOPIC, number("botEdits") + number("humanEdits"))
        .otherwise(number("editCount"))
    )


def lines_to_results(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The whole live service over the raw lines: republish the events, thin them
    for the feed, and publish the four analytics.  Returns the result records."""
    root = work_dirs(spark, "lines_to_results", root)["root"]
    ingest = work_dirs(spark, "ingest", f"{root}/ingest")
    jobs.stream_ingest(_records(spark, base_dir, "sse_lines"), ingest)

    def published(*unused: str) -> DataFrame:
        table = spark.readStream.schema(f"{jobs.PUBLISHED_SCHEMA}, batch_id int").parquet(f"{ingest['sink']}/events")
        return table.drop(*unused)

    jobs.stream_feed(published(), work_dirs(spark, "feed", f"{root}/feed"))
    topics = []
    for name, job in ANALYTICS.items():
        dirs = work_dirs(spark, name, f"{root}/{name}")
        job(published("key", "value"), dirs)
        published_results = BatchVersions(f"{dirs['root']}/topic").read_all(spark, jobs.TOPIC_SCHEMA)
        topics.append(published_results.select("topic", "window_start", "key", "value"))
    return reduce(DataFrame.unionByName, topics).withColumn("edits", _edits())


def published_stream(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`lines_to_results` published below ``root``, read back as a stream of topic records."""
    topics = [spark.readStream.schema(f"{jobs.TOPIC_SCHEMA}, batch_id int").parquet(f"{root}/{name}/topic") for name in ANALYTICS]
    binary = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    return reduce(DataFrame.unionByName, topics).select(*binary, "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))


def _gateway(spark: SparkSession, received: Callable[[], DataFrame], root: str) -> dict[str, DataFrame]:
    """Read the result topics and keep latest values, the alert log and the snapshots of both metrics."""
    dirs = lambda name: work_dirs(spark, name, f"{root}/{name}")
    return {
        "latest": jobs.stream_latest_values(received(), dirs("latest_values")),
        "alerts": jobs.stream_alert_log(received(), dirs("alert_log")),
        "edit_stats_snapshot": jobs.stream_snapshots(received(), dirs("stats")),
        "bot_ratio_snapshot": jobs.stream_snapshots(
            received(), dirs("bot_ratio"), "300 seconds", read_results=results.bot_ratio_results, held_schema=jobs.BOT_RATIO_HELD
        ),
    }


SNAPSHOT_EDITS = {"edit_stats_snapshot": "total_edits", "bot_ratio_snapshot": "bot_edits + human_edits"}


def gateway_run(
    spark: SparkSession, base_dir: str, as_of: str = "2026-03-03T00:00:00Z", keep: str = "24 hours", root: str | None = None
) -> DataFrame:
    """The whole serving gateway over the result topics: snapshots of both metrics
    join their stored tables (below ``root/tables``) once per tick, rows older than
    ``keep`` at ``as_of`` are deleted, and latest values and alerts are kept.

    Returns what both tables hold; ``origin`` tells the rows that this run added.
    """
    root = work_dirs(spark, "gateway_run", root)["root"]
    taken = _gateway(spark, lambda: _records(spark, base_dir, "result_records"), root)
    parts = []
    for name, edits in SNAPSHOT_EDITS.items():
        table, initial = stored_table(spark, f"{root}/tables", name), read_table(spark, base_dir, name)
        merged = history.upsert(table.read(initial).select(*initial.columns), taken[name])
        held = table.replace(history.retain(merged, as_of, keep))
        parts.append(held.select(F.lit(name).alias("source_table"), "id", "recorded_at", F.expr(edits).alias("edits"), "origin"))
    return reduce(DataFrame.unionByName, parts)


def service_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Both services in one run: from raw lines to published results, and from
    the published results, read back, to the gateway's tables.

    Returns every row of these tables: ``store, name, time, edits``.
    """
    root = work_dirs(spark, "service_run", root)["root"]
    lines_to_results(spark, base_dir, f"{root}/results")
    kept = _gateway(spark, lambda: published_stream(spark, f"{root}/results"), f"{root}/gateway")
    row = lambda store, name, time, edits: (F.lit(store).alias("store"), name.alias("name"), F.col(time).alias("time"), edits.cast("long").alias("edits"))
    topics = F.create_map(*map(F.lit, ("stats", results.STATS_TOPIC, "top-wikis", results.TOP_SITES_TOPIC, "bot-ratio", results.BOT_RATIO_TOPIC)))
    latest = kept["latest"].withColumn("topic", topics[F.col("metric")])
    parts = [
        latest.select(*row("latest", F.col("metric"), "written_at", _edits("payload"))),
        kept["alerts"].select(*row("alerts", F.col("wiki"), "emitted_at", F.col("edit_count"))),
    ]
    for store, name in (("edit_stats_snapshot", "stats"), ("bot_ratio_snapshot", "bot-ratio")):
        parts.append(kept[store].select(*row(store, F.lit(name), "recorded_at", F.expr(SNAPSHOT_EDITS[store]))))
    return reduce(DataFrame.unionByName, parts)
