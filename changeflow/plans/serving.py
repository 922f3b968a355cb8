"""Jobs over the result topics (``result_records``) and the stored snapshot
tables (``edit_stats_snapshot``, ``bot_ratio_snapshot``): what the serving
gateway consumes, records, caches and sweeps.

Jobs that change a stored table take ``store``, the folder that holds the
tables they write (see ``sources.stored``).  A table that is not there yet starts
from the one in ``base_dir``; without ``store`` a run gets a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import history, positions, results
from changeflow.plans.events import closed_edit_stats, use_utc
from changeflow.session import materialize, new_work_dir
from changeflow.sources.stored import stored_table
from changeflow.sources.tables import read_table

STATS_COLUMNS = ["total_edits", "unique_users", "edits_per_minute", "avg_edit_size"]
SNAPSHOT_COLUMNS = ["id", "window_start", "window_end", *STATS_COLUMNS, "recorded_at"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "result_records")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


# ------------------------------------------------------------ result topics

def stats_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.stats_results(_records(spark, base_dir)).drop("payload")


def top_wikis_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.top_wikis_results(_records(spark, base_dir)).drop("payload")


def bot_ratio_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.bot_ratio_results(_records(spark, base_dir)).drop("payload")


def alert_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.alert_results(_records(spark, base_dir)).drop("payload")


def result_record_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.result_rejects(_records(spark, base_dir))


def alert_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per alert id, from its first delivery, with the delivery count."""
    alerts = results.alert_results(_records(spark, base_dir)).filter(F.col("alert_id").isNotNull())
    cols = ["wiki", "severity", "edit_count", "baseline", "detected_at", "message"]
    first = F.min(F.struct("emitted_at", "offset", *cols)).alias("_f")
    agg = alerts.groupBy("alert_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return agg.select("alert_id", *[F.col(f"_f.{c}").alias(c) for c in cols], "deliveries")


def result_emit_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stats window: emits, first emit time and delay after the window end."""
    stats = results.stats_results(_records(spark, base_dir))
    agg = stats.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("emits"),
        F.min(F.struct("emitted_at", "partition", "offset", "window_end")).alias("_f"),
    )
    delay = (F.unix_micros("_f.emitted_at") - F.unix_micros("_f.window_end")) / 1e6
    return agg.select("window_start", "emits", F.col("_f.emitted_at").alias("first_emitted_at"), delay.alias("delay_seconds"))


def _latest_stats_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = results.stats_results(_records(spark, base_dir))
    return history.latest_per(
        stats, ["window_start"], ["emitted_at", "partition", "offset"], ["window_end", *STATS_COLUMNS]
    )


# ------------------------------------------------------------ snapshots

def stats_snapshot_rows(spark: SparkSession, base_dir: str, every: str = "60 seconds") -> DataFrame:
    stats = results.stats_results(_records(spark, base_dir))
    held = history.sample_and_hold(stats, every, "emitted_at", ["partition", "offset"])
    return history.with_snapshot_id(held).select(*SNAPSHOT_COLUMNS)


def stats_snapshots(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """At each 60-second tick, the latest stats result received so far, recorded once per tick."""
    return stored_table(spark, store, "stats_snapshots").add(stats_snapshot_rows(spark, base_dir), "recorded_at")


def bot_ratio_snapshots(spark: SparkSession, base_dir: str, every: str = "300 seconds", store: str | None = None) -> DataFrame:
    """At each 300-second tick, the latest bot-ratio result, recorded once per
    tick; its window start is dropped."""
    bots = results.bot_ratio_results(_records(spark, base_dir))
    held = history.sample_and_hold(bots, every, "emitted_at", ["partition", "offset"])
    rows = history.with_snapshot_id(held).select("id", "bot_edits", "human_edits", "bot_percentage", "recorded_at")
    return stored_table(spark, store, "bot_ratio_snapshots").add(rows, "recorded_at")


def stats_history(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    snaps = _table(spark, base_dir, "edit_stats_snapshot")
    top = history.recent(snaps, n)
    return top.select(
        "position", "id",
        F.coalesce("window_start", "recorded_at").alias("window_start"),
        F.coalesce("window_end", "recorded_at").alias("window_end"),
        "total_edits", "unique_users", "avg_edit_size", "edits_per_minute", "recorded_at",
    )


def bot_ratio_history(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    snaps = _table(spark, base_dir, "bot_ratio_snapshot")
    top = history.recent(snaps, n)
    return top.select(
        "position", "id", "bot_edits", "human_edits", "bot_percentage", F.col("recorded_at").alias("window_start")
    )


def snapshot_range(
    spark: SparkSession, base_dir: str, start: str = "2026-03-02T06:00:00Z", end: str = "2026-03-02T12:00:00Z"
) -> DataFrame:
    return history.between(_table(spark, base_dir, "edit_stats_snapshot"), start, end)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.recent(_table(spark, base_dir, "edit_stats_snapshot"), 1).select(*SNAPSHOT_COLUMNS)


def snapshot_retention(
    spark: SparkSession, base_dir: str, as_of: str = "2026-03-03T00:00:00Z", keep: str = "24 hours", store: str | None = None
) -> DataFrame:
    """Delete the rows of both snapshot tables that are older than ``keep`` at
    ``as_of``, and return the rows that remain."""
    parts = []
    for name in ("edit_stats_snapshot", "bot_ratio_snapshot"):
        table = stored_table(spark, store, name)
        kept = table.replace(history.retain(table.read(_table(spark, base_dir, name)), as_of, keep))
        parts.append(kept.select(F.lit(name).alias("source_table"), "id", "recorded_at"))
    return parts[0].unionByName(parts[1])


def snapshot_upsert(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge freshly sampled snapshots into the stored table; ``origin`` tells
    the rows that this run added."""
    table = stored_table(spark, store, "edit_stats_snapshot")
    stored = table.read(_table(spark, base_dir, "edit_stats_snapshot")).select(*SNAPSHOT_COLUMNS)
    return table.replace(history.upsert(stored, stats_snapshot_rows(spark, base_dir)))


def stale_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.repeats_previous(_table(spark, base_dir, "edit_stats_snapshot"))


def snapshot_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for name, period in (("edit_stats_snapshot", "60 seconds"), ("bot_ratio_snapshot", "300 seconds")):
        gaps = history.recording_gaps(_table(spark, base_dir, name), period)
        parts.append(gaps.select(F.lit(name).alias("source_table"), "gap_start", "gap_end", "seconds"))
    return parts[0].unionByName(parts[1])


def snapshot_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshots against the latest stats result of the same window."""
    snaps = _table(spark, base_dir, "edit_stats_snapshot").filter(F.col("window_start").isNotNull())
    res = _latest_stats_per_window(spark, base_dir).select(
        "window_start", *[F.col(c).alias(f"r_{c}") for c in STATS_COLUMNS]
    )
    joined = snaps.join(res, "window_start")
    same = None
    for c in STATS_COLUMNS:
        eq = F.col(c) == F.col(f"r_{c}")
        same = eq if same is None else same & eq
    return joined.select(
        "id", "window_start", F.col("total_edits").alias("snapshot_total"),
        F.col("r_total_edits").alias("result_total"), same.alias("matches"),
    )


def stats_backfill(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Replace the stored results by recomputed closed windows, keyed by window;
    windows that cannot be recomputed keep their stored result."""
    cols = ["window_end", "total_edits", "unique_users", "avg_edit_size", "edits_per_minute"]
    fresh = closed_edit_stats(spark, base_dir).select("window_start", *[F.col(c).alias(f"n_{c}") for c in cols])
    kept = _latest_stats_per_window(spark, base_dir).select("window_start", *[F.col(c).alias(f"k_{c}") for c in cols])
    joined = fresh.join(kept, "window_start", "full_outer")
    recomputed = F.col("n_window_end").isNotNull()
    merged = joined.select(
        "window_start",
        *[F.when(recomputed, F.col(f"n_{c}")).otherwise(F.col(f"k_{c}")).alias(c) for c in cols],
        F.when(recomputed, F.lit("recomputed")).otherwise(F.lit("kept")).alias("origin"),
    )
    return stored_table(spark, store, "stats_results").replace(merged)


def rebuild_stats_history(spark: SparkSession, base_dir: str, every: str = "60 seconds", store: str | None = None) -> DataFrame:
    """The 60-second snapshot history the gateway would have recorded from the
    closed windows recomputed from the event log."""
    closed = closed_edit_stats(spark, base_dir).withColumn("_available", F.col("window_end") + F.expr("INTERVAL 10 seconds"))
    held = history.sample_and_hold(closed, every, "_available", ["window_start"])
    rows = held.select("recorded_at", "window_start", "window_end", *STATS_COLUMNS)
    return stored_table(spark, store, "rebuilt_stats_history").add(rows, "recorded_at")


# ------------------------------------------------------------ latest-value cache

def latest_values(
    spark: SparkSession, base_dir: str, as_of: str = "2026-03-02T12:02:00Z", ttl: str = "5 minutes"
) -> DataFrame:
    writes = results.latest_writes(_records(spark, base_dir))
    return history.latest(writes, as_of, ttl).select("metric", "written_at", "payload")


def cache_lapses(spark: SparkSession, base_dir: str, ttl: str = "5 minutes") -> DataFrame:
    return history.lapses(results.latest_writes(_records(spark, base_dir)), ttl)


def receive(spark: SparkSession, records: DataFrame, store: str, joined: str | None = None, until: str | None = None) -> DataFrame:
    """What a gateway receives from its stored position on, up to ``until`` or the end.

    The table ``reader_positions`` below ``store`` holds the position of every
    partition.  Without it the gateway is new and starts at the record that was
    the newest at ``joined``, by default now.  Records are computed before the
    new positions are stored, so a failed run is repeated and not skipped.
    """
    table = stored_table(spark, store, "reader_positions")
    start = table.read(positions.positions_at(records, joined))
    end = positions.positions_at(records, until)
    received = materialize(positions.unread(records, start, end))
    table.replace(end)
    return received


def gateway_restart(
    spark: SparkSession, base_dir: str, joined: str = "2026-03-02T12:00:00Z", stopped: str = "2026-03-02T18:00:00Z", store: str | None = None
) -> DataFrame:
    """Records that a gateway receives which joins the running service, stops
    (``session`` 1) and comes back (``session`` 2)."""
    columns = ["topic", "partition", "offset", "timestamp"]
    records = _records(spark, base_dir).select(*columns).union(read_table(spark, base_dir, "change_records").select(*columns))
    store = store or new_work_dir(spark, "gateway")
    sessions = [receive(spark, records, store, joined, until) for until in (stopped, None)]
    first, second = (df.withColumnRenamed("timestamp", "record_time").withColumn("session", F.lit(i)) for i, df in enumerate(sessions, 1))
    return first.unionByName(second)
