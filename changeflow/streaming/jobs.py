"""The live jobs as Structured Streaming queries.

They use the same decoding and the same window rules as the batch jobs; what
differs is only what a stream requires:

* windows wait for the slowest partition of the topic, and counts, the spike
  history and the feed's last passed event are keyed state (``windows``);
* every result is written twice, as a table (``dirs['sink']``) and as the keyed
  JSON records of its topic (``dirs['root']/topic``);
* the snapshot tick and each metric's latest value are kept by ``foreachBatch``
  jobs in versioned tables (``runner.BatchVersions``).

Every job takes a streaming DataFrame of landed records or lines plus its
work folders, runs to the end of the input and returns what it wrote; with
``live`` (a trigger interval) it instead starts continuously and returns the
running query.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import json_fields as J
from changeflow.operators import decode, feed, history, ordered, results, spikes
from changeflow.operators import records as R
from changeflow.operators.analytics import ratio_percent, top_wikis, window_minutes
from changeflow.operators.normalize import NORMALIZED_COLUMNS, edit_size, normalize, site_key, user_key
from changeflow.streaming.expiry import expiry_alarms
from changeflow.streaming.runner import BatchVersions, batch_ids, run
from changeflow.streaming.windows import closed_counts, live_throttle

EVENT_SCHEMA = (
    "partition int, offset long, event_time timestamp, id string, type string, wiki string, title string, "
    "user string, bot boolean, server_name string, timestamp long, length_new int, length_old int, comment string"
)


def decoded_stream(records: DataFrame) -> DataFrame:
    """Decoded events of a record stream with ``topic`` and ``_bad`` (copies kept)."""
    return decode.decode_records(records)


def events_stream(records: DataFrame) -> DataFrame:
    """Canonical events of a record stream (landed copies still present)."""
    good = J.keep_where(decoded_stream(records).drop("excerpt").withColumn("_ok", ~F.col("_bad")), "_ok")
    return normalize(good, "record")


def as_events(source: DataFrame) -> DataFrame:
    """Canonical events from a stream of landed records (``value`` column), of
    decoded events (a decoded-events table) or of canonical events."""
    if "value" in source.columns:
        return events_stream(source)
    if "site" in source.columns:
        return source
    return normalize(source, "record")


# ------------------------------------------------------------ decode and ingest

def stream_decode(records: DataFrame, dirs: dict[str, str], live: str | None = None):
    """Continuously decode the event topic into an events table and a reject
    table (``dirs['sink']/events`` and ``/rejects``).

    A landed copy is recognised by its record key among what earlier batches
    wrote, however long ago that was; only their files that reach into the
    batch's offset range are read.
    """
    spark = records.sparkSession
    out_events = BatchVersions(f"{dirs['sink']}/events")
    out_rejects = BatchVersions(f"{dirs['sink']}/rejects")
    key = ["partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        held = batch = batch.dropDuplicates(["topic", *key]).persist()
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        for out in (out_events, out_rejects):
            known = out.written_before(spark, batch_id, "partition int, offset long")
            batch = batch.join(known.filter(F.col("offset").between(low, high)), key, "left_anti")
        good = J.keep_where(batch.withColumn("_ok", ~F.col("_bad")), "_ok")
        out_events.write(good.select(*key, "event_time", *decode.EVENT_COLUMNS), batch_id)
        out_rejects.write(J.keep_where(batch, "_bad").select(*key, "event_time", "excerpt"), batch_id)
        held.unpersist()

    return run(decoded_stream(records).writeStream.foreachBatch(write), dirs["checkpoint"], live,
               lambda: out_events.read_all(spark, EVENT_SCHEMA))


# What the ingest job writes for each decoded line: the canonical event, whose
# partition is 0, offset the line's id and time that of its receipt, and its record.
PUBLISHED_SCHEMA = (
    "line_id long, partition int, offset long, event_time timestamp, site string, user_key string, bot boolean, "
    "type string, size long, key string, value string"
)


def stream_ingest(lines: DataFrame, dirs: dict[str, str], live: str | None = None):
    """The ingest job on a raw line stream: decoded lines published as keyed
    records (``/events``), rejected lines quarantined with excerpts (``/rejects``)."""
    spark = lines.sparkSession
    classified = decode.classify_lines(lines, with_meta=True)
    out = BatchVersions(f"{dirs['sink']}/events")
    quarantine = BatchVersions(f"{dirs['sink']}/rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = J.keep_where(batch.withColumn("_ok", F.col("outcome") == "decoded"), "_ok")
        ok = ok.withColumns({
            "partition": F.lit(0), "offset": F.col("line_id"), "event_time": F.date_trunc("millisecond", "received_at"),
            "site": site_key(F.col("server_name")), "user_key": user_key(F.col("user")),
            "size": edit_size(F.col("length_new"), F.col("length_old")),
        })
        out.write(R.event_records(ok, ["line_id", *NORMALIZED_COLUMNS]), batch_id)
        bad = J.keep_where(batch.withColumn("_rej", F.col("outcome") == "rejected"), "_rej")
        quarantine.write(bad.select("line_id", "conn_id", F.substring("candidate", 1, 200).alias("excerpt")), batch_id)
        batch.unpersist()

    return run(classified.writeStream.foreachBatch(write), dirs["checkpoint"], live,
               lambda: out.read_all(spark, "line_id long, key string, value string"))


PROGRESS_SCHEMA = "ordinal long, line_id long, wiki string, type string, user string"


def stream_ingest_progress(
    lines: DataFrame, dirs: dict[str, str], every: int = 1000, live: str | None = None, report: Callable[[int], None] | None = None
):
    """Running count of decoded events while lines arrive, in line order: a row
    for every ``every``-th event and one for the last.

    Each batch also stores its last event, whose number the next batch goes on
    from, also after a restart.  ``report`` gets the count after each batch;
    by default it is logged.
    """
    spark = lines.sparkSession
    report = report or (lambda n: logging.getLogger(__name__).info("%d events decoded", n))
    marks = BatchVersions(dirs["sink"])
    columns = [c.split()[0] for c in PROGRESS_SCHEMA.split(", ")]

    def count(batch: DataFrame, batch_id: int) -> None:
        before = marks.latest_before(spark, batch_id, PROGRESS_SCHEMA).orderBy(F.desc("ordinal")).limit(1)
        start = (before.first() or [0])[0]
        held = batch.withColumn("_bucket", F.floor(F.col("line_id") / ordered.ORDINAL_BUCKET_LINES)).persist()
        numbered = ordered.running_ordinal(held, [], "_bucket", ["line_id"], "ordinal").withColumn("ordinal", F.col("ordinal") + start)
        last = start + held.count()
        kept = numbered.filter((F.col("ordinal") % every == 0) | (F.col("ordinal") == last)).select(*columns)
        marks.write(kept if last > start else before, batch_id)
        held.unpersist()
        report(last)

    def read() -> DataFrame:
        rows = marks.read_all(spark, PROGRESS_SCHEMA).distinct()
        return rows.filter((F.col("ordinal") % every == 0) | (F.col("ordinal") == rows.select(F.max("ordinal")).scalar()))

    decoded = decode.parse_lines(lines).select("line_id", "wiki", "type", "user")
    return run(decoded.writeStream.foreachBatch(count), dirs["checkpoint"], live, read)


# ------------------------------------------------------------ windowed analytics

STATS_SCHEMA = (
    "window_start timestamp, window_end timestamp, total_edits long, unique_users long, avg_edit_size double, edits_per_minute double"
)
TOP_SCHEMA = "window_start timestamp, rank int, site string, edits long, percentage double"
BOT_RATIO_SCHEMA = "window_start timestamp, window_end timestamp, bot_edits long, human_edits long, bot_percentage double"


# Published results as their readers get them.  Offsets rise with the micro-batch and the window, with gaps between batches.
TOPIC_SCHEMA = "topic string, window_start timestamp, key string, value string, partition int, offset long, timestamp timestamp"


def _with_position(records: DataFrame, batch_id: int, wait: str) -> DataFrame:
    """Topic records with partition, offset and record time, ``wait`` after the
    start of their window; the same again if the batch is tried again."""
    place = F.row_number().over(Window.partitionBy("topic").orderBy("window_start", "key"))
    return records.select(
        "*", F.lit(0).alias("partition"), (F.lit(batch_id << 32) + place).cast("long").alias("offset"),
        (F.col("window_start") + F.expr(f"INTERVAL {wait}")).alias("timestamp"),
    )


def _publish(
    out: DataFrame, schema: str, encode: Callable[[DataFrame], DataFrame], dirs: dict[str, str], live: str | None,
    finish: Callable[[DataFrame], DataFrame], window: str, grace: str,
):
    """Run the stream ``out`` and write the closed windows of each batch, after
    ``finish``, as rows and, by ``encode``, as topic records.  A batch that is
    tried again overwrites what it wrote."""
    wait = f"{feed.interval_micros(window) + feed.interval_micros(grace)} microseconds"
    spark = out.sparkSession
    rows, topic = BatchVersions(dirs["sink"]), BatchVersions(f"{dirs['root']}/topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows.write(finish(batch), batch_id)
        topic.write(_with_position(encode(rows.read(spark, batch_id, schema)), batch_id, wait), batch_id)

    return run(out.writeStream.outputMode("append").foreachBatch(write), dirs["checkpoint"], live, lambda: rows.read_all(spark, schema))


def _may_repeat(source: DataFrame) -> bool:
    """Landed records can be there twice; tables that a job wrote have no copies."""
    return "value" in source.columns


def stream_edit_stats(
    records: DataFrame, dirs: dict[str, str], window: str = "1 minute", grace: str = "10 seconds", live: str | None = None
):
    """Live edit stats: each window emitted once, after window end + grace."""
    per_user = closed_counts(as_events(records), F.col("user_key"), window, grace, _may_repeat(records), F.col("size"))

    def stats(batch: DataFrame) -> DataFrame:
        total = batch.groupBy("window_start", "window_end").agg(
            F.sum("n").alias("total_edits"), F.count(F.lit(1)).alias("unique_users"), F.sum("size").alias("_size")
        )
        return total.select(
            "window_start", "window_end", "total_edits", "unique_users", (F.col("_size") / F.col("total_edits")).alias("avg_edit_size"),
            (F.col("total_edits") / window_minutes(F.col("window_start"), F.col("window_end"))).alias("edits_per_minute"),
        )

    return _publish(per_user, STATS_SCHEMA, R.stats_records, dirs, live, stats, window, grace)


def stream_top_wikis(
    records: DataFrame, dirs: dict[str, str], window: str = "1 minute", grace: str = "10 seconds", n: int = 10,
    live: str | None = None,
):
    """Live top sites per window with shares, emitted once per closed window."""
    counts = closed_counts(as_events(records), F.col("site"), window, grace, _may_repeat(records))
    # All sites of a window arrive in the batch that closes it, so the cut can be made there.
    top = lambda batch: top_wikis(batch.select("window_start", F.col("name").alias("site"), F.col("n").alias("edits")), n)
    return _publish(counts, TOP_SCHEMA, R.top_sites_records, dirs, live, top, window, grace)


def stream_bot_ratio(
    records: DataFrame, dirs: dict[str, str], window: str = "5 minutes", grace: str = "30 seconds", live: str | None = None
):
    """Live bot ratio per window, emitted once after the grace period."""
    by_kind = closed_counts(as_events(records), F.col("bot").cast("string"), window, grace, _may_repeat(records))

    def ratio(batch: DataFrame) -> DataFrame:
        count = lambda kind: F.sum(F.when(F.col("name") == kind, F.col("n")).otherwise(0))
        total = batch.groupBy("window_start", "window_end").agg(count("true").alias("bot_edits"), count("false").alias("human_edits"))
        return total.withColumn("bot_percentage", ratio_percent(F.col("bot_edits"), F.col("bot_edits") + F.col("human_edits")))

    return _publish(by_kind, BOT_RATIO_SCHEMA, R.bot_ratio_records, dirs, live, ratio, window, grace)


ALERT_SCHEMA = (
    "alert_id string, site string, window_start timestamp, severity string, edit_count long, baseline double, "
    "detected_at timestamp, message string"
)


def stream_spike_alerts(
    records: DataFrame, dirs: dict[str, str], grace: str = "30 seconds", history_rows: int = 5,
    warning: float = 2.5, critical: float = 4.0, live: str | None = None,
):
    """Live spike alerts: closed per-site minute counts against the mean of the
    site's previous ``history_rows`` counts, which the stream's state keeps."""
    counts = closed_counts(as_events(records), F.col("site"), "1 minute", grace, _may_repeat(records), history=history_rows)

    def alerts(batch: DataFrame) -> DataFrame:
        return spikes.spike_alerts(batch.withColumnsRenamed({"name": "site", "n": "edits"}), warning, critical, grace)

    return _publish(counts, ALERT_SCHEMA, R.alert_records, dirs, live, alerts, "1 minute", grace)


def stream_feed(records: DataFrame, dirs: dict[str, str], interval: str = "200 milliseconds", live: str | None = None):
    """Live feed: events pass in record-time order when at least ``interval``
    after the last passed one, whose time is the stream's state.  Each passed
    event is written with its JSON.  ``records`` are landed records, or events
    that the ingest job published."""
    spark = records.sparkSession
    passed = BatchVersions(dirs["sink"])
    landed = "event_time" not in records.columns
    good = lambda decoded: J.keep_where(decoded.withColumn("_ok", ~F.col("_bad")), "_ok")
    if landed:
        rows = records.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"), "value")
        times = good(decode.decode_records(records))
    else:
        rows = times = records.select("partition", "offset", "event_time", "key", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        if landed:
            decoded = decode.decode_records(batch.withColumnRenamed("event_time", "timestamp"), with_meta=True)
            batch = R.event_records(good(decoded), ["partition", "offset", "event_time"])
        # Of the events at one time the first one passes.
        place = F.row_number().over(Window.partitionBy("event_time").orderBy("partition", "offset"))
        passed.write(batch.withColumn("_place", place).filter("_place = 1").drop("_place"), batch_id)

    return run(live_throttle(rows, times, interval).writeStream.foreachBatch(write), dirs["checkpoint"], live,
               lambda: passed.read_all(spark, "partition int, offset long, event_time timestamp"))


# What a snapshot holds of each metric's result.
STATS_HELD = (
    "window_start timestamp, window_end timestamp, total_edits long, unique_users long, edits_per_minute double, avg_edit_size double"
)
BOT_RATIO_HELD = "bot_edits long, human_edits long, bot_percentage double"


def stream_snapshots(
    result_records: DataFrame, dirs: dict[str, str], every: str = "60 seconds", live: str | None = None,
    read_results: Callable[[DataFrame], DataFrame] = results.stats_results, held_schema: str = STATS_HELD,
):
    """Continuously turn a result stream, by default that of the stats, into sample-and-hold rows.

    A tick is written once a result emitted at or after it has arrived; the
    latest result seen so far is the state.  After the input ends, the ticks
    up to one period past the last result are written too.  Rows are keyed by
    recorded_at, and each batch overwrites only its own folder.
    """
    spark = result_records.sparkSession
    every_us = feed.interval_micros(every)
    state = BatchVersions(f"{dirs['root']}/state")
    rows = BatchVersions(dirs["sink"])
    cols = [c.split()[0] for c in held_schema.split(", ")]
    result_schema = f"partition int, offset long, emitted_at timestamp, {held_schema}"
    snapshot_schema = f"id long, {held_schema}, recorded_at timestamp"

    def emit(results_df: DataFrame, low_us, high_us, batch_id: int) -> None:
        held = history.sample_and_hold(results_df, every, "emitted_at", ["partition", "offset"], until=F.timestamp_micros(F.lit(high_us)))
        if low_us is not None:
            held = held.filter(F.unix_micros("recorded_at") > low_us)
        rows.write(history.with_snapshot_id(held).select("id", *cols, "recorded_at"), batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = read_results(batch).select("partition", "offset", "emitted_at", *cols)
        prior = state.latest_before(spark, batch_id, result_schema + ", last_tick long")
        last_tick = prior.agg(F.max("last_tick")).first()[0]
        both = prior.drop("last_tick").unionByName(new).persist()
        newest = both.agg(F.max(F.unix_micros("emitted_at"))).first()[0]
        if newest is None:
            state.write_state(prior, batch_id)
            return
        high = (newest // every_us) * every_us + 1
        emit(both, last_tick, high, batch_id)
        latest = history.latest_per(both, [], ["emitted_at", "partition", "offset"], ["partition", "offset", "emitted_at", *cols])
        state.write_state(latest.withColumn("last_tick", F.lit(high - 1)), batch_id)
        both.unpersist()

    query = run(result_records.writeStream.foreachBatch(step), dirs["checkpoint"], live, lambda: None)
    if live:
        return query
    final = state.newest(spark, result_schema + ", last_tick long")
    done = final.select(F.unix_micros("emitted_at").alias("t"), "last_tick").first()
    if done is not None:
        # End of input: the ticks up to one period after the newest result.  They take the place
        # of the next batch, so a restart writes them anew instead of once more.
        closing_batch = batch_ids(spark, state.root)[-1] + 1
        emit(final.drop("last_tick"), done["last_tick"], done["t"] + every_us, closing_batch)
    return rows.read_all(spark, snapshot_schema)


def stream_latest_values(result_records: DataFrame, dirs: dict[str, str], live: str | None = None):
    """Continuously keep one row per metric: its newest payload and write time."""
    spark = result_records.sparkSession
    state = BatchVersions(dirs["sink"])
    schema = "metric string, written_at timestamp, partition int, offset long, payload string"

    def step(batch: DataFrame, batch_id: int) -> None:
        writes = results.latest_writes(batch).select("metric", "written_at", "partition", "offset", "payload")
        both = state.latest_before(spark, batch_id, schema).unionByName(writes)
        newest = history.latest_per(both, ["metric"], ["written_at", "partition", "offset"], ["written_at", "partition", "offset", "payload"])
        state.write_state(newest, batch_id)

    return run(result_records.writeStream.foreachBatch(step), dirs["checkpoint"], live,
               lambda: state.newest(spark, schema).select("metric", "written_at", "payload"))


def stream_expiry_alarms(result_records: DataFrame, dirs: dict[str, str], ttl: str = "5 minutes", live: str | None = None):
    """Raise an alarm when a metric's latest value expires, while the outage lasts."""
    spark = result_records.sparkSession
    writes = results.latest_writes(result_records).select("metric", F.col("written_at").alias("time"))
    alarms = expiry_alarms(writes, result_records.select(F.col("timestamp").alias("time")), ["stats", "top-wikis", "bot-ratio"], ttl)
    log = BatchVersions(dirs["sink"])
    return run(alarms.writeStream.foreachBatch(log.write), dirs["checkpoint"], live,
               lambda: log.read_all(spark, "metric string, written_at timestamp, expired_at timestamp"))


def stream_alert_log(result_records: DataFrame, dirs: dict[str, str], live: str | None = None):
    """Continuously log every alert received, repeated deliveries included."""
    spark = result_records.sparkSession
    log = BatchVersions(dirs["sink"])
    alerts = results.alert_results(result_records).select(
        "partition", "offset", "emitted_at", "alert_id", "wiki", "severity", "edit_count", "baseline", "detected_at", "message"
    )
    schema = (
        "partition int, offset long, emitted_at timestamp, alert_id string, wiki string, severity string, edit_count long, "
        "baseline double, detected_at timestamp, message string"
    )
    return run(alerts.writeStream.foreachBatch(log.write), dirs["checkpoint"], live, lambda: log.read_all(spark, schema))
