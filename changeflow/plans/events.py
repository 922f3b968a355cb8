"""Jobs over the landed event topic (``change_records``) and raw line stream
(``sse_lines``).  Each takes a session and the folder that holds the tables
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import analytics, approx, causes, decode, feed, lateness, models, ordered, records, spikes
from changeflow.operators.normalize import normalize, site_key
from changeflow.session import materialize
from changeflow.sources.stored import stored_table
from changeflow.sources.tables import read_table


def use_utc(spark: SparkSession) -> None:
    """Days, hours and epoch conversions are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.change_events(read_table(spark, base_dir, "change_records"))


def landed_events(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Decoded events with landed copies still present; see :func:`decode.landed_events`."""
    use_utc(spark)
    return decode.landed_events(read_table(spark, base_dir, "change_records"), columns or decode.EVENT_COLUMNS)


def events_of(spark: SparkSession, base_dir: str, time_col: str = "record") -> DataFrame:
    """Canonical events of the event topic.

    Copies are removed after narrowing to the canonical columns, so the
    copy-removal aggregate hashes a few small columns, not whole events.
    """
    use_utc(spark)
    decoded = decode.decoded_events(decode.spread(read_table(spark, base_dir, "change_records")))
    canonical = normalize(decoded, time_col, keep=("topic",))
    return decode.without_copies(canonical).drop("topic")


def shared_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical events computed once, for jobs that read them in several
    branches (each branch prunes other columns, so Spark cannot share the
    decoding between them on its own)."""
    return materialize(events_of(spark, base_dir))


# ------------------------------------------------------------ decoding

def decode_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed change events, one per distinct record; rejects left out."""
    return change_events(spark, base_dir)


def change_record_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be decoded, with a 200-character excerpt."""
    use_utc(spark)
    return decode.change_record_rejects(read_table(spark, base_dir, "change_records"))


def normalized_events(spark: SparkSession, base_dir: str, time_col: str = "record") -> DataFrame:
    """Canonical events: site key, user key and absolute edit size."""
    return events_of(spark, base_dir, time_col)


def redelivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids carried by two or more distinct records."""
    ev = change_events(spark, base_dir).filter(F.col("id").isNotNull())
    agg = ev.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return agg.filter(F.col("records") >= 2)


def record_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (hour, site): delay between an event's own time and its record time."""
    ev = change_events(spark, base_dir)
    staged = analytics.with_window(ev, "1 hour").withColumn("site", site_key(F.col("server_name")))
    timed = F.col("timestamp") > 0
    lag = F.when(timed, F.unix_millis("event_time") - F.col("timestamp") * 1000)
    agg = staged.groupBy("window_start", "site").agg(
        F.count_if(timed).alias("events"),
        F.count_if(~timed).alias("no_time"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.avg(lag).alias("mean_lag_ms"),
    )
    return agg.filter(F.col("events") > 0).select(
        F.col("window_start").alias("hour_start"), "site", "events", "no_time", "min_lag_ms", "max_lag_ms", "mean_lag_ms"
    )


# ------------------------------------------------------------ analytics

def edit_stats(spark: SparkSession, base_dir: str, window: str = "1 minute") -> DataFrame:
    """Per minute: events, exact distinct users, mean absolute edit size."""
    return analytics.edit_stats(events_of(spark, base_dir), window)


def wiki_counts(spark: SparkSession, base_dir: str, window: str = "1 minute") -> DataFrame:
    return analytics.wiki_counts(events_of(spark, base_dir), window)


def top_wikis(spark: SparkSession, base_dir: str, window: str = "1 minute", n: int = 10) -> DataFrame:
    return analytics.top_wikis(analytics.wiki_counts(events_of(spark, base_dir), window), n)


def wiki_window_summary(spark: SparkSession, base_dir: str, window: str = "1 minute") -> DataFrame:
    return analytics.window_summary(analytics.wiki_counts(events_of(spark, base_dir), window))


def bot_ratio(spark: SparkSession, base_dir: str, window: str = "5 minutes") -> DataFrame:
    return analytics.bot_ratio(events_of(spark, base_dir), window)


def site_minute_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.site_activity(events_of(spark, base_dir), "1 minute")


def bot_ratio_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    out = analytics.bot_ratio_by_site(events_of(spark, base_dir), "5 minutes")
    return out.select("window_start", "site", "bot_edits", "human_edits", "bot_percentage")


def edit_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.edit_stats_by_type(events_of(spark, base_dir), "1 minute")


def top_editors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return analytics.top_editors(events_of(spark, base_dir), "1 hour", n)


def daily_site_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_site_summary(shared_events(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.user_activity(events_of(spark, base_dir))


# ------------------------------------------------------------ spikes

def spike_baseline(spark: SparkSession, base_dir: str, history: int = 5) -> DataFrame:
    counts = analytics.wiki_counts(events_of(spark, base_dir), "1 minute")
    return spikes.trailing_baseline(counts, history).select("window_start", "site", "edits", "baseline", "prior")


def spike_alert_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = analytics.wiki_counts(events_of(spark, base_dir), "1 minute")
    return spikes.spike_alerts(spikes.trailing_baseline(counts, 5))


def spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a site's minute exceeds 2.5x its trailing baseline."""
    return spike_alert_rows(spark, base_dir)


def spike_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spikes.spike_episodes(spike_alert_rows(spark, base_dir))


def spike_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each spike alert the page, user, event type and kind of account that rose most."""
    changes = change_events(spark, base_dir).select("event_time", site_key(F.col("server_name")).alias("site"), "title", "user", "type", "bot")
    events = materialize(analytics.with_window(changes, "1 minute"))
    counts = events.groupBy("window_start", "window_end", "site").agg(F.count(F.lit(1)).alias("edits"))
    based = materialize(spikes.trailing_baseline(counts, 5, windows="usual_windows"))
    alerts = spikes.spike_alerts(based).select("site", "window_start")
    return causes.spike_causes(events, based.join(alerts, ["site", "window_start"]))


def contested_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages where several people undo the edits of others, for patrollers to look at."""
    return causes.contested_pages(landed_events(spark, base_dir, "type", "title", "user", "server_name", "comment"))


# ------------------------------------------------------------ lateness and feed

def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_events(shared_events(spark, base_dir), "1 minute", "10 seconds")


def closed_edit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.closed_edit_stats(shared_events(spark, base_dir), "1 minute", "10 seconds")


def late_events_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_events_by_site(shared_events(spark, base_dir))


def throttled_feed(spark: SparkSession, base_dir: str, interval: str = "200 milliseconds", store: str | None = None) -> DataFrame:
    """Thin the event topic to one event per ``interval``.  The events that pass
    are published as keyed JSON in the table ``feed`` of the folder ``store``."""
    passed = materialize(feed.throttle(shared_events(spark, base_dir), interval)).select("partition", "offset")
    landed = read_table(spark, base_dir, "change_records").join(passed, ["partition", "offset"], "left_semi")
    events = decode.decode_records(landed.dropDuplicates(["partition", "offset"]), with_meta=True)
    published = stored_table(spark, store, "feed").replace(records.event_records(events, ["partition", "offset", "event_time"]))
    return published.select("partition", "offset", "event_time")


def throttled_feed_by_site(spark: SparkSession, base_dir: str, interval: str = "200 milliseconds") -> DataFrame:
    out = feed.throttle(shared_events(spark, base_dir), interval, keys=("site",))
    return out.select("site", "partition", "offset", "event_time")


# ------------------------------------------------------------ raw lines

def parse_change_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.parse_lines(read_table(spark, base_dir, "sse_lines"))


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.rejected_lines(read_table(spark, base_dir, "sse_lines"))


def line_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.line_outcome_counts(read_table(spark, base_dir, "sse_lines"))


def ingest_change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ingest: decoded lines published keyed by site in the republished shape."""
    use_utc(spark)
    decoded = decode.parse_lines(read_table(spark, base_dir, "sse_lines"), with_meta=True)
    return records.event_records(decoded, ["line_id"])


def ingest_progress(spark: SparkSession, base_dir: str, every: int = 1000) -> DataFrame:
    """Every ``every``-th decoded line (in line order) with its wiki, type and user."""
    use_utc(spark)
    decoded = materialize(decode.parse_lines(read_table(spark, base_dir, "sse_lines")).select("line_id", "wiki", "type", "user"))
    staged = decoded.withColumn("_bucket", F.floor(F.col("line_id") / ordered.ORDINAL_BUCKET_LINES))
    numbered = ordered.running_ordinal(staged, [], "_bucket", ["line_id"], "ordinal")
    return numbered.filter(F.col("ordinal") % every == 0).select("ordinal", "line_id", "wiki", "type", "user")


def publish_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four analytics encoded as the keyed JSON records of their topics."""
    ev = shared_events(spark, base_dir)
    counts = analytics.wiki_counts(ev, "1 minute")
    parts = [
        records.stats_records(analytics.edit_stats(ev, "1 minute")),
        records.top_sites_records(analytics.top_wikis(counts, 10)),
        records.bot_ratio_records(analytics.bot_ratio(ev, "5 minutes")),
        records.alert_records(spikes.spike_alerts(spikes.trailing_baseline(counts, 5))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ approximate and learned

def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_users_per_hour(events_of(spark, base_dir))


def approx_pages_touched(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = change_events(spark, base_dir).filter(F.col("title").isNotNull())
    staged = ev.select(F.to_date("event_time").alias("day"), site_key(F.col("server_name")).alias("site"), "title")
    return approx.distinct_estimate(staged, ["day", "site"], "title", "pages_estimate")


def approx_heavy_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_editors(shared_events(spark, base_dir), 0.001)


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = decode.without_copies(landed_events(spark, base_dir, "timestamp").filter(F.col("timestamp") > 0))
    lags = ev.select("event_time", (F.unix_millis("event_time") - F.col("timestamp") * 1000).alias("lag_ms"))
    return approx.lag_quantiles(lags)


def event_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the canonical events, the same rows for the same seed."""
    return approx.hashed_sample(events_of(spark, base_dir), ["partition", "offset"], fraction, seed)


def bot_account_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """p_bot per account with at least 5 events, learned from the bot flag."""
    return models.bot_scores(shared_events(spark, base_dir)).select("user_key", "events", "p_bot")


def activity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected per-minute events of each site by hour of day."""
    return models.seasonal_activity(shared_events(spark, base_dir))
