"""Windowed activity statistics over canonical events.

All windows are tumbling and aligned to the epoch, covering
``[window_start, window_end)``; a window without events has no row.  Global
statistics group by the window alone: partial aggregation before the shuffle
turns the single hot key (all events of one minute) into one small row per
map task, and exact distinct counts are planned by Spark as a two-level
aggregate over (window, user), which is also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_window(df: DataFrame, size: str, time_col: str = "event_time") -> DataFrame:
    """Add window_start and window_end of the tumbling window of ``size``."""
    w = F.window(time_col, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def window_minutes(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0


def ratio_percent(part: Column, total: Column) -> Column:
    """``part / total * 100.0`` in that order (the order fixes the last digit)."""
    return F.when(total > 0, part / total * 100.0).otherwise(F.lit(0.0))


def edit_stats(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per window: events, exact distinct users and mean absolute edit size.

    Every event counts as an edit, whatever its type.
    """
    agg = with_window(events, window).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_edits"),
        F.count_distinct("user_key").alias("unique_users"),
        F.sum("size").alias("_size"),
    )
    return agg.select(
        "window_start",
        "window_end",
        "total_edits",
        "unique_users",
        (F.col("_size") / F.col("total_edits")).alias("avg_edit_size"),
        (F.col("total_edits") / window_minutes(F.col("window_start"), F.col("window_end"))).alias("edits_per_minute"),
    )


def wiki_counts(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Events per (window, site): the count behind top sites and spikes."""
    return with_window(events, window).groupBy("window_start", "window_end", "site").agg(
        F.count(F.lit(1)).alias("edits")
    )


def top_wikis(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest sites of each window with their share of all events.

    Shares are taken over every site of the window before the cut; ties rank
    by site in byte order.  Both window functions share one partitioning by
    window, so the counts are shuffled once.
    """
    by_window = Window.partitionBy("window_start")
    ranked = counts.withColumn("_total", F.sum("edits").over(by_window)).withColumn(
        "rank", F.row_number().over(by_window.orderBy(F.desc("edits"), F.asc("site")))
    )
    return ranked.filter(F.col("rank") <= n).select(
        "window_start",
        F.col("rank").cast("int").alias("rank"),
        "site",
        "edits",
        ratio_percent(F.col("edits"), F.col("_total")).alias("percentage"),
    )


def window_summary(counts: DataFrame) -> DataFrame:
    """Per window: active sites and the leading site (ties by site ascending)."""
    agg = counts.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("sites"),
        F.min(F.struct((-F.col("edits")).alias("neg"), F.col("site").alias("site"))).alias("_lead"),
    )
    return agg.select(
        "window_start", "sites", F.col("_lead.site").alias("leader"), (-F.col("_lead.neg")).alias("leader_edits")
    )


def bot_ratio(events: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per window: bot events, human events and the bot percentage."""
    agg = with_window(events, window).groupBy("window_start", "window_end").agg(
        F.count_if(F.col("bot")).alias("bot_edits"),
        F.count_if(~F.col("bot")).alias("human_edits"),
    )
    total = F.col("bot_edits") + F.col("human_edits")
    return agg.withColumn("bot_percentage", ratio_percent(F.col("bot_edits"), total))


def site_activity(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per (window, site): events, bot and human events, exact distinct users
    and total absolute edit size."""
    return with_window(events, window).groupBy("window_start", "site").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("bot")).alias("bot_edits"),
        F.count_if(~F.col("bot")).alias("human_edits"),
        F.count_distinct("user_key").alias("unique_users"),
        F.sum("size").alias("size_sum"),
    )


def bot_ratio_by_site(events: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Bot and human events and the bot percentage per (window, site)."""
    agg = with_window(events, window).groupBy("window_start", "site").agg(
        F.count_if(F.col("bot")).alias("bot_edits"),
        F.count_if(~F.col("bot")).alias("human_edits"),
    )
    total = F.col("bot_edits") + F.col("human_edits")
    return agg.withColumn("bot_percentage", ratio_percent(F.col("bot_edits"), total))


def edit_stats_by_type(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Edit stats per (window, event type); a null type is its own group."""
    agg = with_window(events, window).groupBy("window_start", "type").agg(
        F.count(F.lit(1)).alias("total_edits"),
        F.count_distinct("user_key").alias("unique_users"),
        F.sum("size").alias("_size"),
    )
    return agg.select(
        "window_start", "type", "total_edits", "unique_users",
        (F.col("_size") / F.col("total_edits")).alias("avg_edit_size"),
    )


def top_editors(events: DataFrame, window: str = "1 hour", n: int = 10) -> DataFrame:
    """The ``n`` most active users per window, with distinct sites and bot events.

    The per-user aggregate is combined map-side, so a very active account
    reaches the ranking as one row per window.
    """
    per_user = with_window(events, window).groupBy("window_start", "user_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("site").alias("sites"),
        F.count_if(F.col("bot")).alias("bot_events"),
    )
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("events"), F.asc("user_key")))
    ranked = per_user.withColumn("rank", rank).filter(F.col("rank") <= n)
    return ranked.select(
        F.col("window_start").alias("hour_start"), F.col("rank").cast("int").alias("rank"),
        "user_key", "events", "sites", "bot_events",
    )


def daily_site_summary(events: DataFrame) -> DataFrame:
    """Per (UTC day, site): events, distinct users, bot share, new pages, mean
    edit size, the busiest minute and the site's rank among the day's sites."""
    day = F.to_date("event_time")
    daily = events.groupBy(day.alias("day"), "site").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_key").alias("unique_users"),
        F.count_if(F.col("bot")).alias("_bots"),
        F.count_if(F.col("type") == "new").alias("new_pages"),
        F.sum("size").alias("_size"),
    )
    minutes = with_window(events, "1 minute").groupBy("window_start", "site").agg(F.count(F.lit(1)).alias("n"))
    peaks = minutes.groupBy(F.to_date("window_start").alias("day"), "site").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("window_start").alias("start"))).alias("_peak")
    )
    joined = daily.join(peaks, ["day", "site"])
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("events"), F.asc("site")))
    return joined.select(
        "day", "site", "events", "unique_users",
        (F.col("_bots") / F.col("events")).alias("bot_share"),
        "new_pages",
        (F.col("_size") / F.col("events")).alias("avg_edit_size"),
        F.col("_peak.start").alias("peak_minute"),
        (-F.col("_peak.neg")).alias("peak_edits"),
        rank.cast("int").alias("rank"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user over the whole input: events, sites, bot events, first and
    last seen, total absolute edit size."""
    return events.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("site").alias("sites"),
        F.count_if(F.col("bot")).alias("bot_events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.sum("size").alias("size_sum"),
    )
