"""Encode events and analytics rows as the keyed JSON records their topics
carry.  Wire times are epoch milliseconds and field names camelCase; nulls
are written as null.  Encoding is a projection (``to_json`` over structs),
except the top-sites list, which gathers at most ``n`` rows per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.normalize import site_key

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json(col: Column) -> Column:
    return F.to_json(col, JSON_OPTIONS)


def republished_event(df: DataFrame) -> Column:
    """The republished event shape: the fixed fields, unknown upstream fields
    dropped, plus ``lengthNew`` and ``lengthOld`` (missing sides read 0).

    Expects decoded columns and the ``meta`` and ``length`` VARIANTs.
    """
    length = F.when(
        F.col("length").isNotNull(),
        F.struct(F.col("length_new").alias("new"), F.col("length_old").alias("old")),
    )
    return to_json(
        F.struct(
            "id", "type", "wiki", "title", "user", "bot", "server_name", "timestamp",
            length.alias("length"), "comment", F.col("meta").alias("meta"),
            F.coalesce("length_new", F.lit(0)).alias("lengthNew"),
            F.coalesce("length_old", F.lit(0)).alias("lengthOld"),
        )
    )


def event_records(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Keyed event records: key = site of the event, value = republished JSON."""
    return decoded.select(*keep, site_key(F.col("server_name")).alias("key"), republished_event(decoded).alias("value"))


def stats_records(stats: DataFrame) -> DataFrame:
    value = to_json(F.struct(
        F.unix_millis("window_start").alias("windowStart"), F.unix_millis("window_end").alias("windowEnd"),
        F.col("total_edits").alias("totalEdits"), F.col("unique_users").alias("uniqueUsers"),
        F.col("avg_edit_size").alias("avgEditSize"), F.col("edits_per_minute").alias("editsPerMinute"),
    ))
    return stats.select(F.lit("changes.stats").alias("topic"), "window_start", F.lit("stats").alias("key"), value.alias("value"))


def top_sites_records(top: DataFrame) -> DataFrame:
    """One record per window: the ranked list as a JSON array in rank order."""
    entry = F.struct("rank", F.col("site").alias("wiki"), "edits", "percentage")
    lists = top.groupBy("window_start").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
    items = F.transform("_l", lambda e: F.struct(e["wiki"].alias("wiki"), e["edits"].alias("edits"), e["percentage"].alias("percentage")))
    return lists.select(
        F.lit("changes.top-sites").alias("topic"), "window_start", F.lit("top-wikis").alias("key"), to_json(items).alias("value")
    )


def bot_ratio_records(ratio: DataFrame) -> DataFrame:
    value = to_json(F.struct(
        F.col("bot_edits").alias("botEdits"), F.col("human_edits").alias("humanEdits"),
        F.col("bot_percentage").alias("botPercentage"), F.unix_millis("window_start").alias("windowStart"),
    ))
    return ratio.select(F.lit("changes.bot-ratio").alias("topic"), "window_start", F.lit("bot-ratio").alias("key"), value.alias("value"))


def alert_records(alerts: DataFrame) -> DataFrame:
    value = to_json(F.struct(
        F.col("alert_id").alias("alertId"), F.col("site").alias("wiki"), "severity",
        F.col("edit_count").alias("editCount"), "baseline", F.unix_millis("detected_at").alias("detectedAt"), "message",
    ))
    return alerts.select(F.lit("changes.alerts").alias("topic"), "window_start", F.col("site").alias("key"), value.alias("value"))
