"""Decode the four result topics as the serving gateway consumes them.

Each result topic carries JSON values: an object for stats, bot ratio and
alerts, and an array of ranked site objects for top sites.  Numbers may come
as strings of digits; a missing or null field reads as 0.  Values that do not
decode are skipped by the consumer and listed by ``result_rejects``.  Landed
copies of a record (same topic, partition, offset) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import json_fields as J

STATS_TOPIC = "changes.stats"
TOP_SITES_TOPIC = "changes.top-sites"
BOT_RATIO_TOPIC = "changes.bot-ratio"
ALERTS_TOPIC = "changes.alerts"

STATS_SPEC = [
    ("window_start", "$.windowStart", "long0"),
    ("window_end", "$.windowEnd", "long0"),
    ("total_edits", "$.totalEdits", "long0"),
    ("unique_users", "$.uniqueUsers", "long0"),
    ("avg_edit_size", "$.avgEditSize", "double0"),
    ("edits_per_minute", "$.editsPerMinute", "double0"),
]
BOT_RATIO_SPEC = [
    ("window_start", "$.windowStart", "long0"),
    ("bot_edits", "$.botEdits", "long0"),
    ("human_edits", "$.humanEdits", "long0"),
    ("bot_percentage", "$.botPercentage", "double0"),
]
ALERT_SPEC = [
    ("alert_id", "$.alertId", "text"),
    ("wiki", "$.wiki", "text"),
    ("severity", "$.severity", "text"),
    ("edit_count", "$.editCount", "long0"),
    ("baseline", "$.baseline", "double0"),
    ("detected_at", "$.detectedAt", "long0"),
    ("message", "$.message", "text"),
]

RECORD_KEY = ["topic", "partition", "offset"]


def _records_of(records: DataFrame, topic: str) -> DataFrame:
    one = records.filter(F.col("topic") == topic).dropDuplicates(RECORD_KEY)
    text = F.col("value").cast("string")
    return one.select(
        "topic", "partition", "offset", F.col("timestamp").alias("emitted_at"),
        F.col("key").cast("string").alias("key"),
        text.alias("payload"),
        F.when(F.is_valid_utf8(text), text).alias("_text"),
    )


def _decode_object(records: DataFrame, topic: str, spec) -> DataFrame:
    staged = _records_of(records, topic)
    keep = ["topic", "partition", "offset", "emitted_at", "key", "payload"]
    parsed = staged.select(*keep, "_text", J.json_object(F.col("_text")).alias("_obj"))
    return J.decode_fields(parsed, "_obj", keep, spec, "_text")


def _good(d: DataFrame) -> DataFrame:
    return J.keep_where(d.withColumn("_ok", ~F.col("_bad")), "_ok").drop("_ok")


def _rejected(d: DataFrame) -> DataFrame:
    return J.keep_where(d, "_bad")


def _millis(c: str):
    return F.timestamp_millis(F.col(c))


def stats_results(records: DataFrame) -> DataFrame:
    """One typed row per decoded stats record; a window emitted twice gives two rows."""
    d = _decode_object(records, STATS_TOPIC, STATS_SPEC)
    return _good(d).select(
        "partition", "offset", "emitted_at",
        _millis("window_start").alias("window_start"), _millis("window_end").alias("window_end"),
        "total_edits", "unique_users", "avg_edit_size", "edits_per_minute", "payload",
    )


def bot_ratio_results(records: DataFrame) -> DataFrame:
    d = _decode_object(records, BOT_RATIO_TOPIC, BOT_RATIO_SPEC)
    return _good(d).select(
        "partition", "offset", "emitted_at", _millis("window_start").alias("window_start"),
        "bot_edits", "human_edits", "bot_percentage", "payload",
    )


def alert_results(records: DataFrame) -> DataFrame:
    d = _decode_object(records, ALERTS_TOPIC, ALERT_SPEC)
    return _good(d).select(
        "partition", "offset", "emitted_at", "key", "alert_id", "wiki", "severity", "edit_count",
        "baseline", _millis("detected_at").alias("detected_at"), "message", "payload",
    )


def _element_ok(e):
    wiki = J.member(e, "$.wiki")
    edits = J.member(e, "$.edits")
    pct = J.member(e, "$.percentage")
    _, wiki_bad = J.as_text(wiki, J.kind(wiki))
    _, edits_bad = J.as_long(edits, J.kind(edits), default=0)
    _, pct_bad = J.as_double(pct, J.kind(pct))
    return (J.kind(e) == "OBJECT") & ~F.coalesce(wiki_bad | edits_bad | pct_bad, F.lit(False))


def _top_sites_records(records: DataFrame) -> DataFrame:
    staged = _records_of(records, TOP_SITES_TOPIC)
    arr = F.try_variant_get(J.json_array(F.col("_text")), "$", "array<variant>")
    staged = staged.withColumn("_items", arr)
    ok = F.col("_items").isNotNull() & F.forall("_items", _element_ok)
    return staged.withColumn("_bad", ~F.coalesce(ok, F.lit(False)))


def top_wikis_results(records: DataFrame, with_empty: bool = False) -> DataFrame:
    """One row per list element of each decoded top-sites record, rank from 1.

    ``with_empty`` keeps a row with null rank for records whose list is empty
    (they are valid writes for the latest-value cache).
    """
    staged = _good(_top_sites_records(records))
    explode = F.posexplode_outer if with_empty else F.posexplode
    rows = staged.select("partition", "offset", "emitted_at", "payload", explode("_items").alias("_pos", "_e"))
    fields = J.decode_fields(
        rows, "_e", ["partition", "offset", "emitted_at", "payload", "_pos"],
        [("wiki", "$.wiki", "text"), ("edits", "$.edits", "long0"), ("percentage", "$.percentage", "double0")],
    )
    return fields.select(
        "partition", "offset", "emitted_at", (F.col("_pos") + 1).cast("int").alias("rank"),
        "wiki", "edits", "percentage", "payload",
    )


def result_rejects(records: DataFrame, chars: int = 200) -> DataFrame:
    """Records of the four result topics that their consumer cannot decode."""
    parts = []
    for topic, spec in ((STATS_TOPIC, STATS_SPEC), (BOT_RATIO_TOPIC, BOT_RATIO_SPEC), (ALERTS_TOPIC, ALERT_SPEC)):
        d = _decode_object(records, topic, spec)
        parts.append(_rejected(d).select("topic", "partition", "offset", "emitted_at", "payload"))
    top = _rejected(_top_sites_records(records))
    parts.append(top.select("topic", "partition", "offset", "emitted_at", "payload"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "topic", "partition", "offset", "emitted_at", J.excerpt(F.col("payload"), chars).alias("excerpt")
    )


def latest_writes(records: DataFrame) -> DataFrame:
    """Every cache write: (metric, written_at, partition, offset, payload) for
    each decoded stats, top-sites (empty lists included) and bot-ratio record."""
    stats = stats_results(records).select(F.lit("stats").alias("metric"), "emitted_at", "partition", "offset", "payload")
    bots = bot_ratio_results(records).select(
        F.lit("bot-ratio").alias("metric"), "emitted_at", "partition", "offset", "payload"
    )
    tops = _good(_top_sites_records(records)).select(
        F.lit("top-wikis").alias("metric"), "emitted_at", "partition", "offset", "payload"
    )
    return stats.unionByName(tops).unionByName(bots).withColumnRenamed("emitted_at", "written_at")
