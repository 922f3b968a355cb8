"""Decode change events from landed topic records and raw stream lines.

A change event is one JSON object with a fixed set of fields; unknown fields
are ignored.  The decoding rules are the same for both inputs:

* text fields take strings as given, and numbers or booleans as their JSON
  text (the legacy tool writes numeric ids);
* ``bot`` takes true/false or the strings "true"/"false"; absent means false;
* ``timestamp`` takes an integer or a string of digits; absent means 0;
* ``length.new`` and ``length.old`` must be integers within 32-bit range;
* anything else (bad UTF-8, malformed or non-object JSON, wrong types) is a
  reject, set aside with an excerpt instead of failing the job.

Decoding is a narrow projection; the only shuffle is the removal of landed
copies, keyed by (topic, partition, offset), which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions import json_fields as J

TEXT_FIELDS = ("id", "type", "wiki", "title", "user", "server_name", "comment")

# Columns of a decoded event, in output order.
EVENT_COLUMNS = (
    "id", "type", "wiki", "title", "user", "bot", "server_name", "timestamp",
    "length_new", "length_old", "comment",
)

RECORD_KEY = ("topic", "partition", "offset")


# The fixed event schema: (column, JSON path, rule); see json_fields.decode_fields.
EVENT_SPEC = [
    ("id", "$.id", "text"),
    ("type", "$.type", "text"),
    ("wiki", "$.wiki", "text"),
    ("title", "$.title", "text"),
    ("user", "$.user", "text"),
    ("bot", "$.bot", "flag"),
    ("server_name", "$.server_name", "text"),
    ("timestamp", "$.timestamp", "long0"),
    ("length", "$.length", "object"),
    ("length_new", "$.length.new", "int32"),
    ("length_old", "$.length.old", "int32"),
    ("comment", "$.comment", "text"),
    ("meta", "$.meta", "object"),
]


def decode_text(df: DataFrame, text_col: str, keep: list[str], with_meta: bool = False) -> DataFrame:
    """Add the decoded event fields of JSON column ``text_col``.

    Returns ``keep`` columns, the event columns (and ``meta`` and ``length``
    as VARIANT when asked), and ``_bad``: true for a reject.  The JSON is
    parsed once per row.
    """
    staged = df.select(*keep, F.col(text_col).alias("_json"), J.elements(F.col(text_col)).alias("_parsed"))
    parsed = staged.select(*keep, "_json", J.json_object(F.col("_json"), F.col("_parsed")).alias("_obj"))
    decoded = J.decode_fields(parsed, "_obj", keep, EVENT_SPEC, "_json")
    cols = [*keep, *EVENT_COLUMNS, *(["meta", "length"] if with_meta else []), "_bad"]
    return decoded.select(*cols)


def _record_text(records: DataFrame) -> DataFrame:
    """Records with their value as text; invalid UTF-8 gives a null text."""
    text = F.col("value").cast("string")
    return records.withColumn("_text", F.when(F.is_valid_utf8(text), text))


def spread(records: DataFrame) -> DataFrame:
    """Hash-partition records on their key before they are decoded.

    The copy removal after decoding needs this partitioning anyway and reuses
    it, so it is the only shuffle, and a table stored as a few large row groups
    is still decoded by all cores.
    """
    return records.repartition(*RECORD_KEY)


def decode_records(records: DataFrame, with_meta: bool = False) -> DataFrame:
    """Decode every record of the event topic (copies not yet removed).

    Returns partition, offset, topic, event_time (the record timestamp), the
    event columns and ``_bad``.
    """
    keep = ["topic", "partition", "offset", "event_time", "excerpt"]
    staged = _record_text(records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"),
        J.excerpt(F.col("value").cast("string")).alias("excerpt"), "_text",
    )
    return decode_text(staged, "_text", keep, with_meta=with_meta)


def decoded_events(records: DataFrame) -> DataFrame:
    """Decoded change events of every record, rejects left out, landed copies
    still present: topic, partition, offset, event_time and the event columns."""
    decoded = decode_records(records).drop("excerpt").withColumn("_ok", ~F.col("_bad"))
    return J.keep_where(decoded, "_ok").select("topic", "partition", "offset", "event_time", *EVENT_COLUMNS)


def without_copies(df: DataFrame) -> DataFrame:
    """Remove landed copies.

    Copies are identical rows, so a ``distinct`` over the row removes them.
    It is a hash aggregate (no sort) whose grouping includes the record key,
    so a hash partitioning on the record key (``spread``) already satisfies
    it and no further shuffle is planned.
    """
    return df.distinct()


def _event_rows(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The record key, event_time and ``columns`` of every record that decodes.

    The decoded fields come out of an explode.  A filter on them stays above it;
    otherwise Spark would push it below the decoding, with a copy of every
    expression it needs, and parse each record many times.
    """
    decoded = decode_records(records).withColumn("_ok", ~F.col("_bad"))
    fields = F.array(F.struct(*columns))
    event = F.explode(F.when(F.col("_ok"), fields).otherwise(F.slice(fields, 1, 0))).alias("_event")
    return decoded.select(*RECORD_KEY, "event_time", event).select(*RECORD_KEY, "event_time", "_event.*")


def change_events(records: DataFrame) -> DataFrame:
    """Decoded change events, one per distinct record, rejects left out."""
    out = without_copies(_event_rows(spread(records), EVENT_COLUMNS))
    return out.select("partition", "offset", "event_time", *EVENT_COLUMNS)


def landed_events(records: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Decoded change events with landed copies still present: the record key, event_time and ``columns``.

    For jobs that copies do not change, or that remove them once few rows or
    columns are left.  Records are decoded where they are read; only a table
    with too few splits to keep the cores busy is dealt out first.
    """
    few = 2 * records.rdd.getNumPartitions() < records.sparkSession.sparkContext.defaultParallelism
    return _event_rows(spread(records) if few else records, columns)


def change_record_rejects(records: DataFrame, chars: int = 200) -> DataFrame:
    """Records that do not decode, each with an excerpt of its value."""
    decoded = decode_records(spread(records)).select(*RECORD_KEY, "event_time", "excerpt", "_bad")
    rejects = J.keep_where(decoded, "_bad").drop("_bad")
    return without_copies(rejects).select("partition", "offset", "event_time", "excerpt")


# ---------------------------------------------------------------- raw lines

def line_candidate(value: Column) -> Column:
    """The JSON candidate of a raw line: a ``data:`` line loses the prefix and
    every surrounding character at or below U+0020; other lines stay as they
    are."""
    stripped = F.regexp_replace(F.substring(value, 6, 1 << 30), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return F.when(value.startswith("data:"), stripped).otherwise(value)


def classify_lines(lines: DataFrame, with_meta: bool = False) -> DataFrame:
    """Every line with its candidate, decoded fields and outcome.

    outcome is "skipped" (empty, or the candidate does not start with "{"),
    "decoded" or "rejected".
    """
    staged = lines.select(
        "line_id", "conn_id", "received_at", line_candidate(F.col("value")).alias("candidate")
    )
    keep = ["line_id", "conn_id", "received_at", "candidate"]
    decoded = decode_text(staged, "candidate", keep, with_meta=with_meta)
    outcome = (
        F.when(~F.col("candidate").startswith("{"), F.lit("skipped"))
        .when(F.col("_bad"), F.lit("rejected"))
        .otherwise(F.lit("decoded"))
    )
    return decoded.withColumn("outcome", outcome)


def parse_lines(lines: DataFrame, with_meta: bool = False) -> DataFrame:
    """Typed change events from raw server-sent-event lines, one per decoded line."""
    out = classify_lines(lines, with_meta=with_meta)
    out = J.keep_where(out.withColumn("_decoded", F.col("outcome") == "decoded"), "_decoded")
    extra = ["meta", "length"] if with_meta else []
    return out.select("line_id", "conn_id", "received_at", *EVENT_COLUMNS, *extra)


def rejected_lines(lines: DataFrame, chars: int = 200) -> DataFrame:
    """Data lines that pass the framing checks but fail to decode."""
    out = classify_lines(lines)
    out = J.keep_where(out.withColumn("_rejected", F.col("outcome") == "rejected"), "_rejected")
    return out.select("line_id", "conn_id", F.substring("candidate", 1, chars).alias("excerpt"))


def line_outcome_counts(lines: DataFrame) -> DataFrame:
    """Per connection, received lines by outcome; lines = the sum of the three."""
    out = classify_lines(lines)
    return out.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "decoded").alias("decoded"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
