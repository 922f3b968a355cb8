"""Canonical events for the analytics.

Every analytic reads the same narrow row: where and when an event happened,
who made it, whether it was a bot and how much text it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payload times are epoch seconds; a value at or above this is taken to be in
# milliseconds, which is not a usable payload time.
PAYLOAD_SECONDS_LIMIT = 100_000_000_000

NORMALIZED_COLUMNS = ("partition", "offset", "event_time", "site", "user_key", "bot", "type", "size")


def site_key(server_name):
    """The site an event belongs to: its server name, or "unknown"."""
    return F.coalesce(server_name, F.lit("unknown"))


def user_key(user):
    """The user an event counts for: null users all count as "anonymous"."""
    return F.coalesce(user, F.lit("anonymous"))


def edit_size(length_new, length_old):
    """Absolute length change as a 64-bit integer, a missing side read as 0."""
    return F.abs(F.coalesce(length_new, F.lit(0)).cast("long") - F.coalesce(length_old, F.lit(0)).cast("long"))


def normalize(events: DataFrame, time_col: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical events from decoded change events.

    ``time_col="record"`` windows on the record time (what a Kafka Streams
    style processor sees); ``"payload"`` uses the event's own ``timestamp`` in
    epoch seconds and drops events without a usable one (0, absent, or given
    in milliseconds).  Text is kept exactly: " Name", "name" and "Name" are
    three users.  ``keep`` names extra input columns to carry along.
    """
    if time_col == "record":
        staged = events
    elif time_col == "payload":
        usable = (F.col("timestamp") > 0) & (F.col("timestamp") < PAYLOAD_SECONDS_LIMIT)
        staged = events.filter(usable).withColumn("event_time", F.timestamp_seconds("timestamp"))
    else:
        raise ValueError(f"time_col must be 'record' or 'payload', not {time_col!r}")
    return staged.select(
        *keep,
        "partition",
        "offset",
        "event_time",
        site_key(F.col("server_name")).alias("site"),
        user_key(F.col("user")).alias("user_key"),
        F.col("bot"),
        F.col("type"),
        edit_size(F.col("length_new"), F.col("length_old")).alias("size"),
    )
