"""Late events and the windows a live job would have closed.

A streaming processor keeps, per input partition, a clock: the greatest
event time it has seen so far.  An event is late, and dropped by the live job,
when its window plus the grace period has already closed by that clock.
This module replays that rule exactly over stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import analytics
from changeflow.operators.ordered import prior_running

# Offsets per bucket of the partition clock; each bucket's running maximum
# is one bounded window partition.
CLOCK_BUCKET_OFFSETS = 1 << 20


def mark_late(
    events: DataFrame,
    window: str = "1 minute",
    grace: str = "10 seconds",
    bucket_offsets: int = CLOCK_BUCKET_OFFSETS,
) -> DataFrame:
    """Add ``clock`` (greatest event_time of the partition at smaller offsets;
    null for the first event) and ``late``.

    ``events`` holds one row per distinct (partition, offset).
    """
    staged = events.withColumn("_bucket", F.floor(F.col("offset") / bucket_offsets))
    clocked = prior_running(staged, ["partition"], "_bucket", ["offset"], "event_time", "clock").drop("_bucket")
    window_end = F.window("event_time", window).end
    late = F.coalesce(window_end + F.expr(f"INTERVAL {grace}") <= F.col("clock"), F.lit(False))
    return clocked.withColumn("late", late)


def late_events(events: DataFrame, window: str = "1 minute", grace: str = "10 seconds") -> DataFrame:
    """One row per late event with its window start and the clock that made it late."""
    marked = mark_late(events, window, grace).filter("late")
    return marked.select(
        "partition", "offset", "event_time", F.window("event_time", window).start.alias("window_start"), "clock"
    )


def closed_only(results: DataFrame, events: DataFrame, grace: str = "10 seconds") -> DataFrame:
    """Keep result windows that the stream has closed: ``window_end + grace``
    at or before the greatest event time of all events.

    The greatest time is a scalar subquery, computed once.
    """
    horizon = events.select(F.max("event_time")).scalar()
    return results.filter(F.col("window_end") + F.expr(f"INTERVAL {grace}") <= horizon)


def closed_edit_stats(events: DataFrame, window: str = "1 minute", grace: str = "10 seconds") -> DataFrame:
    """Edit stats as the live job emits them: late events dropped, only closed windows."""
    on_time = mark_late(events, window, grace).filter(~F.col("late")).drop("clock", "late")
    return closed_only(analytics.edit_stats(on_time, window), events, grace)


def late_events_by_site(events: DataFrame, window: str = "1 minute", grace: str = "10 seconds", per: str = "1 hour") -> DataFrame:
    """Per (hour, site): events, late events and their share."""
    marked = analytics.with_window(mark_late(events, window, grace), per)
    agg = marked.groupBy("window_start", "site").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("late").alias("late")
    )
    return agg.select(
        F.col("window_start").alias("hour_start"), "site", "events", "late",
        (F.col("late") / F.col("events")).alias("late_share"),
    )
