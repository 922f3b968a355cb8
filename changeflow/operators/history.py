"""Snapshot history, latest-value cache and retention.

The serving layer samples the latest result on a fixed tick (sample and
hold), keeps the newest value of each metric for five minutes, serves the
newest snapshots, and sweeps snapshots older than a day.  Here those timers
and stores become table jobs:

* ``sample_and_hold`` expands each result over the ticks it was the latest
  one for, with ``lead`` and ``sequence``; a stall repeats a result and a
  burst skips some;
* ``latest`` takes the newest write per metric with a ``max`` over structs;
* ``recent`` is a top-n (``TakeOrderedAndProject``), never a full sort.

Result and snapshot tables hold one row per tick or window, so they grow with
the covered time span only; neighbouring rows are still found per day
(``ordered.adjacent_row``), so no single task holds the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.feed import interval_micros
from changeflow.operators.ordered import adjacent_row

DAY_US = 86_400_000_000


def _tick_floor(us: Column, every_us: int) -> Column:
    return (F.floor(us / every_us) * every_us).cast("long")


def _tick_ceil(us: Column, every_us: int) -> Column:
    return (F.ceil(us / every_us) * every_us).cast("long")


def sample_and_hold(
    results: DataFrame,
    every: str,
    time_col: str,
    tie_cols: list[str],
    until: Column | None = None,
) -> DataFrame:
    """One row per tick (a multiple of ``every`` since the epoch) from the first
    availability on, holding the latest result available at that tick.

    ``time_col`` is when a result became available; ties go to the greater
    ``tie_cols``.  Ticks run up to ``until`` (exclusive), by default one
    period after the last availability.  Returns the result columns plus
    ``recorded_at``.
    """
    every_us = interval_micros(every)
    staged = results.withColumn("_t", F.unix_micros(time_col)).withColumn("_day", F.floor(F.col("_t") / DAY_US))
    staged = adjacent_row(staged, [], "_day", ["_t", *tie_cols], "_t", "_next", direction="next").drop("_day")
    if until is None:
        end_all = staged.select((F.max("_t") + every_us).alias("u")).scalar()
    else:
        end_all = F.unix_micros(until)
    end = F.coalesce(F.col("_next"), end_all)
    first = _tick_ceil(F.col("_t"), every_us)
    last = _tick_ceil(end, every_us) - every_us
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(every_us)))
    out = staged.withColumn("_tick", F.explode(ticks))
    return out.withColumn("recorded_at", F.timestamp_micros("_tick")).drop("_t", "_next", "_tick")


def _previous(snapshots: DataFrame, value: str, out: str) -> DataFrame:
    """``value`` of the previous snapshot by (recorded_at, id), bucketed by day."""
    staged = snapshots.withColumn("_day", F.floor(F.unix_micros("recorded_at") / DAY_US))
    return adjacent_row(staged, [], "_day", ["recorded_at", "id"], value, out).drop("_day")


def with_snapshot_id(df: DataFrame) -> DataFrame:
    """A 64-bit id, unique and rising with recorded_at (its epoch milliseconds)."""
    return df.withColumn("id", F.unix_millis("recorded_at"))


def recent(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest snapshots (ties: greater id), numbered from the oldest."""
    newest = snapshots.orderBy(F.desc("recorded_at"), F.desc("id")).limit(n)
    position = F.row_number().over(Window.orderBy("recorded_at", "id"))
    return newest.withColumn("position", position.cast("int"))


def between(snapshots: DataFrame, start: str, end: str) -> DataFrame:
    """Snapshots with start <= recorded_at <= end (both inclusive)."""
    return snapshots.filter(F.col("recorded_at").between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))


def retain(snapshots: DataFrame, as_of: str, keep: str = "24 hours") -> DataFrame:
    """Rows that survive the sweep: recorded_at >= as_of - keep."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {keep}")
    return snapshots.filter(F.col("recorded_at") >= cutoff)


def upsert(stored: DataFrame, fresh: DataFrame, key: str = "recorded_at") -> DataFrame:
    """Stored rows unchanged plus fresh rows whose key is not stored yet.

    New ids are above every stored id and rise with recorded_at, so applying
    the same fresh rows again adds nothing.
    """
    top = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new = fresh.join(stored.select(key), key, "left_anti")
    new = new.withColumn("id", top + F.unix_seconds("recorded_at")).withColumn("origin", F.lit("new"))
    cols = [c for c in stored.columns]
    return stored.withColumn("origin", F.lit("stored")).unionByName(new.select(*cols, "origin"))


def repeats_previous(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose window_start equals that of the snapshot before them
    (by recorded_at, then id), among rows with a window."""
    windows = snapshots.filter(F.col("window_start").isNotNull())
    staged = _previous(windows, "window_start", "_prev").filter(F.col("_prev") == F.col("window_start"))
    age = (F.unix_micros("recorded_at") - F.unix_micros("window_end")) / 1e6
    return staged.select("id", "recorded_at", "window_start", age.alias("age_seconds"))


def recording_gaps(snapshots: DataFrame, period: str, factor: float = 1.5) -> DataFrame:
    """Consecutive snapshots (by recorded_at, then id) further apart than
    ``factor`` periods."""
    limit = interval_micros(period) * factor
    staged = _previous(snapshots, "recorded_at", "gap_start").filter(F.col("gap_start").isNotNull())
    secs = (F.unix_micros("recorded_at") - F.unix_micros("gap_start")) / 1e6
    staged = staged.withColumn("seconds", secs).filter(F.col("seconds") * 1e6 > limit)
    return staged.select("gap_start", F.col("recorded_at").alias("gap_end"), "seconds")


def latest_per(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per ``keys`` the row with the greatest ``order`` values; a ``max`` over
    a struct, so it combines map-side."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_{c}") for c in cols])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_m"))
    return agg.select(*keys, *[F.col(f"_m._{c}").alias(c) for c in cols])


def latest(writes: DataFrame, as_of: str, ttl: str = "5 minutes") -> DataFrame:
    """Per metric, its newest write at or before ``as_of`` if younger than ``ttl``."""
    at = F.to_timestamp(F.lit(as_of))
    newest = latest_per(
        writes.filter(F.col("written_at") <= at), ["metric"], ["written_at", "partition", "offset"],
        ["written_at", "payload"],
    )
    return newest.filter(F.col("written_at") + F.expr(f"INTERVAL {ttl}") > at)


def lapses(writes: DataFrame, ttl: str = "5 minutes") -> DataFrame:
    """Periods in which a metric's cached value has expired before the next write."""
    staged = writes.withColumn("_day", F.floor(F.unix_micros("written_at") / DAY_US))
    staged = adjacent_row(staged, ["metric"], "_day", ["written_at", "partition", "offset"], "written_at", "lapse_end", "next")
    staged = staged.withColumn("lapse_start", F.col("written_at") + F.expr(f"INTERVAL {ttl}"))
    staged = staged.filter(F.col("lapse_end") > F.col("lapse_start"))
    secs = (F.unix_micros("lapse_end") - F.unix_micros("lapse_start")) / 1e6
    return staged.select("metric", "lapse_start", "lapse_end", secs.alias("seconds"))
