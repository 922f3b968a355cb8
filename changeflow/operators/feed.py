"""Live feed thinning: pass an event only if at least ``interval`` of record
time has passed since the last passed event.

The rule is sequential, but what happened before a stretch of time matters to
it only through the first event that the stretch passes, and chains that start
at different events soon meet.  So the work is split by time:

1. Of events sharing a timestamp only the first (by partition, offset) can
   pass, so each distinct timestamp leaves one candidate (combined map-side).
2. Candidates are dealt out by stretches of ``STRETCH`` intervals.  Each
   stretch reports which of its events would pass last, for every event that
   could pass first; equal answers are merged, which leaves a few rows.
3. These few rows are read in time order, which gives the time from which
   each stretch may pass events.
4. Each stretch marks the events it passes.

Steps 2 and 4 treat all stretches of an Arrow batch at once, so a feed with
many sparse keys costs no more than a dense one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import materialize

#: Length of a stretch in intervals, which bounds the events that it passes.
STRETCH = 256
#: The threshold of a feed that has passed nothing yet.
START = -(1 << 62)

_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000,
}


def interval_micros(interval: str) -> int:
    """Length of an interval such as ``"200 milliseconds"`` in microseconds."""
    amount, unit = interval.split()
    return int(float(amount) * _UNIT_MICROS[unit.lower().rstrip("s")])


def _starts(rows: pd.DataFrame, group: list[str]) -> np.ndarray:
    """Where a new group begins in sorted rows."""
    first = np.zeros(len(rows), bool)
    first[:1] = True
    for c in group:
        codes = pd.factorize(rows[c], use_na_sentinel=False)[0]
        first[1:] |= codes[1:] != codes[:-1]
    return first


def whole_groups(frames: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows of ``frames`` cut so that no group is split."""
    held: list[pd.DataFrame] = []
    for rows in frames:
        if rows.empty:
            continue
        edge = pd.concat([*(h.tail(1) for h in held[-1:]), rows])
        starts = np.flatnonzero(_starts(edge, group))
        last = int(starts[-1]) - len(held[-1:])  # first row of the last group; below 0 if it began before
        if last >= 0:
            done = pd.concat([*held, rows.iloc[:last]], ignore_index=True)
            if len(done):
                yield done
            held = []
        held.append(rows.iloc[max(last, 0) :])
    if held:
        yield pd.concat(held, ignore_index=True)


def _jumps(at: np.ndarray, group: np.ndarray, interval_us: int, span: int) -> np.ndarray:
    """For each event the next one that its feed passes, or itself if there is none.

    ``at`` is the time inside the group's stretch; groups are laid out one
    after another on a common axis, far enough apart not to touch.
    """
    axis = group * span + at
    after = np.searchsorted(axis, axis + interval_us)
    own = np.arange(len(axis))
    inside = after < len(axis)
    inside[inside] = group[after[inside]] == group[inside]
    return np.where(inside, after, own)


def _summarize(keys: list[str], interval_us: int, stretch_us: int):
    """Per stretch: ``last``, the event passed last, if events up to ``first`` are the first to pass."""
    group = [*keys, "_stretch"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, group):
            starts = _starts(rows, group)
            number, time = np.cumsum(starts) - 1, rows["_t"].to_numpy()
            at = time - rows["_stretch"].to_numpy() * stretch_us
            last = _jumps(at, number, interval_us, stretch_us + 2 * interval_us)
            for _ in range(STRETCH.bit_length()):
                last = last[last]
            # A feed that passed something earlier is open again within one interval.
            early = at < interval_us
            can_start = early | starts | np.concatenate([[False], early[:-1]])
            rows, number, last = rows[can_start], number[can_start], last[can_start]
            merged = np.append((number[1:] == number[:-1]) & (last[1:] == last[:-1]), False)
            yield rows[~merged].assign(_last=time[last[~merged]]).rename(columns={"_t": "_first"})[[*group, "_first", "_last"]]

    return run


def _follow(keys: list[str], interval_us: int):
    """Per stretch, in time order: the time from which it may pass events."""
    group = [*keys, "_stretch"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, since = None, START
        for rows in whole_groups(frames, group):
            starts = _starts(rows, group)
            ends = [*np.flatnonzero(starts)[1:].tolist(), len(rows)]
            fresh = _starts(rows, keys)[starts].tolist() if keys else [False] * len(ends)
            if keys and key == tuple(rows[keys].iloc[0]):
                fresh[0] = False
            first, last = rows["_first"].tolist(), rows["_last"].tolist()
            out, i = [], 0
            for end, new in zip(ends, fresh):
                since = START if new else since
                out.append(since)
                while i < end and first[i] < since:
                    i += 1
                if i < end:
                    since = last[i] + interval_us
                i = end
            key = tuple(rows[keys].iloc[-1]) if keys else None
            yield rows.loc[starts, group].assign(_t=out)

    return run


def _mark(keys: list[str], interval_us: int, stretch_us: int, columns: list[str]):
    """The events that each stretch passes; its first row holds the time from which it may."""
    group = [*keys, "_stretch"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, group):
            number = np.cumsum(_starts(rows, group)) - 1
            own = rows["partition"].notna().to_numpy()
            since = rows["_t"].to_numpy()[~own]
            rows, number = rows[own], number[own]
            time = rows["_t"].to_numpy()
            jump = _jumps(time - rows["_stretch"].to_numpy() * stretch_us, number, interval_us, stretch_us + 2 * interval_us)
            open_ = time >= since[number]
            passed = open_ & ~np.concatenate([[False], open_[:-1] & (number[1:] == number[:-1])])
            for _ in range(STRETCH.bit_length()):  # each step doubles the length of the marked chains
                passed[jump[passed]] = True
                jump = jump[jump]
            yield rows.loc[passed, columns]

    return run


def _sorted(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Rows dealt out by ``by`` and sorted by it, then by ``order``."""
    dealt = df.repartition(*by) if by else df.repartition(1)
    return dealt.sortWithinPartitions(*by, *order)


def throttle(events: DataFrame, interval: str = "200 milliseconds", keys: tuple[str, ...] = ()) -> DataFrame:
    """Events passed by the throttle, in (event_time, partition, offset) order
    within each key: ``keys``, partition, offset, event_time.

    A task holds the distinct timestamps of one stretch, however dense the
    feed is.  The rows that are read in time order are a few per stretch with
    events, so they grow with the time covered and not with the events.
    """
    keys = list(keys)
    group = [*keys, "_stretch"]
    interval_us = interval_micros(interval)
    stretch_us = interval_us * STRETCH
    first = events.groupBy(*keys, F.unix_micros("event_time").alias("_t")).agg(F.min(F.struct("partition", "offset")).alias("_e"))
    stretch = F.floor(F.col("_t") / F.lit(stretch_us)).cast("long")
    cand = materialize(first.select(*keys, stretch.alias("_stretch"), "_t", "_e.partition", "_e.offset"))
    fields = {f.name: f for f in cand.schema}
    schema = lambda *names: T.StructType([fields.get(n, T.StructField(n, T.LongType())) for n in names])

    summary = _sorted(cand.select(*group, "_t"), group, ["_t"]).mapInPandas(_summarize(keys, interval_us, stretch_us), schema(*group, "_first", "_last"))
    since = _sorted(summary, keys, ["_stretch", "_first"]).mapInPandas(_follow(keys, interval_us), schema(*group, "_t"))
    marked = cand.unionByName(since, allowMissingColumns=True)
    columns = [*keys, "partition", "offset", "_t"]
    # Of equal times the row without a partition, that of the stretch, comes first.
    at = F.when(F.col("partition").isNotNull(), F.col("_t"))
    ordered = marked.withColumn("_at", at).repartition(*group).sortWithinPartitions(*group, F.asc_nulls_first("_at")).drop("_at")
    passed = ordered.mapInPandas(_mark(keys, interval_us, stretch_us, columns), schema(*columns))
    return passed.select(*keys, "partition", "offset", F.timestamp_micros("_t").alias("event_time"))
