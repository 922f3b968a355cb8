"""Windows of a live stream that wait for every partition of the topic.

Each partition of a topic has its own clock, the greatest event time seen in
it.  An event is late only by the clock of its partition, so a window closes
once the slowest active partition has passed its end and the grace period.
Spark's watermark follows the fastest partition and would drop events of the
slower ones, so the counts and clocks live in keyed state here.

Copies of a record are left out first: a state with one bit for each offset
knows what was there before.  So tasks can count the events of a name before
they send them on, however many there are.

Names (users, sites) are dealt out to a fixed number of shards, which are the
keys of the counts.  Every task tells all shards the clocks it saw; so all of
them close a window in the same micro-batch, each with its own names.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructField, StructType

from changeflow.operators.feed import interval_micros

#: Keys of the state; a stream must be restarted with the same number.
SHARDS = 64
#: Offsets of a partition that share a state of seen records; as fixed as the shards.
BLOCK = 1 << 14
#: Parts into which the events of a micro-batch are dealt out, by their time, to find those that the feed passes.
FEED_PARTS = 512
#: Micro-batches that a silent partition, or one not seen yet, is waited for.
PATIENCE = 12

#: Rows that are held before equal windows and names among them are counted together.
HELD = 50_000
#: Windows that follow one another and share an entry of the state.
SPAN = 240

EVENT = "shard int, partition int, time long, start long, name string, size long"
ROW = "shard int, partition int, start long, name string, n long, size long"
COLUMNS = [c.split()[0] for c in ROW.split(", ")]


class _NewRecords(StatefulProcessor):
    """Hands on the records of a block of offsets, each only the first time."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(self.seen.get()[0], np.uint8) if self.seen.exists() else np.zeros(BLOCK // 8, np.uint8)
        seen = np.unpackbits(bits).astype(bool)
        for frame in rows:
            at = frame["offset"] % BLOCK
            new = ~seen[at] & ~at.duplicated().to_numpy()
            seen[at] = True
            yield frame.loc[new, [c.split()[0] for c in EVENT.split(", ")]]
        self.seen.update((np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def combine(frames: list[pd.DataFrame]) -> pd.DataFrame:
    """One row per window and name."""
    return pd.concat(frames, ignore_index=True).groupby(["start", "name"], as_index=False, sort=False)[["n", "size"]].sum()


def _deal(shards: int):
    """Count the rows of a task and add the partitions' clocks (in ``n``, without a name) for each shard."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clocks: dict[int, int] = {}
        held: list[pd.DataFrame] = []
        rows = 0
        count = lambda: pd.concat(held).groupby(["shard", "start", "name"], as_index=False, sort=False)[["n", "size"]].sum()
        for frame in frames:
            for p, t in frame.groupby("partition")["time"].max().items():
                clocks[p] = max(t, clocks.get(p, t))
            held.append(frame.assign(n=1)[["shard", "start", "name", "n", "size"]])
            rows += len(frame)
            if rows > HELD:
                held = [count()]
                rows = len(held[0])
                if rows > HELD // 2:
                    yield held.pop().reindex(columns=COLUMNS)
                    rows = 0
        if rows:
            yield count().reindex(columns=COLUMNS)
        if clocks:
            each = pd.DataFrame({"partition": list(clocks), "name": None, "n": list(clocks.values())})
            yield pd.concat([each.assign(shard=i) for i in range(shards)]).reindex(columns=COLUMNS)

    return run


def _pack(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class ClosedWindows(StatefulProcessor):
    """Counts the names of a shard by window and hands each window on once, when it closes.

    Open windows are kept in entries of ``SPAN`` windows, which are read one at
    a time.  So memory does not grow with the time that the input covers.

    With ``history``, the last counts of every name are kept as well, and each
    row gets their mean (``baseline``) and number (``prior``).
    """

    def __init__(self, size_us: int, grace_us: int, history: int, patience: int):
        self.size_us, self.grace_us, self.history, self.patience = size_us, grace_us, history, patience

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "span long", "rows binary")
        self.progress = handle.getValueState("progress", "text string")
        self.past = handle.getValueState("past", "text string") if self.history else None
        self.served: set = set()

    def _read(self, state, default: str) -> dict:
        return json.loads(state.get()[0] if state.exists() else default)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        self.served.add(key)
        progress = self._read(self.progress, '{"batch": 0, "clocks": {}, "closed": null}')
        progress["batch"] += 1
        clocks, held = progress["clocks"], []
        for frame in rows:
            told = frame[frame["start"].isna()]
            for p, t in zip(told["partition"].astype(int).astype(str), told["n"].tolist()):
                clocks[p] = [max(t, clocks.get(p, [t])[0]), progress["batch"]]
            own = frame[frame["start"].notna()].astype({"start": "int64"})
            if progress["closed"] is not None:
                own = own[own["start"] >= progress["closed"]]
            held.append(own[["start", "name", "n", "size"]])
            if sum(map(len, held)) > HELD:
                held = [combine(held)]
                if len(held[0]) > HELD // 2:
                    yield from self._settle(held.pop(), None)
        first = progress["batch"] - self.patience
        # A partition that has not shown up yet may have events of any time.
        slowest = min(t for t, seen in clocks.values() if seen > first) if first > 0 else None
        yield from self._close(progress, combine(held) if held else None, slowest)
        self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """A micro-batch without news: no partition is behind, so the fastest clock counts."""
        if key not in self.served:
            progress = self._read(self.progress, "{}")
            yield from self._close(progress, None, max(t for t, _ in progress["clocks"].values()))

    def _settle(self, new: pd.DataFrame | None, clock: int | None) -> Iterator[pd.DataFrame]:
        """Add ``new`` counts to the open windows, and hand on those that ``clock`` closes."""
        span_us = SPAN * self.size_us
        added = {} if new is None else dict(iter(new.groupby(new["start"] // span_us)))
        closing = [] if clock is None else [
            span for (span,) in self.open.keys() if span * span_us + self.size_us + self.grace_us <= clock
        ]
        for span in sorted({*map(int, added), *closing}):
            stored = self.open.getValue((span,)) if self.open.containsKey((span,)) else None
            frames = [added[span]] if span in added else []
            rows = combine([*frames, pa.ipc.open_stream(stored[0]).read_pandas()]) if stored else frames[0]
            due = rows["start"] + self.size_us + self.grace_us <= (clock if clock is not None else -(1 << 62))
            if (~due).any():
                self.open.updateValue((span,), (_pack(rows[~due]),))
            elif stored:
                self.open.removeKey((span,))
            if due.any():
                out = rows[due].sort_values(["start", "name"])
                yield self._with_baseline(out) if self.history else out.assign(baseline=0.0, prior=0)

    def _close(self, progress: dict, new: pd.DataFrame | None, clock: int | None) -> Iterator[pd.DataFrame]:
        yield from self._settle(new, clock)
        if clock is not None:
            end = (clock - self.grace_us) // self.size_us * self.size_us  # windows that begin before are closed
            progress["closed"] = max(end, progress["closed"] if progress["closed"] is not None else end)
        self.progress.update((json.dumps(progress),))

    def _with_baseline(self, rows: pd.DataFrame) -> pd.DataFrame:
        past = self._read(self.past, "{}")
        baseline, prior = [], []
        for name, n in zip(rows["name"], rows["n"].tolist()):
            last = past.setdefault(name, [])
            baseline.append(sum(last) / len(last) if last else 0.0)
            prior.append(len(last))
            last.append(n)
            del last[: -self.history]
        self.past.update((json.dumps(past),))
        return rows.assign(baseline=baseline, prior=prior)

    def close(self) -> None:
        pass


def closed_counts(
    events: DataFrame, name: Column, window: str, grace: str, copies: bool, size: Column | None = None,
    history: int = 0, shards: int = SHARDS, patience: int = PATIENCE,
) -> DataFrame:
    """Per closed window and ``name``: the events ``n`` and their summed ``size``.

    ``events`` is a stream with ``partition``, ``offset`` and ``event_time``;
    ``copies`` tells that it may hold a record more than once.  The result has
    ``window_start, window_end, name, n, size, baseline, prior``; each window
    is emitted once, all its rows in one micro-batch.  What arrives after that
    is left out; by the clock of its partition it was late, unless the whole
    input had fallen silent or the partition for ``patience`` micro-batches.
    """
    size_us, grace_us = interval_micros(window), interval_micros(grace)
    time, name = F.unix_micros("event_time"), F.coalesce(name, F.lit(""))
    rows = events.select(
        F.pmod(F.xxhash64(name), F.lit(shards)).cast("int").alias("shard"), "partition", time.alias("time"),
        (F.floor(time / F.lit(size_us)) * size_us).cast("long").alias("start"), name.alias("name"),
        (size if size is not None else F.lit(0)).cast("long").alias("size"),
        "offset", F.floor(F.col("offset") / F.lit(BLOCK)).cast("long").alias("block"),
        # The time of arrival is the watermark, so that every batch is followed by another, even one without news.
        F.current_timestamp().alias("arrived"),
    ).withWatermark("arrived", "0 seconds").drop("arrived")
    if copies:
        rows = rows.groupBy("partition", "block").transformWithStateInPandas(_NewRecords(), EVENT, "append", "none")
    dealt = rows.drop("offset", "block").mapInPandas(_deal(shards), ROW)
    closed = dealt.groupBy("shard").transformWithStateInPandas(
        ClosedWindows(size_us, grace_us, history, patience),
        "start long, name string, n long, size long, baseline double, prior int", "append", "eventTime",
    )
    start = F.timestamp_micros("start")
    return closed.select(start.alias("window_start"), F.timestamp_micros(F.col("start") + size_us).alias("window_end"), "name", "n", "size", "baseline", "prior")


def _bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct times of many rows in one row."""
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"feed": [0], "time": [np.unique(frame["time"].to_numpy())]})


class _LastPassed(StatefulProcessor):
    """Passes a time if the last one passed is at least ``interval_us`` earlier."""

    def __init__(self, interval_us: int):
        self.interval_us = interval_us

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "time long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        since = self.last.get()[0] + self.interval_us if self.last.exists() else None
        # Only one copy of all times is made.  Equal ones can stay: a time that passes closes the feed to them.
        times = np.hstack([t for r in rows for t in r["time"]])
        times.sort()
        passed, at = [], 0 if since is None else int(times.searchsorted(since))
        while at < len(times):
            passed.append(int(times[at]))
            at = int(times.searchsorted(times[at] + self.interval_us))
        if passed:
            self.last.update((passed[-1],))
            yield pd.DataFrame({"time": passed})

    def close(self) -> None:
        pass


class _AtPassedTimes(StatefulProcessor):
    """The rows whose time is among the passed ones, for a part of all times; nothing is kept."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        passed = np.concatenate([r["time"][r["passed"]].to_numpy() for r in frames])
        for r in frames:
            yield r.loc[~r["passed"] & r["time"].isin(passed), self.columns]

    def close(self) -> None:
        pass


def live_throttle(rows: DataFrame, times: DataFrame, interval: str) -> DataFrame:
    """The rows of a stream at the times that its feed passes as they arrive: at
    least ``interval`` of record time lies between them.

    ``times`` has the ``event_time`` of the rows that may pass.  The one keeper of
    the state reads nothing but these, thousands in a row; the rows, which are much
    larger, meet the passed times in parts that are spread over all tasks.
    """
    time = F.unix_micros("event_time").alias("time")
    asked = times.select(time).mapInPandas(_bundle, "feed int, time array<long>").groupBy("feed")
    passed = asked.transformWithStateInPandas(_LastPassed(interval_micros(interval)), "time long", "append", "none")
    held = rows.select(time, *[c for c in rows.columns if c != "event_time"])
    both = held.withColumn("passed", F.lit(False)).unionByName(passed.withColumn("passed", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("part", F.pmod(F.xxhash64("time"), F.lit(FEED_PARTS)))
    schema = StructType([StructField(f.name, f.dataType) for f in held.schema])
    out = both.groupBy("part").transformWithStateInPandas(_AtPassedTimes(held.columns), schema, "append", "none")
    return out.withColumn("time", F.timestamp_micros("time")).withColumnRenamed("time", "event_time")
