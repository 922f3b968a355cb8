"""Live alarms for cached values that expire because nothing new arrives.

Each metric's last write is keyed state.  Time is that of the newest record of
any kind, so an alarm is raised while the outage lasts, not at the next write.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from changeflow.operators.feed import interval_micros


class _LastWrite(StatefulProcessor):
    """Reports a write once the clock has passed it by more than ``ttl_us``."""

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "written long, clock long, expired boolean")
        self.served: set = set()

    def _report(self, key, expired: list[int]) -> Iterator[pd.DataFrame]:
        if expired:
            yield pd.DataFrame({"metric": key[0], "written": expired})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        self.served.add(key)
        written, clock, expired = self.last.get() if self.last.exists() else (0, 0, True)
        times: set[int] = set()
        for frame in rows:
            clock = max(clock, int(frame["time"].max()))
            times.update(frame["time"][frame["write"]].tolist())
        out = []
        for t in sorted(t for t in times if t > written):
            if not expired and t > written + self.ttl_us:
                out.append(written)
            written, expired = t, False
        # A write at the very moment of expiry may still come.
        if not expired and clock > written + self.ttl_us:
            out.append(written)
            expired = True
        self.last.update((written, clock, expired))
        self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)
        yield from self._report(key, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """A micro-batch without news: no write came at that moment."""
        if key not in self.served:
            written, clock, expired = self.last.get()
            if not expired and clock >= written + self.ttl_us:
                self.last.update((written, clock, True))
                yield from self._report(key, [written])

    def close(self) -> None:
        pass


def expiry_alarms(writes: DataFrame, clock: DataFrame, metrics: list[str], ttl: str) -> DataFrame:
    """One row ``metric, written_at, expired_at`` for each write that no other
    write of its metric followed within ``ttl``.

    ``writes`` is a stream of ``metric, time`` and ``clock`` one of the
    ``time`` of all records, both in time order.  Rows without a time tell nothing.
    """
    ttl_us = interval_micros(ttl)
    ticks = clock.select(F.explode(F.array(*map(F.lit, metrics))).alias("metric"), "time", F.lit(False).alias("write"))
    both = writes.select("metric", "time", F.lit(True).alias("write")).unionByName(ticks).filter(F.col("time").isNotNull())
    # The time of arrival is the watermark, so that the last batch is followed by one without news.
    rows = both.select("metric", F.unix_micros("time").alias("time"), "write", F.current_timestamp().alias("arrived")).withWatermark("arrived", "0 seconds")
    found = rows.groupBy("metric").transformWithStateInPandas(_LastWrite(ttl_us), "metric string, written long", "append", "eventTime")
    return found.select("metric", F.timestamp_micros("written").alias("written_at"), F.timestamp_micros(F.col("written") + ttl_us).alias("expired_at"))
