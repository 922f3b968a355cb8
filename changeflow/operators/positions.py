"""Positions of a reader in the partitions of its topics.

A position is the offset of the next record to read.  A reader without one
starts at the newest record; a reader that stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_SCHEMA = "topic string, partition int, position long"


def positions_at(records: DataFrame, time: str | None = None) -> DataFrame:
    """For every partition the first offset whose record is from ``time`` or
    later; the end of the partition if there is none, or without ``time``."""
    end = F.max("offset") + 1
    if time is not None:
        since = F.col("timestamp") >= F.to_timestamp(F.lit(time))
        end = F.coalesce(F.min(F.when(since, F.col("offset"))), end)
    return records.groupBy("topic", "partition").agg(end.alias("position"))


def unread(records: DataFrame, start: DataFrame, end: DataFrame) -> DataFrame:
    """The records from the positions ``start`` up to, without, the positions ``end``.

    A partition that ``start`` does not know is new and read from its
    beginning.  Records that landed more than once count once.
    """
    span = end.withColumnRenamed("position", "_end").join(start.withColumnRenamed("position", "_start"), ["topic", "partition"], "left")
    wanted = (F.col("offset") >= F.coalesce("_start", F.lit(0))) & (F.col("offset") < F.col("_end"))
    return records.join(span, ["topic", "partition"]).filter(wanted).drop("_start", "_end").dropDuplicates(["topic", "partition", "offset"])
