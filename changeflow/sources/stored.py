"""Tables that jobs rewrite: the snapshot history, the result store.

A stored table is a folder of numbered versions.  A job writes its rows beside
them and renames the folder once it is complete, so readers see the table
before or after the change and never a part of it, and a job that fails leaves
the table as it was.  Earlier versions stay, for readers under way; removing
them is up to the owner of the folder.  One job at a time may write a table.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import hadoop_path, new_work_dir


class StoredTable:
    """The table below the folder ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        fs, folder = hadoop_path(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))

    def read(self, initial: DataFrame) -> DataFrame:
        """The newest version, or ``initial`` if none was written yet."""
        found = self.versions()
        return self.spark.read.parquet(f"{self.path}/version={found[-1]}") if found else initial

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put ``rows``, which may come from the table itself, in its place, and return them as stored."""
        target = f"{self.path}/version={max(self.versions(), default=0) + 1}"
        draft = f"{self.path}/_draft-{uuid.uuid4().hex}"
        rows.write.parquet(draft)
        fs, source = hadoop_path(self.spark, draft)
        if not fs.rename(source, hadoop_path(self.spark, target)[1]):
            raise OSError(f"cannot rename {draft} to {target}")
        return self.spark.read.parquet(target)

    def add(self, rows: DataFrame, key: str) -> DataFrame:
        """Add the rows whose ``key`` is not stored yet, so that a job that runs
        again adds nothing twice, and return the whole table."""
        stored = self.read(rows.limit(0))
        new = rows.join(stored.select(key), key, "left_anti").select(*stored.columns)
        return self.replace(stored.unionByName(new))


def stored_table(spark: SparkSession, store: str | None, name: str) -> StoredTable:
    """Table ``name`` below the folder ``store``, or in a folder of its own."""
    return StoredTable(spark, f"{store or new_work_dir(spark, 'tables')}/{name}")


class DayTable:
    """A table with a folder for each ``day``, below ``path``.

    Writing replaces the days that the new rows have and leaves the others as
    they are, so the cost of a run grows with its own days only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest(self):
        """The last stored day, or None; taken from the folder names."""
        fs, folder = hadoop_path(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((datetime.date.fromisoformat(n.removeprefix("day=")) for n in names if n.startswith("day=")), default=None)

    def write_days(self, rows: DataFrame) -> None:
        dealt = rows.repartition("day", F.pmod(F.xxhash64(*rows.columns), F.lit(16)))  # a large day is written by several tasks
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def day_table(spark: SparkSession, store: str | None, name: str) -> DayTable:
    """Day table ``name`` below the folder ``store``, or in a folder of its own."""
    return DayTable(spark, f"{store or new_work_dir(spark, 'tables')}/{name}")
