"""Running streaming queries to the end of their input, and per-batch state.

``run_until_done`` starts a query with the available-now trigger, so it reads
everything that has landed, emits what its watermark allows (including the
final no-data batches) and stops; a restart resumes from its checkpoint.
``start_live`` runs the same query continuously on a processing-time trigger.

``BatchVersions`` keeps results and small per-query state (the snapshot tick,
the latest value of each metric) as one Parquet
folder per micro-batch.  A batch reads the newest version written by an
earlier batch and overwrites its own folder, so a retried batch recomputes
the same rows: writes are idempotent and nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.session import hadoop_path, new_work_dir

#: Keyed state needs this store, which also keeps state on disk rather than in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def work_dirs(spark: SparkSession, name: str, root: str | None = None) -> dict[str, str]:
    """Folders of one job.  A job that is started again with the same ``root``
    goes on where it stopped; without one it gets a fresh folder."""
    root = root or new_work_dir(spark, name)
    return {"root": root, "checkpoint": os.path.join(root, "checkpoint"), "sink": os.path.join(root, "sink")}


def run_until_done(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_live(writer: DataStreamWriter, checkpoint: str, every: str) -> StreamingQuery:
    """Start the query on a processing-time trigger and return it running."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run(writer: DataStreamWriter, checkpoint: str, live: str | None, read):
    """Run to the end of the landed input and return ``read()``, or, with
    ``live`` (a trigger interval such as "5 seconds"), start the query
    continuously and return the running ``StreamingQuery``."""
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    if live:
        return start_live(writer, checkpoint, live)
    run_until_done(writer, checkpoint)
    return read()


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids that have a folder below ``root``.

    Micro-batches run one after another, so every folder but that of the batch
    under way is complete; unfinished files are invisible to readers."""
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class BatchVersions:
    """Versioned state or output below ``root``: one folder per batch id."""

    def __init__(self, root: str):
        self.root = root
        self._states: list[int] = []

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The rows of one batch."""
        return spark.read.schema(schema).parquet(self.path(batch_id))

    def write_state(self, df: DataFrame, batch_id: int) -> None:
        """Write a version that replaces the earlier ones.  The last two stay,
        for a retried batch; older ones that this run wrote are removed."""
        self.write(df, batch_id)
        self._states = [b for b in self._states if b != batch_id] + [batch_id]
        for old in self._states[:-2]:
            fs, p = hadoop_path(df.sparkSession, self.path(old))
            fs.delete(p, True)
        self._states = self._states[-2:]

    def written_before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The rows of all batches before ``batch_id``."""
        ids = [b for b in batch_ids(spark, self.root) if b < batch_id]
        if not ids:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[self.path(b) for b in ids])

    def latest_before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The newest version written by a batch before ``batch_id`` (empty if none)."""
        earlier = [b for b in batch_ids(spark, self.root) if b < batch_id]
        if not earlier:
            return spark.createDataFrame([], schema)
        return self.read(spark, earlier[-1], schema)

    def newest(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.latest_before(spark, 1 << 62, schema)

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every batch's rows (for an output table written batch by batch)."""
        return self.written_before(spark, 1 << 62, schema)
