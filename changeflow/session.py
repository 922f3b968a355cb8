"""Session settings and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed ones at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoint files go once their DataFrame is no longer in use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "changeflow", **conf) -> SparkSession:
    """A session with the defaults above; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints, sink tables and lineage cuts.

    It is the one the session names in ``spark.checkpoint.dir``.  Sessions that
    name none get a folder in the warehouse, which all executors share as well.
    """
    default = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    root = spark.conf.get("spark.checkpoint.dir", default)
    try:
        context = spark.sparkContext
    except AttributeError:  # Spark Connect: the server has its own setting
        return root
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "changeflow", f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects, for any store that Spark can reach."""
    context = spark.sparkContext
    p = context._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(context._jsc.hadoopConfiguration()), p


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for jobs that read the same rows
    in several branches.  The rows are written to the shared checkpoint folder,
    so a lost executor re-reads them, and Spark removes the files when the
    returned DataFrame is garbage (``cleanCheckpoints`` above)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
