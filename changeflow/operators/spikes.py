"""Spike detection: a site's count per window against its trailing baseline.

The baseline of a (site, window) row is the mean count of that site's
previous ``history`` rows, i.e. its previous active windows; empty windows are
not rows and are skipped, and spike windows enter later baselines like any
other.  The window function is partitioned by (site, day) over per-window
counts, so a partition holds at most one day of a site's windows no matter
how many events a hot site produces or how long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.formatting import one_decimal, uuid_from

EM_DASH = "—"


def trailing_baseline(counts: DataFrame, history: int = 5, bucket_seconds: int = 86_400, windows: str | None = None) -> DataFrame:
    """Add ``baseline`` (0.0 without history) and ``prior`` (rows averaged),
    and with ``windows`` a column of that name with the starts of these rows.

    The window runs per (site, day) bucket, so a partition holds at most one
    bucket of a site's windows however long the history is.  The previous
    ``history`` rows of a bucket's first rows lie within the previous
    ``history`` non-empty buckets, so each bucket's last ``history`` rows are
    carried forward through a per-site window over the small per-bucket
    table and prepended before the trailing average.
    """
    staged = counts.withColumn("_b", F.floor(F.unix_seconds("window_start") / bucket_seconds))
    last_rows = F.slice(F.sort_array(F.collect_list(F.struct("window_start", "edits")), asc=False), 1, history)
    tails = staged.groupBy("site", "_b").agg(last_rows.alias("_tail"))
    before = Window.partitionBy("site").orderBy("_b").rowsBetween(-history, -1)
    carried = tails.select(
        "site", "_b", F.slice(F.sort_array(F.flatten(F.collect_list("_tail").over(before)), asc=False), 1, history).alias("_c")
    )
    carry_rows = carried.select("site", "_b", F.explode("_c").alias("_r")).select(
        "site", "_b", F.col("_r.window_start").alias("window_start"), F.col("_r.edits").alias("edits"),
        F.lit(True).alias("_carried"),
    )
    both = staged.withColumn("_carried", F.lit(False)).unionByName(carry_rows, allowMissingColumns=True)
    trailing = Window.partitionBy("site", "_b").orderBy("window_start").rowsBetween(-history, -1)
    out = both.withColumn("baseline", F.coalesce(F.avg("edits").over(trailing), F.lit(0.0))).withColumn(
        "prior", F.count("edits").over(trailing).cast("int")
    )
    if windows:
        out = out.withColumn(windows, F.collect_list("window_start").over(trailing))
    return out.filter(~F.col("_carried")).drop("_b", "_carried")


def spike_alerts(
    baselines: DataFrame,
    warning: float = 2.5,
    critical: float = 4.0,
    grace: str = "30 seconds",
    unit: str = "edits/min",
) -> DataFrame:
    """Alerts for rows whose count exceeds ``warning`` times a positive baseline.

    Severity is CRITICAL above ``critical`` times the baseline.  The alert id
    and detection time derive from the window, so a rerun or a retried task
    yields the same rows.
    """
    hits = baselines.filter((F.col("baseline") > 0) & (F.col("edits") > F.lit(warning) * F.col("baseline")))
    severity = F.when(F.col("edits") > F.lit(critical) * F.col("baseline"), F.lit("CRITICAL")).otherwise(
        F.lit("WARNING")
    )
    staged = hits.withColumn("severity", severity)
    message = F.concat(
        F.col("severity"), F.lit(": "), F.col("site"), F.lit(" had "), F.col("edits").cast("string"),
        F.lit(f" {unit} (baseline: "), one_decimal(F.col("baseline")), F.lit(f") {EM_DASH} "),
        one_decimal(F.col("edits") / F.col("baseline")), F.lit("x normal"),
    )
    return staged.select(
        uuid_from(F.col("site"), F.unix_micros("window_start")).alias("alert_id"),
        "site",
        "window_start",
        "severity",
        F.col("edits").alias("edit_count"),
        "baseline",
        (F.col("window_end") + F.expr(f"INTERVAL {grace}")).alias("detected_at"),
        message.alias("message"),
    )


def spike_episodes(alerts: DataFrame, step: str = "1 minute") -> DataFrame:
    """Merge a site's alerts in consecutive windows into episodes.

    Consecutive windows share ``window_start - rank * step``; alerts are few,
    so the per-site ordering runs over a small input.
    """
    step_us = F.expr(f"INTERVAL {step}")
    order = Window.partitionBy("site").orderBy("window_start")
    step_micros = F.unix_micros(F.timestamp_seconds(F.lit(0)) + step_us)
    island = F.unix_micros("window_start") - F.row_number().over(order) * step_micros
    grouped = alerts.withColumn("_island", island).groupBy("site", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last"),
        F.count(F.lit(1)).alias("minutes"),
        F.max("edit_count").alias("peak_count"),
        F.max(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).alias("_critical"),
    )
    return grouped.select(
        "site",
        "episode_start",
        (F.col("_last") + step_us).alias("episode_end"),
        "minutes",
        "peak_count",
        F.when(F.col("_critical") == 1, F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("severity"),
    )
