"""Approximate and sampled views that stay cheap at cluster scale.

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a
  bounded sketch per group, merged map-side, that keeps exact coupons while a
  group is small, so tiny groups are counted exactly;
* quantiles use Spark's ``percentile_approx`` summaries;
* the sample keeps each event by a hash of its record key and the seed, so a
  rerun, a retried task or a different partitioning keeps the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.analytics import with_window

# log2 of the HLL register count: relative error about 1.04 / 2^(k/2) = 1.6%.
HLL_LG_K = 12
SKETCH_BUCKETS = 8
# Users a day's frequent-items sketch tracks: counts are off by at most 3.5 / this share of the events.
TRACKED_USERS = 100_000
# Summary size of the quantile sketches: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct ``value`` per ``keys``.

    A sketch that has seen single values estimates from their order; a merged
    one does not.  Values are therefore sketched per hash bucket and merged, so
    the estimate is the same for any partitioning and row order.
    """
    bucket = F.pmod(F.xxhash64(value), F.lit(SKETCH_BUCKETS)).alias("_bucket")
    parts = df.groupBy(*keys, bucket).agg(F.hll_sketch_agg(value, lg_k).alias("_sketch"))
    agg = parts.groupBy(*keys).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return agg.select(*keys, F.hll_sketch_estimate("_sketch").alias(out))


def distinct_users_per_hour(events: DataFrame) -> DataFrame:
    staged = with_window(events, "1 hour")
    est = distinct_estimate(staged, ["window_start", "site"], "user_key", "users_estimate")
    return est.withColumnRenamed("window_start", "hour_start")


def heavy_editors(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Users with at least ``share`` of a day's events, with approximate counts.

    One frequent-items sketch per day, merged map-side, bounds memory however
    many users there are.  The cut lies at three quarters of ``share``, which the
    sketch's error cannot bridge: no such user is missed, and none with less
    than half of it appears.
    """
    day = F.to_date("event_time").alias("day")
    top = F.expr(f"approx_top_k(user_key, {int(2 / share)}, {TRACKED_USERS})")
    per_day = events.groupBy(day).agg(F.count(F.lit(1)).alias("_n"), top.alias("_top"))
    users = per_day.select("day", "_n", F.inline("_top").alias("user_key", "events_estimate"))
    return users.filter(F.col("events_estimate") >= F.col("_n") * share * 0.75).select("day", "user_key", "events_estimate")


def lag_quantiles(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hour of record time: events and approximate p50, p90, p99 of lag_ms."""
    staged = with_window(lags, "1 hour")
    agg = staged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        F.col("window_start").alias("hour_start"), "events",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def hashed_sample(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    64-bit hash of its key and the seed."""
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.filter(u < fraction)
