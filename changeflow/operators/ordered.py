"""Building blocks for rules that depend on arrival order.

A running maximum over a whole Kafka partition, or over a whole day of
events, would put an unbounded group into one task.  These helpers split the
order into buckets: each bucket runs its own window function, and a small
table of per-bucket summaries carries state from earlier buckets.

The rows are already hash-partitioned and sorted by (keys, bucket) for the
per-bucket window, so the summary is joined back with an equi-join on
those columns: only the summary (one row per bucket) is shuffled, and the
large side keeps its partitioning.  Adaptive execution turns the join into a
broadcast when the summary is measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per bucket when numbering a stream's lines in order.
ORDINAL_BUCKET_LINES = 1 << 20


def prior_running(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over rows of the same ``keys`` that come
    earlier in ``order`` (and the row itself when ``inclusive``).

    ``bucket`` must be a column that does not decrease along ``order``.
    """
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, bucket, F.max("_bucket_max").over(carry_w).alias("_carry"))
    staged = df.withColumn("_within", F.max(value).over(within))
    joined = staged.join(carry, [*keys, bucket], "left")
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_within", "_carry")


def prior_value(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``keys`` in
    ``order`` (null for the first), where ``value`` does not decrease along
    ``order``."""
    return prior_running(df, keys, bucket, order, value, out, inclusive=False)


def running_ordinal(df: DataFrame, keys: list[str], bucket: str, order: list[str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... in ``order`` within ``keys``: the rows of
    earlier buckets (a per-bucket count carried forward) plus the row number
    within the bucket."""
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(carry_w), F.lit(0)).alias("_before"))
    staged = df.withColumn("_rn", F.row_number().over(within))
    joined = staged.join(carry, [*keys, bucket], "left")
    return joined.withColumn(out, (F.col("_before") + F.col("_rn")).cast("long")).drop("_rn", "_before")


def adjacent_row(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    out: str,
    direction: str = "previous",
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous (or next) row of the same
    ``keys`` in ``order``; null at the ends.  ``bucket`` must not decrease
    along ``order``.

    Within a bucket this is ``lag``/``lead``; a bucket's first (last) row takes
    the last (first) row of the nearest earlier (later) non-empty bucket,
    carried through a one-row-per-bucket summary.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    step = F.lag(value).over(w) if direction == "previous" else F.lead(value).over(w)
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    edge = F.max(packed) if direction == "previous" else F.min(packed)
    summary = df.groupBy(*keys, bucket).agg(edge.alias("_edge"))
    if direction == "previous":
        carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(carry_w)
    else:
        carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
        carry = F.first("_edge", ignorenulls=True).over(carry_w)
    carried = summary.select(*keys, bucket, carry["_v"].alias("_carry"))
    staged = df.withColumn("_step", step).withColumn(
        "_is_edge", (F.row_number().over(w) == 1) if direction == "previous" else F.lead(F.lit(1)).over(w).isNull()
    )
    joined = staged.join(carried, [*keys, bucket], "left")
    result = F.when(F.col("_is_edge"), F.col("_carry")).otherwise(F.col("_step"))
    return joined.withColumn(out, result).drop("_step", "_is_edge", "_carry")
