"""Learned views: bot-like accounts and a seasonal activity baseline.

Both are Spark jobs end to end: features are grouped aggregates, the bot
model is a Spark ML pipeline, and the forecast is a per-(site, hour of day)
aggregate over minute counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.analytics import with_window

EVENT_TYPES = ("edit", "new", "log", "categorize", "external")


def utf8_byte_sum(text: Column) -> Column:
    """Sum of the UTF-8 byte values of a string."""
    pairs = F.regexp_extract_all(F.hex(F.encode(text, "UTF-8")), F.lit("([0-9A-F]{2})"), 1)
    return F.aggregate(F.transform(pairs, lambda h: F.conv(h, 16, 10).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)


def account_features(events: DataFrame) -> DataFrame:
    """One row per account: behaviour and name features (never the bot flag),
    the label (more than half of its events flagged bot) and ``held_out``
    (UTF-8 byte sum divisible by 5: its label is never trained on)."""
    per_type = [F.avg(F.col("type").eqNullSafe(t).cast("double")).alias(f"share_{t}") for t in EVENT_TYPES]
    agg = events.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("site").alias("sites"),
        F.avg("size").alias("mean_size"),
        F.stddev_pop("size").alias("sd_size"),
        F.count_distinct(F.date_trunc("hour", "event_time")).alias("active_hours"),
        F.count_distinct(F.date_trunc("minute", "event_time")).alias("active_minutes"),
        F.avg(F.col("bot").cast("double")).alias("_bot_share"),
        *per_type,
    )
    name = F.col("user_key")
    return agg.select(
        "user_key", "events",
        F.log1p("events").alias("f_events"),
        F.log1p("sites").alias("f_sites"),
        F.log1p(F.coalesce("mean_size", F.lit(0.0))).alias("f_mean_size"),
        F.log1p(F.coalesce("sd_size", F.lit(0.0))).alias("f_sd_size"),
        (F.col("events") / F.col("active_minutes")).alias("f_per_minute"),
        (F.col("active_hours") / 24.0).alias("f_hours"),
        *[F.col(f"share_{t}") for t in EVENT_TYPES],
        F.lower(name).contains("bot").cast("double").alias("f_name_bot"),
        name.endswith("Bot").cast("double").alias("f_name_ends_bot"),
        name.rlike(r"^[0-9a-fA-F:.]+$").cast("double").alias("f_name_address"),
        F.log1p(F.length(name)).alias("f_name_length"),
        (F.col("_bot_share") > 0.5).cast("double").alias("label"),
        (utf8_byte_sum(name) % 5 == 0).alias("held_out"),
    )


FEATURES = [
    "f_events", "f_sites", "f_mean_size", "f_sd_size", "f_per_minute", "f_hours",
    *[f"share_{t}" for t in EVENT_TYPES], "f_name_bot", "f_name_ends_bot", "f_name_address", "f_name_length",
]


def bot_scores(events: DataFrame, min_events: int = 5) -> DataFrame:
    """p_bot for every account with at least ``min_events`` events, from a
    logistic regression trained on the accounts that are not held out."""
    feats = account_features(events).filter(F.col("events") >= min_events)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(feats.filter(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select("user_key", "events", vector_to_array("probability")[1].alias("p_bot"), "label", "held_out")


def seasonal_activity(events: DataFrame) -> DataFrame:
    """Expected events per minute for each site and hour of day, with the
    spread of its minute counts, learned over every day in the input.

    Minutes without events count as zero: per (site, day, hour) the sum and
    the sum of squares of the minute counts are enough, so no empty-minute
    rows are generated.
    """
    minutes = with_window(events, "1 minute").groupBy("site", "window_start").agg(F.count(F.lit(1)).alias("n"))
    days = events.select(F.count_distinct(F.to_date("event_time"))).scalar()
    hourly = minutes.groupBy("site", F.hour("window_start").alias("hour_of_day")).agg(
        F.sum("n").alias("_s"), F.sum(F.col("n") * F.col("n")).alias("_ss"), F.count_distinct(F.to_date("window_start")).alias("active_days"),
    )
    slots = days * 60
    mean = F.col("_s") / slots
    return hourly.select(
        "site", "hour_of_day", "active_days",
        mean.alias("expected_per_minute"),
        F.sqrt(F.greatest(F.col("_ss") / slots - mean * mean, F.lit(0.0))).alias("sd_per_minute"),
    )
