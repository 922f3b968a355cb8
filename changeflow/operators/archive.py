"""Analytics that look beyond one day: site sessions, page trends, editor
retention, seasonal alerts, and the long-term archive they read.

Archived events have event_id, event_time, server_name, type, user and bot.
Rows with the same event_id are one event, loaded more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.analytics import with_window
from changeflow.operators.feed import interval_micros
from changeflow.operators.normalize import site_key
from changeflow.operators.ordered import prior_running, prior_value

ARCHIVE_COLUMNS = ("event_time", "server_name", "type", "user", "bot")


def site_sessions(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Bursts of activity per site, separated by at least ``gap`` without events.

    A gap of a minute or more never falls inside a minute that has events on
    both sides of it, so sessions are built from one row per site and minute,
    which are counted before the shuffle.
    """
    gap_us = interval_micros(gap)
    if gap_us < 60_000_000:
        raise ValueError("gap must be a minute or more")
    minutes = with_window(events, "1 minute").groupBy("site", "window_start").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")
    ).withColumn("_day", F.to_date("window_start"))
    minutes = prior_value(minutes, ["site"], "_day", ["window_start"], "last", "_previous")
    idle = F.unix_micros("first") - F.unix_micros("_previous")
    minutes = minutes.withColumn("_start", F.when(F.col("_previous").isNull() | (idle >= gap_us), F.col("first")))
    minutes = prior_running(minutes, ["site"], "_day", ["window_start"], "_start", "session_start", inclusive=True)
    sessions = minutes.groupBy("site", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("events"), F.max("n").alias("peak_per_minute")
    )
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return sessions.select("site", "session_start", "session_end", "events", length.alias("length_seconds"), "peak_per_minute")


def trending_pages(changes: DataFrame, n: int = 10, least_editors: int = 2) -> DataFrame:
    """The ``n`` pages of each hour that most different people edited."""
    human = changes.filter(F.col("type").isin("edit", "new") & ~F.col("bot") & F.col("title").isNotNull() & F.col("user").isNotNull())
    pages = human.groupBy(F.date_trunc("hour", "event_time").alias("hour"), site_key(F.col("server_name")).alias("site"), "title").agg(
        F.count_distinct("user").alias("editors"), F.count(F.lit(1)).alias("edits")
    )
    order = Window.partitionBy("hour").orderBy(F.desc("editors"), F.desc("edits"), "site", "title")
    ranked = pages.filter(F.col("editors") >= least_editors).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select("hour", "rank", "site", "title", "editors", "edits")


def active_editors(events: DataFrame) -> DataFrame:
    """One row per human user and day with events."""
    return events.filter(~F.col("bot") & F.col("user").isNotNull()).select("user", F.to_date("event_time").alias("day")).distinct()


def daily_editors(events: DataFrame) -> DataFrame:
    """One row per day, site and human user with events there: distinct users that add up over days and sites."""
    human = events.filter(~F.col("bot") & F.col("user").isNotNull())
    return human.select(F.to_date("event_time").alias("day"), site_key(F.col("server_name")).alias("site"), "user").distinct()


def editor_counts(daily: DataFrame, days: int = 7) -> DataFrame:
    """Exact distinct users per site and day (``editors_day``) and over the
    ``days`` days up to it (``editors_week``); null ``site`` stands for all
    sites together.  ``daily`` comes from :func:`daily_editors`.

    A user counts for a run of days after each active one, which ends early if
    the next active day begins a run of its own.  Only the ends of the runs are
    added up, so no user is compared or copied per day.
    """
    newest = daily.select(F.unix_date(F.max("day"))).scalar()
    rows = daily.select("site", "user", F.unix_date("day").alias("d"))
    everywhere = rows.select(F.lit(None).cast("string").alias("site"), "user", "d").distinct()
    following = F.lead("d").over(Window.partitionBy("site", "user").orderBy("d"))
    runs = rows.union(everywhere).withColumn("_end", F.least(F.col("d") + days, following))
    edge = lambda at, step, active: F.struct(at.alias("d"), F.lit(step).alias("step"), F.lit(active).alias("active"))
    edges = runs.select("site", F.explode(F.array(edge(F.col("d"), 1, 1), edge(F.col("_end"), -1, 0))).alias("e"))
    changes = edges.groupBy("site", F.col("e.d").alias("d")).agg(F.sum("e.step").alias("step"), F.sum("e.active").alias("editors_day"))
    site = Window.partitionBy("site").orderBy("d")
    level = changes.select(
        "site", "d", "editors_day", F.sum("step").over(site).alias("editors_week"), F.coalesce(F.lead("d").over(site) - 1, "d").alias("_until")
    )
    filled = level.filter("editors_week > 0").select("*", F.explode(F.sequence("d", "_until")).alias("_day")).filter(F.col("_day") <= newest)
    return filled.select(
        "site", F.date_from_unix_date("_day").alias("day"), F.when(F.col("_day") == F.col("d"), F.col("editors_day")).otherwise(0).alias("editors_day"), "editors_week"
    )


def cohort_activity(active: DataFrame) -> DataFrame:
    """Users per first active day (``cohort_day``) and active day."""
    first = F.min("day").over(Window.partitionBy("user"))
    return active.withColumn("cohort_day", first).groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("users"))


def retention(cohorts: DataFrame) -> DataFrame:
    """The share of each cohort that is active on each later day with any
    activity, from :func:`cohort_activity`: one row per pair of days."""
    days = cohorts.select(F.sort_array(F.collect_set("day"))).scalar()
    per_cohort = cohorts.groupBy("cohort_day").agg(F.map_from_entries(F.collect_list(F.struct("day", "users"))).alias("_users"))
    grid = per_cohort.withColumn("_days", days).withColumn("day", F.explode(F.filter("_days", lambda d: d >= F.col("cohort_day"))))
    size = F.col("_users")[F.col("cohort_day")]
    users = F.coalesce(F.try_element_at("_users", F.col("day")), F.lit(0)).cast("long")
    return grid.select("cohort_day", "day", size.alias("cohort_size"), users.alias("active_users"), (users / size).alias("retention"))


def hourly_archive(archive: DataFrame) -> DataFrame:
    """Archived events per site, day and hour of day."""
    events = archive.select("event_id", "event_time", "server_name").dropDuplicates(["event_id"])
    return events.groupBy(
        site_key(F.col("server_name")).alias("site"), F.to_date("event_time").alias("day"), F.hour("event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def seasonal_baseline(counts: DataFrame, hourly: DataFrame, least: float = 1.0) -> DataFrame:
    """Add ``baseline`` to per-minute counts: the site's usual events per minute
    at that hour of day over the days before, and at least ``least``.

    Silent minutes count as zero and hours without any archived event are
    skipped.  Sites that the archive does not know before that day have no
    baseline, and their rows are left out.  ``hourly`` comes from :func:`hourly_archive`.
    """
    staged = counts.withColumn("day", F.to_date("window_start")).withColumn("hour", F.hour("window_start"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    daily = lambda df: df.withColumn("day", F.unix_date("day"))

    asked = daily(staged.select("site", "day", "hour").distinct())
    known = daily(hourly).unionByName(asked.withColumn("n", F.lit(0).cast("long")))
    known = known.groupBy("site", "hour", "day").agg(F.sum("n").alias("n"))
    usual = known.withColumn("_events", F.sum("n").over(before("site", "hour")))

    covered = known.groupBy("hour", "day").agg(F.max((F.col("n") > 0).cast("int")).alias("_held"))
    covered = covered.select("hour", "day", F.coalesce(F.sum("_held").over(before("hour")), F.lit(0)).alias("_days"))
    opened = daily(hourly).groupBy("site").agg(F.min("day").alias("_opened"))

    usual = usual.join(opened, "site").filter(F.col("_opened") < F.col("day")).join(covered, ["hour", "day"])
    expected = F.when(F.col("_days") > 0, F.coalesce("_events", F.lit(0)) / (60 * F.col("_days"))).otherwise(F.lit(0.0))
    usual = usual.select("site", F.date_from_unix_date("day").alias("day"), "hour", F.greatest(expected, F.lit(least)).alias("baseline"))
    return staged.join(usual, ["site", "day", "hour"]).drop("day", "hour")


def with_event_id(changes: DataFrame) -> DataFrame:
    """Add ``event_id``: the id as a 64-bit number, or null if it is not one."""
    return changes.withColumn("event_id", F.when(F.col("id").rlike(r"\A[0-9]+\z"), F.col("id").try_cast("long")))


def to_archive(changes: DataFrame) -> DataFrame:
    """``changes`` with ``event_id``; those that have one keep only what the archive takes."""
    whole = ("topic", "partition", "offset", *ARCHIVE_COLUMNS)
    rest = {c: F.when(F.col("event_id").isNull(), F.col(c)) for c in changes.columns if c not in whole}
    return with_event_id(changes).withColumns(rest)


def merge_into_archive(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """The archive with the events it lacks, one row per event_id.

    Archived events stay as they are.  Of several new records of one event the
    earliest counts.  ``changes`` come from :func:`with_event_id`, usable ids only.
    """
    event = F.struct(*ARCHIVE_COLUMNS)
    old = archive.select("event_id", F.struct(F.lit(None).cast("timestamp"), F.lit(0), F.lit(0).cast("long"), event.alias("event")).alias("_e"))
    cut = changes.withColumn("_at", F.col("event_time")).withColumn("event_time", F.date_trunc("second", "event_time"))
    new = cut.select("event_id", F.struct("_at", "partition", "offset", event.alias("event")).alias("_e"))
    # A null time sorts first, so an archived event goes before any new record of it.
    # Dealt out first, rows are sorted by id only once, behind the shuffle.
    merged = old.union(new).repartition("event_id").groupBy("event_id").agg(F.min("_e").alias("_e"))
    return merged.select("event_id", *[F.col(f"_e.event.{c}").alias(c) for c in ARCHIVE_COLUMNS])
