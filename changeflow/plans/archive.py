"""Jobs over the event topic and the long-term archive of earlier days
(``change_archive``).  Jobs that write take ``store``, the folder of their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import analytics, archive, causes, records, spikes
from changeflow.operators.decode import EVENT_COLUMNS, without_copies
from changeflow.operators.normalize import site_key
from changeflow.plans.events import change_events, events_of, landed_events, use_utc
from changeflow.session import materialize
from changeflow.sources.stored import day_table, stored_table
from changeflow.sources.tables import read_table

EDITOR_COLUMNS = ("event_time", "server_name", "user", "bot")


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "change_archive")


def site_sessions(spark: SparkSession, base_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Bursts of activity of each site, with their length and peak rate."""
    return archive.site_sessions(events_of(spark, base_dir), gap)


def trending_pages(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per hour, the pages that most different people are editing."""
    return archive.trending_pages(change_events(spark, base_dir), n)


def editor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many editors first seen on one day come back on each later day."""
    seen = [archive.active_editors(df) for df in (_archive(spark, base_dir), landed_events(spark, base_dir, "user", "bot"))]
    cohorts = archive.cohort_activity(seen[0].union(seen[1]).distinct())
    return archive.retention(materialize(cohorts))


def active_editors(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """People who edit each site, and all sites together, per day and week.

    The table ``daily_editors`` keeps a folder for each day.  A later run reads
    events from the newest stored day on and writes only the days since then.
    """
    table = day_table(spark, store, "daily_editors")
    newest = table.newest()
    events = [_archive(spark, base_dir), landed_events(spark, base_dir, *EDITOR_COLUMNS[1:])]
    recent = [df.filter(F.col("event_time") >= F.lit(newest)) if newest else df for df in events]
    table.write_days(archive.daily_editors(recent[0].select(*EDITOR_COLUMNS).union(recent[1].select(*EDITOR_COLUMNS))))
    return archive.editor_counts(table.read())


def shared_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sites share their people, over the archive and the event topic."""
    events = [df.select(*EDITOR_COLUMNS) for df in (_archive(spark, base_dir), landed_events(spark, base_dir, *EDITOR_COLUMNS[1:]))]
    human = events[0].union(events[1]).filter(~F.col("bot") & F.col("user").isNotNull())
    return causes.shared_editors(materialize(human.select(site_key(F.col("server_name")).alias("site"), "user").distinct()))


def spike_alerts_forecast(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Alerts against what is usual for the site at that hour, so that a daily
    rise raises none.  They are also published as keyed JSON in the table ``alert_records``."""
    counts = materialize(analytics.wiki_counts(events_of(spark, base_dir), "1 minute"))
    hourly = materialize(archive.hourly_archive(_archive(spark, base_dir)))
    alerts = materialize(spikes.spike_alerts(archive.seasonal_baseline(counts, hourly)))
    stored_table(spark, store, "alert_records").replace(records.alert_records(alerts))
    return alerts


def archive_changes(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Add the topic's events to the archive before the topic drops them.  Events
    without a usable id go to the table ``unarchived_changes``."""
    changes = materialize(archive.to_archive(landed_events(spark, base_dir)))
    usable = F.col("event_id").isNotNull()
    unusable = without_copies(changes.filter(~usable)).select("partition", "offset", "event_time", *EVENT_COLUMNS)
    stored_table(spark, store, "unarchived_changes").replace(unusable)
    table = stored_table(spark, store, "change_archive")
    return table.replace(archive.merge_into_archive(table.read(_archive(spark, base_dir)), changes.filter(usable)))
