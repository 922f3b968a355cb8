"""Jobs that use the long-term archive, beyond what their reference SQL states."""

import pytest
from compare import duck_rows, spark_rows
from pyspark.sql import functions as F

from changeflow.operators import archive as O
from changeflow.plans import archive as A
from changeflow.plans.archive_sql import FORECAST_ALERTS_SQL
from changeflow.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_alerts(spark, which, request, tmp_path):
    base = request.getfixturevalue(which)
    columns = ["site", "window_start", "severity", "edit_count", "baseline"]
    alerts = A.spike_alerts_forecast(spark, base, store=str(tmp_path))
    assert alerts.count() and spark_rows(alerts, columns) == duck_rows(base, FORECAST_ALERTS_SQL, columns)
    published = spark.read.parquet(f"{tmp_path}/alert_records/version=1")
    assert sorted(r["key"] for r in published.collect()) == sorted(r["site"] for r in alerts.collect())


def test_archiving_again_changes_nothing(spark, sf001, tmp_path):
    first = A.archive_changes(spark, sf001, store=str(tmp_path))
    again = A.archive_changes(spark, sf001, store=str(tmp_path))
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_only_whole_64_bit_numbers_are_event_ids(spark):
    ids = ["7", "007", "9223372036854775807", "9223372036854775808", "", " 7", "7\n", "-7", "1.0", "٧", None]
    rows = O.with_event_id(spark.createDataFrame([(i,) for i in ids], "id string")).collect()
    assert [r["event_id"] for r in rows] == [7, 7, 2**63 - 1] + [None] * 8


def test_a_gap_of_exactly_the_limit_starts_a_session(spark):
    at = ["2026-03-01 23:58:00", "2026-03-02 00:02:59.999", "2026-03-02 00:07:59.999", "2026-03-02 00:07:59.999"]
    events = spark.createDataFrame([("s", t) for t in at], "site string, t string").selectExpr("site", "timestamp(t) as event_time")
    got = [(r["events"], r["length_seconds"], r["peak_per_minute"]) for r in O.site_sessions(events).orderBy("session_start").collect()]
    assert got == [(2, 299.999, 1), (2, 0.0, 2)]


def test_active_editors_reads_old_days_from_its_table(spark, sf0001, tmp_path):
    """The second run finds no events of old days and still counts whole weeks."""
    first = A.active_editors(spark, sf0001, store=str(tmp_path)).collect()
    newest = max(r["day"] for r in first)
    for name in ("change_archive", "change_records"):
        recent = F.col("event_time" if name == "change_archive" else "timestamp") >= F.lit(newest)
        read_table(spark, sf0001, name).filter(recent).write.parquet(f"{tmp_path}/in/{name}.parquet")
    again = A.active_editors(spark, f"{tmp_path}/in", store=str(tmp_path)).collect()
    assert first and sorted(map(repr, first)) == sorted(map(repr, again))


def test_only_events_without_a_usable_id_are_kept_whole(spark):
    """Made-up events: the archive takes neither wiki nor title."""
    event = {c: None for c in ("wiki", "timestamp", "length_new", "length_old", "comment")} | {"title": "T", "user": "U", "type": "edit"}
    schema = "id string, title string, user string, type string, wiki string, timestamp long, length_new int, length_old int, comment string"
    rows = O.to_archive(spark.createDataFrame([event | {"id": "12"}, event | {"id": "x"}], schema)).collect()
    assert sorted((r["event_id"] or 0, r["id"], r["title"], r["user"]) for r in rows) == [(0, "x", "T", "U"), (12, None, None, "U")]
