"""Small cases for reverts, spike causes and shared editors; their reference SQL covers the tables."""

import datetime as dt

from pyspark.sql import functions as F

from changeflow.operators import causes, positions
from changeflow.plans import serving

REVERT = "Reverted edits by [[Special:Contributions/"


def test_only_reverts_of_others_count(spark):
    # Comments made up for this test.
    comments = [("a", f"{REVERT}x]] ({REVERT}y]])"), ("b", f"so: {REVERT}x]]]"), ("c", f"{REVERT}c]]"), ("d", f"{REVERT}]] none"), ("e", f"{REVERT}open"),
                ("f", REVERT.lower() + "x]]"), ("g", None)]
    rows = [("edit", "s", "t", u, c) for u, c in comments] + [("log", "s", "t", "h", f"{REVERT}x]]"), ("edit", None, "t", "a", f"{REVERT}x]]")]
    changes = spark.createDataFrame(rows, "type string, server_name string, title string, user string, comment string")
    (row,) = causes.contested_pages(changes.withColumn("event_time", F.current_timestamp())).collect()
    assert tuple(row)[:5] == ("s", "t", 2, 2, 1)


def test_long_comments_are_searched_whole(spark):
    rows = [("edit", "s", "t", u, "]a" * 50_000 + REVERT + "n]" * 20_000 + "x]]") for u in "ab"]
    changes = spark.createDataFrame(rows, "type string, server_name string, title string, user string, comment string")
    assert causes.contested_pages(changes.withColumn("event_time", F.current_timestamp())).count() == 1


def test_a_tied_cause_goes_to_more_edits_then_to_the_first_value(spark):
    at = [dt.datetime(2026, 3, 2, 0, m) for m in range(4)]
    # b rises from 1 to 3 (two windows hold 2), c from 0 to 2; a title is missing in one event.
    events = [(at[0], "b"), (at[1], "b"), *[(at[3], "b")] * 3, *[(at[3], "c")] * 2, (at[3], None), *[(at[2], "z")] * 9]
    frame = spark.createDataFrame([("s", w, t, None, "edit", False) for w, t in events], "site string, window_start timestamp, title string, user string, type string, bot boolean")
    alerts = spark.createDataFrame([("s", at[3], at[:2])], "site string, window_start timestamp, usual_windows array<timestamp>")
    got = {r["dimension"]: tuple(r)[3:] for r in causes.spike_causes(frame, alerts).collect()}
    assert got == {"title": ("b", 3, 1.0, 2.0), "user": ("anonymous", 6, 1.0, 5.0), "type": ("edit", 6, 1.0, 5.0), "bot": ("false", 6, 1.0, 5.0)}


def test_a_reader_goes_on_where_it_stopped(spark, tmp_path):
    row = lambda p, o, minute: ("t", p, o, dt.datetime(2026, 3, 2, 12, minute))
    landed = [row(0, 5, 0), row(0, 6, 10), row(0, 6, 10), row(0, 7, 3), row(1, 2, 1)]
    frame = lambda rows: spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    read = lambda rows: sorted((r["partition"], r["offset"]) for r in serving.receive(spark, frame(rows), str(tmp_path), "2026-03-02T12:05:00Z").collect())
    assert read(landed) == [(0, 6), (0, 7)]
    assert read(landed) == []
    assert read([*landed, row(0, 8, 0), row(1, 3, 0), row(2, 0, 0)]) == [(0, 8), (1, 3), (2, 0)]
    assert positions.positions_at(frame([])).count() == 0


def test_copies_of_a_revert_count_once(spark):
    """Made-up reverts: each record landed twice, and one edit was delivered again under a new offset."""
    undone = "Reverted edits by [[Special:Contributions/C]]"
    rows = [("t", 0, o, "edit", "P", u, "s", undone) for o, u in ((1, "A"), (2, "B"), (3, "B"))]
    changes = spark.createDataFrame(rows * 2, "topic string, partition int, offset long, type string, title string, user string, server_name string, comment string")
    (row,) = causes.contested_pages(changes.withColumn("event_time", F.current_timestamp())).collect()
    assert (row["reverts"], row["reverters"]) == (3, 2)
