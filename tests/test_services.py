"""The whole services, from input tables to everything they write, run twice."""

import datetime as dt
import json
import shutil
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import analytics, decode, spikes
from changeflow.operators import records as R
from changeflow.operators.normalize import normalize
from changeflow.plans import serving as S
from changeflow.plans import streams
from changeflow.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _expected_records(spark, base):
    """The records that batch analytics over all decoded lines give for closed windows."""
    lines = decode.parse_lines(read_table(spark, base, "sse_lines"))
    timed = lines.withColumns({"partition": F.lit(0), "offset": F.col("line_id"), "event_time": F.date_trunc("millisecond", "received_at")})
    ev = normalize(timed).persist()
    newest = ev.agg(F.max("event_time")).first()[0]
    counts = analytics.wiki_counts(ev)
    parts = [
        (R.stats_records(analytics.edit_stats(ev)), 60 + 10),
        (R.top_sites_records(analytics.top_wikis(counts)), 60 + 10),
        (R.bot_ratio_records(analytics.bot_ratio(ev)), 300 + 30),
        (R.alert_records(spikes.spike_alerts(spikes.trailing_baseline(counts))), 60 + 30),
    ]
    return {(r["topic"], r["window_start"], r["key"]): json.loads(r["value"])
            for df, wait in parts for r in df.collect() if r["window_start"] + dt.timedelta(seconds=wait) <= newest}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lines_to_results(spark, request, tmp_path, which):
    """Half of the lines, then all of them: every record is published once."""
    base = request.getfixturevalue(which)
    lines = read_table(spark, base, "sse_lines")
    middle = lines.select(F.percentile_approx("received_at", 0.5)).first()[0]
    for part, side in enumerate((F.col("received_at") <= middle, F.col("received_at") > middle)):
        lines.filter(side).coalesce(1).write.parquet(f"{tmp_path}/landed/{part}")
        shutil.copytree(f"{tmp_path}/landed/{part}", f"{tmp_path}/in/sse_lines.parquet/part={part}")
        out = streams.lines_to_results(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()
    got = {(r["topic"], r["window_start"], r["key"]): json.loads(r["value"]) for r in out}
    want = _expected_records(spark, base)
    assert len(got) == len(out) and {k[0] for k in got} >= {"changes.stats", "changes.top-sites", "changes.bot-ratio"}
    assert got == want
    counted = {k: v["totalEdits"] for k, v in want.items() if k[0] == "changes.stats"}
    assert {(r["topic"], r["window_start"], r["key"]): r["edits"] for r in out if r["topic"] == "changes.stats"} == counted
    feed = sorted(r["event_time"] for r in spark.read.parquet(f"{tmp_path}/work/feed/sink").collect())
    assert feed and all(b - a >= dt.timedelta(milliseconds=200) for a, b in zip(feed, feed[1:]))


def test_gateway_run(spark, sf001, tmp_path):
    first = streams.gateway_run(spark, sf001, root=str(tmp_path)).collect()
    cutoff = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    for name, taken in (("edit_stats_snapshot", S.stats_snapshots), ("bot_ratio_snapshot", S.bot_ratio_snapshots)):
        stored = read_table(spark, sf001, name).collect()
        known = {r["recorded_at"] for r in stored}
        held = [r for r in first if r["source_table"] == name]
        new = sorted((r for r in held if r["origin"] == "new"), key=lambda r: r["recorded_at"])
        fresh = {r["recorded_at"] for r in taken(spark, sf001).collect()} - known
        assert [r["recorded_at"] for r in new] == sorted(t for t in fresh if t.timestamp() >= cutoff)
        ids = [r["id"] for r in new]
        assert ids == sorted(set(ids)) and (not ids or ids[0] > max(r["id"] for r in stored))
        assert sorted(r["id"] for r in held if r["origin"] == "stored") == sorted(r["id"] for r in stored if r["recorded_at"].timestamp() >= cutoff)
    again = streams.gateway_run(spark, sf001, root=str(tmp_path))
    assert _rows(again.drop("origin")) == sorted((tuple(r)[:-1] for r in first), key=repr)
    alerts = spark.read.parquet(f"{tmp_path}/alert_log/sink")
    assert alerts.count() == S.alert_results(spark, sf001).count() > 0


def test_service_run_feeds_the_gateway_from_published_results(spark, sf0001, tmp_path):
    """Half of the lines, then all: the gateway's tables equal the batch jobs over all published records."""
    lines = read_table(spark, sf0001, "sse_lines")
    middle = lines.select(F.percentile_approx("received_at", 0.5)).first()[0]
    for part, side in enumerate((F.col("received_at") <= middle, F.col("received_at") > middle)):
        lines.filter(side).coalesce(1).write.parquet(f"{tmp_path}/in/sse_lines.parquet/part={part}")
        got = {}
        for r in streams.service_run(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect():
            got.setdefault(r["store"], []).append((r["name"], r["time"], r["edits"]))
    published = reduce(DataFrame.unionByName, [spark.read.parquet(f"{tmp_path}/work/results/{name}/topic") for name in streams.ANALYTICS])
    assert published.count() == published.select("topic", "partition", "offset").distinct().count()
    binary = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    published.select(*binary, "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType")).write.parquet(f"{tmp_path}/batch/result_records.parquet")
    batch = f"{tmp_path}/batch"
    for store, name, rows, edits in (
        ("edit_stats_snapshot", "stats", S.stats_snapshots(spark, batch), "total_edits"),
        ("bot_ratio_snapshot", "bot-ratio", S.bot_ratio_snapshots(spark, batch), "bot_edits + human_edits"),
    ):
        assert sorted(got[store]) == sorted((name, r["recorded_at"], r["e"]) for r in rows.selectExpr("recorded_at", f"{edits} as e").collect())
    alerts = S.alert_results(spark, batch).collect()
    assert sorted(got.get("alerts", [])) == sorted((r["wiki"], r["emitted_at"], r["edit_count"]) for r in alerts)
    newest = {r["topic"]: r["t"] for r in published.groupBy("topic").agg(F.max("timestamp").alias("t")).collect()}
    assert {n: t for n, t, _ in got["latest"]} == {n: newest[f"changes.{t}"] for n, t in (("stats", "stats"), ("top-wikis", "top-sites"), ("bot-ratio", "bot-ratio"))}
