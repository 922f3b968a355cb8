"""Streaming jobs equal their batch counterparts, whatever the micro-batch
boundaries: the input is landed as several files and read one file per batch."""

import datetime as dt
import json
import os
import shutil
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.lateness import mark_late
from changeflow.plans import events as E
from changeflow.plans import serving as S
from changeflow.sources.tables import read_table, read_table_stream
from changeflow.streaming import jobs
from changeflow.streaming.runner import BatchVersions, run, work_dirs
from changeflow.streaming.windows import SPAN, ClosedWindows, _bundle, _deal, _LastPassed, closed_counts


@pytest.fixture(scope="module")
def chunked(spark, sf001, tmp_path_factory):
    """The event, line and result tables of sf0.01 landed as 4 files each, in landing order."""
    root = str(tmp_path_factory.mktemp("landed"))
    for name in ("change_records", "sse_lines", "result_records"):
        df = read_table(spark, sf001, name).coalesce(1)
        n = df.count()
        idx = df.withColumn("_i", F.monotonically_increasing_id())
        folder = os.path.join(root, f"{name}.parquet")
        for part in range(4):
            chunk = idx.filter(F.floor(idx["_i"] * 4 / n) == part).drop("_i")
            chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part:02d}"))
    return root


def _stream(spark, root, name):
    return read_table_stream(spark, root, name, files_per_batch=1).drop("part")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_decode_equals_batch(spark, sf001, chunked):
    out = jobs.stream_decode(_stream(spark, chunked, "change_records"), work_dirs(spark, "t_decode"))
    cols = ["partition", "offset", "id", "user", "bot", "timestamp", "length_new"]
    assert _rows(out, cols) == _rows(E.decode_change_records(spark, sf001), cols)


def _topic(spark, dirs):
    return [(r["window_start"], r["key"], json.loads(r["value"])) for r in spark.read.parquet(f"{dirs['root']}/topic").collect()]


def test_stream_edit_stats_within_bounds(spark, sf001, chunked):
    dirs = work_dirs(spark, "t_stats")
    rows = jobs.stream_edit_stats(_stream(spark, chunked, "change_records"), dirs).collect()
    out = {r["window_start"]: r for r in rows}
    closed = {r["window_start"]: r for r in E.closed_edit_stats(spark, sf001).collect()}
    full = {r["window_start"]: r for r in E.edit_stats(spark, sf001).collect()}
    assert closed and set(closed) <= set(out)
    assert len(rows) == len(out)
    for w, r in out.items():
        lo = closed[w]["total_edits"] if w in closed else 0
        assert lo <= r["total_edits"] <= full[w]["total_edits"]
    assert sorted((w, k, v["totalEdits"], v["uniqueUsers"]) for w, k, v in _topic(spark, dirs)) == sorted(
        (w, "stats", r["total_edits"], r["unique_users"]) for w, r in out.items())


def _closed(spark, base, size, grace):
    """On-time events by window, and all events by window, for windows that the stream has closed."""
    events = E.normalized_events(spark, base)
    end = max(r["event_time"] for r in events.collect()) - dt.timedelta(seconds=grace)
    marked = mark_late(events, size, f"{grace} seconds").withColumn("w", F.window("event_time", size))
    on_time, every = {}, {}
    for r in marked.collect():
        if r["w"]["end"] <= end:
            every.setdefault(r["w"]["start"], []).append(r)
            if not r["late"]:
                on_time.setdefault(r["w"]["start"], []).append(r)
    return on_time, every


def test_stream_top_wikis_counts_between_on_time_and_all_events(spark, sf001):
    dirs = work_dirs(spark, "t_top")
    per = {}
    for r in jobs.stream_top_wikis(read_table_stream(spark, sf001, "change_records"), dirs).collect():
        per.setdefault(r["window_start"], []).append(r)
    on_time, every = _closed(spark, sf001, "1 minute", 10)
    assert on_time and set(on_time) <= set(per)
    for w, rows in per.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(-r["edits"], r["site"].encode()) for r in rows] == sorted((-r["edits"], r["site"].encode()) for r in rows)
        least, most = (Counter(e["site"] for e in side.get(w, [])) for side in (on_time, every))
        assert all(least[r["site"]] <= r["edits"] <= most[r["site"]] for r in rows)
        assert min(10, len(least)) <= len(rows) <= 10
    assert sorted((w, k, [e["wiki"] for e in v]) for w, k, v in _topic(spark, dirs)) == sorted(
        (w, "top-wikis", [r["site"] for r in rows]) for w, rows in per.items())


def test_stream_bot_ratio_counts_between_on_time_and_all_events(spark, sf001):
    dirs = work_dirs(spark, "t_bot")
    rows = {r["window_start"]: r for r in jobs.stream_bot_ratio(read_table_stream(spark, sf001, "change_records"), dirs).collect()}
    on_time, every = _closed(spark, sf001, "5 minutes", 30)
    assert on_time and set(on_time) <= set(rows)
    for w, r in rows.items():
        for column, flag in (("bot_edits", True), ("human_edits", False)):
            least, most = (sum(e["bot"] == flag for e in side.get(w, [])) for side in (on_time, every))
            assert least <= r[column] <= most
        assert r["bot_percentage"] == r["bot_edits"] / (r["bot_edits"] + r["human_edits"]) * 100.0
    assert {w: v["botEdits"] for w, _, v in _topic(spark, dirs)} == {w: r["bot_edits"] for w, r in rows.items()}


def test_stream_feed_passes_every_event_it_can(spark, sf001):
    """In a single batch the live feed equals the batch feed; each event is published as JSON."""
    dirs = work_dirs(spark, "t_feed")
    fed = jobs.stream_feed(read_table_stream(spark, sf001, "change_records"), dirs)
    want = _rows(E.throttled_feed(spark, sf001, store=f"{dirs['root']}/batch"), ["partition", "offset", "event_time"])
    assert want and _rows(fed, ["partition", "offset", "event_time"]) == want
    published = spark.read.parquet(dirs["sink"]).select("partition", "offset", "key", "value")
    batch = spark.read.parquet(f"{dirs['root']}/batch/feed/version=1").select(*published.columns)
    assert _rows(published, published.columns) == _rows(batch, published.columns)
    assert all({"id", "title", "lengthNew", "lengthOld"} <= set(json.loads(r["value"])) for r in published.collect())


def test_stream_feed_equals_batch_over_many_small_batches(spark, sf0001, tmp_path):
    """Records that arrive in order of time, eight files with a restart after four."""
    ordered = read_table(spark, sf0001, "change_records").orderBy("timestamp", "partition", "offset").coalesce(1)
    cuts = ordered.withColumn("part", F.ntile(8).over(Window.orderBy("timestamp"))).persist()
    dirs = work_dirs(spark, "feed", str(tmp_path / "work"))
    for parts in (range(1, 5), range(5, 9)):
        for part in parts:
            cuts.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{tmp_path}/change_records.parquet/part={part}")
        fed = jobs.stream_feed(_stream(spark, str(tmp_path), "change_records"), dirs)
    cols = ["partition", "offset", "event_time"]
    assert _rows(fed, cols) == _rows(E.throttled_feed(spark, sf0001), cols)


def test_windows_wait_for_slow_partitions(spark, sf0001, tmp_path):
    """One file for every two partitions, each with the whole day: no on-time event is lost."""
    records = read_table(spark, sf0001, "change_records")
    for part in range(3):
        records.filter(F.col("partition") % 3 == part).coalesce(1).write.parquet(f"{tmp_path}/change_records.parquet/part={part}")
    rows = jobs.stream_edit_stats(_stream(spark, str(tmp_path), "change_records"), work_dirs(spark, "slow")).collect()
    got = {r["window_start"]: r["total_edits"] for r in rows}
    closed = {r["window_start"]: r["total_edits"] for r in E.closed_edit_stats(spark, sf0001).collect()}
    every = {r["window_start"]: r["total_edits"] for r in E.edit_stats(spark, sf0001).collect()}
    assert len(rows) == len(got) and set(closed) <= set(got)
    assert all(closed.get(w, 0) <= n <= every[w] for w, n in got.items())


def test_windows_close_by_the_slowest_active_partition(spark, tmp_path):
    """Made-up events: partition 1 is three minutes behind, partition 2 soon falls silent."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = "partition int, offset long, event_time timestamp, site string"
    want = Counter()
    for file in range(12):
        rows = [(0, file, start + dt.timedelta(minutes=file + 3), "a"), (1, file, start + dt.timedelta(minutes=file), "b")]
        rows += [(2, file, start, "c")] if file < 2 else []
        want.update((r[2].replace(tzinfo=None), r[3]) for r in rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/part={file:02d}")
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    counts = closed_counts(events, F.col("site"), "1 minute", "10 seconds", copies=False, patience=3)
    out = BatchVersions(f"{tmp_path}/out")
    run(counts.writeStream.foreachBatch(out.write), f"{tmp_path}/checkpoint", None, lambda: None)
    rows = spark.read.parquet(out.root).collect()
    end = start.replace(tzinfo=None) + dt.timedelta(minutes=14) - dt.timedelta(seconds=70)
    assert {(r["window_start"], r["name"]): r["n"] for r in rows} == {k: n for k, n in want.items() if k[0] <= end}
    assert len({r["window_start"] for r in rows}) == len({(r["window_start"], r["batch_id"]) for r in rows})
    assert {r["window_start"].minute for r in rows if r["batch_id"] < 12} == set(range(10))


def test_tasks_send_on_counts_and_not_events():
    """Made-up events: 300,000 by two users within one minute."""
    events = pd.DataFrame({"shard": [0, 1], "partition": 0, "time": [5, 7], "start": 0, "name": ["a", "b"], "size": [1, 2]})
    sent = pd.concat(_deal(shards=3)(pd.concat([events] * 5000) for _ in range(30)))
    counts = sent[sent["name"].notna()].sort_values("name")
    assert counts[["shard", "name", "n", "size"]].values.tolist() == [[0, "a", 150_000, 150_000], [1, "b", 150_000, 300_000]]
    assert sent[sent["name"].isna()]["n"].tolist() == [7, 7, 7]


def test_tasks_hold_few_counts():
    """Made-up events: 300,000, each by another user."""
    frames = (
        pd.DataFrame({"shard": 0, "partition": 0, "time": 5, "start": 0, "name": [f"{i}-{k}" for k in range(10_000)], "size": 1})
        for i in range(30)
    )
    sent = [len(frame) for frame in _deal(shards=1)(frames)]
    assert sum(sent) == 300_001 and max(sent) <= 60_000


def test_open_windows_are_kept_in_bounded_entries():
    """Made-up counts of one name in 1,000 windows, half of them told twice: no entry holds more than its span."""
    class Entries(dict):
        keys = lambda self: iter([*self])
        containsKey, getValue, updateValue, removeKey = dict.__contains__, dict.__getitem__, dict.__setitem__, dict.__delitem__

    windows = ClosedWindows(size_us=10, grace_us=5, history=0, patience=1)
    windows.open = Entries()
    counts = pd.DataFrame({"start": range(0, 10_000, 10), "name": "a", "n": 1, "size": 2})
    assert [*windows._settle(counts, None), *windows._settle(counts[:500], None)] == []
    kept = [pa.ipc.open_stream(rows).read_pandas() for (rows,) in windows.open.values()]
    assert sum(map(len, kept)) == 1_000 and max(map(len, kept)) <= SPAN
    closed = pd.concat(windows._settle(None, 7_005))
    assert closed["start"].tolist() == [*range(0, 7_000, 10)] and closed["n"].tolist() == [2] * 500 + [1] * 200
    assert pd.concat(windows._settle(None, 10_005))["start"].tolist() == [*range(7_000, 10_000, 10)] and not windows.open


def test_copies_in_later_files_count_once(spark, tmp_path):
    """Made-up events: each file repeats the one before it, and some offsets lie far apart."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = "partition int, offset long, event_time timestamp, site string"
    event = lambda i: (i % 2, i * 9_000, start + dt.timedelta(seconds=i), "a")
    for file in range(3):
        rows = [event(i) for i in range(file * 10, file * 10 + 20)] + [event(file * 10)]
        spark.createDataFrame(rows + [(0, -1 - file, start + dt.timedelta(minutes=5), "b")], schema).coalesce(1).write.parquet(f"{tmp_path}/in/part={file}")
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    out = BatchVersions(f"{tmp_path}/out")
    counts = closed_counts(events, F.col("site"), "1 minute", "10 seconds", copies=True)
    run(counts.writeStream.foreachBatch(out.write), f"{tmp_path}/checkpoint", None, lambda: None)
    assert [(r["name"], r["n"]) for r in spark.read.parquet(out.root).collect()] == [("a", 40)]


def test_the_feed_is_decided_on_times_alone():
    """Made-up times out of order, in two micro-batches."""
    class State:
        held = None
        exists = lambda self: self.held is not None
        get = lambda self: self.held
        def update(self, value): self.held = value

    keeper = _LastPassed(200)
    keeper.last = State()
    passed = [
        pd.concat(keeper.handleInputRows((0,), iter([pd.DataFrame({"time": t}) for t in frames]), None))["time"].tolist()
        for frames in ([[500, 100], [299, 300, 300]], [[699, 650], [900, 700]])
    ]
    assert passed == [[100, 300, 500], [700, 900]]


def test_times_reach_the_feed_in_bundles():
    """Made-up times, each twice: the keeper of the feed gets one row for all of them."""
    bundles = [*_bundle(iter([pd.DataFrame({"time": [3, 1, 2] * 2}), pd.DataFrame({"time": []})]))]
    assert [b["time"].map(list).tolist() for b in bundles] == [[[1, 2, 3]]]


def test_the_keeper_of_the_feed_copies_its_times_once():
    """Made-up times: a million in 100 bundles."""
    keeper = _LastPassed(1_000)
    keeper.last = SimpleNamespace(exists=lambda: False, update=lambda value: None)
    bundles = pd.DataFrame({"time": np.split(np.arange(1_000_000), 100)})
    tracemalloc.start()
    passed = pd.concat(keeper.handleInputRows((0,), iter([bundles]), None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert passed["time"].tolist() == [*range(0, 1_000_000, 1_000)] and peak < 1.5 * 8_000_000


def test_stream_spikes_equal_batch(spark, sf001, chunked):
    dirs = work_dirs(spark, "t_spikes")
    cols = ["site", "window_start", "severity", "edit_count", "baseline", "message"]
    got = _rows(jobs.stream_spike_alerts(_stream(spark, chunked, "change_records"), dirs), cols)
    end = E.normalized_events(spark, sf001).agg(F.max("event_time")).first()[0]
    assert got and got == _rows(E.spike_alerts(spark, sf001).filter(F.col("detected_at") <= end), cols)
    assert {(k, w) for w, k, _ in _topic(spark, dirs)} == {(site, w) for site, w, *_ in got}


@pytest.mark.parametrize("job, key", [
    (jobs.stream_edit_stats, ["window_start"]),
    (jobs.stream_top_wikis, ["window_start", "rank"]),
    (jobs.stream_bot_ratio, ["window_start"]),
    (jobs.stream_spike_alerts, ["window_start", "site", "edit_count"]),
])
def test_a_stopped_job_goes_on_where_it_was(spark, chunked, tmp_path, job, key):
    """Half of the files, a restart without input, then the rest: the same windows as in one run, each once."""
    want = _rows(job(_stream(spark, chunked, "change_records"), work_dirs(spark, "whole")), key)
    dirs = work_dirs(spark, "parts", str(tmp_path / "work"))
    for files in ((0, 1), (), (2, 3)):
        for part in files:
            folder = f"change_records.parquet/part={part:02d}"
            shutil.copytree(f"{chunked}/{folder}", tmp_path / folder)
        got = _rows(job(_stream(spark, str(tmp_path), "change_records"), dirs), key)
    assert len(set(got)) == len(got)
    assert want and {w for w, *_ in got} == {w for w, *_ in want}


def test_stream_snapshots_equal_batch(spark, sf001, chunked):
    out = jobs.stream_snapshots(_stream(spark, chunked, "result_records"), work_dirs(spark, "t_snap"))
    cols = ["recorded_at", "window_start", "total_edits", "unique_users", "avg_edit_size"]
    got = _rows(out, cols)
    assert len({r[0] for r in got}) == len(got)
    assert got == _rows(S.stats_snapshots(spark, sf001), cols)


def test_stream_latest_values_equal_batch(spark, sf001, chunked):
    out = {r["metric"]: r for r in jobs.stream_latest_values(
        _stream(spark, chunked, "result_records"), work_dirs(spark, "t_latest")).collect()}
    assert set(out) == {"stats", "top-wikis", "bot-ratio"}
    far = S.latest_values(spark, sf001, as_of="2100-01-01T00:00:00Z", ttl="1000000 days").collect()
    assert {r["metric"]: r["payload"] for r in far} == {m: r["payload"] for m, r in out.items()}


def test_stream_ingest_equals_batch(spark, sf001, chunked):
    out = jobs.stream_ingest(_stream(spark, chunked, "sse_lines"), work_dirs(spark, "t_ingest"))
    assert _rows(out, ["line_id", "key", "value"]) == _rows(E.ingest_change_stream(spark, sf001), ["line_id", "key", "value"])


def test_ingest_progress_goes_on_after_a_restart(spark, sf001, chunked, tmp_path):
    """Two files, a restart with two more: numbers go on, and every batch reports its count."""
    dirs, reports = work_dirs(spark, "progress", str(tmp_path / "work")), []
    for files in ((0, 1), (), (2, 3)):
        for part in files:
            shutil.copytree(f"{chunked}/sse_lines.parquet/part={part:02d}", tmp_path / f"sse_lines.parquet/part={part:02d}")
        got = jobs.stream_ingest_progress(_stream(spark, str(tmp_path), "sse_lines"), dirs, every=50, report=reports.append)
    total = E.parse_change_lines(spark, sf001).count()
    rows, marks = _rows(got, got.columns), _rows(E.ingest_progress(spark, sf001, every=50), got.columns)
    assert [r for r in rows if r[0] % 50 == 0] == marks and rows[-1][0] == total == reports[-1]
    assert len(rows) == len(marks) + (total % 50 > 0) and len(reports) >= 4 and reports == sorted(reports)


def test_start_analytics_decodes_once_and_feeds_four_streams(spark, sf001):
    from changeflow.plans import streams

    out = {r["analytic"]: r["rows"] for r in streams.start_analytics(spark, sf001).collect()}
    assert set(out) == {"edit_stats", "top_wikis", "bot_ratio", "spike_alerts"}
    closed = E.closed_edit_stats(spark, sf001).count()
    assert closed <= out["edit_stats"] <= E.edit_stats(spark, sf001).count()
    assert out["spike_alerts"] > 0


def test_live_analytics_run_side_by_side(spark, sf001, tmp_path):
    from changeflow.plans import streams

    queries = streams.start_live_analytics(spark, sf001, str(tmp_path), every="1 second")
    try:
        assert set(queries) == {"decode", *streams.ANALYTICS}
        for query in queries.values():  # the decoder comes first
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in queries.values():
            query.stop()
    for name in streams.ANALYTICS:
        assert spark.read.parquet(str(tmp_path / name / "sink")).count() > 0


def test_live_trigger_runs_continuously(spark, chunked):
    dirs = work_dirs(spark, "t_live")
    query = jobs.stream_bot_ratio(_stream(spark, chunked, "change_records"), dirs, live="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(dirs["sink"]).count() > 0


RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _land(spark, folder, part, rows):
    """Add one file of made-up records (offset, minutes after midnight, text)."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    made = [(None, bytearray(v.encode()), "changes.recent", 0, o, start + dt.timedelta(minutes=m), 0) for o, m, v in rows]
    spark.createDataFrame(made, RECORD).coalesce(1).write.parquet(f"{folder}/change_records.parquet/part={part}")


def test_stream_decode_keeps_late_records_and_drops_late_copies(spark, tmp_path):
    good, bad = '{"id": "1", "type": "edit", "user": "u"}', "{broken"
    dirs = work_dirs(spark, "late", str(tmp_path / "work"))
    _land(spark, tmp_path, 0, [(5, 600, good), (6, 600, bad)])
    _land(spark, tmp_path, 1, [(1, 480, good), (2, 470, bad), (5, 600, good)])  # two hours behind, and a copy
    for part in (2, 3):  # stopped and started again, the second time without new input
        out = jobs.stream_decode(_stream(spark, str(tmp_path), "change_records"), dirs)
        if part == 2:
            assert _rows(out, ["offset"]) == [(1,), (5,)]
            _land(spark, tmp_path, 2, [(5, 600, good), (6, 600, bad), (7, 610, good)])
    out = jobs.stream_decode(_stream(spark, str(tmp_path), "change_records"), dirs)
    assert _rows(out, ["offset"]) == [(1,), (5,), (7,)]
    rejects = spark.read.parquet(f"{dirs['sink']}/rejects")
    assert _rows(rejects, ["offset"]) == [(2,), (6,)]


def test_snapshots_are_the_same_after_restarts(spark, sf001, chunked, tmp_path):
    dirs = work_dirs(spark, "snapshots", str(tmp_path / "work"))
    for _ in range(2):
        out = jobs.stream_snapshots(_stream(spark, chunked, "result_records"), dirs)
        assert _rows(out, ["recorded_at", "total_edits"]) == _rows(S.stats_snapshots(spark, sf001), ["recorded_at", "total_edits"])


@pytest.fixture(scope="module")
def results_in_order(spark, sf001, tmp_path_factory):
    """The result topics in the order of record time, as 5 files."""
    root = str(tmp_path_factory.mktemp("ordered"))
    rows = read_table(spark, sf001, "result_records").withColumn("part", F.ntile(5).over(Window.orderBy("timestamp")))
    rows.coalesce(1).write.partitionBy("part").parquet(f"{root}/result_records.parquet")
    return root


def test_expiry_alarms_equal_the_lapses(spark, sf001, results_in_order, tmp_path):
    lapses = {(r["metric"], r["lapse_start"]) for r in S.cache_lapses(spark, sf001).collect()}
    half = f"{tmp_path}/in/result_records.parquet"
    for part in range(1, 6):  # stopped and started again before the last three files land
        if part in (3, 5):
            jobs.stream_expiry_alarms(_stream(spark, f"{tmp_path}/in", "result_records"), work_dirs(spark, "t_expiry", f"{tmp_path}/run"))
        shutil.copytree(f"{results_in_order}/result_records.parquet/part={part}", f"{half}/part={part}")
    got = jobs.stream_expiry_alarms(_stream(spark, f"{tmp_path}/in", "result_records"), work_dirs(spark, "t_expiry", f"{tmp_path}/run")).collect()
    alarms = [(r["metric"], r["expired_at"]) for r in got]
    assert lapses and lapses <= set(alarms) and len(alarms) == len(set(alarms))
    assert all(r["expired_at"] - r["written_at"] == dt.timedelta(minutes=5) for r in got)
    extra = Counter(m for m, _ in set(alarms) - lapses)
    assert all(n == 1 for n in extra.values())
