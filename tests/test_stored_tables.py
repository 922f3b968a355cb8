"""Jobs that write stored tables: a second run leaves the same table."""

import datetime as dt

import pytest

from changeflow.operators import history
from changeflow.plans import serving as S
from changeflow.sources.stored import StoredTable
from changeflow.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replace_and_add(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert _rows(table.read(first)) == [(1, "a"), (2, "b")]
    assert table.versions() == []
    table.add(first, "k")
    table.add(spark.createDataFrame([("c", 3), ("x", 1)], "v string, k long"), "k")
    assert _rows(table.read(first)) == [(1, "a"), (2, "b"), (3, "c")]
    table.replace(table.read(first).filter("k > 1"))
    assert _rows(table.read(first)) == [(2, "b"), (3, "c")]


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    with pytest.raises(Exception):
        table.replace(spark.range(3).selectExpr("raise_error('made to fail') as id"))
    assert _rows(table.read(spark.range(0))) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("job", [S.stats_snapshots, S.bot_ratio_snapshots, S.snapshot_retention, S.stats_backfill, S.rebuild_stats_history])
def test_second_run_changes_nothing(spark, sf001, tmp_path, job):
    first = _rows(job(spark, sf001, store=str(tmp_path)))
    assert first and _rows(job(spark, sf001, store=str(tmp_path))) == first


def test_retention_deletes_only_old_rows(spark, sf001, tmp_path):
    S.snapshot_retention(spark, sf001, store=str(tmp_path))
    cutoff = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    for name in ("edit_stats_snapshot", "bot_ratio_snapshot"):
        before = read_table(spark, sf001, name)
        kept = [r for r in before.collect() if r["recorded_at"].timestamp() >= cutoff]
        assert 0 < len(kept) < before.count()
        assert _rows(StoredTable(spark, f"{tmp_path}/{name}").read(before.limit(0))) == sorted(map(tuple, kept), key=repr)


def test_upsert_adds_new_ticks_once(spark, sf001, tmp_path):
    stored = {r["id"]: r for r in read_table(spark, sf001, "edit_stats_snapshot").collect()}
    known = {r["recorded_at"] for r in stored.values()}
    fresh = {r["recorded_at"] for r in S.stats_snapshots(spark, sf001).collect()}
    first = S.snapshot_upsert(spark, sf001, store=str(tmp_path)).collect()
    new = sorted((r for r in first if r["origin"] == "new"), key=lambda r: r["recorded_at"])
    assert {r["recorded_at"] for r in new} == fresh - known and new
    ids = [r["id"] for r in new]
    assert ids == sorted(set(ids)) and ids[0] > max(stored)
    assert {r["id"] for r in first if r["origin"] == "stored"} == set(stored)
    again = S.snapshot_upsert(spark, sf001, store=str(tmp_path)).collect()
    assert {r["origin"] for r in again} == {"stored"}
    assert sorted(r["id"] for r in again) == sorted(r["id"] for r in first)


def test_bot_ratio_snapshots_hold_the_latest_result(spark, sf001):
    results = sorted((r["emitted_at"], r["partition"], r["offset"], r["bot_edits"], r["human_edits"]) for r in S.bot_ratio_results(spark, sf001).collect())
    got = {r["recorded_at"]: (r["bot_edits"], r["human_edits"]) for r in S.bot_ratio_snapshots(spark, sf001).collect()}
    for tick, values in got.items():
        assert tick.timestamp() % 300 == 0
        assert values == [r for r in results if r[0] <= tick][-1][3:]
    ticks = sorted(got)
    assert all(b - a == dt.timedelta(minutes=5) for a, b in zip(ticks, ticks[1:]))
    assert results[0][0] <= ticks[0] < results[0][0] + dt.timedelta(minutes=5)
    assert results[-1][0] <= ticks[-1] < results[-1][0] + dt.timedelta(minutes=5)


def test_backfill_prefers_recomputed_windows(spark, sf001):
    closed = {r["window_start"]: r["total_edits"] for r in S.closed_edit_stats(spark, sf001).collect()}
    kept = {}
    for r in sorted(S.stats_results(spark, sf001).collect(), key=lambda r: (r["emitted_at"], r["partition"], r["offset"])):
        kept[r["window_start"]] = r["total_edits"]
    want = {w: (n, "kept") for w, n in kept.items()} | {w: (n, "recomputed") for w, n in closed.items()}
    got = {r["window_start"]: (r["total_edits"], r["origin"]) for r in S.stats_backfill(spark, sf001).collect()}
    assert got == want


def test_rebuilt_history_holds_the_latest_closed_window(spark, sf001):
    windows = sorted((r["window_end"] + dt.timedelta(seconds=10), r["total_edits"]) for r in S.closed_edit_stats(spark, sf001).collect())
    rows = S.rebuild_stats_history(spark, sf001).collect()
    assert len({r["recorded_at"] for r in rows}) == len(rows) > 0
    for r in rows:
        assert r["total_edits"] == [w for w in windows if w[0] <= r["recorded_at"]][-1][1]


def test_audits_of_results(spark, sf001):
    results = S.stats_results(spark, sf001).collect()
    by_window = {}
    for r in sorted(results, key=lambda r: (r["emitted_at"], r["partition"], r["offset"])):
        by_window.setdefault(r["window_start"], []).append(r)
    delays = {r["window_start"]: (r["emits"], r["first_emitted_at"], r["delay_seconds"]) for r in S.result_emit_delay(spark, sf001).collect()}
    assert delays == {
        w: (len(v), v[0]["emitted_at"], pytest.approx((v[0]["emitted_at"] - v[0]["window_end"]).total_seconds())) for w, v in by_window.items()
    }
    audit = {r["id"]: (r["snapshot_total"], r["result_total"], r["matches"]) for r in S.snapshot_reconcile(spark, sf001).collect()}
    want = {}
    for s in read_table(spark, sf001, "edit_stats_snapshot").collect():
        if s["window_start"] in by_window:
            r = by_window[s["window_start"]][-1]
            want[s["id"]] = (s["total_edits"], r["total_edits"], all(s[c] == r[c] for c in S.STATS_COLUMNS))
    assert audit == want and audit


def test_alerts_count_once(spark, sf001):
    seen = {}
    for r in sorted(S.alert_results(spark, sf001).collect(), key=lambda r: (r["emitted_at"], r["offset"])):
        if r["alert_id"] is not None:
            seen.setdefault(r["alert_id"], []).append(r["message"])
    got = {r["alert_id"]: (r["message"], r["deliveries"]) for r in S.alert_dedup(spark, sf001).collect()}
    assert got == {a: (m[0], len(m)) for a, m in seen.items()} and got


def test_cached_values_expire_after_five_minutes(spark):
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    writes = spark.createDataFrame([("stats", at, 0, 1, "{}")], "metric string, written_at timestamp, partition int, offset long, payload string")
    assert history.latest(writes, "2026-03-02T12:04:59Z").count() == 1
    assert history.latest(writes, "2026-03-02T12:05:01Z").count() == 0
