"""Order-dependent rules (partition clock, throttle, sample and hold, spikes)
against sequential plain-Python replays."""

import datetime as dt
import random

import pytest
from brute import one_decimal, throttle

from changeflow.functions.formatting import one_decimal as one_decimal_col
from changeflow.operators import analytics, feed, history, lateness, spikes
from changeflow.plans import events as E

UTC = dt.timezone.utc


def _events(spark, rows):
    """rows: (partition, offset, seconds, site) -> canonical events."""
    return spark.createDataFrame(
        [(p, o, float(s), site, "u", False, "edit", 0) for p, o, s, site in rows],
        "partition int, offset long, secs double, site string, user_key string, bot boolean, type string, size long",
    ).selectExpr("partition", "offset", "timestamp_micros(cast(round(secs * 1000000) as long)) as event_time",
                 "site", "user_key", "bot", "type", "size")


def test_late_fixture(spark):
    # Seconds in arrival order within one partition; 58 arrives after 70 closed [0, 60) + 10 s.
    ev = _events(spark, [(0, i, s, "a") for i, s in enumerate([5, 69, 59, 70, 58])])
    late = lateness.late_events(ev, "1 minute", "10 seconds").collect()
    assert [(r["offset"]) for r in late] == [4]


def test_throttle_fixture(spark):
    ms = [0, 150, 199, 200, 390, 410, 600, 610]
    ev = _events(spark, [(0, i, m / 1000, "a") for i, m in enumerate(ms)])
    got = sorted(r["offset"] for r in feed.throttle(ev, "200 milliseconds").collect())
    assert [ms[i] for i in got] == [0, 200, 410, 610]


def test_throttle_matches_replay(spark, sf001):
    ev = E.normalized_events(spark, sf001)
    rows = sorted(ev.select("event_time", "partition", "offset", "site").collect(),
                  key=lambda r: (r["event_time"], r["partition"], r["offset"]))
    us = [int(r["event_time"].timestamp() * 1_000_000) for r in rows]
    exp = {(rows[i]["partition"], rows[i]["offset"]) for i in throttle(us, 200_000)}
    got = {(r["partition"], r["offset"]) for r in E.throttled_feed(spark, sf001).collect()}
    assert got == exp
    by_site = {}
    for r, t in zip(rows, us):
        by_site.setdefault(r["site"], []).append((t, r))
    exp_site = set()
    for items in by_site.values():
        exp_site |= {(items[i][1]["partition"], items[i][1]["offset"]) for i in throttle([t for t, _ in items], 200_000)}
    got_site = {(r["partition"], r["offset"]) for r in E.throttled_feed_by_site(spark, sf001).collect()}
    assert got_site == exp_site


def test_throttle_long_interval(spark, sf001):
    ev = E.normalized_events(spark, sf001)
    rows = sorted(ev.select("event_time", "partition", "offset").collect(),
                  key=lambda r: (r["event_time"], r["partition"], r["offset"]))
    us = [int(r["event_time"].timestamp() * 1_000_000) for r in rows]
    exp = {(rows[i]["partition"], rows[i]["offset"]) for i in throttle(us, 300_000_000)}
    got = {(r["partition"], r["offset"]) for r in feed.throttle(ev, "5 minutes").collect()}
    assert got == exp
    chunked = {(r["partition"], r["offset"]) for r in feed.throttle(ev, "5 minutes").collect()}
    assert chunked == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_events_match_replay(spark, which, request):
    base = request.getfixturevalue(which)
    ev = E.normalized_events(spark, base)
    rows = ev.select("partition", "offset", "event_time").collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r)
    exp = set()
    for items in by_part.values():
        items.sort(key=lambda r: r["offset"])
        clock = None
        for r in items:
            t = r["event_time"]
            if clock is not None:
                start = t.replace(second=0, microsecond=0)
                if start + dt.timedelta(seconds=70) <= clock:
                    exp.add((r["partition"], r["offset"]))
            clock = t if clock is None else max(clock, t)
    got = {(r["partition"], r["offset"]) for r in E.late_events(spark, base).collect()}
    assert got == exp
    # Small buckets exercise the carry between buckets.
    small = lateness.mark_late(ev, bucket_offsets=7).filter("late")
    assert {(r["partition"], r["offset"]) for r in small.collect()} == exp


def test_closed_stats_never_exceed_all_stats(spark, sf001):
    closed = {r["window_start"]: r["total_edits"] for r in E.closed_edit_stats(spark, sf001).collect()}
    full = {r["window_start"]: r["total_edits"] for r in E.edit_stats(spark, sf001).collect()}
    assert closed and all(closed[w] <= full[w] for w in closed)


def test_sample_and_hold_fixture(spark):
    res = spark.createDataFrame([("A", 70.0, 0, 1), ("B", 250.0, 0, 2)], "name string, s double, partition int, offset long")
    res = res.selectExpr("name", "timestamp_micros(cast(s * 1000000 as long)) as emitted_at", "partition", "offset")
    until = spark.range(1).selectExpr("timestamp_seconds(360) as u").first()["u"]
    from pyspark.sql import functions as F

    held = history.sample_and_hold(res, "60 seconds", "emitted_at", ["partition", "offset"], until=F.lit(until))
    got = sorted((int(r["recorded_at"].timestamp()), r["name"]) for r in held.collect())
    assert got == [(120, "A"), (180, "A"), (240, "A"), (300, "B")]


def _counts(spark, per_site):
    rows = []
    for site, counts in per_site.items():
        for minute, n in counts:
            rows.append((site, minute, n))
    df = spark.createDataFrame(rows, "site string, minute long, edits long")
    return df.selectExpr("site", "timestamp_seconds(minute * 60) as window_start",
                         "timestamp_seconds(minute * 60 + 60) as window_end", "edits")


@pytest.mark.parametrize("bucket_seconds", [86_400, 120, 60])
def test_spike_fixtures(spark, bucket_seconds):
    counts = _counts(spark, {
        "a": list(enumerate([2, 2, 2, 2, 2, 5, 7, 30])),
        "b": [(0, 2), (1, 8)],
        "c": [(0, 100)],
        "d": [(0, 2), (11, 9)],
    })
    alerts = {(r["site"], int(r["window_start"].timestamp() // 60)): r for r in
              spikes.spike_alerts(spikes.trailing_baseline(counts, bucket_seconds=bucket_seconds)).collect()}
    assert set(alerts) == {("a", 6), ("a", 7), ("b", 1), ("d", 11)}
    assert alerts[("a", 6)]["severity"] == "WARNING" and alerts[("a", 6)]["baseline"] == pytest.approx(2.6)
    assert alerts[("a", 7)]["severity"] == "CRITICAL" and alerts[("a", 7)]["baseline"] == pytest.approx(3.6)
    assert alerts[("b", 1)]["severity"] == "WARNING"
    assert alerts[("d", 11)]["severity"] == "CRITICAL"
    assert alerts[("a", 7)]["message"] == "CRITICAL: a had 30 edits/min (baseline: 3.6) — 8.3x normal"
    again = {r["alert_id"] for r in spikes.spike_alerts(spikes.trailing_baseline(counts)).collect()}
    assert again == {r["alert_id"] for r in alerts.values()}


def test_one_decimal_rounds_exact_binary_half_up(spark):
    rng = random.Random(7)
    xs = [0.15, 0.25, 1.25, 2.65, 2.6, 3.6, 8.333333, 1.05, 1.0, 99.95, 4.45, 1234.55]
    xs += [rng.uniform(1, 500) for _ in range(300)] + [round(rng.uniform(1, 50), 2) for _ in range(300)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["s"] for r in df.select(one_decimal_col(df["x"]).alias("s")).collect()]
    assert got == [one_decimal(x) for x in xs]


def test_top_wikis_laws(spark, sf001):
    counts = analytics.wiki_counts(E.normalized_events(spark, sf001), "1 hour")
    top = analytics.top_wikis(counts, 10).collect()
    sites = {}
    for r in counts.collect():
        sites.setdefault(r["window_start"], []).append((r["edits"], r["site"]))
    per = {}
    for r in top:
        per.setdefault(r["window_start"], []).append(r)
    for w, rows in per.items():
        assert len(rows) == min(10, len(sites[w]))
        assert sum(r["percentage"] for r in rows) <= 100.0 + 1e-9
        exp = sorted(sites[w], key=lambda t: (-t[0], t[1].encode()))[:10]
        assert [(r["edits"], r["site"]) for r in sorted(rows, key=lambda r: r["rank"])] == exp


def test_stats_snapshots_match_replay(spark, sf001):
    from changeflow.plans import serving as S

    res = S.stats_results(spark, sf001).collect()
    res.sort(key=lambda r: (r["emitted_at"], r["partition"], r["offset"]))
    us = [int(r["emitted_at"].timestamp() * 1_000_000) for r in res]
    every = 60_000_000
    first = -(-us[0] // every) * every
    until = us[-1] + every
    exp, j = {}, -1
    for t in range(first, until, every):
        while j + 1 < len(us) and us[j + 1] <= t:
            j += 1
        exp[t] = res[j]["total_edits"], res[j]["window_start"]
    got = {int(r["recorded_at"].timestamp() * 1_000_000): (r["total_edits"], r["window_start"])
           for r in S.stats_snapshots(spark, sf001).collect()}
    assert got == exp


def test_cache_lapses_match_replay(spark, sf001):
    from changeflow.operators import results
    from changeflow.plans import serving as S
    from changeflow.sources.tables import read_table

    writes = results.latest_writes(read_table(spark, sf001, "result_records")).collect()
    per = {}
    for w in writes:
        per.setdefault(w["metric"], []).append((w["written_at"], w["partition"], w["offset"]))
    exp = set()
    for m, items in per.items():
        items.sort()
        for a, b in zip(items, items[1:]):
            if b[0] > a[0] + dt.timedelta(minutes=5):
                exp.add((m, a[0] + dt.timedelta(minutes=5), b[0]))
    got = {(r["metric"], r["lapse_start"], r["lapse_end"]) for r in S.cache_lapses(spark, sf001).collect()}
    assert got == exp


def test_throttle_dense_run_spans_chunks(spark):
    # Made-up dense traffic: an event every 1-7 ms for 90 s, with repeated
    # timestamps across partitions, so one run covers several chunks.
    rng = random.Random(3)
    rows, t, off = [], 0, 0
    while t < 90_000:
        for p in range(rng.choice([1, 1, 2])):
            rows.append((p, off, t / 1000, "s%d" % rng.randint(0, 2)))
            off += 1
        t += rng.randint(1, 7)
    ev = _events(spark, rows)
    ordered = sorted(rows, key=lambda r: (round(r[2] * 1000), r[0], r[1]))
    us = [round(r[2] * 1000) * 1000 for r in ordered]
    exp = {(ordered[i][0], ordered[i][1]) for i in throttle(us, 200_000)}
    got = {(r["partition"], r["offset"]) for r in feed.throttle(ev, "200 milliseconds").collect()}
    assert got == exp
    assert got == {(r["partition"], r["offset"]) for r in feed.throttle(ev, "200 milliseconds").collect()}
    per_site = {}
    for r in ordered:
        per_site.setdefault(r[3], []).append(r)
    exp_site = set()
    for items in per_site.values():
        ts = [round(r[2] * 1000) * 1000 for r in items]
        exp_site |= {(items[i][0], items[i][1]) for i in throttle(ts, 200_000)}
    got_site = {(r["partition"], r["offset"]) for r in
                feed.throttle(ev, "200 milliseconds", keys=("site",)).collect()}
    assert got_site == exp_site
