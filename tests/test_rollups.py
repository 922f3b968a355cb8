"""Per-site, per-day and per-line rollups against plain-Python computations."""

import datetime as dt

from changeflow.operators import ordered
from changeflow.plans import events as E


def test_ingest_progress_numbers_lines_in_order(spark, sf001):
    lines = sorted(r["line_id"] for r in E.parse_change_lines(spark, sf001).select("line_id").collect())
    got = [(r["ordinal"], r["line_id"]) for r in E.ingest_progress(spark, sf001, every=50).orderBy("ordinal").collect()]
    assert got == [(i + 1, lid) for i, lid in enumerate(lines) if (i + 1) % 50 == 0]


def test_running_ordinal_across_buckets(spark):
    df = spark.range(0, 1000).selectExpr("id * 3 as k", "floor(id * 3 / 37) as b")
    got = {r["k"]: r["n"] for r in ordered.running_ordinal(df, [], "b", ["k"], "n").collect()}
    assert got == {k * 3: k + 1 for k in range(1000)}


def test_daily_site_summary(spark, sf001):
    ev = E.normalized_events(spark, sf001).collect()
    per = {}
    for r in ev:
        d = r["event_time"].date()
        per.setdefault((d, r["site"]), []).append(r)
    got = {(r["day"], r["site"]): r for r in E.daily_site_summary(spark, sf001).collect()}
    assert set(got) == set(per)
    ranks = {}
    for (d, site), rows in per.items():
        ranks.setdefault(d, []).append((-len(rows), site))
    order = {d: {site: i + 1 for i, (_, site) in enumerate(sorted(v, key=lambda t: (t[0], t[1].encode())))}
             for d, v in ranks.items()}
    for (d, site), rows in per.items():
        g = got[(d, site)]
        minutes = {}
        for r in rows:
            m = r["event_time"].replace(second=0, microsecond=0)
            minutes[m] = minutes.get(m, 0) + 1
        peak = min(minutes.items(), key=lambda kv: (-kv[1], kv[0]))
        assert g["events"] == len(rows)
        assert g["unique_users"] == len({r["user_key"] for r in rows})
        assert g["new_pages"] == sum(r["type"] == "new" for r in rows)
        assert (g["peak_minute"], g["peak_edits"]) == peak
        assert g["rank"] == order[d][site]


def test_spike_episodes_merge_consecutive_minutes(spark, sf001):
    alerts = E.spike_alerts(spark, sf001).collect()
    per = {}
    for a in alerts:
        per.setdefault(a["site"], []).append(a)
    exp = set()
    for site, rows in per.items():
        rows.sort(key=lambda a: a["window_start"])
        group = [rows[0]]
        for a in rows[1:]:
            if a["window_start"] - group[-1]["window_start"] == dt.timedelta(minutes=1):
                group.append(a)
            else:
                exp.add((site, group[0]["window_start"], len(group)))
                group = [a]
        exp.add((site, group[0]["window_start"], len(group)))
    got = {(r["site"], r["episode_start"], r["minutes"]) for r in E.spike_episodes(spark, sf001).collect()}
    assert got == exp


def test_record_lag(spark, sf001):
    dec = E.decode_change_records(spark, sf001).collect()
    per = {}
    for r in dec:
        key = (r["event_time"].replace(minute=0, second=0, microsecond=0), r["server_name"] or "unknown")
        per.setdefault(key, []).append(r)
    got = {(r["hour_start"], r["site"]): r for r in E.record_lag(spark, sf001).collect()}
    for key, rows in per.items():
        timed = [int(r["event_time"].timestamp() * 1000) - r["timestamp"] * 1000 for r in rows if r["timestamp"] > 0]
        if not timed:
            assert key not in got
            continue
        g = got[key]
        assert g["events"] == len(timed) and g["no_time"] == len(rows) - len(timed)
        assert (g["min_lag_ms"], g["max_lag_ms"]) == (min(timed), max(timed))
