"""Approximate, sampled and learned jobs against exact computations."""

import json
import math

from pyspark.sql import functions as F

from changeflow.operators import approx, models
from changeflow.plans import events as E


def test_distinct_users_estimates(spark, sf001):
    ev = E.normalized_events(spark, sf001)
    exact = {}
    for r in ev.select("event_time", "site", "user_key").collect():
        exact.setdefault((r["event_time"].replace(minute=0, second=0, microsecond=0), r["site"]), set()).add(r["user_key"])
    got = {(r["hour_start"], r["site"]): r["users_estimate"] for r in E.approx_distinct_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[k] == 1 for k, v in exact.items() if len(v) == 1)


def test_heavy_editors_bounds(spark, sf001):
    ev = E.normalized_events(spark, sf001)
    per_day, totals = {}, {}
    for r in ev.select("event_time", "user_key").collect():
        d = r["event_time"].date()
        per_day[(d, r["user_key"])] = per_day.get((d, r["user_key"]), 0) + 1
        totals[d] = totals.get(d, 0) + 1
    got = {(r["day"], r["user_key"]): r["events_estimate"] for r in E.approx_heavy_editors(spark, sf001).collect()}
    for (d, u), n in per_day.items():
        if n >= 0.001 * totals[d]:
            assert (d, u) in got
        if n < 0.0005 * totals[d]:
            assert (d, u) not in got
    for (d, u), est in got.items():
        assert abs(est - per_day[(d, u)]) <= 0.0005 * totals[d]


def test_lag_quantile_ranks(spark, sf001):
    ev = E.decode_change_records(spark, sf001).filter("timestamp > 0")
    lags = {}
    for r in ev.select("event_time", "timestamp").collect():
        t = r["event_time"]
        lag = int(t.timestamp() * 1000) - r["timestamp"] * 1000
        lags.setdefault(t.replace(minute=0, second=0, microsecond=0), []).append(lag)
    for r in E.approx_lag_quantiles(spark, sf001).collect():
        vals = sorted(lags[r["hour_start"]])
        n = len(vals)
        assert r["events"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_stable_and_sized(spark, sf001):
    a = {(r["partition"], r["offset"]) for r in E.event_sample(spark, sf001).collect()}
    b = {(r["partition"], r["offset"]) for r in E.event_sample(spark, sf001).repartition(3).collect()}
    assert a == b
    n = E.normalized_events(spark, sf001).count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_bot_scores_generalise_to_held_out_accounts(spark, sf001):
    scored = models.bot_scores(E.normalized_events(spark, sf001)).filter("held_out").collect()
    pairs = [(r["p_bot"], int(r["label"])) for r in scored]
    assert len({y for _, y in pairs}) == 2
    assert _auc(pairs) >= 0.9
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)


def test_published_records_round_trip(spark, sf0001):
    recs = E.publish_results(spark, sf0001).collect()
    topics = {r["topic"] for r in recs}
    assert {"changes.stats", "changes.top-sites", "changes.bot-ratio"} <= topics
    stats = {r["window_start"]: r for r in E.edit_stats(spark, sf0001).collect()}
    for r in recs:
        v = json.loads(r["value"])
        if r["topic"] == "changes.stats":
            s = stats[r["window_start"]]
            assert r["key"] == "stats"
            assert v["totalEdits"] == s["total_edits"] and v["uniqueUsers"] == s["unique_users"]
            assert v["windowStart"] == int(s["window_start"].timestamp() * 1000)
            assert set(v) == {"windowStart", "windowEnd", "totalEdits", "uniqueUsers", "avgEditSize", "editsPerMinute"}
        elif r["topic"] == "changes.top-sites":
            assert isinstance(v, list) and 1 <= len(v) <= 10
            assert [e["edits"] for e in v] == sorted((e["edits"] for e in v), reverse=True)


def test_ingest_records_shape(spark, sf001):
    rows = E.ingest_change_stream(spark, sf001).collect()
    parsed = {r["line_id"]: r for r in E.parse_change_lines(spark, sf001).collect()}
    assert {r["line_id"] for r in rows} == set(parsed)
    fields = {"id", "type", "wiki", "title", "user", "bot", "server_name", "timestamp", "length", "comment", "meta",
              "lengthNew", "lengthOld"}
    for r in rows:
        v = json.loads(r["value"])
        p = parsed[r["line_id"]]
        assert set(v) == fields
        assert r["key"] == (p["server_name"] or "unknown")
        assert v["lengthNew"] == (p["length_new"] or 0) and v["lengthOld"] == (p["length_old"] or 0)
        assert v["user"] == p["user"] and v["bot"] == p["bot"]
        assert v["meta"] is None or isinstance(v["meta"], dict)


def test_distinct_estimate_ignores_partitioning_and_order(spark):
    users = spark.range(5000).selectExpr("'s' as site", "concat('u', id) as user_key")
    arranged = (users.repartition(1), users.repartition(7), users.orderBy("user_key"))
    got = {approx.distinct_estimate(df, ["site"], "user_key", "n").first()["n"] for df in arranged}
    assert len(got) == 1 and abs(got.pop() - 5000) < 250


def test_account_without_types_gets_a_score(spark, sf001):
    ev = E.normalized_events(spark, sf001)
    name = ev.groupBy("user_key").count().filter("count >= 5").orderBy("user_key").first()["user_key"]
    blank = ev.withColumn("type", F.when(F.col("user_key") != name, F.col("type")))
    assert name in {r["user_key"] for r in models.bot_scores(blank).collect()}
