"""Result-topic decoders against a plain-Python decoder, on the dirty tables."""

import os
import re

import pyarrow.parquet as pq
import pytest
from brute import Reject, parse_object

from changeflow.plans import serving as S

FIELDS = {
    "changes.stats": [("windowStart", "int"), ("windowEnd", "int"), ("totalEdits", "int"), ("uniqueUsers", "int"),
                      ("avgEditSize", "num"), ("editsPerMinute", "num")],
    "changes.bot-ratio": [("windowStart", "int"), ("botEdits", "int"), ("humanEdits", "int"), ("botPercentage", "num")],
    "changes.alerts": [("alertId", "text"), ("wiki", "text"), ("severity", "text"), ("editCount", "int"),
                       ("baseline", "num"), ("detectedAt", "int"), ("message", "text")],
}


def _value(v, kind):
    if v is None:
        return 0 if kind != "text" else None
    if kind == "text":
        if isinstance(v, (dict, list)):
            raise Reject("text")
        return v if isinstance(v, str) else str(v).lower() if isinstance(v, bool) else str(v)
    if isinstance(v, str):
        if not re.fullmatch(r"[0-9]+", v):
            raise Reject("digits")
        return int(v) if kind == "int" else float(v)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise Reject("number")
    if kind == "int" and not isinstance(v, int):
        raise Reject("integer")
    return v if kind == "int" else float(v)


def _decode(value, topic):
    if value is None:
        raise Reject("null")
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        raise Reject("utf8")
    if topic == "changes.top-sites":
        import json

        try:
            arr = json.loads(text)
        except ValueError:
            raise Reject("json")
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            raise Reject("array")
        return [(e.get("wiki") if not isinstance(e.get("wiki"), (dict, list)) else _value(e["wiki"], "text"),
                 _value(e.get("edits"), "int"), _value(e.get("percentage"), "num")) for e in arr]
    obj = parse_object(text)
    return {name: _value(obj.get(name), kind) for name, kind in FIELDS[topic]}


@pytest.fixture(scope="module")
def expected(odd):
    rows = pq.read_table(os.path.join(odd, "result_records.parquet")).to_pylist()
    seen, good, bad = set(), {}, {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        try:
            good[key] = (_decode(r["value"], r["topic"]), r)
        except Reject:
            bad[key] = r
    return good, bad


def test_stats_results(spark, odd, expected):
    good, _ = expected
    exp = {k[1:]: v for k, (v, _) in good.items() if k[0] == "changes.stats"}
    got = {(r["partition"], r["offset"]): r for r in S.stats_results(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        r = got[k]
        assert int(r["window_start"].timestamp() * 1000) == e["windowStart"]
        assert r["total_edits"] == e["totalEdits"] and r["unique_users"] == e["uniqueUsers"]
        assert r["avg_edit_size"] == pytest.approx(e["avgEditSize"])


def test_bot_ratio_and_alert_results(spark, odd, expected):
    good, _ = expected
    exp = {k[1:]: v for k, (v, _) in good.items() if k[0] == "changes.bot-ratio"}
    got = {(r["partition"], r["offset"]): r for r in S.bot_ratio_results(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k]["bot_edits"] == e["botEdits"] and got[k]["human_edits"] == e["humanEdits"]
        assert int(got[k]["window_start"].timestamp() * 1000) == e["windowStart"]
    exp = {k[1:]: (v, r) for k, (v, r) in good.items() if k[0] == "changes.alerts"}
    got = {(r["partition"], r["offset"]): r for r in S.alert_results(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, (e, rec) in exp.items():
        assert got[k]["alert_id"] == e["alertId"] and got[k]["message"] == e["message"]
        assert got[k]["key"] == (None if rec["key"] is None else bytes(rec["key"]).decode("utf-8"))


def test_top_wikis_results(spark, odd, expected):
    good, _ = expected
    exp = {}
    for k, (v, _) in good.items():
        if k[0] == "changes.top-sites":
            for i, (wiki, edits, pct) in enumerate(v):
                exp[(k[1], k[2], i + 1)] = (wiki, edits, pct)
    got = {(r["partition"], r["offset"], r["rank"]): (r["wiki"], r["edits"], r["percentage"])
           for r in S.top_wikis_results(spark, odd).collect()}
    assert got == exp


def test_result_rejects(spark, odd, expected):
    _, bad = expected
    got = {(r["topic"], r["partition"], r["offset"]): r["excerpt"] for r in S.result_record_rejects(spark, odd).collect()}
    assert set(got) == set(bad)
    for k, r in bad.items():
        v = r["value"]
        assert got[k] == (None if v is None else bytes(v).decode("utf-8", errors="replace")[:200])
