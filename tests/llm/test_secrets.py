import hashlib
import re
import time

import pytest

from changeflow.llm import secrets

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 8
HEX = "3f9c0b1e" * 4


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (None, []),
        ("", []),
        ("password = hunter2!", [("assign", 0, 18)]),
        ("password = short", []),
        ('é {"API_KEY":"abcdef"}', [("assign", 4, 20)]),
        ("to\u212aen: abcdef", []),  # a Kelvin sign is not an ASCII letter
        (f"x{KEY} AKIA12", [("access", 1, 21)]),
        (f"token={HEX}", [("assign", 0, 38), ("hex", 6, 38)]),
        ("deadbeef", []),
    ],
)
def test_announced_secrets(text, want):
    assert [x for x in secrets.find_secrets(text) if x[0] != "entropy"] == want


def test_random_tokens_are_found_and_ordinary_ones_are_not():
    assert [k for k, *_ in secrets.find_secrets("key zX9fQ2mL7vRt4Kp8Wb1Ns6Yd3H end")] == ["entropy"]
    ordinary = ["internationalization-and-localization", "2026-03-02-release-notes-final", "9f1c2d3e-aaaa-bbbb-cccc-0123456789ab", "1234567890123456789012345", "EXAMPLEzX9fQ2mL7vRt4Kp8Wb1N", "a" * 5000]
    for text in ordinary:
        assert [x for x in secrets.find_secrets(text) if x[0] == "entropy"] == [], text


@pytest.mark.parametrize("around", ["/srv/sample/{}", "EXAMPLE_APP_KEY={}", "{}/example", "a=dummy/b={}", "/sample/EXAMPLEq7Zt5Lm2Xc9Vb4Nw8Rk1/{}"])
@pytest.mark.parametrize("key", ["zX9fQ2mL7vRt4Kp8Wb1Ns6Yd3H", "zX9fQ2mL7/vRt4Kp8Wb1Ns6Yd3H+q5Jc0"])
def test_a_sample_folder_or_name_does_not_hide_a_key(around, key):
    text = f"see {around.format(key)} end"
    at = text.index(key)
    assert any(s <= at and at + len(key) <= e for _, s, e in secrets.find_secrets(text)), secrets.find_secrets(text)


def test_sample_values_stay():
    for text in ("key=EXAMPLEzX9fQ2mL7vRt4Kp8Wb1N", "/srv/keys/zX9fQ2mL7vRt4Kp8-sample", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzEXAMPLEKEY"):
        assert secrets.find_secrets(text) == [], text


def test_window_entropy_equals_direct_computation():
    import math
    import random

    rng = random.Random(6)
    for _ in range(200):
        token = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123"[: rng.randint(2, 30)]) for _ in range(rng.randint(20, 60)))
        hot = set()
        for i in range(len(token) - secrets.WINDOW + 1):
            part = token[i : i + secrets.WINDOW]
            entropy = -sum(part.count(c) / len(part) * math.log2(part.count(c) / len(part)) for c in set(part))
            if entropy >= 3.5001:
                hot |= set(range(i, i + secrets.WINDOW))
        assert hot == {j for s, e in secrets.random_stretches(token, 3.5001) for j in range(s, e)}


def test_redaction(spark):
    rows = [(1, f"a token={HEX} b", "x"), (2, "clean", None), (None, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")
    done = secrets.redact(docs)
    assert done.columns == docs.columns
    assert sorted(map(str, (r["text"] for r in done.collect()))) == ["", "None", "a [secret] b", "clean"]
    assert secrets.with_secrets(docs.limit(0)).count() == 0


def test_job_reports_counts_and_places(spark, tmp_path):
    from changeflow.llm import jobs

    rows = [(1, f"a token={HEX} {KEY}"), (2, None), (3, "key zX9fQ2mL7vRt4Kp8Wb1Ns6Yd3H end")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in jobs.secret_scan(spark, str(tmp_path)).collect()}
    for i, text in rows:
        found = secrets.find_secrets(text)
        line = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        base = line(x for x in found if x[0] != "entropy")
        assert [got[i][f"n_{k}"] for k in secrets.KINDS[:3]] == [sum(x[0] == k for x in found) for k in secrets.KINDS[:3]]
        assert got[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert got[i]["spans"] == line(found)
    assert got[1]["n_assign"] == got[1]["n_access"] == got[1]["n_hex"] == 1


def test_long_lists_of_hashes_take_linear_time():
    """40,000 made-up hashes, half of them upper-case, which only their randomness gives away."""
    rows = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40_000)]
    text = "\n".join(r.upper() if i % 2 else r for i, r in enumerate(rows))
    start = time.process_time()
    found = secrets.find_secrets(text)
    assert time.process_time() - start < 60
    plain = sum(bool(re.search("[0-9a-f]{24}", line)) for line in text.split("\n"))
    assert sum(kind == "hex" for kind, *_ in found) == plain >= 20_000 and [s for _, s, _ in found] == sorted(s for _, s, _ in found)
