import io
import zipfile

from changeflow.llm import warc


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/ x", "same é"), (5, "http://b.example/", "same é"), (-3, None, "same é"), (2, "u", None), (9, "u", ""), (4, "u", "own\r\n\r\n\n"), (4, "u", "own\r\n\r\n\n"), (None, "v", "same é"), (None, "v", "no id")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", warc.F.lit("clash"))
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    got = {(r["page_id"], r["payload_digest"]): r for r in warc.read_archives(spark, path, payloads=True).collect()}
    assert warc.read_archives(spark, path).count() == len(rows)
    stored = {"same é": 5, "": 9, "own\r\n\r\n\n": 4, "no id": None}
    for page_id, _, html in rows:
        body = (html or "").encode()
        r = got[page_id, warc.digest_of(body)]
        first = stored[html or ""]
        assert r["payload_bytes"] == len(body)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page_id == first else ("revisit", first))
        assert r["payload"] == (body if page_id == first else None)
    assert got[1, warc.digest_of("same é".encode())]["url"] == "http://a.example/%20x"


def test_least_size_keeps_small_pages_whole(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), least=3)
    assert {r["record_type"] for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {"response"}
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_packages_are_plain_zip_files():
    records = [warc.write_record(i, "u", b"x" * i, None, "1970-01-01T00:00:00Z") for i in range(3)]
    data = warc.package(records)
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        assert z.testzip() is None
        assert z.read(warc.ARCHIVE) == b"".join(records)
    assert data.endswith(b"\n")


def test_reads_64_bit_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # makes the standard library write ZIP64 entries for small files
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a", b"1" * 60)
        z.writestr("b", b"2" * 70)
        z.writestr(zipfile.ZipInfo("packed"), b"3" * 90, zipfile.ZIP_DEFLATED)
    data = out.getvalue()
    assert b"PK\x06\x06" in data
    found = {m.name: data[m.start : m.start + m.size] for m in warc.members(io.BytesIO(data), len(data))}
    assert found == {"a": b"1" * 60, "b": b"2" * 70}
