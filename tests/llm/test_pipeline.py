"""The pipeline and the jobs over stored tables."""

import random

import pytest


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(30)
    texts = [prose(60) for _ in range(30)]
    texts += [texts[0], f"{prose(40)} {passage} {prose(40)}", f"{prose(50)} password=hunter2hunter2 {prose(9)}", "too short", "", None, "again " * 80, prose(5000)]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None), (None, prose(70), None, None, None), (2, texts[2], "en", "src", 1)]
    base = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (35, 0, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return str(base), texts


def test_each_stage_takes_effect(spark, tables, vocabulary):
    import corpus_pipeline as p

    base, texts = tables
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = {}
    for name, stage in p.STAGES[:-1]:
        done = stage(spark, docs, base)
        assert done.columns == docs.columns
        docs = spark.createDataFrame(done.collect(), done.schema)
        ids[name] = sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    good = [*range(33), 37]
    assert ids["quality rules"] == [None, None, *sorted([*good, 2])]
    assert ids["near duplicates"] == [None, *(i for i in good if i != 30)]
    assert ids["benchmark decontamination"] == [None, *(i for i in good if i not in (30, 31))]
    assert ids["secrets"] == ids["benchmark decontamination"]
    text = {r["doc_id"]: r for r in docs.collect()}
    assert "hunter2" not in text[32]["text"] and "[secret]" in text[32]["text"] and text[32]["n_chars"] == len(text[32]["text"])
    assert text[5]["text"] == texts[5]


def test_run_returns_all_batches(spark, tables, vocabulary):
    import corpus_pipeline as p

    got = p.run(spark, tables[0])
    assert {r["doc_id"] for r in got.collect()} == {None, *(i for i in [*range(33), 37] if i not in (30, 31))}


def test_jobs_cover_every_row(spark, data_root, vocabulary):
    from changeflow.llm import jobs

    base = f"{data_root}/odd"
    n = {t: spark.read.parquet(f"{base}/{t}.parquet").count() for t in ("documents", "pages")}
    for job in (jobs.license_scan, jobs.near_duplicate_groups, jobs.secret_scan, jobs.repeated_passages, jobs.quality_verdicts):
        assert job(spark, base).count() == n["documents"], job.__name__
    for job in (jobs.page_texts, jobs.page_archive):
        assert job(spark, base).count() == n["pages"], job.__name__
    for job in (jobs.training_order, jobs.packed_batches, jobs.benchmark_leaks):
        assert job(spark, base).count() > 0, job.__name__
