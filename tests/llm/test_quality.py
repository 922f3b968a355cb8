import re
from itertools import product

from changeflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t", "a b", "a b c d e a b c d e", "x " * 30, "é\x85b c # $\n\n# $\nd\n# $", "one two\none two\n one two", "A! B!\x0bC"]


def plain(text):
    """The counts by their definitions."""
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
    lines = (text or "").split("\n")
    dup = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered)


def test_counts_match_their_definitions():
    made = ["".join(x) for x in product("ab \n", repeat=5)] + [" ".join(x) for x in product("ab", repeat=9)]
    for text in TEXTS + made:
        assert quality.signals(text)[:5] == plain(text), repr(text)


def test_binomial_tail_is_exact():
    # P(X <= 1) for 3 throws at 1/4: 27/64 + 27/64
    assert abs(quality.tail(1, 3, 0.25) - 54 / 64) < 1e-12
    assert quality.tail(3, 3, 0.25) == 1.0


def test_cutoff_needs_proof():
    none = [0] * len(quality.CUTOFFS)
    assert quality.certified(none, 20, 0.01, 0.01) is None  # too few labels to prove anything
    assert quality.certified(none, 2000, 0.01, 0.01) == quality.CUTOFFS[-1]
    rising = [0, 0, 0, 400] + [400] * (len(none) - 4)
    assert quality.certified(rising, 2000, 0.01, 0.01) == quality.CUTOFFS[2]


def test_junk_goes_and_good_stays(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(12)), "en") for i in range(3000)]
    junk = [(5000 + i, " ".join(f"w{i}y{j}###$$$%%%" for j in range(12)), "en") for i in range(20)]
    odd = [(None, None, None), (9000, "", "xx"), (9001, "same " * 50, "en")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id bigint, text string, lang string").withColumn("n_words", quality.F.lit("clash"))
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in junk], "doc_id bigint, quality int")
    scored = quality.with_signals(docs)
    cutoffs = quality.fit_cutoffs(quality.good_holdout(scored, labels))
    kept = {r["doc_id"] for r in scored.filter(quality.verdict(cutoffs)).select("doc_id").collect()}
    assert kept == {i for i, *_ in good}


def test_few_labels_are_enough_for_all_rules_together(spark):
    zeros = [f"0.0D as {r}" for r in quality.RULES]
    clean = spark.range(113).selectExpr("'es' as lang", *zeros)
    assert quality.fit_cutoffs(clean) == {("es", r): quality.CUTOFFS[-1] for r in quality.RULES}
    assert quality.fit_cutoffs(clean.limit(112)) == {}


def test_rules_share_one_risk(spark):
    # Each rule alone would reject 3% of the good documents, two together 6%.
    share = lambda k, r: f"if(id % 100 in ({3 * k}, {3 * k + 1}, {3 * k + 2}), 0.5D, 0.0D) as {r}"
    good = spark.range(10000).selectExpr("'en' as lang", *[share(k, r) for k, r in enumerate(quality.RULES)])
    cutoffs = quality.fit_cutoffs(good)
    over = [f"{r} > {c}" for (_, r), c in cutoffs.items()]
    assert good.filter(" or ".join(over)).count() == 300


def test_cutoffs_of_other_languages_do_not_reach_a_named_one(spark):
    scores = ["20L as n_words", "0L as n_repeat_words", *[f"0.5D as {r}" for r in quality.RULES]]
    docs = spark.createDataFrame([("es",), ("it",), (None,)], "lang string").selectExpr("lang", *scores)
    cutoffs = {("other", r): 0.05 for r in quality.RULES}
    assert [r["lang"] for r in docs.filter(quality.verdict(cutoffs)).collect()] == ["es"]
    assert [r["lang"] for r in docs.filter(quality.verdict(cutoffs, strata=["it"])).collect()] == ["it"]


def test_no_labels_reject_only_by_base_checks(spark):
    docs = spark.createDataFrame([(1, "# " * 9 + "a b c d", "en"), (2, "a", "en")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    scored = quality.with_signals(docs)
    cutoffs = quality.fit_cutoffs(quality.good_holdout(scored, labels))
    assert cutoffs == {}
    assert scored.filter(quality.verdict(cutoffs)).count() == 0
    assert quality.with_signals(docs.limit(0)).count() == 0
