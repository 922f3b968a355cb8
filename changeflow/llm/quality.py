"""Quality rules with cutoffs that carry a statistical guarantee.

Every document gets four scores between 0 and 1 (symbols, shouting, repeated
lines, repeated words).  A cutoff on a score rejects documents above it.  The
cutoffs are not guessed: documents that people labelled as good form a holdout,
and a set of cutoffs is used only if the exact binomial test on that holdout
proves that together they reject at most the allowed share of good documents of
their stratum.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import annotate

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
RULES = ("symbol_share", "shout_share", "dup_line_share", "repeat_share")
SIGNALS = COUNTS + ", " + ", ".join(f"{r} double" for r in RULES)
SYMBOLS = b"#*$%&|<>"
SHOUTING = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
# Cutoffs a rule may take, loosest first.  Fixed before any label is seen.
CUTOFFS = tuple(x / 20 for x in range(19, 0, -1))
# The order in which rules are tightened, also fixed beforehand.  Repetition comes last, since lists and refrains have it too.
STEPS = tuple((rule, cutoff) for rules in (RULES[:2], RULES[2:]) for cutoff in CUTOFFS for rule in rules)
# Languages with cutoffs of their own.
STRATA = ("en", "de", "fr", "es")
WINDOW = 5


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in ``words``."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def signals(text: str | None) -> tuple:
    """The values of ``SIGNALS`` for one text.  Words are split at ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    word_chars = len(text) - spaces
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_dup = len(lines) - len(set(lines))
    n_repeat = repeated_words(words)
    n_shout = len(data) - len(data.translate(None, SHOUTING))
    share = [x / max(n, 1) for x, n in ((n_symbols, word_chars), (n_shout, word_chars), (n_dup, len(lines)), (n_repeat, len(words)))]
    return len(words), word_chars, n_symbols, n_dup, n_repeat, *share


def with_signals(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
    """Add the counts and scores of ``SIGNALS`` to each document, their names
    led by ``prefix``; a null text counts as empty."""
    fields = ", ".join(prefix + f for f in SIGNALS.split(", "))
    return annotate(docs, [text], docs.columns if keep is None else keep, fields, lambda: signals)


def base_failed(prefix: str = "") -> F.Column:
    """Too short to judge, or more than a fifth of the words repeat."""
    n_words = F.col(prefix + "n_words")
    return (n_words < 10) | (100 * F.col(prefix + "n_repeat_words") > 20 * n_words)


def tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def certified(rejected: Sequence[int], n: int, risk: float, level: float, steps: Sequence = CUTOFFS) -> float | None:
    """The tightest of ``steps`` proven to reject at most ``risk`` of the good documents.

    ``rejected[i]`` of the ``n`` holdout documents are rejected at ``steps[i]``.
    The steps are tested from loose to tight and testing stops at the first
    that fails, so the sequence as a whole errs with probability ``level``.
    """
    best = None
    for step, k in zip(steps, rejected):
        if k >= risk * n or tail(k, n, risk) > level:
            break
        best = step
    return best


def fit_cutoffs(
    holdout: DataFrame,
    stratum: str = "lang",
    strata: Sequence[str] = STRATA,
    risk: float = 0.04,
    error: float = 0.05,
) -> dict[tuple[str, str], float]:
    """Choose cutoffs from labelled good documents (rows with the ``SIGNALS`` columns).

    ``risk`` is the share of good documents that all rules together may reject
    in a stratum, ``error`` the probability that any promise fails, divided over
    the strata (union bound).  In each stratum the rules are tightened in the
    order of ``STEPS``, and every step is tested on what all cutoffs up to it
    reject together.  Strata not named share the group ``other``.  A rule
    without enough labels gets no cutoff and rejects nothing.  Only counts reach
    the driver: one row per stratum.
    """
    group = F.when(F.col(stratum).isin(*strata), F.col(stratum)).otherwise("other")
    # The first step that rejects a document; all later ones do too.
    first = F.least(*[F.when(F.col(rule) > cutoff, i).otherwise(len(STEPS)) for i, (rule, cutoff) in enumerate(STEPS)])
    out = {}
    firsts = holdout.select(group.alias("stratum"), first.alias("first"))
    counts = [F.count_if(F.col("first") <= i).alias(f"step_{i}") for i in range(len(STEPS))]
    for row in firsts.groupBy("stratum").agg(F.count("*").alias("n"), *counts).collect():
        rejected = [row[f"step_{i}"] for i in range(len(STEPS))]
        last = certified(rejected, row["n"], risk, error / (len(strata) + 1), range(len(STEPS)))
        if last is not None:
            out |= {(row["stratum"], rule): cutoff for rule, cutoff in STEPS[: last + 1]}
    return out


def verdict(cutoffs: dict[tuple[str, str], float], stratum: str = "lang", prefix: str = "", strata: Sequence[str] = STRATA) -> F.Column:
    """True for documents that pass the base checks and every certified cutoff.

    ``strata`` are those that the cutoffs were fitted for.  One without a cutoff
    has no limit; only strata not named take the cutoffs of ``other``.
    """
    by_rule = defaultdict(dict)
    for (name, rule), cutoff in cutoffs.items():
        by_rule[rule][name] = cutoff
    key = F.coalesce(F.col(stratum), F.lit(""))
    over = F.lit(False)
    for rule, of in by_rule.items():
        limit = F.lit(of.get("other", 1.0))
        for name in strata:
            limit = F.when(key == name, F.lit(of.get(name, 1.0))).otherwise(limit)
        over = over | (F.col(prefix + rule) > limit)
    return ~base_failed(prefix) & ~over


def good_holdout(scored: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The scored documents that are labelled good (``quality`` = 1)."""
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    return scored.join(good, scored[doc_id] == good["_good"], "left_semi")


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns, under cutoffs fitted to ``labels``."""
    scored = with_signals(docs, text, [doc_id, stratum])
    cutoffs = fit_cutoffs(good_holdout(scored, labels, doc_id), stratum)
    marked = with_signals(docs, text, prefix="_signal_")
    return marked.filter(verdict(cutoffs, stratum, "_signal_")).select(*docs.columns)
