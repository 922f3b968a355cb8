"""Find credentials in texts and blank them out.

Three patterns catch secrets that announce themselves: assignments to names
such as ``password``, cloud access keys, and long hexadecimal strings.  Others
are found by their randomness: a window slides over every long token, counts
the characters in it as they enter and leave, and marks stretches whose Shannon
entropy is higher than words or identifiers of that character class reach.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from changeflow.llm.rows import annotate

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, narrowest first, with the entropy in bits per character that marks a window as random.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # numbers are no secrets, however varied
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.2),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.7),
    (re.compile(r".+"), 3.9),
)
# Random-looking strings that are no secrets.
ALLOWED = (
    re.compile(r"[A-Za-z_/=+-]+"),  # words, paths and rulers without any digit
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
    re.compile(r"([A-Za-z]+|[0-9]{1,4})([-_/=+]+([A-Za-z]+|[0-9]{1,4}))*"),  # slugs and dates
)
# Marks a value as documentation, but not what stands beside it in an assignment or path.
SAMPLE = re.compile(r"example|sample|dummy|placeholder|x{6}|0123456789|abcdefgh", re.IGNORECASE)
# n * log2(n) for the counts that a window can hold.
_NLOGN = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(token: str, least: float) -> Iterator[tuple[int, int]]:
    """Merged (start, end) of the windows whose entropy is at least ``least``."""
    counts = dict.fromkeys(token, 0)
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(token):
        n = counts[c] = counts[c] + 1
        total += _NLOGN[n] - _NLOGN[n - 1]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least:
                if i - WINDOW + 1 > end:
                    if end >= 0:
                        yield start, end
                    start = i - WINDOW + 1
                end = i + 1
            old = token[i - WINDOW + 1]
            n = counts[old] = counts[old] - 1
            total += _NLOGN[n] - _NLOGN[n + 1]
    if end >= 0:
        yield start, end


def _is_sample(token: str, start: int, end: int) -> bool:
    """Whether the part between slashes that holds the stretch is documentation.

    That is the part with most of the stretch; of several that hold a whole
    window, one that is no documentation decides.
    """
    parts = [(min(p.end(), end) - max(p.start(), start), not SAMPLE.search(p[0])) for p in re.finditer("[^/]+", token)]
    return not max((min(n, WINDOW), real) for n, real in parts)[1]


def _random_places(token: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches of a token that are random and not allowed."""
    if any(a.fullmatch(token) for a in ALLOWED):
        return
    sample = SAMPLE.search(token)
    if sample and "=" in token:  # names and values are judged apart
        for m in re.finditer("[^=]{%d,}" % WINDOW, token):
            yield from ((m.start() + s, m.start() + e) for s, e in _random_places(m[0]))
        return
    least = next(e for kind, e in CLASSES if kind.fullmatch(token))
    for start, end in random_stretches(token, least) if least else ():
        if not (sample and _is_sample(token, start, end)):
            yield start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, in text order; end is exclusive."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, covered = sorted(found, reverse=True), 0  # both kinds of places are walked through in text order
    for m in CANDIDATE.finditer(text):
        for start, end in _random_places(m[0]):
            start, end = start + m.start(), end + m.start()
            while known and known[-1][0] <= start:
                covered = max(covered, known.pop()[2])
            if end > covered:
                found.append((start, 3, end))
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def with_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points.

    Null and empty texts have an empty array.
    """
    fields = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    names = ("kind", "start", "end")
    return annotate(docs, [text], docs.columns if keep is None else keep, fields, lambda: lambda t: ([dict(zip(names, x)) for x in find_secrets(t)],))


def blank(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones share a mark."""
    out, end = [], 0
    for _, start, stop in find_secrets(text):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*out, text[end:]]) if out else text


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with secrets blanked out of their text; all other columns and all rows stay."""
    done = annotate(docs, [text], docs.columns, "_redacted string", lambda: lambda t: (blank(t, mark),))
    return done.withColumn(text, done["_redacted"]).drop("_redacted")
