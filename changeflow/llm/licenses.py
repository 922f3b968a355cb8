"""Find licence statements in texts and judge how freely a text may be used.

One Aho-Corasick automaton looks for the phrases of licence notices and for
identifier tags.  After a tag follows an expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser brings it into postfix order and evaluates it: with OR the
reader may take the freer side, with AND the stricter one binds, and WITH an
exception loosens the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame

from changeflow.llm.rows import annotate

#: Freedom to reuse a text, from 0 (none stated) to 1 (hardly any duty), by label.
FREEDOM = {
    "0bsd": 1.0, "agpl-3": 0.3, "apache-2": 0.9, "artistic-2": 0.8, "bsd-2-clause": 0.95, "bsd-3-clause": 0.95,
    "bsl-1": 0.95, "cc-by": 0.8, "cc-by-nc": 0.2, "cc-by-nc-nd": 0.1, "cc-by-nc-sa": 0.15, "cc-by-nd": 0.2,
    "cc-by-sa": 0.6, "cc0": 1.0, "epl-2": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "isc": 0.95, "lgpl-2.1": 0.5,
    "lgpl-3": 0.5, "mit": 0.95, "mpl-2": 0.6, "unlicense": 1.0, "zlib": 0.95,
}
#: Freedom of a licence that is named but not in the list.
UNKNOWN = 0.1
#: What an exception adds to the licence before WITH.
EXCEPTION = 0.2

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further phrases of notices, as words in lower case.
NOTICES = {
    "the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license version 2": "epl-2",
    "neither the name of the copyright holder nor the names of its contributors": "bsd-3-clause",
    "bsd 3 clause": "bsd-3-clause",
    "bsd 2 clause": "bsd-2-clause",
    "isc license": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 3": "gpl-3",
    "gnu lesser general public license as published by the free software foundation either version 2 1": "lgpl-2.1",
    "gnu lesser general public license as published by the free software foundation either version 3": "lgpl-3",
    "mozilla public license v 2 0": "mpl-2",
    "eclipse public license v 2 0": "epl-2",
    "boost software license version 1 0": "bsl-1",
    "artistic license 2 0": "artistic-2",
    "redistributions in binary form must reproduce the above copyright notice": "bsd-2-clause",
    "distribute this software for any purpose with or without fee is hereby granted provided that": "isc",
    "distribute this software for any purpose with or without fee is hereby granted the software": "0bsd",
    "altered source versions must be plainly marked as such": "zlib",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial 4 0": "cc-by-nc",
    "creative commons attribution noncommercial 3 0": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "cc by 3 0": "cc-by",
}
#: Notices whose words are also part of the longer notice of another licence.
PART_OF = {"bsd-2-clause": "bsd-3-clause"}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.ASCII | re.IGNORECASE)
PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*|(.)")
OPERATORS = {"with": 3, "and": 2, "or": 1}
# Bytes of words stay (A-Z in lower case), all other ASCII becomes a space.
WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def label_of(identifier: str) -> str:
    """Our label for a licence identifier, e.g. ``Apache-2.0`` -> ``apache-2``."""
    name = re.sub(r"(-only|-or-later|\+)?\.*$", "", identifier.lower())
    for short in (name, re.sub(r"\.0$", "", name), re.sub(r"-\d+(\.\d+)*$", "", name)):
        if short in FREEDOM:
            return short
    return name


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """(labels, freedom) of a licence expression, or None if it is malformed.

    What follows a complete expression, such as the end of a comment, is ignored.
    """
    output: list[tuple[set[str], float]] = []
    waiting: list[str] = []
    operand = False  # whether the part before was a licence or a closing bracket

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), output.pop(), output.pop()
        if operator == "with":
            output.append((left, min(1.0, a + EXCEPTION)))
        else:
            output.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    for m in PART.finditer(expression):
        part = m[0].lower()
        if part.isspace():
            continue
        if m[1]:
            break
        if part in OPERATORS:
            if not operand:
                return None
            while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= OPERATORS[part]:
                apply()
            waiting.append(part)
            operand = False
        elif part == ")":
            if not operand or "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif operand:
            break
        elif part == "(":
            waiting.append(part)
        elif waiting and waiting[-1] == "with":
            output.append((set(), 0.0))
            operand = True
        else:
            label = label_of(part)
            output.append(({label}, FREEDOM.get(label, UNKNOWN)))
            operand = True
    if not operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return output[0]


class LicenseScanner:
    """Holds the automaton; :meth:`scan` judges one text."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**BASE_PHRASES, **NOTICES, TAG: None}.items():
            self.automaton.add_word(f" {phrase} ", (phrase, label))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
        """(words, base places, first and last base word, base labels, all labels, freedom)."""
        text = text or ""
        words = text.encode().translate(WORDS).split()
        line = f" {b' '.join(words).decode()} "
        starts, base, labels = [], set(), set()
        tagged = False
        for end, (phrase, label) in self.automaton.iter(line):
            if phrase in BASE_PHRASES:
                starts.append(end - len(phrase) - 1)
                base.add(label)
            if label:
                labels.add(label)
            tagged = tagged or phrase == TAG
        labels -= {short for short, whole in PART_OF.items() if whole in labels}
        freedom = [FREEDOM[label] for label in labels]
        for m in TAG_LINE.finditer(text) if tagged else ():
            if found := evaluate(m[1]):
                labels |= found[0]
                freedom.append(found[1])
        first, last = (line.count(" ", 0, f(starts)) if starts else None for f in (min, max))
        return len(words), len(starts), first, last, sorted(base), sorted(labels), min(freedom, default=0.0)


def with_licenses(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add what :meth:`LicenseScanner.scan` finds in each text.

    All statements of a text bind together, so ``freedom`` is that of the
    strictest; it is 0 if none is found, as in null and empty texts.
    """
    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels array<string>, labels array<string>, freedom double"
    )
    return annotate(docs, [text], docs.columns if keep is None else keep, fields, lambda: LicenseScanner().scan)
