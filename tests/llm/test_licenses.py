import re

import pytest
from pyspark.sql.functions import lit

from changeflow.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted({x for _, x in found})


@pytest.mark.parametrize(
    "text",
    [None, "", "!", "The MIT License", "é the-mit_license, the MIT License! Apache License, Version 2.0", "the mit licenses", "CC BY-NC CC BY-NC 4.0", "apache license version 20", "1the mit license"],
)
def test_base_places(text):
    assert licenses.LicenseScanner().scan(text)[:5] == plain(text)


def test_only_whole_base_phrases_count():
    scan = licenses.LicenseScanner().scan
    assert scan("The MIT License") == (3, 0, None, None, [], ["mit"], 0.95)
    assert scan("Sold under the MIT License, not the MIT License.") == (9, 1, 1, 1, ["mit"], ["mit"], 0.95)


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", {"mit"}, 0.95),
        ("MIT OR GPL-3.0-only", {"mit", "gpl-3"}, 0.95),
        ("MIT AND GPL-3.0-only", {"mit", "gpl-3"}, 0.4),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT */", {"mit", "gpl-2"}, 0.6),
        ("CC-BY-NC-4.0 AND (MIT OR Apache-2.0)", {"cc-by-nc", "mit", "apache-2"}, 0.2),
        ("MIT OR CC-BY-NC-4.0 AND GPL-2.0+", {"mit", "cc-by-nc", "gpl-2"}, 0.95),
        ("Own-1.0 -->", {"own-1.0"}, 0.1),
    ],
)
def test_expressions(expression, labels, freedom):
    found = licenses.evaluate(expression)
    assert found[0] == labels and abs(found[1] - freedom) < 1e-9


@pytest.mark.parametrize("expression", ["", "OR MIT", "MIT AND", "(MIT", "()", ")", "WITH"])
def test_malformed_expressions(expression):
    assert licenses.evaluate(expression) is None


def test_tags_and_notices(spark):
    rows = [(1, "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode"), (2, "GNU General Public License, version 3."), (None, None), (1, "plain")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("labels", lit("clash"))
    got = {r["text"]: r for r in licenses.with_licenses(docs).collect()}
    assert got[rows[0][1]]["labels"] == ["apache-2", "mit"]
    assert got[rows[1][1]]["labels"] == ["gpl-3"]
    assert got["plain"]["freedom"] == got[None]["freedom"] == 0.0
    assert licenses.with_licenses(docs.limit(0)).count() == 0


NOTICES = {
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    "agpl-3": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "artistic-2": "under the Artistic License 2.0",
    "bsd-2-clause": "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions",
    "bsd-3-clause": "Redistributions in binary form must reproduce the above copyright notice. 3. Neither the name of the copyright holder nor the names of its contributors",
    "bsl-1": "Distributed under the Boost Software License, Version 1.0.",
    "cc-by": "under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-nd": "under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "cc-by-nc-sa": "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nd": "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa": "under the Creative Commons Attribution-ShareAlike License",
    "cc0": "marked with CC0 1.0 Universal",
    "epl-2": "under the terms of the Eclipse Public License v. 2.0",
    "gpl-2": "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "gpl-3": "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "isc": "copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    "lgpl-2.1": "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "lgpl-3": "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2": "subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib": "2. Altered source versions must be plainly marked as such, and must not be misrepresented",
}


def test_every_known_licence_is_recognised_by_its_notice():
    assert NOTICES.keys() == licenses.FREEDOM.keys()
    scanner = licenses.LicenseScanner()
    assert {label: scanner.scan(text)[5] for label, text in NOTICES.items()} == {label: [label] for label in NOTICES}


def test_a_full_stop_ends_an_identifier():
    assert licenses.LicenseScanner().scan("SPDX-License-Identifier: MIT.")[5] == ["mit"]
