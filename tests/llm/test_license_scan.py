"""Licence statements in blocks of text; all texts are made up for the tests."""

import random
import textwrap

import pytest

from wirescreen.llm.license_scan import BSD_OPENING, BSD_TWO, NAMES, NOTICES, TEMPLATES, TemplateScan, scan_licenses

MIT_NOTICE, BSD_THREE = dict(NOTICES)["MIT"], dict(NOTICES)["BSD-3-Clause"]


@pytest.fixture(scope="module")
def scan():
    return TemplateScan(TEMPLATES, 0.1)


def licences(scan, text):
    return [found[2] for found in scan.statements(text)]


@pytest.mark.parametrize("text, expected", [
    ("Released under the GPL v3.", ["GPL-3.0"]),
    ("MIT and the MIT lab. " * 9 + "People at MIT wrote it. Released under the MIT License.", ["MIT"]),
    ("MIT, MIT, MIT and MIT again with much more text about MIT in a line released under the MIT License", ["MIT"]),
    ("Licensed under GPLv2 or later", ["GPL-2.0"]),
    ("License: MIT", ["MIT"]),
    ("MIT License", ["MIT"]),
    ("GNU General Public License v3.0", ["GPL-3.0"]),
    (BSD_OPENING, ["BSD-2-Clause or BSD-3-Clause"]),
    (BSD_TWO, ["BSD-2-Clause"]),
    (BSD_THREE, ["BSD-3-Clause"]),
    (textwrap.fill(MIT_NOTICE, 50), ["MIT"]),
    ("# " + "\n# ".join(textwrap.wrap(MIT_NOTICE, 60)), ["MIT"]),
    ("Licensed under the Apache License, Version 1.1 (the License); you may not use this file except in compliance with the License.", []),
    ("He got a driving license from MIT.", []),
    ("A system released by MIT", []),
    ("Die Lizenz kommt mit 2 Seiten Text.", []),
])
def test_wordings(scan, text, expected):
    assert licences(scan, text) == expected


def test_numbered_conditions_with_blank_lines(scan):
    head, *conditions = BSD_TWO.replace(" Redistributions", "\n\nRedistributions").split("\n\n")
    text = "\n\n".join([head, *(f"{i}. {c}" for i, c in enumerate(conditions, 1))])
    assert licences(scan, text) == ["BSD-2-Clause"]


def test_every_planted_statement_is_found_in_place(spark):
    rng = random.Random(5)
    plain = ["The harbour office opens at nine.", "Boats leave from the northern pier in summer.", "Fish soup was sold out by noon."]
    docs, expected = [], set()
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randrange(30)):
            if rng.random() < 0.2:
                name, words = rng.choice(NAMES)
                expected.add((doc_id, len(lines), name))
                lines += [f"This page is licensed under the {words}."]
            lines.append(" ".join(rng.choices(plain, k=rng.randrange(1, 4))))
        docs.append((doc_id, "\n".join(lines)))
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == expected and len(found) == len(expected)
    texts = dict(docs)
    assert all(r.statement in texts[r.doc_id].split("\n")[r.line] for r in found)


def test_long_texts_and_many_statements(scan):
    text = "Licensed under the MIT License. " * 2_000
    assert licences(scan, text) == ["MIT"] * 2_000
