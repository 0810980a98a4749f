from __future__ import annotations

import random
from itertools import combinations

import pytest

from fleetmart.llm import license_scan
from rows import documents, words


def test_alignment_is_increasing_and_finds_anchors():
    a, b = "x a b c the d e the f y".split(), "a b q the d e the f".split()
    pairs = license_scan.align(a, b)
    assert [a[i] for i, _ in pairs] == [b[j] for _, j in pairs] == "a b the d e the f".split()
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in combinations(pairs, 2))


def test_notices_are_found_where_they_stand(spark):
    notices = license_scan.NOTICES
    filler = " ".join(words(1, 50)) + " the of to in and this is "
    changed = notices["MIT-text"].replace("hereby granted", "granted").replace("free of charge", "without charge")
    rows = [
        (1, filler + notices["Apache-2.0"] + "\n" + filler),
        (2, filler + notices["Apache-2.0-header"] + " " + notices["MIT"] + " " + notices["MIT"]),
        (3, changed + filler),
        (4, filler * 3 + "licensed under the stars"),
        (5, None),
        (6, ""),
    ]
    found = license_scan.scan_licenses(documents(spark, rows).selectExpr("*", "1 AS coverage", "2 AS notice")).collect()
    names = {i: [r.license for r in sorted(found, key=lambda r: r.first_word) if r.doc_id == i] for i in range(1, 7)}
    assert names == {1: ["Apache-2.0"], 2: ["Apache-2.0-header", "MIT", "MIT"], 3: ["MIT-text"], 4: [], 5: [], 6: []}
    exact = next(r for r in found if r.doc_id == 1)
    assert (exact.coverage, exact.first_word, exact.notice) == (1, 57, "licensed under the apache license version 2.0")
    assert 0.8 <= next(r.coverage for r in found if r.doc_id == 3) < 1


def test_every_known_notice_is_found_under_its_name(spark):
    names = list(license_scan.NOTICES)
    assert {"All-rights-reserved", "BSD-3-Clause", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "GPL-2.0"} <= set(names)
    rows = [(i, " ".join(words(i, 30)) + "\n" + license_scan.NOTICES[name]) for i, name in enumerate(names)]
    found = license_scan.scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [(i, name, 1) for i, name in enumerate(names)]


@pytest.mark.parametrize(
    ("text", "wrong", "right"),
    [
        ("Released under the BSD License.", "MIT", "BSD"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-4.0", "CC-BY-SA-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-3.0", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.0.", "GPL-3.0", "LGPL-3.0"),
    ],
)
def test_a_notice_is_not_taken_for_another_licence(text, wrong, right):
    known = {wrong: license_scan.NOTICES[wrong], right: text}
    assert [f[0] for f in license_scan.find_notices(text, license_scan.known_notices(known))] == [right]


def test_no_documents(spark):
    assert license_scan.scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "text,name",
    [
        ("Licensed under the GNU General Public License v3.", "GPL-3.0"),
        ("licensed under the GPL v3", "GPL-3.0"),
        ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("Licensed under CC-BY-4.0.", "CC-BY-4.0"),
        ("Licensed under CC0 1.0.", "CC0-1.0"),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("Released under the MIT No Attribution License.", "MIT-0"),
        ("Released under the BSD 4-Clause License.", "BSD-4-Clause"),
        ("Released under the BSD Protection License.", None),
        ("Released under the MIT Modern Variant License.", None),
    ],
)
def test_usual_wordings(text, name):
    found = [n for n, *_ in license_scan.find_notices(f"Some words. {text} More words.", license_scan.known_notices(license_scan.NOTICES))]
    assert len(found) == (name is not None) and all(n.startswith(name) for n in found), found


def test_longest_increasing_run_of_anchors():
    draw = random.Random(6)
    for _ in range(200):
        anchors = list(enumerate(draw.sample(range(20), draw.randrange(9))))
        subsets = (s for n in range(len(anchors) + 1) for s in combinations(anchors, n))
        longest = max(len(s) for s in subsets if all(a[1] < b[1] for a, b in zip(s, s[1:])))
        run = license_scan._increasing(anchors)
        assert len(run) == longest and all(a[1] < b[1] for a, b in zip(run, run[1:])) and set(run) <= set(anchors)
