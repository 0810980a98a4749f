"""Find licence notices in documents by patience alignment with known texts.

Stretches of a document that hold enough of a notice's words close together are aligned with it.  Words that occur
once in both serve as anchors, the longest increasing run of anchors is kept, and the gaps between
them are aligned the same way.  The share of the notice's words that found a partner is its coverage.
Words that name a licence or its version must all find one, with no other word slipped in after them, as licences often differ
in nothing else: "BSD 4-Clause License" is not the BSD License.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_COVERAGE = 0.8
STRETCH = 1.25  # a notice's words may be spread over this many times its length
TEXTS_AT_ONCE = 200

# Words that tell a notice from those of other licences.
NAMING_WORDS = frozenset(
    "apache mit isc bsd 2-clause 3-clause 4-clause boost cc0 endorse promote mozilla gnu general lesser affero cc by by-sa by-nd by-nc by-nc-sa by-nc-nd "
    "creative commons attribution attribution-sharealike attribution-noderivatives attribution-noncommercial "
    "attribution-noncommercial-sharealike attribution-noncommercial-noderivatives 1 2 2.1 3 4".split()
)
SAME_VERSION = {f"{v}{n}{zero}": n for n in "1234" for v in ("", "v") for zero in ("", ".0")}

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_COPIES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)

# Public licence notices as they are put into documents and files.  Names that go on with -header, -text and the like are other wordings for the same licence.
NOTICES = {
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": "Released under the ISC License.",
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD": "Released under the BSD License.",
    "BSD-text": _BSD_OPENING,
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-2-Clause-text": _BSD_OPENING + _BSD_COPIES,
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-3-Clause-text": _BSD_OPENING + _BSD_COPIES + _BSD_NAMES,
    "BSD-4-Clause": "Released under the BSD 4-Clause License.",
    "MIT-0": "Released under the MIT No Attribution License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC0-1.0-text": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}
for _name, _title, _versions in [
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]:
    NOTICES[_name] = f"This work is licensed under the {_title}."
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NOTICES[f"{_name}-{_version}"] = f"This work is licensed under the {_title}, version {_number}."
        NOTICES[f"{_name}-{_version}-brief"] = f"Licensed under the {_title} v{_number}."
        NOTICES[f"{_name}-{_version}-initials"] = f"Licensed under the {_name} v{_number}."
        NOTICES[f"{_name}-{_version}-header"] = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as published by "
            f"the Free Software Foundation, either version {_number} of the License, or (at your option) any later version."
        )
for _name, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _region in {"4.0": "International", "3.0": "Unported"}.items():
        NOTICES[f"CC-{_name}-{_version}"] = f"Licensed under CC {_name} {_version}."
        NOTICES[f"CC-{_name}-{_version}-text"] = f"This work is licensed under a Creative Commons {_title} {_version} {_region} License."

# Every licence can also be named by its identifier.
for _name in [n for n in NOTICES if not n.endswith(("-header", "-text", "-brief", "-initials", "-reserved"))]:
    NOTICES[f"{_name}-identifier"] = f"SPDX-License-Identifier: {_name}"
    NOTICES[f"{_name}-by-identifier"] = f"Licensed under {_name}."

_words = re.compile(r"\w+(?:[.\-]\w+)*").findall


def words_of(text: str | None) -> list[str]:
    return _words((text or "").lower())


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words of ``a`` and ``b`` in increasing order, by patience alignment."""
    pairs, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        i, i_end, j, j_end = waiting.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {b[y]: y for y in range(j, j_end)}
        anchors = [(x, place[a[x]]) for x in range(i, i_end) if once_a[a[x]] == 1 == once_b[a[x]]]
        for x, y in _increasing(anchors):
            waiting.append((i, x, j, y))
            pairs.append((x, y))
            i, j = x + 1, y + 1
        if anchors:
            waiting.append((i, i_end, j, j_end))
    return sorted(pairs)


def _increasing(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors that increases in both texts."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(anchors)
    for n, (_, y) in enumerate(anchors):
        pile = bisect_left(tops, y)
        before[n] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1], piles[pile : pile + 1] = [y], [n]
    run, n = [], piles[-1] if piles else -1
    while n >= 0:
        run.append(anchors[n])
        n = before[n]
    return run[::-1]


class Notice(NamedTuple):
    name: str
    words: list[str]
    different: frozenset[str]
    naming: frozenset[str]


def known_notices(texts: dict[str, str]) -> list[Notice]:
    """Notices ready for the search, from their texts by name."""
    words = {name: _comparable(words_of(text)) for name, text in texts.items()}
    return [Notice(name, w, frozenset(w), NAMING_WORDS.intersection(w)) for name, w in words.items()]


def _comparable(words: list[str]) -> list[str]:
    """Words with versions written in one way: 3 for 3.0, v3 and v3.0."""
    return [SAME_VERSION.get(w, w) for w in words]


def find_notices(text: str | None, notices: list[Notice], least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int]]:
    """Name, coverage, first word and end of each notice found in a text, without overlaps."""
    words = _comparable(words_of(text))
    present = set(words)
    found = []
    for name, notice, different, naming in notices:
        needed, reach = math.ceil(least * len(notice)), math.ceil(STRETCH * len(notice))
        if not naming <= present or len(different - present) > len(notice) - needed:
            continue
        places = np.array([i for i, w in enumerate(words) if w in different])
        if len(places) < needed:
            continue
        begun = 0
        for start in places[: len(places) - needed + 1][places[needed - 1 :] - places[: len(places) - needed + 1] < reach].tolist():
            if start < begun:
                continue
            pairs = align(words[start : start + reach], notice)
            if len(pairs) >= needed and _names_it(pairs, notice, naming):
                begun = start + pairs[-1][0] + 1
                found.append((len(pairs), (name, len(pairs) / len(notice), start + pairs[0][0], begun)))
    return _widest(found)


def _names_it(pairs: list[tuple[int, int]], notice: list[str], naming: frozenset[str]) -> bool:
    """Whether all naming words found a partner and are followed by the same words as in the notice."""
    followed = all(x2 - x == j2 - j for (x, j), (x2, j2) in zip(pairs, pairs[1:]) if notice[j] in naming)
    return followed and naming <= {notice[j] for _, j in pairs}


def _widest(found: list[tuple[int, tuple[str, float, int, int]]]) -> list[tuple[str, float, int, int]]:
    """Where notices overlap, the one that explains the most words; then the one with the higher coverage."""
    kept: list[tuple[str, float, int, int]] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1][1], f[1][2], f[1][0])):
        if all(notice[3] <= k[2] or notice[2] >= k[3] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda f: f[2])


def scan_licenses(documents: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per notice found in a document: ``doc_id``, ``license``, ``coverage``, ``first_word``, ``end_word`` and ``notice``.

    ``notice`` is the matched stretch, in lower-case words.  Documents without a notice, null and empty texts
    among them, have no row; rows that repeat an id are scanned separately.
    """
    known = known_notices(notices or NOTICES)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                notices_here = find_notices(text, known, least)
                words = words_of(text) if notices_here else []
                found += [(doc_id, name, share, a, b, " ".join(words[a:b])) for name, share, a, b in notices_here]
            yield pd.DataFrame(found, columns=["doc_id", "license", "coverage", "first_word", "end_word", "notice"])

    schema = "doc_id long, license string, coverage double, first_word long, end_word long, notice string"
    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInPandas(scan, schema)
