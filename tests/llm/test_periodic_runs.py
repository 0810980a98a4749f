from __future__ import annotations

import random

import numpy as np

from fleetmart.llm.periodic_runs import find_runs, run_digests, runs_of
from rows import documents, words


def every_run(ids: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """All runs by trying each period at each place."""
    found = []
    for period in range(1, len(ids) // 2 + 1):
        start = 0
        while start + period < len(ids):
            end = start
            while end + period < len(ids) and ids[end] == ids[end + period]:
                end += 1
            length = end + period - start
            part = ids[start : start + length]
            smaller = any(part[:-d] == part[d:] for d in range(1, period))
            if end > start and length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_same_as_trying_all_periods():
    draw = random.Random(5)
    for _ in range(1500):
        ids = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(50))]
        if len(ids) > 8 and draw.random() < 0.5:
            first, period = draw.randrange(len(ids) // 2), draw.randrange(1, 9)
            for i in range(first + period, len(ids)):
                ids[i] = ids[i - period]
        numbers: dict[int, int] = {}
        ids = [numbers.setdefault(i, len(numbers)) for i in ids]
        for shortest in (2, 5, 12):
            assert runs_of(np.array(ids, np.int64), shortest) == every_run(ids, shortest)


def test_repeated_passages_collapse(spark):
    plain = words(1, 40, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(plain)),
        (4, " ".join(plain[:10]) + "\n" + " ".join(plain[10:15] * 4)),
        (5, "a " * 30_000),
        (6, "a b a b a b"),  # too short to count
        (6, "a b a b a b"),
        (None, "x y " * 12),  # a no-break space is part of a word
    ]
    found = find_runs(documents(spark, rows).selectExpr("*", "1 AS runs", "2 AS collapsed"))
    result = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert found.count() == len(rows)
    assert result[1] == result[2] == ([], "")
    assert result[3] == ([], " ".join(plain))
    assert result[4] == ([(10, 20, 5)], " ".join(plain[:15]))
    assert result[5] == ([(0, 30_000, 1)], "a")
    assert result[6] == ([], "a b a b a b")
    assert result[None] == ([(0, 12, 1)], "x y")


def test_figures_of_the_longest_run(spark):
    texts = ["a b c " * 5 + "x y " + "d e f g h " * 3, "one two three"]  # two runs of 15 words: the first one counts
    rows = {r.doc_id: r for r in run_digests(find_runs(documents(spark, list(enumerate(texts))))).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 0, 15, 3, 5000)
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (0, None, None, None, None)
    assert run_digests(find_runs(documents(spark, []))).count() == 0
