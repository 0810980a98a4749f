"""Passages in which a text repeats itself back to back, found exactly.

A run is a stretch of words with a smallest period: words that far apart are identical, the stretch holds the period at
least twice, and no neighbouring word continues it.  Lists copied over and over and stuck generators look like this.

The suffixes of a text are united in classes by decreasing length of their longest common prefix (LCP), as Kruskal's algorithm
takes edges, with a union-find over ordered sets of positions.  When two positions become neighbours in a class, their
suffixes share exactly the current LCP.  If they lie no further apart than that, their distance is the
period of a run that ends where the shared prefix does; the run's first two periods are such neighbours, so none is missed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 200
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeats_a_stretch(ids: np.ndarray, length: int) -> bool:
    """Whether some ``length`` words in a row may occur twice; never false if they do."""
    n = len(ids) - length + 1
    if n < 2:
        return False
    hashes = np.zeros(n, np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    for i in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MULTIPLIER + mixed[i : i + n]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in sorted order, and the LCP of each with the next.

    Ranks of stretches of 1, 2, 4, ... words come from those of half the length.  Equal ranks
    mean equal stretches, so the LCPs follow from the ranks, longest stretches first.
    """
    n = len(ids)
    levels = [np.append(ids.astype(np.int64) + 1, 0)]  # 0 stands for the end of the text
    while len(levels[-1]) and levels[-1].max() < n and 1 << (len(levels) - 1) < n:
        rank, step = levels[-1], 1 << (len(levels) - 1)
        later = np.zeros(n + 1, np.int64)
        later[: n + 1 - step] = rank[step:]
        longer = np.unique(rank[:n] * (n + 2) + later[:n], return_inverse=True)[1] + 1
        levels.append(np.append(longer, 0))
    order = np.argsort(levels[-1][:n], kind="stable")
    first, second = order[:-1], order[1:]
    shared = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        same = rank[np.minimum(first + shared, n)] == rank[np.minimum(second + shared, n)]
        shared += same << level
    return order, shared


def runs_of(ids: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words as (start, length, period), in this order."""
    # Of a run of n words with period p <= n / 2, the first two periods share n - p words, at least half of it.
    least = (shortest + 1) // 2
    if not repeats_a_stretch(ids, least):
        return []
    order, shared = sorted_suffixes(ids)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    leader: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}

    def find(i: int) -> int:
        if i not in leader:
            leader[i], members[i] = i, [int(order[i])]
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def neighbours(left: int, right: int, lcp: int) -> None:
        if right - left <= lcp:
            run = (right + lcp, right - left)
            starts[run] = min(left, starts.get(run, left))

    for edge, lcp in zip(edges.tolist(), shared[edges].tolist()):
        a, b = find(edge), find(edge + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        leader[b] = a
        into, moved = members[a], None
        # From the last position on, so that what follows each one is already complete.
        for position in reversed(members.pop(b)):
            at = bisect(into, position)
            if at:
                neighbours(into[at - 1], position, lcp)
            if at < len(into) and into[at] != moved:  # two that moved together are not new neighbours
                neighbours(position, into[at], lcp)
            into.insert(at, position)
            moved = position
    return sorted((s, end - s, period) for (end, period), s in starts.items() if end - s >= shortest)


def find_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``documents``.

    Words are what lies between ASCII white space.  ``runs`` lists each run of at least ``shortest`` words by its first word's
    number (from 0), length and smallest period.  ``collapsed`` is the text with each run cut to its first
    period, words joined by one space.  Null and empty texts have no runs and collapse to an empty text.  Repeated rows stay
    repeated.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                found, collapsed = [], []
                for text in part.column(1).to_pylist():
                    words = (text or b"").split()
                    number: dict[bytes, int] = {}
                    runs = runs_of(np.array([number.setdefault(w, len(number)) for w in words], np.int64), shortest)
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    if runs:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(RUN)), pa.array(collapsed, pa.binary())], ["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    return rows.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def longest_run(runs: Column) -> Column:
    """The run with most words, then the one that starts first, then the one with the shortest period; null if there is none."""
    order = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("brief"), r.alias("run")))
    return F.array_max(order)["run"]


def run_digests(found: DataFrame) -> DataFrame:
    """One row per row of :func:`find_runs`: its number of runs, the longest one, and hashes of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest_run(F.col("runs")).alias("longest"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period", exponent, "runs_sha256", "collapsed_sha256")
