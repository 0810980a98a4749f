from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetmart.llm import lexical_search
from rows import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERY = "item_id long, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document's score for every item."""
    counts = [(i, Counter(terms(t))) for i, t in rows]
    n_documents = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    best = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            norm = 75 + 25 * c.total() * n_documents // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t in terms(text)
                if c[t]
            )
            scores.append((-score, doc_id))
        best += [(item_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(best)


@pytest.mark.parametrize(("shard", "depth", "block"), [(1 << 16, 64, 1 << 23), (50, 1, 400), (7, 3, 1 << 23)])
def test_same_as_scoring_all(spark, monkeypatch, shard, depth, block):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", depth)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", block)
    draw = random.Random(8)
    word = [f"w{i}" for i in range(60)] + ["É", "é", "A1", "a1", "İ"]

    def text(n: int) -> str:
        return "".join(word[int(len(word) * draw.random() ** 3)] + draw.choice(" ,\n-_") for _ in range(n))

    rows = [(i, text(draw.randrange(40))) for i in range(300)] + [(400 + i, "w3 w4 rare") for i in range(60)]  # many ties
    rows += [(500, None), (501, ""), (502, "?!"), (503, text(20_000))]
    items = [(i, text(draw.randrange(1, 12))) for i in range(12)] + [(20, "rare w3 rare"), (21, "unknown"), (22, None), (23, "")]
    queries = spark.createDataFrame([(*i, "other") for i in [*items, items[0]]], QUERY)
    found = lexical_search.search_documents(documents(spark, rows).repartition(3), queries, 10)
    assert sorted(tuple(r) for r in found.collect()) == score_all(rows, items, 10)


def test_nothing_to_find(spark):
    queries = spark.createDataFrame([(1, "a b", None)], QUERY)
    some = documents(spark, [(1, "a"), (None, "a b"), (2, "c")])
    assert [r.doc_id for r in lexical_search.search_documents(some, queries).collect()] == [1]
    assert lexical_search.search_documents(documents(spark, []), queries).count() == 0
    assert lexical_search.search_documents(some, queries.limit(0)).count() == 0


def test_stops_before_the_end_of_the_lists():
    """A few documents that stand out are found without scoring the others."""
    import numpy as np
    import pyarrow as pa

    n = 20_000
    counts = [[30, 30]] * 5 + [[1, 1]] * (n - 5)
    columns = [pa.array(range(n)), pa.array([60] * n), pa.array([[0, 1]] * n, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
    lists = lexical_search.ImpactLists([pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])], np.array([500, 500]), n, 60 * n)
    query = lexical_search.Query(0, 1, np.array([0, 1]), np.array([1, 1]))
    scores, ids = lists.search(query, 5, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert ids.tolist() == [0, 1, 2, 3, 4]
    assert lists.scored.sum() < 200
