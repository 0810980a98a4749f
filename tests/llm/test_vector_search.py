from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetmart.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, vector string, shard string"


def test_same_as_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    draw = random.Random(3)
    rows = [(i, [draw.randint(-3, 3) / 4 for _ in range(6)]) for i in range(500)]
    rows += [(600 + i, [0.5] * 6) for i in range(150)]  # many equal vectors, so many ties
    odd = [(900, None), (1000, [math.nan] * 6), (1100, [math.inf] * 6), (1200, [None] * 6), (1300, []), (None, [1.0] * 6), (1400, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "kept", "out") for r in rows + odd], SCHEMA)
    found = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5)
    scaled = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in scaled if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    rows = [(i, [float(i), 1.0], None, None) for i in range(60)]
    table = spark.createDataFrame(rows + [rows[0]] * 2 + [rows[1]] * 3, SCHEMA)
    found = vector_search.top_k(table, F.col("vec_id") == 0, k=10).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(n + 1, n + 1) for n in range(10)]
    two_vectors = spark.createDataFrame([*rows, (0, [-1.0, 0.0], None, None)], SCHEMA)
    found = vector_search.top_k(two_vectors, F.col("vec_id") == 0, k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (1, 1), (2, 2), (2, 2), (3, 3), (3, 3)]


def test_few_or_no_rows(spark):
    everything = F.lit(True)
    assert vector_search.top_k(spark.createDataFrame([], SCHEMA), everything).count() == 0
    two = spark.createDataFrame([(1, [1.0], None, None), (2, [2.0], None, None)], SCHEMA)
    assert {tuple(r) for r in vector_search.top_k(two, everything).collect()} == {(1, 1, 2, 2048 * 1024), (2, 1, 1, 2048 * 1024)}


def test_cells_out_of_reach_are_skipped():
    draw = random.Random(5)
    corners = [[9000 if i == c else 0 for i in range(8)] for c in range(8)]
    vectors = np.array([[x + draw.randint(-50, 50) for x in corner] for corner in corners for _ in range(40)], np.float64)
    cells = vector_search.Cells([v.tolist() for v in vectors], 8)
    for cell, distance in map(cells.place, vectors):
        cells.radii[cell] = max(distance, cells.radii.get(cell, 0))
    for query in vectors:
        tenth = int(np.sort(vectors @ query)[-10])
        assert cells.worth_searching(query, tenth) == [cells.place(query)[0]]
        assert len(cells.worth_searching(query, vector_search.NO_SCORE)) == 8


def test_clustered_vectors_of_several_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 5)
    monkeypatch.setattr(vector_search, "SAMPLE_ROWS", 100)
    draw = random.Random(6)
    vectors = {i: [draw.gauss(5 * (i % 7 == c), 0.1) for c in range(7 if i % 50 else 9)] for i in range(700)}
    table = spark.createDataFrame([(i, v, None, None) for i, v in vectors.items()], "vec_id long, embedding array<double>, vector string, shard string")
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, k=4)
    scaled = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 700, 10):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q and len(v) == len(scaled[q]))
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])}
    assert {tuple(r) for r in found.collect()} == expected
