"""Exact top-k search by inner product with ball trees.

Vectors are dealt into cells of neighbours, large cells into several shards, and queries into blocks.  The inner
product that a query can have with any vector of a ball is bounded by the product with the ball's centre plus the
query's length times the ball's radius.  A shard's ball tree is visited from the highest bound down, and the search
stops once a bound lies below the k-th best score known so far.

That score is shared between shards: every query first searches one shard of the cell that it points to most, and the k-th
score found there is where the search of all the others starts.  Only cells whose own ball can reach it
are searched at all, so where vectors form clusters, most shards never meet most queries.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmart.llm.components import saved

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 128
MOST_CELLS = 256
SAMPLE_ROWS = 4096  # vectors that the centres of the cells are fitted on
NO_SCORE = -(1 << 63)


def scaled_integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def upper_bound(query: np.ndarray, length: float, centre: np.ndarray, radius: np.ndarray | float) -> np.ndarray | float:
    """The highest inner product of a query with anything in a ball, or in each of several."""
    # The last term covers rounding, so that nothing is left out by it.
    return centre @ query + length * radius * (1 + 1e-9) + 1e-6 * (1 + length)


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple[Ball, Ball] | None


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Halve the rows along the line between two far points until a ball has few rows, or only equal ones."""
    rows = np.arange(len(vectors)) if rows is None else rows
    points = vectors[rows]
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = float(distances.max())
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Ball(centre, radius, rows, None)
    far = points[distances.argmax()]
    other = points[np.linalg.norm(points - far, axis=1).argmax()]
    order = np.argsort(points @ (far - other), kind="stable")
    half = len(rows) // 2
    return Ball(centre, radius, rows, (build_tree(vectors, rows[order[:half]]), build_tree(vectors, rows[order[half:]])))


def search_tree(tree: Ball, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int, least: int) -> list[tuple[int, int]]:
    """The k best (score, id) with a score of at least ``least``, ties to the smaller id."""
    length = float(np.linalg.norm(query))

    def bound(ball: Ball) -> float:
        return float(upper_bound(query, length, ball.centre, ball.radius))

    best: list[tuple[int, int]] = []
    waiting = [(-bound(tree), 0, tree)]
    number = 0
    while waiting and -waiting[0][0] >= least:
        ball = heapq.heappop(waiting)[2]
        if ball.parts:
            for part in ball.parts:
                number += 1
                heapq.heappush(waiting, (-bound(part), number, part))
            continue
        scores = vectors[ball.rows] @ query
        good = np.flatnonzero((scores >= least) & (ids[ball.rows] != own_id))
        if len(good):
            found = zip(scores[good].astype(np.int64).tolist(), ids[ball.rows[good]].tolist())
            best = heapq.nsmallest(k, [*best, *found], key=lambda x: (-x[0], x[1]))
            if len(best) == k:
                least = max(least, best[-1][0])
    return best


def k_means(points: np.ndarray, k: int, steps: int = 4) -> np.ndarray:
    """``k`` centres among the points, started from points far from each other."""
    centres = points[:1]
    gaps = np.linalg.norm(points - centres[0], axis=1)
    while len(centres) < k:
        centres = np.vstack([centres, points[gaps.argmax()]])
        gaps = np.minimum(gaps, np.linalg.norm(points - centres[-1], axis=1))
    for _ in range(steps):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=k)[:, None]
        np.add.at(sums, nearest, points)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


class Cells:
    """Cells of neighbouring vectors, apart for each vector length; a length without centres has one cell around the origin."""

    def __init__(self, sample: list[list[int]], n_cells: int):
        by_length = defaultdict(list)
        for vector in sample:
            by_length[len(vector)].append(vector)
        self.centres, self.first, self.radii = {}, {}, {}
        number = 0
        for length, points in by_length.items():
            self.centres[length] = k_means(np.array(points, np.float64), max(1, n_cells * len(points) // len(sample)))
            self.first[length] = number
            number += len(self.centres[length])

    def _of_length(self, length: int) -> tuple[int, np.ndarray]:
        """The number of the first cell for vectors of a length, and the centres of all."""
        return self.first.get(length, -length), self.centres.get(length, np.zeros((1, length)))

    def place(self, vector: np.ndarray) -> tuple[int, float]:
        """The cell of a vector and its distance from the centre."""
        first, centres = self._of_length(len(vector))
        distances = np.linalg.norm(centres - vector, axis=1)
        nearest = int(distances.argmin())
        return first + nearest, float(distances[nearest])

    def worth_searching(self, query: np.ndarray, least: int) -> list[int]:
        """Cells that can hold a score of at least ``least``, those that the query points to most first."""
        first, centres = self._of_length(len(query))
        radii = np.array([self.radii.get(first + i, -1.0) for i in range(len(centres))])
        bounds = upper_bound(query, float(np.linalg.norm(query)), centres, radii)
        order = np.argsort(-(centres @ query), kind="stable")
        return [first + int(i) for i in order if radii[i] >= 0 and bounds[i] >= least]


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search every shard for the queries that are paired with it, a block at a time."""

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(stored) and len(asked):
            # Products of these integers are exact in doubles below 2^53.
            points = np.stack(stored["vector"].to_numpy()).astype(np.float64)
            ids = stored["vec_id"].to_numpy()
            tree = build_tree(points)
            for own_id, version, vector, least in zip(asked["vec_id"], asked["version"], asked["vector"], asked["least"]):
                found = search_tree(tree, points, ids, np.asarray(vector, np.float64), own_id, k, least)
                rows += [(own_id, version, vec_id, score) for score, vec_id in found]
        return pd.DataFrame(rows, columns=["query_id", "version", "vec_id", "score"]).astype("int64")

    queries = queries.select("cell", "shard", "block", "vec_id", "version", "vector", "least")
    task = ["cell", "shard", "block"]
    needed = vectors.select("cell", "shard", "vec_id", "vector").join(queries.select(task).distinct(), ["cell", "shard"])
    queries = queries.toDF(*queries.columns)  # new column identities, as both sides come from the same table
    return needed.groupBy(*task).cogroup(queries.groupBy(*task)).applyInPandas(search, "query_id long, version long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _in_cells(rows: DataFrame, n: int) -> tuple[DataFrame, Cells, DataFrame]:
    """The stored rows with their ``cell``, the cells, and a small table of how many shards and queries each has.

    The centres are fitted on a bounded sample.  They only decide how much can be skipped, never what is found.
    """
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // SAMPLE_ROWS))) == 0).select("vector").limit(SAMPLE_ROWS)
    cells = Cells([r.vector for r in sample.collect()], min(MOST_CELLS, math.ceil(n / SHARD_ROWS)))

    @F.pandas_udf("cell int, distance double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cells.place(v) for v in vectors], columns=["cell", "distance"])

    distinct = rows.groupBy("vec_id", "vector").agg(F.max("asks").alias("asks"))
    placed = saved(distinct.withColumn("place", place("vector")).select("vec_id", "vector", "asks", "place.*"), "vectors")
    sizes, before = [], 0
    found = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n"), F.count_if("asks").alias("asked"))
    for cell in found.orderBy("cell").collect():  # at most MOST_CELLS, and one for each rare vector length
        cells.radii[cell.cell] = cell.radius
        sizes.append((cell.cell, math.ceil(cell.n / SHARD_ROWS), cell.asked, before))
        before += cell.asked
    return placed, cells, F.broadcast(rows.sparkSession.createDataFrame(sizes, "cell int, shards int, asked long, before long"))


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are scaled to integers, so scores are exact; they must stay below 2^53.  Ties go to the smaller
    ``vec_id``.  A query never finds its own id.  Rows without an id, without a vector or with components
    that are not finite take no part, and vectors are only compared with others of the same length.

    Repeated rows count once, as queries and as neighbours.  If rows with different vectors share an id, each
    of them is searched for and found by itself, so such a query id has a ranking per vector.
    """
    rows = embeddings.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        scaled_integers(F.col("embedding"), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    placed, cells, sizes = _in_cells(rows, embeddings.count())

    @F.pandas_udf("array<int>")
    def worth_searching(queries: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([cells.worth_searching(np.asarray(q, np.float64), s) for q, s in zip(queries, least)], dtype=object)

    def in_shards(queries: DataFrame, chosen: Column) -> DataFrame:
        return queries.withColumn("cell", F.explode(chosen)).join(sizes, "cell").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))

    vectors = placed.join(sizes, "cell").withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), "shards").cast("int"))
    # Queries are numbered cell by cell, so that a block's queries are neighbours and need the same shards.
    number = F.col("before") + F.pmod(F.xxhash64("vec_id", "vector"), "asked")
    queries = placed.filter("asks").join(sizes, "cell").select("vec_id", "vector", F.xxhash64("vector").alias("version"), F.floor(number / BLOCK_ROWS).alias("block"))
    queries = queries.withColumn("home", worth_searching("vector", F.lit(NO_SCORE))[0])
    at_home = (F.col("cell") == F.col("home")) & (F.col("shard") == F.col("block") % F.col("shards"))

    first = in_shards(queries.withColumn("least", F.lit(NO_SCORE)), F.array("home")).filter(at_home)
    first = saved(_best(_search_shards(vectors, first, k), k), "first-shard")
    shared = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "version", F.col("score").alias("least"))
    informed = queries.join(shared, ["vec_id", "version"], "left").withColumn("least", F.coalesce("least", F.lit(NO_SCORE)))
    others = _search_shards(vectors, in_shards(informed, worth_searching("vector", "least")).filter(~at_home), k)
    return _best(first.drop("rank").unionByName(others), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
