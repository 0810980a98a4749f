"""Ranked search for the documents that share the most telling words with each query text.

A document's score is the sum of its impacts: for each word of the query, how rare the word is among all documents, times
how often it occurs in this one for its length.  Documents are dealt into shards.  A shard lists each query word's documents
by descending impact, and is searched by the Best Position Algorithm:

* The lists are read from the top in parallel.  Each document met is scored in full by direct accesses to
  its other words, which also tell its positions in their lists.
* Up to its best position, every entry of a list has been seen.  What follows it bounds the score of all unseen documents,
  more tightly than the last entry read, as direct accesses see entries far below.
* The search stops when that bound lies strictly below the k-th best score, so that no tie is missed.

The k-th score is carried over from shard to shard within a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmart.llm.components import saved

SHARD_DOCUMENTS = 1 << 16
BLOCK_CHARACTERS = 1 << 23  # of query texts that are searched for together
FIRST_DEPTH = 64
TEXTS_AT_ONCE = 200
# Terms are runs of ASCII letters and digits and of all other characters; only A to Z are lower-cased.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(PLAIN).split()


@dataclass
class Query:
    number: int
    item_id: int | None
    terms: np.ndarray  # numbers of its distinct terms
    repeats: np.ndarray  # how often each occurs


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms in all, and the ``terms`` of the vocabulary in each document with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                sizes, terms, counts, ends = [], [], [], [0]
                for text in part.column(1).to_pylist():
                    found = terms_of(text)
                    sizes.append(len(found))
                    known = Counter(map(number_of, found))
                    known.pop(None, None)
                    terms += known.keys()
                    counts += known.values()
                    ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The documents of one shard by term and falling impact, and the terms of each document."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_documents: int, n_terms: int):
        table = pa.Table.from_batches(batches)
        self.doc_ids = table["doc_id"].to_numpy()
        lengths = pc.list_value_length(table["terms"]).to_numpy()
        self.first_term = np.concatenate([[0], np.cumsum(lengths)])  # where each document's terms begin
        self.terms = pc.list_flatten(table["terms"]).to_numpy()
        counts = pc.list_flatten(table["counts"]).to_numpy().astype(np.int64)
        documents = np.repeat(np.arange(len(lengths)), lengths)
        length_norm = 75 + 25 * table["n"].to_numpy() * n_documents // n_terms
        self.impacts = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length_norm[documents]))
        order = np.lexsort((-self.impacts, self.terms))
        self.first_entry = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))  # where each term's list begins
        self.listed, self.listed_impacts = documents[order], self.impacts[order]
        self.entry_of = np.empty_like(order)
        self.entry_of[order] = np.arange(len(order))
        self.repeats = np.zeros(len(weights), np.int64)
        self.seen = np.zeros(len(order), bool)
        self.scored = np.zeros(len(lengths), bool)

    def _score(self, documents: np.ndarray) -> np.ndarray:
        """Full scores by direct accesses; marks the entries of the documents as seen."""
        starts = self.first_term[documents]
        lengths = self.first_term[documents + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        repeats = self.repeats[self.terms[places]]
        self.seen[self.entry_of[places[repeats > 0]]] = True
        self.scored[documents] = True
        return np.add.reduceat(repeats * self.impacts[places], ends - lengths)

    def _best_position(self, at: int, end: int) -> int:
        """The first entry from ``at`` on that has not been seen."""
        while at < end:
            part = self.seen[at : min(end, at + 1024)]
            if not part.all():
                return at + int(part.argmin())
            at += len(part)
        return end

    def search(self, query: Query, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, document ids) of this shard and of ``best``, ties to the smaller id."""
        self.repeats[query.terms] = query.repeats
        self.seen[:] = False
        self.scored[:] = False
        starts, ends = self.first_entry[query.terms], self.first_entry[query.terms + 1]
        positions, depth, step = starts.copy(), 0, FIRST_DEPTH
        while True:
            read = [self.listed[s + depth : min(s + depth + step, e)] for s, e in zip(starts, ends) if s + depth < e]
            met = np.unique(np.concatenate(read)) if read else np.empty(0, np.int64)
            met = met[~self.scored[met]]
            if len(met):
                scores = self._score(met)
                good = scores >= (best[0][-1] if len(best[0]) == k else 1)
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.doc_ids[met[good]]])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
            positions = np.array([self._best_position(p, e) for p, e in zip(positions.tolist(), ends.tolist())], np.int64)
            unread = positions < ends
            bound = int((query.repeats[unread] * self.listed_impacts[positions[unread]]).sum())
            if not bound or (len(best[0]) == k and bound < best[0][-1]):
                break
            depth, step = depth + step, step * 2
        self.repeats[query.terms] = 0
        return best


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= SHARD_DOCUMENTS:
            yield waiting
            waiting = []
    if any(b.num_rows for b in waiting):
        yield waiting


def _numbered(items: list, vocabulary: dict[bytes, int]) -> list[Query]:
    queries = []
    for number, item in enumerate(items):
        counts = Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(bytes(item.text)))
        queries.append(Query(number, item.item_id, np.array([*counts], np.int64), np.array([*counts.values()], np.int64)))
    return queries


def _search_block(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for one block of query texts."""
    vocabulary: dict[bytes, int] = {}
    queries = _numbered(items, vocabulary)
    counted = saved(count_terms(documents, vocabulary), "term-counts")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the queries' words
        weights[row.term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * row["count"] + 1)))
    shared = documents.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for shard in _shards(batches):
            lists = ImpactLists(shard, weights, n_documents, max(n_terms, 1))
            best = [lists.search(q, k, b) for q, b in zip(queries, best)]
        for query, (scores, ids) in zip(queries, best):
            n = len(ids)
            columns = [pa.array([query.number] * n, pa.int32()), pa.array([query.item_id] * n, pa.int64()), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["number", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(search, "number int, item_id long, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has the columns ``item_id`` and ``text``.  Equal scores are ranked by ``doc_id``.  Null texts and texts
    without terms neither find nor are found.  Documents without an id take no part; repeated ones each take a place.
    Repeated queries count once; different texts that share an ``item_id`` have a ranking each.

    Query texts are searched for in blocks of about :data:`BLOCK_CHARACTERS` characters, each in its own pass over the documents.
    """
    asked = queries.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    characters = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(characters / BLOCK_CHARACTERS))
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return reduce(DataFrame.union, [_search_block(documents, asked.filter(part == b).collect(), k) for b in range(blocks)])
