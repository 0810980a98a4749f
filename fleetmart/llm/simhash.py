"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits, each the majority vote of the text's shingle hashes.
Two fingerprints are linked when at most ``max_bits`` bits differ, and linked
documents form a group.

Pairs are found by pigeonring filtering.  The bits form a ring of
``max_bits + 1`` segments.  If at most ``max_bits`` bits differ, then from some
segment on the first segment has no difference, the first two have at most one, the
first three at most two, and so on around the ring.  The first three conditions
become exact join keys (:func:`chain_masks`): the first segment must match, one half
of the second, and one of the parts that are left of the second and third.  The whole
chain is checked before the full distance.

Equal fingerprints are merged before the search, so a text copied a million times is
one row in it.  Within a key, linked fingerprints are reduced to one link
each, never to all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.components import component_of_nodes, saved, text_key

BITS = 64
TEXTS_AT_ONCE = 200
MOST_PAIRS_HELD = 1 << 20
MOST_COMPARED = 512  # fingerprints of one key


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: XXH64 (seed 42) of its lower-cased word shingles.

    Words are what lies between ASCII white space.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle_words - 1 :] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    starts = np.concatenate([[0], ends])[: len(last)]
    hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int, with_text_key: bool = False) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a signed long) of every document, and its ``text_key`` if asked for."""
    keys = [text_key(F.col("text")).alias("text_key")] if with_text_key else []
    names = ["doc_id", "simhash", "text_key"][: 2 + len(keys)]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                found += [fingerprint(t, shingle_words) for t in batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits, *batch.columns[2:]], names)

    schema = "doc_id long, simhash long" + ", text_key string" * len(keys)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keys).mapInArrow(compute, schema)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and end of each segment of the ring."""
    bounds = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return list(zip(bounds, bounds[1:]))


def _mask(first: int, end: int) -> int:
    return (1 << end) - (1 << first)


def chain_masks(max_bits: int) -> list[int]:
    """Bit masks of which at least one covers no difference of any linked pair."""
    ring = segments(max_bits)
    masks = set()
    for i in range(len(ring)):
        (a, b), (c, d) = ring[(i + 1) % len(ring)], ring[(i + 2) % len(ring)]
        halves = [_mask(a, (a + b) // 2), _mask((a + b) // 2, b)]
        third = [_mask(c, (c + d) // 2), _mask((c + d) // 2, d)]
        for match, other in (halves, halves[::-1]):
            masks |= {_mask(*ring[i]) | match | rest for rest in (other, *third)}
    return sorted(masks)


def _linked(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs pass the whole chain and then the full distance."""
    apart = x ^ y
    near = np.zeros(len(apart), bool)
    counts = [np.bitwise_count(apart & np.uint64(_mask(*s))) for s in segments(max_bits)]
    for i in range(len(counts)):
        chain, total = np.ones(len(apart), bool), np.zeros(len(apart), np.uint8)
        for length in range(len(counts)):
            total = total + counts[(i + length) % len(counts)]
            chain &= total <= length
        near |= chain
    near[near] = np.bitwise_count(apart[near]) <= max_bits
    return near


class _Forest:
    """Links between the rows of one array, kept as one link per row."""

    def __init__(self, size: int):
        self.low = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self._roots(a), self._roots(b)
            differ = x != y
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.low, np.maximum(x, y), np.minimum(x, y))

    def _roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.low[rows]
        while (self.low[found] != found).any():
            found = self.low[found]
        self.low[rows] = found
        return found

    def connected(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether all rows of each group belong together already; a group begins at each of ``starts``."""
        roots = self._roots(rows)
        return np.minimum.reduceat(roots, starts) == np.maximum.reduceat(roots, starts)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self.low != np.arange(len(self.low)))
        return rows, self.low[rows]


def _links_within_keys(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link per fingerprint that is near another with the same key; rows come sorted by key.

    The fingerprints of a frequent key get a further key first: the bits in which they vary at all are cut
    into ``max_bits + 1`` parts, and near ones agree in one of these.  So the work does not grow with the square of a key's rows.
    """
    forest = _Forest(len(keys))
    waiting = [(keys, np.arange(len(keys)))]
    while waiting:
        keys, rows = waiting.pop()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        few = np.repeat((sizes <= MOST_COMPARED) & ~forest.connected(rows, starts), sizes)
        _compare_within_keys(keys[few], rows[few], bits, max_bits, forest)
        for start, size in zip(starts[sizes > MOST_COMPARED].tolist(), sizes[sizes > MOST_COMPARED].tolist()):
            group = rows[start : start + size]
            _link_to_centre(group, bits, max_bits, forest)
            if forest.connected(group, np.array([0]))[0]:
                continue
            values = bits[group]
            varying = int(np.bitwise_or.reduce(values ^ values[0]))
            places = [i for i in range(BITS) if varying >> i & 1]
            for part in np.array_split(places, max_bits + 1):
                further = values & np.uint64(sum(1 << int(i) for i in part))
                order = np.argsort(further, kind="stable")
                waiting.append((further[order], group[order]))
    a, b = forest.links()
    return bits[a], bits[b]


def _link_to_centre(group: np.ndarray, bits: np.ndarray, max_bits: int, forest: _Forest) -> None:
    """Link the fingerprint closest to the majority of all to those near it, which connects most of a dense group at once."""
    values = bits[group]
    votes = [np.count_nonzero(values >> np.uint64(i) & np.uint64(1)) * 2 > len(values) for i in range(BITS)]
    majority = np.uint64(sum(1 << i for i, vote in enumerate(votes) if vote))
    centre = int(np.bitwise_count(values ^ majority).argmin())
    near = group[np.bitwise_count(values ^ values[centre]) <= max_bits]
    forest.add(near, np.full(len(near), group[centre]))


def _compare_within_keys(keys: np.ndarray, rows: np.ndarray, bits: np.ndarray, max_bits: int, forest: _Forest) -> None:
    """Link all near fingerprints with the same key, comparing each with those 1, 2, ... places further on."""
    at, step = np.arange(len(keys)), 1
    while True:
        at = at[: np.searchsorted(at, len(keys) - step)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        for i in range(0, len(at), MOST_PAIRS_HELD):
            x, y = rows[at[i : i + MOST_PAIRS_HELD]], rows[at[i : i + MOST_PAIRS_HELD] + step]
            near = _linked(bits[x], bits[y], max_bits)
            forest.add(x[near], y[near])
        step += 1


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values within ``max_bits`` of each other."""
    masks = chain_masks(max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = distinct.select(
        "simhash",
        F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "part"),
    ).select(F.xxhash64("mask", "part").alias("key"), "simhash")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of a key can lie in several batches, so the last key waits for the next batch.
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def found(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys, bits = (np.concatenate(x) for x in zip(*parts))
            a, b = _links_within_keys(keys, bits.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, bits = (np.array(batch.column(i)) for i in range(2))
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[0][0][0] != keys[0]):
                yield found([*waiting, (keys[:last], bits[:last])])
                waiting = []
            waiting.append((keys[last:], bits[last:]))
        if waiting:
            yield found(waiting)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def _with_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Adds ``root``, the same for all ``simhash`` values of a group."""
    if max_bits < 2:
        raise ValueError("max_bits must be at least 2")
    members = component_of_nodes(near_links(distinct, max_bits)).withColumnRenamed("node", "simhash")
    return distinct.join(members, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` of all documents that can be reached
    over links, the document itself included; null if none of them has an id.  Null and
    empty texts share fingerprint 0 and are linked like any other.  Repeated rows
    stay repeated.  ``max_bits`` must be at least 2.
    """
    rows = saved(fingerprints(documents, shingle_words), "simhash")
    distinct = saved(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    rooted = _with_roots(distinct, max_bits)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that both sides of the last join are read anew and Spark can split the rows of a frequent fingerprint.
    groups = saved(rooted.join(lowest, "root").select("simhash", "component_id"), "simhash-groups")
    return rows.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def hex_digits(simhash: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(simhash)), 16, "0")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Rows without an id come after all others.  Among rows with the same id or none, a hash of the text decides,
    so different texts that share an id are separate documents.
    """
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    rows = fingerprints(documents, shingle_words, with_text_key=True)
    distinct = saved(rows.groupBy("simhash").agg(F.min(key).alias("first")), "simhash-distinct")
    kept = _with_roots(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key"))
    chosen = whole.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    return chosen.dropDuplicates(["id", "key"]).select("document.*")
