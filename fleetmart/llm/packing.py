"""Pack tokenized documents into training sequences with almost no padding.

Every task tokenizes its own documents.  Full sequences are cut off a document
first; what is left of it waits until :data:`PIECES_AT_ONCE` pieces are there.  Those are
packed by minimum bin slack: for each sequence, dynamic programming over a bitset finds the
set of piece lengths whose sum comes closest to the capacity, and backtracking tells
how many pieces of each length it takes.  Where a gap remains, the next piece is cut to
fill it.  The last tokens of a task go to sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES_AT_ONCE = 10_000
TEXTS_AT_ONCE = 200
WINDOW = 64  # pieces that a sequence is chosen from
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(definition: str):
    """Encoder for a byte-level BPE vocabulary in the JSON form of the tokenizers library.

    The ids are those of that library without added special tokens, several times as fast.
    """
    import tiktoken

    parts = json.loads(definition)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    # Vocabulary files write bytes that are not printable as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(letters[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity``.

    Bit s of a set is 1 if some pieces sum up to s.  Lengths enter one after the other, each
    as often as it is there; the sets before each step show on the way back what was taken.
    """
    reachable, steps = 1, []
    whole = (1 << (capacity + 1)) - 1
    for length, n in counts.items():
        steps.append((length, reachable))
        part, many = 1, min(n, capacity // length)
        while many:
            use = min(part, many)
            reachable |= (reachable << (length * use)) & whole
            many -= use
            part *= 2
        if reachable >> capacity:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total -= length
            n += 1
        if n:
            taken[length] = n
    return taken


class _Sequences:
    """Collects output rows and numbers the sequences of one task."""

    def __init__(self, first_id: int):
        self.next_id, self.rows = first_id, []

    def add(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            crc = zlib.crc32(np.asarray(ids, "<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def flush(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
    doc_id, start, ids, doc_tokens = piece
    return (doc_id, start, ids[:length], doc_tokens), (doc_id, start + length, ids[length:], doc_tokens)


def pack(pieces: list[tuple], capacity: int, into: _Sequences) -> list[tuple]:
    """Fill sequences while there is enough to fill one; returns the pieces left over."""
    waiting = sorted(pieces, key=lambda p: (-len(p[2]), p[0] is None, p[0] or 0, p[1]))
    by_length: dict[int, list[tuple]] = defaultdict(list)
    # A window of long and short pieces; the longest always goes, so none waits forever.
    total, high, low = sum(len(p[2]) for p in waiting), 0, len(waiting) - 1
    inside = 0
    while total >= capacity:
        while inside < WINDOW and high <= low:
            for at in {high, low}:
                by_length[len(waiting[at][2])].append(waiting[at])
                inside += 1
            high, low = high + 1, low - 1
        first = by_length[max(by_length)].pop()
        chosen, room = [first], capacity - len(first[2])
        inside -= 1
        _forget_empty(by_length)
        for length, n in closest_fill({k: len(v) for k, v in sorted(by_length.items(), reverse=True)}, room).items():
            for _ in range(n):
                chosen.append(by_length[length].pop())
            room -= length * n
            inside -= n
        _forget_empty(by_length)
        while room:
            if not by_length:
                by_length[len(waiting[high][2])].append(waiting[high])
                high, inside = high + 1, inside + 1
            piece = by_length[max(by_length)].pop()
            inside -= 1
            head, tail = _cut(piece, min(room, len(piece[2])))
            chosen.append(head)
            room -= len(head[2])
            if len(tail[2]):
                by_length[len(tail[2])].append(tail)
                inside += 1
            _forget_empty(by_length)
        into.add(chosen)
        total -= capacity
    return [p for group in by_length.values() for p in group] + waiting[high : low + 1]


def _forget_empty(by_length: dict[int, list[tuple]]) -> None:
    for length in [k for k, v in by_length.items() if not v]:
        del by_length[length]


def _pack_rest(pieces: list[tuple], into: _Sequences) -> None:
    """Put less than one sequence's tokens into sequences whose lengths are powers of two."""
    left = sum(len(p[2]) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        chosen = []
        while room:
            head, tail = _cut(pieces.pop(), room)
            chosen.append(head)
            room -= len(head[2])
            if len(tail[2]):
                pieces.append(tail)
        into.add(chosen)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Where every token of every document lies: one row per piece of a document.

    A document is its token ids followed by ``end_id``; a null or empty text is that id alone.
    Columns: ``doc_id``; ``start``, the number of the document's ids before the piece; ``length``;
    ``ids_crc32`` over the piece's ids as little-endian 32-bit numbers; ``doc_tokens``, the
    document's ids in all; ``sequence_id``; and ``offset``, the piece's place in its sequence.
    Rows that repeat an id are packed separately.  ``tokenizer_file`` is read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition.value)
        sequences = _Sequences(TaskContext.get().partitionId() << 40)
        waiting: list[tuple] = []
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], np.uint32)
                    full = len(ids) - len(ids) % capacity
                    for start in range(0, full, capacity):
                        sequences.add([(doc_id, start, ids[start : start + capacity], len(ids))])
                    if full < len(ids):
                        waiting.append((doc_id, full, ids[full:].copy(), len(ids)))
                if len(waiting) >= PIECES_AT_ONCE:
                    waiting = pack(waiting, capacity, sequences)
                yield sequences.flush()
        _pack_rest(pack(waiting, capacity, sequences), sequences)
        yield sequences.flush()

    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, SCHEMA)
