"""Number of tokens in every text, without tokenizing each text anew.

A byte-level tokenizer never merges across a space that begins a word.  So a text is cut before
each such space, and its count is the sum over these pre-tokens.  Each is looked up in two tiers: a broadcast table of the
corpus's frequent pre-tokens, then what the worker has encoded before.  Only the rest is encoded.

The table comes from all texts: every task counts its own pre-tokens and keeps the most frequent ones, and these
short lists are merged in a tree.  No pre-token is shuffled.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.packing import byte_encoder

# Python's white space includes all that the tokenizer treats as such, so no cut falls inside a run of it.
WORD_START = re.compile(r" (?=\S)")
LONGEST_KEPT = 64  # characters; longer pre-tokens hardly ever repeat
MOST_HELD = 1 << 18  # pre-tokens that a worker remembers or counts at a time
TEXTS_AT_ONCE = 200


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield part, part.column(column).to_pylist()


def most_frequent(counts: Counter, size: int) -> Counter:
    """The ``size`` highest counts, ties by code point."""
    if len(counts) <= size:
        return counts
    return Counter(dict(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:size]))


def frequent_pretokens(documents: DataFrame, size: int) -> list[str]:
    """Up to ``size`` of the most frequent pre-tokens of all texts, without their leading space.

    A task that meets more than :data:`MOST_HELD` different ones forgets the rarest, so memory is bounded and
    a count can be slightly low.  That can only change which ones are listed, never a text's number of tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in _texts(batches, 0):
            for text in texts:
                counts.update(WORD_START.split(text or "")[1:])
            if len(counts) > MOST_HELD:
                counts = most_frequent(counts, MOST_HELD // 2)
        short = Counter({word: n for word, n in counts.items() if len(word) <= LONGEST_KEPT})
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(most_frequent(short, size))])], ["counts"])

    def merged(a: Counter, b: Counter) -> Counter:
        return most_frequent(a + b, size)

    summaries = documents.select("text").mapInArrow(count, "counts binary").rdd
    return sorted(summaries.treeAggregate(Counter(), lambda a, row: merged(a, pickle.loads(row.counts)), merged, depth=3))


class _Lengths(dict):
    """Tokens of each pre-token: the frequent ones, and those that this worker has encoded."""

    def __init__(self, frequent: dict[str, int], tokens_of: Callable[[str], int]):
        super().__init__(frequent)
        self.frequent, self.tokens_of = frequent, tokens_of

    def __missing__(self, word: str) -> int:
        n = self.tokens_of(" " + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= MOST_HELD + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512, table_size: int = 1 << 15) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    The counts are those of the tokenizers library for a byte-level BPE vocabulary, without added special
    tokens; a special token's string inside a text counts as that token.  Null and empty texts have none.
    Repeated rows stay repeated.  The broadcast table has at most ``table_size`` entries of at most
    :data:`LONGEST_KEPT` characters.  ``tokenizer_file`` is read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder = byte_encoder(definition)
    table = {w: len(encoder.encode(" " + w, allowed_special="all")) for w in frequent_pretokens(documents, table_size)}
    shared = documents.sparkSession.sparkContext.broadcast((definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table = shared.value
        encoder = byte_encoder(definition)

        def tokens_of(text: str) -> int:
            return len(encoder.encode(text, allowed_special="all"))

        lengths = _Lengths(table, tokens_of)

        def tokens_in(text: str) -> int:
            # A special token splits the text first, and with it the white space before it.
            if any(special in text for special in encoder.special_tokens_set):
                return tokens_of(text)
            first, *words = WORD_START.split(text)
            return tokens_of(first) + sum(map(lengths.__getitem__, words))

        for part, texts in _texts(batches, 2):
            found = pa.array([tokens_in(t) if t else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), n_bytes, "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
