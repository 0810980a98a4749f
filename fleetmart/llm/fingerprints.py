"""Document fingerprints by winnowing, in Spark expressions only.

A text is cut into pieces: its words, those with more than ``PIECE`` characters in several parts.  Every ``GRAM`` neighbouring
pieces combine into one rolling hash, and in each window of ``WINDOW`` such hashes the smallest is chosen, the rightmost one
where several are equal.  Two texts that share ``GRAM + WINDOW - 1`` pieces in a row therefore always share a chosen hash, and
its positions tell where.  The first windows begin before the text and the last one ends after it, so its first and last hashes are
always chosen: two texts with the same first piece share one, and very short texts that differ are told apart.  The rule is
the same for texts of every length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 3
PIECE = 4
# From U+0E00 on lie the scripts that are mostly written without spaces; each of their characters is a piece.
PIECES = r"[^\s\x{E00}-\x{10FFFF}]{1,%d}|[\x{E00}-\x{10FFFF}&&\S]" % PIECE
PRIME = (1 << 31) - 1
BASE = 1_000_003


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _grams(pieces: Column) -> Column:
    """The hash that ends at each piece above its negated position, so that the smallest number is the rightmost smallest hash."""

    def at(piece: Column, i: Column) -> Column:
        # Before the text lie empty pieces.
        hashed = F.coalesce(F.get(pieces, i - GRAM + 1), F.lit(0))
        for j in range(GRAM - 2, 0, -1):
            hashed = (hashed * BASE + F.coalesce(F.get(pieces, i - j), F.lit(0))) % PRIME
        return F.shiftleft((hashed * BASE + piece) % PRIME, 32) + (PRIME - i)

    return F.transform(pieces, at)


def _chosen(grams: Column) -> Column:
    windows = F.transform(grams, lambda gram, i: F.least(gram, *[F.get(grams, i - j) for j in range(1, WINDOW)]))
    return F.array_distinct(F.concat(windows, F.slice(grams, -1, 1)))


def winnow(text: Column) -> Column:
    """Chosen hashes of a text in order of position, each with the position in its lower half.

    Case and the amount of white space do not matter.  Null texts and texts without words have none.
    """
    pieces = F.regexp_extract_all(F.lower(text), F.lit(PIECES), F.lit(0))
    hashes = F.transform(pieces, lambda piece: F.pmod(F.xxhash64(piece), F.lit(PRIME)))
    return _with(F.coalesce(hashes, F.array().cast("array<bigint>")), lambda h: _with(_grams(h), _chosen))


def hash_values(chosen: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(chosen, lambda x: F.shiftright(x, 32)))


def positions(chosen: Column) -> Column:
    """``hash`` and ``position`` (number of the last piece in it) of each chosen hash."""
    return F.transform(
        chosen,
        lambda x: F.struct(F.shiftright(x, 32).alias("hash"), (PRIME - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int").alias("position")),
    )


def digest(values: Column) -> Column:
    """16 hexadecimal digits that are equal for equal sets of hashes."""
    return F.lpad(F.lower(F.hex(F.xxhash64(F.sort_array(values)))), 16, "0")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes among all hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return _with(shared, lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(n / (F.size(a) + F.size(b) - n)))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``chosen`` hashes with their positions, for every row of ``documents``."""
    return documents.select("doc_id", positions(winnow(F.col("text"))).alias("chosen"))


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Adds each text column's set of hashes as ``<column>_hashes``, and ``near_<column>`` for ``others``: their likeness to ``text``."""
    hashed = rows.withColumns({f"{c}_hashes": hash_values(winnow(F.col(c))) for c in (text, *others)})
    return hashed.withColumns({f"near_{c}": likeness(F.col(f"{text}_hashes"), F.col(f"{c}_hashes")) for c in others})
