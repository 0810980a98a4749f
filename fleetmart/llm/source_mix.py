"""Mix the sources of a corpus to target weights, counted in words.

Each source gets a budget of words by its weight.  A source that is too small
repeats its documents, at most ``most_repeats`` times; what it cannot use goes to the
others by weight.  Within a source, documents are sorted by a random but repeatable
hash and taken until the running total of their words reaches the budget, so the last
document can be taken in part.

The running total has two levels: totals of :data:`RANGES` ranges of hash values, then
the documents within one range.  So even a source that holds most of the corpus is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetmart.llm.components import text_key

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources take turns in ``weights``, ordered by code point with null last.  Together the
    targets equal all words.  Sources are sorted by how soon they reach their limit; the
    first ones that would exceed it get exactly the limit, and the rest share what is left.
    The windows here run over sources, not documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * most_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.withColumn("share", left / open_weight)
    # The first source below its limit fixes the share of a weight unit for all that follow.
    fits = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    unit = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(unit * F.col("weight"), F.col("limit")).cast("double")
    return shared.select("source", "source_size", F.least(target, F.col("limit").cast("double")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every row of ``documents``.

    ``taken`` counts the words that the mix takes from the row, repeats included.  Rows without
    a source form a source of their own.  Rows that repeat an id count separately.
    """
    return _taken(documents, weights, most_repeats).drop("text_key")


def _taken(documents: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """The columns of :func:`mix_sources` and the ``text_key`` of each row."""
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        text_key(F.col("text")).alias("text_key"),
    )
    # Rows without an id are placed by their text, or they would all lie in one range.
    rows = rows.withColumn("key", F.when(F.isnull("doc_id"), F.xxhash64("text_key", F.lit("mix"))).otherwise(F.xxhash64("doc_id", F.lit("mix"))))
    rows = rows.withColumn("range", F.floor(F.col("key") / 2.0**64 * RANGES).cast("int"))
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_repeats)
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    ranges = ranges.select("r.source", "range", "range_start", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.range") == F.col("r.range"))
    joined = placed.alias("d").join(ranges.alias("r"), same)
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"), "text_key")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix as documents: each one as often as it is taken, with all its columns.

    Documents stay whole: the one at a source's cut is kept if at least half of it is taken.
    Rows are told apart by id, source and text; rows equal in all three are repeated equally often.
    """
    taken = _taken(documents, weights, most_repeats)
    copies = taken.groupBy("doc_id", "source", "text_key").agg(F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("copies"))
    copies = copies.filter("copies > 0").toDF("taken_id", "taken_source", "taken_key", "copies")
    whole = documents.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("key"))  # keeps the documents' own column names apart
    same = F.col("document.doc_id").eqNullSafe(F.col("taken_id")) & F.col("document.source").eqNullSafe(F.col("taken_source"))
    matched = whole.join(copies, same & (F.col("key") == F.col("taken_key")))
    return matched.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
