"""A many-to-one left join that spreads hot keys over several tasks.

A sort-merge join sends every fact row of one key to one task.  When a key
holds a large share of the fact table (a counter customer, say), that task
does a large share of the whole join.  Spark's adaptive skew handling can
split such a partition only when both join inputs arrive through a shuffle;
a dimension that is already partitioned by the key (it was just
deduplicated on it) defeats it.  This join therefore splits hot keys itself:

1. Hot keys are found with Spark's frequent-items sketch (one pass over the
   key column, map-side counters, at most ``1 / support`` keys returned).
2. Each fact row of a hot key gets one of ``splits`` salt values, from a hash
   of the row; every other row gets salt 0.
3. Each dimension row of a hot key is repeated once per salt value; the
   others once.  Only the few hot dimension rows grow.
4. The inputs are joined on (key, salt).

The result equals a plain left join: every fact row meets exactly the
dimension rows of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# A key is hot when it may hold at least this share of the fact rows.
HOT_SHARE = 0.001
# Tasks a hot key's rows are spread over.
HOT_KEY_SPLITS = 64


def hot_keys(df: DataFrame, key: str, support: float = HOT_SHARE) -> list:
    """Keys that may hold at least ``support`` of the rows (a superset).

    The frequent-items sketch has no false negatives; a false positive only
    costs a few repeated dimension rows.  The list holds at most
    ``1 / support`` keys.
    """
    found = df.select(key).stat.freqItems([key], support).first()
    return [k for k in (found[0] if found else []) if k is not None]


def left_join_spreading_hot_keys(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    hot: list | None = None,
    splits: int = HOT_KEY_SPLITS,
) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` with hot keys split ``splits`` ways.

    ``hot`` lists the keys to split; by default they are detected on ``fact``
    with :func:`hot_keys`.  Output columns: ``key``, then the other fact
    columns, then the other dimension columns.
    """
    hot = hot_keys(fact, key) if hot is None else [k for k in hot if k is not None]
    fact_columns = [c for c in fact.columns if c != key]
    dim_columns = [c for c in dim.columns if c != key]
    if not hot:
        return fact.join(dim, key, "left").select(key, *fact_columns, *dim_columns)
    is_hot = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        SALT,
        F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(splits)))
        .otherwise(0)
        .cast("int"),
    )
    salted_dim = dim.withColumn(
        SALT,
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0)))),
    )
    joined = salted_fact.join(salted_dim, [key, SALT], "left")
    return joined.select(key, *fact_columns, *dim_columns)
