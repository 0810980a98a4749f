"""Keep one row per key, chosen by an explicit order.

The survivor of each key is the row that sorts first by the given columns,
ascending, NULLs last.  All NULL keys form one group.

The choice is written as ``row_number() = 1`` over the key.  Spark plans it
as a group limit applied twice: partially in every map task before the
shuffle, and finally after it.  A key holding a third of all rows therefore
reaches the reducer as at most one row per map task, not as one giant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct key: the row that sorts first by ``order``.

    ``order`` defaults to all non-key, non-payload columns in table order.
    ``payload`` columns (such as a row id) break ties between otherwise
    identical rows.  The output has the input's columns in the input's order.
    """
    if order is None:
        order = [c for c in df.columns if c not in keys and c not in payload]
    ranking = [F.col(c).asc_nulls_last() for c in [*order, *payload]]
    window = Window.partitionBy(*keys).orderBy(*ranking)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Tag each row with an id unique within this DataFrame.

    The id comes from the partition index and the position within the
    partition, so rescanning the same files gives the same ids; it lets a job
    tell apart rows that are otherwise identical without grouping them.  Tag
    a table or file read, not the output of a shuffle: row order inside a
    shuffle partition may change when a task is recomputed.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
