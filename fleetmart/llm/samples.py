"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: list[str], rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every non-null label, or all if there are fewer.

    A row is kept when the hash of its ``key`` columns falls below its label's
    share, so the choice is the same on every run and needs no shuffle of the
    rows.  Only one count per label reaches the driver.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled
    share: Column | None = None
    for row in counts:
        limit = F.lit(int(HASH_STEPS * min(1.0, rows_per_label / row["count"])))
        matches = F.col(label) == F.lit(row[label])
        share = F.when(matches, limit) if share is None else share.when(matches, limit)
    return labelled.filter(F.pmod(F.xxhash64(*key), F.lit(HASH_STEPS)) < share)
