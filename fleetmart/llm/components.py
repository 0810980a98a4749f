"""Connected components of a large graph, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.session import new_workspace


def saved(rows: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    Later steps start from the stored table, so losing an executor never
    repeats the work behind it.  Without ``compression``, the session's is used.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells rows with different texts apart where ids are missing or repeated; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def component_of_nodes(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``) can reach.

    Returns ``node`` and ``root`` for every node that can reach a smaller one.
    Large-star and small-star steps alternate: every node's neighbours are linked
    to the smallest of them, until only stars around the roots are left.  A step
    keeps one link per neighbour, so the graph never grows.
    """
    links = saved(_downwards(links), "links")
    before = None
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lowest"))
    larger = links.select(F.col("b").alias("node"), F.col("a").alias("larger"))
    return _downwards(
        larger.join(lowest, "node", "left")
        .select(F.col("larger").alias("a"), F.coalesce("lowest", "node").alias("b"))
        .union(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("lowest"))
    return _downwards(
        links.join(lowest, "a")
        .select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        .union(lowest.select("a", F.col("lowest").alias("b")))
    )
