"""A key holding a third of the rows is split across tasks, not funnelled into one."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetmart.operators.joins import left_join_spreading_hot_keys

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _tasks_for_key(df, key, value):
    return df.where(F.col(key) == value).select(F.spark_partition_id().alias("p")).distinct().count()


def test_hot_key_rows_reach_several_join_tasks(spark):
    previous = {k: spark.conf.get(k) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        fact = spark.range(0, 30000, 1, 6).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("k"), F.col("id")
        )
        dim = spark.range(0, 1000).select(F.col("id").alias("k"), F.concat(F.lit("name-"), F.col("id")).alias("name"))
        plain = fact.join(dim, "k", "left")
        spread = left_join_spreading_hot_keys(fact, dim, "k", splits=8)
        assert _tasks_for_key(plain, "k", 7) == 1
        assert _tasks_for_key(spread, "k", 7) >= 4
        assert spread.where(F.col("k") == 7).count() == fact.where(F.col("k") == 7).count()
        assert spread.where(F.col("name").isNull()).count() == 0
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
