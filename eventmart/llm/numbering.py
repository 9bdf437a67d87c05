"""Numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, key: str, order: list[str], name: str = "number") -> DataFrame:
    """All columns of ``df`` with ``name``: 0, 1, 2, ... inside each non-null ``key``, in an order shuffled by hash.

    A group is spread over as many shards as the session has shuffle
    partitions, each shard numbers its own rows, and the shards' counts give
    where each begins. So one key may hold any share of the rows. The order
    depends only on the values of ``order``; equal ones are numbered in any order.
    """
    shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(*order), F.lit(shards)))
    inside = Window.partitionBy(key, "_shard").orderBy(*order)
    before = Window.partitionBy(key).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sharded.groupBy(key, "_shard").count()
              .select(key, "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    ranked = sharded.withColumn(name, F.row_number().over(inside).cast("long") - 1)
    return ranked.join(starts, [key, "_shard"]).select(*df.columns, (F.col(name) + F.col("_start")).alias(name))
