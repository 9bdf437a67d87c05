"""The core listens as a star schema: a fact table and its dimensions, for reporting tools.

A dimension key is a digest of the values it stands for. So a key never
changes, later days need no look-up of earlier keys, and the fact table is
written without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans.common import listen_core
from eventmart.sources.core import replace_partitions
from eventmart.sources.tables import workspace

FACTS = "listens"
# Dimension tables: the key column and the columns whose values it stands for.
DIMENSIONS = {
    "artists": ("artist_key", ["artist"]),
    "songs": ("song_key", ["artist", "song"]),
    "accounts": ("account_key", ["username"]),
    "places": ("place_key", ["state", "city"]),
}
# Last day of the first of the two loads that the size report makes.
FIRST_LOAD_UNTIL = dt.date(2026, 2, 10)


def value_key(columns: list[str]) -> Column:
    """128-bit digest of the values as stored; NULL is a value of its own."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def add_days(spark: SparkSession, core: DataFrame, root: str) -> None:
    """Add the days of ``core`` to the star schema under ``root``, which is created by the first call.

    Days already there are replaced, and known dimension rows are left as
    they are, so a load that failed midway can simply be repeated.
    Dimensions are written first: no fact ever lacks its dimension row.
    """
    for name, (key, columns) in DIMENSIONS.items():
        rows = core.select(*columns).distinct().select(value_key(columns).alias(key), *columns)
        path = f"{root}/{name}"
        # Creates a missing table and leaves an existing one as it is.
        spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)
        known = spark.read.schema(rows.schema).parquet(path)
        rows.join(known, key, "left_anti").write.mode("append").parquet(path)
    keys = {key: value_key(columns) for key, columns in DIMENSIONS.values()}
    described = {c for _, columns in DIMENSIONS.values() for c in columns}
    replace_partitions(core.withColumns(keys).drop(*described), f"{root}/{FACTS}")


def facts_without_dimension(spark: SparkSession, root: str) -> dict[str, int]:
    """Per dimension, how many of the fact table's distinct keys have no row there."""
    facts = spark.read.parquet(f"{root}/{FACTS}")
    return {name: facts.select(key).distinct().join(spark.read.parquet(f"{root}/{name}"), key, "left_anti").count()
            for name, (key, _) in DIMENSIONS.items()}


def joined_listens(spark: SparkSession, root: str) -> DataFrame:
    """The fact table joined to its dimensions: the core listens again."""
    rows = spark.read.parquet(f"{root}/{FACTS}")
    for name, (key, columns) in DIMENSIONS.items():
        dimension = spark.read.parquet(f"{root}/{name}")
        rows = rows.join(dimension.select(key, *[c for c in columns if c not in rows.columns]), key).drop(key)
    return rows


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table of the star schema."""
    sizes = None
    for name in (FACTS, *DIMENSIONS):
        size = spark.read.parquet(f"{root}/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def star_schema_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Build the star schema in two loads and report the size of each table after both."""
    core, root = listen_core(spark, tables), workspace(spark, "star")
    add_days(spark, core.where(F.col("t_date") <= F.lit(FIRST_LOAD_UNTIL)), root)
    first = spark.createDataFrame(table_sizes(spark, root).collect(), "table_name string, rows_first long")
    add_days(spark, core.where(F.col("t_date") > F.lit(FIRST_LOAD_UNTIL)), root)
    if any(missing := facts_without_dimension(spark, root).values()):
        raise RuntimeError(f"{sum(missing)} keys of the fact table have no dimension row")
    return first.join(table_sizes(spark, root).withColumnRenamed("rows", "rows_final"), "table_name")
