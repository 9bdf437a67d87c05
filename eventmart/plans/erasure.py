"""Erasing all rows of accounts that cancelled, as privacy rules require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.plans.common import stored
from eventmart.session import ensure_utc
from eventmart.sources.core import CoreTable, empty_partition
from eventmart.sources.stage import read_stage
from eventmart.topics import CORE_PARTITION, PAGE_VIEWS, STAGE_PARTITIONS, TOPICS

CANCELLATION_PAGE = "Cancellation Confirmation"


def cancelled_accounts(page_views: DataFrame) -> DataFrame:
    """``account``: the id, as text, of every account with a page view that confirms its cancellation."""
    cancelled = page_views.where((F.col("page") == CANCELLATION_PAGE) & F.col("userId").isNotNull())
    return cancelled.select(F.col("userId").cast("string").alias("account")).distinct()


def account_of_username(username: str = "username") -> Column:
    """The account id at the end of a core user name, or the whole name when it has no ``_``."""
    return F.substring_index(username, "_", -1)


def erase_accounts(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str], account: Column,
                   accounts: DataFrame) -> tuple[int, int]:
    """Delete the rows of ``accounts`` from a partitioned Parquet folder; returns rows before and rows deleted.

    One pass counts rows and hits per partition. Only partitions with hits
    are then rewritten, in one job, and replaced when it has succeeded; the
    files of all others stay as they are. After a failure, run it again. Rows
    without an account stay. A folder that a stream writes is read through
    that stream's list of files and must not be changed this way: build a
    batch stage from it first.
    """
    rows = spark.read.schema(schema).parquet(path)
    ids = accounts.select(F.col("account").alias("_account"))
    hits = rows.select(*partitions, account.alias("_id")).join(ids, F.col("_id") == F.col("_account"), "left")
    days = hits.groupBy(*partitions).agg(F.count("*").alias("rows"), F.count("_account").alias("hits")).collect()
    hit = [day for day in days if day["hits"]]
    if hit:
        def label(values: Sequence) -> str:
            return "/".join("" if v is None else str(v) for v in values)

        # One text for each partition, from partition columns alone, prunes the scan to those listed.
        here = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partitions])
        kept = rows.where(here.isin([label(day[:len(partitions)]) for day in hit])).join(ids, account == F.col("_account"), "left_anti")
        (kept.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))
        for day in hit:
            if day["hits"] == day["rows"]:
                empty_partition(spark, path, schema, {c: day[c] for c in partitions})
    return sum(day["rows"] for day in days), sum(day["hits"] for day in days)


def erase_cancelled_accounts(spark: SparkSession, stages: dict[str, str], listen_core: CoreTable) -> DataFrame:
    """Erase accounts that cancelled from the three stages and the core listens; one row of counts for each dataset.

    ``stages`` has each topic's stage folder. The accounts are stored before
    anything is deleted, since their cancellations are deleted too.
    """
    ensure_utc(spark)
    accounts = stored(spark, cancelled_accounts(read_stage(spark, stages[PAGE_VIEWS.name], PAGE_VIEWS)), "cancelled")
    done = [(f"{name.removesuffix('_events')}_stage", *erase_accounts(
        spark, path, TOPICS[name].stage_schema, STAGE_PARTITIONS, F.col("userId").cast("string"), accounts))
        for name, path in stages.items()]
    done.append(("listen_core", *erase_accounts(spark, listen_core.path, listen_core.topic.core_schema, [CORE_PARTITION],
                                                account_of_username(), accounts)))
    counts = spark.createDataFrame(done, "dataset string, rows_before long, rows_deleted long")
    return counts.select("*", (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"))
