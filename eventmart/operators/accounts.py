"""Account tables kept up to date from page views: latest profile and tier history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.activity import timed

PROFILE_FIELDS = ["firstName", "lastName", "gender", "level", "registration", "city", "state", "zip"]


PROFILE_SCHEMA = ("userId bigint, firstName string, lastName string, gender string, level string, "
                  "registration bigint, city string, state string, zip string, last_seen timestamp, itemInSession int")


def latest_profiles(page_views: DataFrame) -> DataFrame:
    """Each account's fields from its latest page view (greatest ``ts``, then ``itemInSession``).

    ``max`` over a struct led by the ordering keys is a partial aggregate, so
    the heaviest account is reduced inside every task before the shuffle.
    """
    rows = timed(page_views).where(F.col("userId").isNotNull())
    latest = rows.groupBy("userId").agg(
        F.max(F.struct(F.col("ts"), F.col("itemInSession"), *[F.col(c) for c in PROFILE_FIELDS])).alias("r"))
    return latest.select("userId", *[F.col("r")[c].alias(c) for c in PROFILE_FIELDS],
                         F.col("r")["ts"].alias("last_seen"), F.col("r")["itemInSession"].alias("itemInSession"))


def merge_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the account table ``current``, both keyed by ``userId``.

    New accounts are inserted, an account seen later is replaced by its newer
    row (``last_seen``, then ``itemInSession``), and accounts absent from
    ``updates`` are kept as they are.
    """
    cols = ["userId", *PROFILE_FIELDS, "last_seen", "itemInSession"]
    both = current.select(*cols).unionByName(updates.select(*cols))
    picked = both.groupBy("userId").agg(
        F.max(F.struct("last_seen", "itemInSession", *PROFILE_FIELDS)).alias("r"))
    return picked.select("userId", *[F.col("r")[c].alias(c) for c in PROFILE_FIELDS],
                         F.col("r")["last_seen"].alias("last_seen"), F.col("r")["itemInSession"].alias("itemInSession"))


def level_history(page_views: DataFrame) -> DataFrame:
    """Per account, each maximal run of one subscription tier as a validity interval.

    Rows with a tier are ordered by ``ts`` then ``itemInSession``. A run starts
    where the tier differs from the previous row's; ``valid_to`` is the next
    run's start, NULL for the current run. Like sessionizing, the comparison
    with the previous row runs inside (account, hour) buckets, with a small
    per-bucket table carrying the last tier across bucket edges.
    """
    rows = (timed(page_views).where(F.col("userId").isNotNull() & F.col("level").isNotNull())
            .select("userId", "ts", "itemInSession", "level")
            .withColumn("bucket", F.date_trunc("hour", "ts")))
    order = ["ts", "itemInSession"]
    in_bucket = Window.partitionBy("userId", "bucket").orderBy(*order)
    rows = rows.withColumn("prev_level", F.lag("level").over(in_bucket))

    last = (rows.groupBy("userId", "bucket")
            .agg(F.max(F.struct(*order, "level"))["level"].alias("last_level")))
    buckets = Window.partitionBy("userId").orderBy("bucket")
    last = last.withColumn("carry_level", F.lag("last_level").over(buckets))

    rows = rows.join(last.select("userId", "bucket", "carry_level"), ["userId", "bucket"])
    # Every row has a tier, so only a bucket's first row lacks a previous one.
    prev = F.coalesce("prev_level", "carry_level")
    starts = rows.where(prev.isNull() | (prev != F.col("level")))

    runs = Window.partitionBy("userId").orderBy("ts", "itemInSession")
    return starts.select(
        "userId", "level", F.col("ts").alias("valid_from"),
        F.lead("ts").over(runs).alias("valid_to"))


def merge_level_history(history: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Merge newer runs into a tier history table.

    The open interval of an account is closed at the start of its next run
    with another tier; a new run with the same tier as the open one extends
    it rather than opening another.
    """
    cols = ["userId", "level", "valid_from"]
    both = history.select(*cols).unionByName(new_runs.select(*cols)).dropDuplicates(["userId", "valid_from"])
    w = Window.partitionBy("userId").orderBy("valid_from")
    changed = both.withColumn("prev", F.lag("level").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("level")))
    return changed.select("userId", "level", "valid_from",
                          F.lead("valid_from").over(w).alias("valid_to"))
