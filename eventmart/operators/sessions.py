"""Sessions: the app's own session ids, and sessions derived from inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.activity import timed

# Inactivity, in seconds, after which the next event starts a new session.
SESSION_GAP_S = 30 * 60
# Accuracy of the session length quantile sketches.
QUANTILE_ACCURACY = 10000


def session_summary(page_views: DataFrame) -> DataFrame:
    """Per (account, app session): first and last event time, events and listens.

    Events and listens count distinct ``itemInSession`` values, so repeated
    deliveries count once; a session spanning midnight stays one row.
    """
    rows = timed(page_views).where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
    return rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("itemInSession").alias("events"),
        F.count_distinct(F.when(F.col("page") == "NextSong", F.col("itemInSession"))).alias("listens"),
    )


def session_length_quantiles(page_views: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day of session start: sessions and the approximate 50th, 90th and 99th length percentiles."""
    s = session_summary(page_views).select(
        F.to_date("first_ts").alias("event_day"),
        ((F.unix_millis("last_ts") - F.unix_millis("first_ts")) / 1000.0).alias("length_s"))
    q = F.percentile_approx("length_s", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("event_day").agg(F.count("*").alias("sessions"), q.alias("_q"))
            .select("event_day", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def sessionize(page_views: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions per account from gaps of more than ``gap_s`` seconds between events.

    A per-account window would sort the heaviest account's whole history in
    one task. Instead the work runs in two levels: events are bucketed by
    (account, clock hour); each bucket finds its own gaps, and a small table
    with one row per active bucket carries the previous bucket's last event
    and latest session start across bucket edges.
    """
    rows = timed(page_views).where(F.col("userId").isNotNull())
    points = (rows.groupBy("userId", "ts").agg(F.count("*").alias("n"))
              .withColumn("bucket", F.date_trunc("hour", "ts")))
    in_bucket = Window.partitionBy("userId", "bucket").orderBy("ts")
    points = points.withColumn("prev_ts", F.lag("ts").over(in_bucket))

    per_bucket = points.groupBy("userId", "bucket").agg(F.max("ts").alias("last_ts"))
    buckets = Window.partitionBy("userId").orderBy("bucket")
    per_bucket = per_bucket.withColumn("carry_ts", F.lag("last_ts").over(buckets))

    points = points.join(per_bucket.select("userId", "bucket", "carry_ts"), ["userId", "bucket"])
    prev = F.coalesce("prev_ts", "carry_ts")
    gap = F.unix_millis("ts") - F.unix_millis(prev)
    points = points.withColumn("is_start", prev.isNull() | (gap > gap_s * 1000))

    starts_so_far = Window.partitionBy("userId", "bucket").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("local_start", F.max(F.when(F.col("is_start"), F.col("ts"))).over(starts_so_far))

    bucket_starts = points.groupBy("userId", "bucket").agg(F.max("local_start").alias("b_start"))
    earlier = Window.partitionBy("userId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = bucket_starts.withColumn("carry_start", F.max("b_start").over(earlier))

    points = points.join(bucket_starts.select("userId", "bucket", "carry_start"), ["userId", "bucket"])
    points = points.withColumn("session_start", F.coalesce("local_start", "carry_start"))
    return points.groupBy("userId", "session_start").agg(
        F.max("ts").alias("session_end"), F.sum("n").alias("events"))
