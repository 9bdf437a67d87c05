"""Account activity over page views and sign-in attempts.

Page views are the densest signal of use: every app event produces one.
All reports take parsed stage rows, keep those with an event time, and use
the UTC day of ``ts`` as the event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import epoch_millis_to_timestamp

# Rows a "heaviest" report keeps per day.
TOP_ACCOUNTS = 10
# Days in the rolling active-user window, the current day included.
ROLLING_DAYS = 7


def timed(stage: DataFrame) -> DataFrame:
    """Rows with an event time, plus their UTC ``event_day``."""
    return stage.where(F.col("ts").isNotNull()).withColumn("event_day", F.to_date("ts"))


def daily_active_users(page_views: DataFrame) -> DataFrame:
    """Per event day: distinct signed-in accounts and all page view rows."""
    return (timed(page_views).groupBy("event_day")
            .agg(F.count_distinct("userId").alias("active_users"), F.count("*").alias("events")))


def rolling_active_users(page_views: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Distinct accounts active in the ``days`` days ending on each day.

    Each distinct (account, day) is fanned out to the ``days`` days whose
    window contains it, a fixed fan-out, then counted per day. Every day from
    the first to the last with activity gets a row, idle days included; the
    calendar comes from the data's own first and last day.
    """
    # One distinct (day, account) set feeds both the calendar and the counts,
    # so the page views are scanned and shuffled once. Guests keep their day
    # in the calendar through a NULL account, which the distinct count skips;
    # filtering them out here would give the two branches different plans.
    pairs = timed(page_views).select("event_day", "userId").distinct()
    spread = pairs.select("userId", F.explode(F.sequence(
        F.col("event_day"), F.date_add("event_day", days - 1))).alias("window_day"))
    bounds = pairs.agg(F.min("event_day").alias("lo"), F.max("event_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_day"))
    counts = spread.groupBy(F.col("window_day").alias("event_day")).agg(
        F.count_distinct("userId").alias("active_7d"))
    # The calendar has one row per day of the span, so broadcasting it is bounded.
    return (F.broadcast(calendar).join(counts, "event_day", "left")
            .select("event_day", F.coalesce("active_7d", F.lit(0)).alias("active_7d")))


def page_counts(page_views: DataFrame) -> DataFrame:
    """Per event day and page: view rows and distinct accounts."""
    return (timed(page_views).groupBy("event_day", "page")
            .agg(F.count("*").alias("views"), F.count_distinct("userId").alias("users")))


def error_rates(page_views: DataFrame) -> DataFrame:
    """Per event day: requests with a status, those at or above 400, and their share."""
    agg = timed(page_views).groupBy("event_day").agg(
        F.count("status").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
    return agg.withColumn("error_rate", F.try_divide(F.col("errors").cast("double"),
                                                     F.col("requests").cast("double")))


def heaviest_accounts(page_views: DataFrame, k: int = TOP_ACCOUNTS) -> DataFrame:
    """Each day's ``k`` accounts with the most page views, ranked 1 to ``k``; ties by account id."""
    counts = (timed(page_views).where(F.col("userId").isNotNull())
              .groupBy("event_day", "userId").agg(F.count("*").alias("events")))
    w = Window.partitionBy("event_day").orderBy(F.desc("events"), F.asc("userId"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def cohort_activity(page_views: DataFrame) -> DataFrame:
    """Distinct active accounts per registration month (``yyyy-MM``) and event day."""
    reg = epoch_millis_to_timestamp("registration")
    rows = timed(page_views).where(F.col("userId").isNotNull() & reg.isNotNull())
    return (rows.groupBy(F.date_format(reg, "yyyy-MM").alias("cohort_month"), "event_day")
            .agg(F.count_distinct("userId").alias("active_users")))


def sign_in_outcomes(auths: DataFrame) -> DataFrame:
    """Per event day: attempts, successes, failures and accounts signed in."""
    return timed(auths).groupBy("event_day").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.count_distinct(F.when(F.col("success"), F.col("userId"))).alias("signed_in_users"),
    )


def failed_sign_in_bursts(auths: DataFrame, min_failures: int = 3) -> DataFrame:
    """Accounts with at least ``min_failures`` failed sign-ins in one clock hour.

    Repeated deliveries (rows equal in every parsed field) count once.
    """
    fields = [c for c in auths.columns if c != "kafka_offset"]
    failed = (auths.where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & ~F.col("success"))
              .select(*fields).dropDuplicates())
    return (failed.groupBy("userId", F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count("*").alias("failures"))
            .where(F.col("failures") >= min_failures))
