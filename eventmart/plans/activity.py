"""Account activity reports over the page view and sign-in records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import accounts, activity, funnel, sessions
from eventmart.plans.common import parsed, stored
from eventmart.sources.tables import workspace
from eventmart.topics import AUTHS, PAGE_VIEWS


def _page_views(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    """Page views with their time, account and ``fields``."""
    return parsed(spark, tables, PAGE_VIEWS, keep=(), fields=("ts", "userId", *fields))


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active accounts and page views per day."""
    return activity.daily_active_users(_page_views(spark, tables))


def rolling_weekly_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct accounts active in the seven days ending on each day."""
    return activity.rolling_active_users(_page_views(spark, tables))


def page_counts_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Page views and distinct accounts per day and page."""
    return activity.page_counts(_page_views(spark, tables, "page"))


def error_rate_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Share of page requests failing with an HTTP error status, per day."""
    return activity.error_rates(_page_views(spark, tables, "status"))


def heaviest_users_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's ten most active accounts."""
    return activity.heaviest_accounts(_page_views(spark, tables)).select(
        "event_day", "userId", "events", "rank")


def registration_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Active accounts per registration month and day."""
    return activity.cohort_activity(_page_views(spark, tables, "registration"))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Start, end, events and listens of each app session."""
    return sessions.session_summary(_page_views(spark, tables, "sessionId", "itemInSession", "page"))


def session_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate session length percentiles per day."""
    return sessions.session_length_quantiles(_page_views(spark, tables, "sessionId", "itemInSession", "page"))


def sessionize_by_inactivity(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions derived from 30-minute inactivity gaps."""
    return sessions.sessionize(_page_views(spark, tables)).select(
        "userId", "session_start", "session_end", "events")


def upsert_profiles(spark: SparkSession, table: str, version: int, updates: DataFrame) -> str:
    """Merge ``updates`` into version ``version`` of the account table; returns the new version's folder.

    Each version is a complete table in its own folder, so a failed upsert
    leaves the previous version intact and readers never see a half-written one.
    """
    current = (spark.read.schema(accounts.PROFILE_SCHEMA).parquet(f"{table}/v={version}") if version > 0
               else spark.createDataFrame([], accounts.PROFILE_SCHEMA))
    path = f"{table}/v={version + 1}"
    accounts.merge_profiles(current, updates).write.parquet(path)
    return path


def user_profile_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The account table kept up to date: page views upserted in two arrival-time increments.

    Records that arrived in the first half of the delivery span are merged
    first, the rest second, as an incremental job would see them.
    """
    pv = parsed(spark, tables, PAGE_VIEWS, keep=("kafka_ts",))
    span = pv.agg(F.min("kafka_ts").alias("lo"), F.max("kafka_ts").alias("hi")).first()
    table = workspace(spark, "accounts")
    if span["lo"] is None:
        return spark.createDataFrame([], accounts.PROFILE_SCHEMA).drop("itemInSession")
    cut = span["lo"] + (span["hi"] - span["lo"]) / 2
    upsert_profiles(spark, table, 0, accounts.latest_profiles(pv.where(F.col("kafka_ts") <= F.lit(cut))))
    path = upsert_profiles(spark, table, 1, accounts.latest_profiles(pv.where(F.col("kafka_ts") > F.lit(cut))))
    return spark.read.schema(accounts.PROFILE_SCHEMA).parquet(path).drop("itemInSession")


def user_level_history(spark: SparkSession, tables: str) -> DataFrame:
    """Subscription tier validity intervals per account."""
    return accounts.level_history(_page_views(spark, tables, "itemInSession", "level"))


def auth_daily_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-in attempts, successes, failures and accounts signed in per day."""
    return activity.sign_in_outcomes(parsed(spark, tables, AUTHS, keep=(), fields=("ts", "userId", "success")))


def failed_signin_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts with three or more failed sign-ins within one clock hour."""
    return activity.failed_sign_in_bursts(parsed(spark, tables, AUTHS, keep=()))


def upgrade_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts that went from an advert to the upgrade page to an upgrade, by day of the first advert."""
    steps = _page_views(spark, tables, "page").where(
        F.col("ts").isNotNull() & F.col("userId").isNotNull() & F.col("page").isin(*funnel.UPGRADE_STEPS))
    return funnel.upgrade_funnel(stored(spark, steps.select("userId", "page", "ts"), "upgrade-steps"))
