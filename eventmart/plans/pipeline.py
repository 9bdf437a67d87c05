"""Batch jobs of the wire → stage → core path, over the broker record tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import marts
from eventmart.operators.conform import (conform_auth, conform_listens, conform_page_views,
                                         derive_inactivity_listen_time, derive_listen_time)
from eventmart.operators.stage import RETENTION_DAYS, retention_window, select_day
from eventmart.plans.common import parsed
from eventmart.topics import AUTHS, LISTENS, PAGE_VIEWS


def parse_listen_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every listen record as typed stage columns, keyed by its broker offset."""
    return parsed(spark, tables, LISTENS)


def parse_page_view_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every page view record as typed stage columns, keyed by its broker offset."""
    return parsed(spark, tables, PAGE_VIEWS)


def parse_auth_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every sign-in record as typed stage columns, keyed by its broker offset."""
    return parsed(spark, tables, AUTHS)


def conform_listen_records(spark: SparkSession, tables: str) -> DataFrame:
    """Listen records mapped to the core listen columns, listen time derived per day."""
    return conform_listens(parsed(spark, tables, LISTENS), tiebreak=["kafka_offset"])


def conform_page_view_records(spark: SparkSession, tables: str) -> DataFrame:
    """Page view records mapped to the core page view columns."""
    return conform_page_views(parsed(spark, tables, PAGE_VIEWS))


def conform_auth_records(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-in records mapped to the core auth columns."""
    return conform_auth(parsed(spark, tables, AUTHS))


def listen_time(spark: SparkSession, tables: str) -> DataFrame:
    """Played seconds and song length of every listen record with an event time."""
    stage = parsed(spark, tables, LISTENS).where(F.col("ts").isNotNull())
    return derive_listen_time(stage, tiebreak=["kafka_offset"]).select(
        "kafka_offset", "listen_duration", "song_duration")


def sessionized_listen_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each listen's played seconds under both session rules, side by side.

    ``listen_duration`` ends a session where the app's session id changes,
    ``inactivity_listen_duration`` where the account was idle for more than
    30 minutes; both cut at the UTC day, as the daily load does. Where they
    differ, the app's ids and the account's activity disagree about when
    listening stopped.
    """
    stage = parsed(spark, tables, LISTENS).where(F.col("ts").isNotNull())
    both = derive_inactivity_listen_time(derive_listen_time(stage, tiebreak=["kafka_offset"]),
                                         tiebreak=["kafka_offset"])
    return both.select("kafka_offset", "userId", "ts", "song_duration", "listen_duration",
                       "inactivity_listen_duration")


def session_rule_comparison_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per listen day, counted streams under app sessions and under inactivity sessions."""
    return marts.streams_by_session_rule(sessionized_listen_time(spark, tables))


def wire_to_state_activity(spark: SparkSession, tables: str) -> DataFrame:
    """End to end in batch: raw listen records to counted streams per day and state."""
    core_rows = conform_listens(parsed(spark, tables, LISTENS), tiebreak=["kafka_offset"])
    return marts.state_activity(core_rows)


def stage_day_slice(spark: SparkSession, tables: str, day: dt.date = dt.date(2026, 2, 21)) -> DataFrame:
    """One event day of the listen stage, as the daily load selects it."""
    return select_day(parsed(spark, tables, LISTENS, keep=()), day)


def stage_retention_window(spark: SparkSession, tables: str, as_of: dt.date = dt.date(2026, 3, 7),
                           days: int = RETENTION_DAYS) -> DataFrame:
    """Listen stage rows inside the retention window ending on ``as_of``."""
    return retention_window(parsed(spark, tables, LISTENS, keep=()), as_of, days)
