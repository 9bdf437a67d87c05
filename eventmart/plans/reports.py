"""Marts and listening reports over the core listen table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import concurrency, marts, payouts
from eventmart.plans.common import listen_core


def core_high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """One row: the latest loaded day of the core listen table, NULL when empty."""
    return listen_core(spark, tables).agg(F.max("t_date").alias("max_date"))


def counted_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Core listens that count as a stream."""
    return marts.counted_streams(listen_core(spark, tables))


def mart_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct listeners per day, gender and tier (the ``v_users`` mart)."""
    return marts.daily_users(listen_core(spark, tables))


def mart_daily_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of distinct listeners per day, gender and tier."""
    return marts.daily_users_approx(listen_core(spark, tables))


def mart_song_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Counted streams per day and song (the ``v_top_songs`` mart)."""
    return marts.song_streams(listen_core(spark, tables))


def mart_artist_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Counted streams per day and artist, unlimited."""
    return marts.artist_streams(listen_core(spark, tables))


def mart_top_artists_ten(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest (day, artist) stream counts (the ``v_top_artists`` mart)."""
    return marts.top_artists_overall(listen_core(spark, tables))


def mart_top_artists_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's ten most streamed artists."""
    return marts.top_artists_per_day(listen_core(spark, tables))


def mart_top_songs_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's ten most streamed songs."""
    return marts.top_songs_per_day(listen_core(spark, tables))


def mart_state_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Counted streams per day and state (the ``v_state_activeness`` mart)."""
    return marts.state_activity(listen_core(spark, tables))


def mart_hourly_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Counted streams per day and hour (the ``v_streams_permutation`` mart)."""
    return marts.hourly_streams(listen_core(spark, tables))


def counted_streams_by_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Free against paid listening per day."""
    return marts.streams_by_tier(listen_core(spark, tables))


def song_completion_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How fully each song is played."""
    return marts.song_completion(listen_core(spark, tables))


def listen_ratio_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of the played share per artist."""
    return marts.listen_share_quantiles(listen_core(spark, tables))


def artist_payouts(spark: SparkSession, tables: str) -> DataFrame:
    """Each paying listener's monthly fee divided among the artists streamed."""
    return payouts.artist_payouts(listen_core(spark, tables))


def peak_concurrent_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's greatest number of accounts listening at the same moment."""
    return concurrency.peak_listeners(listen_core(spark, tables))
