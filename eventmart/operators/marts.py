"""Reports over the core listen table.

Every mart groups by the stored ``t_date`` partition column, so a filter on
days prunes whole folders. NULL keys form their own groups; empty groups give
no row. Aggregates are partial before the shuffle, so a hot artist or account
is pre-counted in every task rather than gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import COUNTED_SHARE, counted_stream, hour_label, listen_share

# Rows a "top" report keeps.
TOP_K = 10
# Log2 of the register count of the distinct-count sketches: about 0.8%
# standard error, and exact while a group has few distinct values.
SKETCH_LG_K = 14
# Accuracy of the quantile sketches: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def counted_streams(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Listens in which strictly more than ``threshold`` of the song was played."""
    return core.where(counted_stream(threshold))


def daily_users(core: DataFrame) -> DataFrame:
    """Distinct listeners per day, gender and tier over all listens.

    A listener who changes tier within a day counts in both tiers; a group
    whose names are all NULL has amount 0.
    """
    return (core.groupBy("t_date", F.col("user_gender").alias("gender"), F.col("user_type").alias("type"))
            .agg(F.count_distinct("username").alias("amount")))


def daily_users_approx(core: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch-based estimate of :func:`daily_users` for very large days.

    Each task builds a small HyperLogLog sketch per group, so only sketches
    cross the shuffle instead of every distinct name.
    """
    return (core.groupBy("t_date", F.col("user_gender").alias("gender"), F.col("user_type").alias("type"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k)).alias("amount")))


def song_streams(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Counted streams per day, artist and song, returning only the title.

    A title shared by several artists therefore appears once per artist.
    """
    return (counted_streams(core, threshold).groupBy("t_date", "artist", "song")
            .agg(F.count("*").alias("streams")).select("t_date", "song", "streams"))


def artist_streams(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Counted streams per day and artist, without limit."""
    return (counted_streams(core, threshold).groupBy("t_date", "artist")
            .agg(F.count("*").alias("streams")))


def top_artists_overall(core: DataFrame, k: int = TOP_K, threshold: float = COUNTED_SHARE) -> DataFrame:
    """The ``k`` largest (day, artist) counts over the whole period.

    Ties go to the earlier day, then the artist by code point with NULL last.
    Spark plans this as a per-task top-k followed by one small merge.
    """
    return (artist_streams(core, threshold)
            .orderBy(F.desc("streams"), F.asc("t_date"), F.asc_nulls_last("artist"))
            .limit(k))


def _top_per_day(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    w = Window.partitionBy("t_date").orderBy(F.desc("streams"), *[F.asc_nulls_last(c) for c in keys])
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_artists_per_day(core: DataFrame, k: int = TOP_K, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Each day's ``k`` artists with the most counted streams; ties by artist, NULL last."""
    return _top_per_day(artist_streams(core, threshold), ["artist"], k)


def top_songs_per_day(core: DataFrame, k: int = TOP_K, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Each day's ``k`` (artist, song) pairs with the most counted streams."""
    counts = (counted_streams(core, threshold).groupBy("t_date", "artist", "song")
              .agg(F.count("*").alias("streams")))
    return _top_per_day(counts, ["artist", "song"], k)


def state_activity(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Counted streams per day and ``US-<state>`` code; a NULL state is one NULL group."""
    return (counted_streams(core, threshold)
            .groupBy("t_date", F.concat(F.lit("US-"), F.col("state")).alias("state_code"))
            .agg(F.count("*").alias("streams")))


def hourly_streams(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Counted streams per day and UTC hour of the event, labelled ``HH:00:00``."""
    return (counted_streams(core, threshold)
            .groupBy("t_date", hour_label("event_ts").alias("t_time"))
            .agg(F.count("*").alias("streams")))


def streams_by_tier(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Counted streams and distinct listeners per day and subscription tier."""
    return (counted_streams(core, threshold).groupBy("t_date", "user_type")
            .agg(F.count("*").alias("streams"), F.count_distinct("username").alias("listeners")))


def _rated(core: DataFrame) -> DataFrame:
    return core.where(F.col("listen_duration").isNotNull() & (F.col("song_duration") > 0))


def song_completion(core: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Per (artist, song): listens with a known share, counted streams and mean share capped at 1."""
    share = listen_share()
    return (_rated(core).groupBy("artist", "song").agg(
        F.count("*").alias("listens"),
        F.count_if(share > threshold).alias("streams"),
        F.avg(F.least(share, F.lit(1.0))).alias("completion"),
    ))


def listen_share_quantiles(core: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per artist: listens with a known share and the approximate median and 90th percentile.

    Quantile sketches merge across tasks, so even the artist with a tenth of
    all listens never has its values gathered in one place.
    """
    q = F.percentile_approx(listen_share(), [0.5, 0.9], accuracy)
    return (_rated(core).groupBy("artist")
            .agg(F.count("*").alias("listens"), q.alias("_q"))
            .select("artist", "listens", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


MARTS = {
    "v_users": daily_users,
    "v_top_songs": song_streams,
    "v_top_artists": top_artists_overall,
    "v_state_activeness": state_activity,
    "v_streams_permutation": hourly_streams,
}


def streams_by_session_rule(listens: DataFrame, threshold: float = COUNTED_SHARE) -> DataFrame:
    """Per listen day: listens, counted streams under each session rule, and listens the rules disagree on.

    ``listens`` carries ``ts``, ``song_duration`` and the played seconds of
    both rules, ``listen_duration`` (app session ids) and
    ``inactivity_listen_duration`` (30-minute inactivity). A listen differs
    when its two played times are not equal, NULLs compared as values.
    """
    return listens.groupBy(F.to_date("ts").alias("t_date")).agg(
        F.count("*").alias("listens"),
        F.count_if(counted_stream(threshold)).alias("app_session_streams"),
        F.count_if(counted_stream(threshold, listened="inactivity_listen_duration")).alias("inactivity_session_streams"),
        F.count_if(~F.col("listen_duration").eqNullSafe(F.col("inactivity_listen_duration"))).alias("listens_differing"),
    )
