"""Stage rows to core rows: listen time, user columns, surrogate key.

The core tables have other columns than the wire, so each topic gets a
projection onto its core layout, plus ``t_date``, the UTC event day that
partitions every core table. Text passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import floor_int, username
from eventmart.operators.sequence import with_next
from eventmart.operators.sessions import SESSION_GAP_S
from eventmart.topics import AUTHS, LISTENS, PAGE_VIEWS, Topic


def derive_listen_time(listens: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``song_duration`` and ``listen_duration`` in whole seconds.

    ``song_duration`` is ``floor(duration)``. Within a session's listens of one
    UTC day, ordered by ``ts``, ``itemInSession`` and then ``tiebreak``, a
    listen lasted until the next one began, capped at the song's length. The
    day's last listen of a session, and any listen without an account or
    session id, counts as played in full. No length gives no listen time.

    The next listen is found per (account, session, day) in hourly buckets
    (see :func:`eventmart.operators.sequence.with_next`), so even a session
    with a huge share of all listens is not sorted in one task; listens
    without those keys are scattered rather than gathered in one NULL group.
    """
    keyed = F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
    rows = listens.withColumn("_day", F.to_date("ts"))
    rows = with_next(rows, ["userId", "sessionId", "_day"], ["ts", "itemInSession", *tiebreak], ["ts"], keyed)
    gap_s = F.floor((F.unix_millis("next_ts") - F.unix_millis("ts")) / 1000)
    song = floor_int("duration")
    listened = F.when(song.isNull(), F.lit(None).cast("int")) \
        .when(F.col("next_ts").isNotNull(), F.least(song.cast("long"), gap_s).cast("int")) \
        .otherwise(song)
    return (rows.withColumns({"song_duration": song}).withColumn("listen_duration", listened)
            .drop("_day", "next_ts"))


def derive_inactivity_listen_time(listens: DataFrame, gap_s: int = SESSION_GAP_S,
                                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``inactivity_listen_duration``: listen time under inactivity sessions.

    The same rule as :func:`derive_listen_time` with the session taken from
    activity instead of the app's session id: within an account's listens
    of one UTC day, ordered by ``ts``, ``itemInSession`` and ``tiebreak``, a
    listen lasted until the next one began, capped at the song's length, as
    long as that next listen came at most ``gap_s`` seconds later. A longer
    gap ends the session, so the listen counts as played in full, as does
    the day's last listen and any listen without an account. Only the
    session rule differs, so the two columns can be compared listen by
    listen.
    """
    keyed = F.col("userId").isNotNull()
    rows = listens.withColumn("_day", F.to_date("ts"))
    rows = with_next(rows, ["userId", "_day"], ["ts", "itemInSession", *tiebreak], ["ts"], keyed,
                     prefix="_acct_next_")
    gap_ms = F.unix_millis("_acct_next_ts") - F.unix_millis("ts")
    song = floor_int("duration")
    same_session = F.col("_acct_next_ts").isNotNull() & (gap_ms <= gap_s * 1000)
    listened = F.when(song.isNull(), F.lit(None).cast("int")) \
        .when(same_session, F.least(song.cast("long"), F.floor(gap_ms / 1000)).cast("int")) \
        .otherwise(song)
    return rows.withColumn("inactivity_listen_duration", listened).drop("_day", "_acct_next_ts")


def conform_listens(stage: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Stage listens with an event time to the core listen columns (no ``sk``)."""
    timed = stage.where(F.col("ts").isNotNull())
    derived = derive_listen_time(timed, tiebreak)
    return derived.select(
        F.col("ts").alias("event_ts"),
        "artist", "song", "listen_duration", "song_duration", "state", "city",
        username().alias("username"),
        F.col("gender").alias("user_gender"),
        F.col("level").alias("user_type"),
        F.to_date("ts").alias("t_date"),
    )


def conform_page_views(stage: DataFrame) -> DataFrame:
    """Stage page views with an event time to the core page view columns (no ``sk``)."""
    return stage.where(F.col("ts").isNotNull()).select(
        F.col("ts").alias("event_ts"),
        "page",
        floor_int("duration").alias("duration"),
        "artist", "state", "city",
        F.col("gender").alias("user_gender"),
        F.col("level").alias("user_type"),
        username().alias("username"),
        F.to_date("ts").alias("t_date"),
    )


def conform_auth(stage: DataFrame) -> DataFrame:
    """Stage sign-in attempts with an event time to the core auth columns (no ``sk``).

    The topic has no artist, so the column is NULL; ``registration_ts`` is the
    event time, which the load guard needs, and ``success`` is not kept.
    """
    return stage.where(F.col("ts").isNotNull()).select(
        F.lit(None).cast("string").alias("artist"),
        "state", "city",
        F.col("ts").alias("registration_ts"),
        F.to_date("ts").alias("t_date"),
    )


CONFORMERS = {
    LISTENS.name: conform_listens,
    PAGE_VIEWS.name: conform_page_views,
    AUTHS.name: conform_auth,
}


def conform(stage: DataFrame, topic: Topic) -> DataFrame:
    """Conform stage rows of ``topic`` to its core columns (no ``sk``)."""
    return CONFORMERS[topic.name](stage)


def add_surrogate_key(core_rows: DataFrame, topic: Topic) -> DataFrame:
    """Give every row a random UUID ``sk`` and order columns as the core table.

    Keys are random, so repeated deliveries stay separate rows with keys of
    their own.
    """
    keyed = core_rows.withColumn("sk", F.expr("uuid()"))
    return keyed.select(*topic.core_columns)
