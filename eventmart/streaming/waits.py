"""How long each session waits from sign-in to its first song, from two streams matched by keyed state.

The state of a session is its earliest successful sign-in and the listens
that can still be the first one after it. Either may arrive first. Streams
tell the time by when records reached the broker: events arrive at most
``LATENESS_H`` hours late, so a session is final once that time has passed
after its last event that matters, and its state is released then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Hours within which a first song counts, and by which events arrive late at most.
WAIT_H, LATENESS_H = 24, 72
_HOUR_MS = 3_600_000


def _session_events(stage: DataFrame, signed_in: bool) -> DataFrame:
    complete = F.col("ts").isNotNull() & F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
    return stage.where(complete).select("kafka_ts", "userId", "sessionId", F.unix_millis("ts").alias("at"),
                                        F.lit(signed_in).alias("signed_in"))


def _follow_session(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one session; gives a row whenever its sign-in or first song has changed."""
    if state.hasTimedOut:
        state.remove()
        return
    sign_in, listens = state.get if state.exists else (None, [])
    before = (sign_in, listens[-1] if listens else None)
    known = set(listens)
    for batch in batches:
        times = batch["at"].to_numpy()
        signed_in = batch["signed_in"].to_numpy()
        if signed_in.any():
            first = int(times[signed_in].min())
            sign_in = first if sign_in is None else min(sign_in, first)
        known.update(times[~signed_in].tolist())
    listens = sorted(known)
    if sign_in is not None:  # an earlier sign-in may still arrive; songs after the first one cannot become first
        first = next((i for i, at in enumerate(listens) if at >= sign_in), len(listens))
        listens = listens[:first + 1]
    state.update((sign_in, listens))
    latest = max([*listens, *([sign_in + WAIT_H * _HOUR_MS] if sign_in is not None else [])])
    state.setTimeoutTimestamp(max(latest + LATENESS_H * _HOUR_MS, state.getCurrentWatermarkMs() + 1))
    if sign_in is not None and before != (sign_in, listens[-1] if listens else None):
        heard = listens[-1] if listens and sign_in <= listens[-1] <= sign_in + WAIT_H * _HOUR_MS else None
        yield pd.DataFrame({"userId": [key[0]], "sessionId": [key[1]], "signin_ms": [sign_in],
                            "first_listen_ms": pd.array([heard], "Int64")})


def first_listen_waits(sign_ins: DataFrame, listens: DataFrame, order_delay: str = "1 hour") -> DataFrame:
    """Streamed changes of each session's earliest successful sign-in and its first song within a day.

    Both inputs are parsed streams that kept ``kafka_ts``, the time at which
    a record reached the broker; records may come out of that order by
    ``order_delay``. Use update mode. :func:`settled_waits` gives the final values.
    """
    events = _session_events(sign_ins.where("success"), True).withWatermark("kafka_ts", order_delay).union(
        _session_events(listens, False).withWatermark("kafka_ts", order_delay))
    return events.groupBy("userId", "sessionId").applyInPandasWithState(
        _follow_session, "userId long, sessionId int, signin_ms long, first_listen_ms long",
        "signin_ms long, listens array<long>", "update", GroupStateTimeout.EventTimeTimeout)


def settled_waits(changes: DataFrame) -> DataFrame:
    """One row for each session with a sign-in, from all changes written so far.

    Later changes only bring an earlier sign-in, or an earlier song after the
    same one, so the least pair is the final one. Rows written twice do no harm.
    """
    least = F.min(F.struct("signin_ms", F.col("first_listen_ms").isNull().alias("silent"), "first_listen_ms"))
    final = changes.groupBy("userId", "sessionId").agg(least.alias("w"))
    return final.select("userId", "sessionId", F.timestamp_millis("w.signin_ms").alias("signin_ts"),
                        F.timestamp_millis("w.first_listen_ms").alias("first_listen_ts"),
                        (F.col("w.first_listen_ms") - F.col("w.signin_ms")).alias("wait_ms"))
