"""Scalar expressions: time conversion, user name, counted-stream predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of a song that must be played, strictly exceeded, for a listen to
# count as a stream.
COUNTED_SHARE = 0.3

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a Spark timestamp can hold.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction.

    Values outside years 1 to 9999 give NULL instead of an overflow error.
    """
    c = F.col(millis) if isinstance(millis, str) else millis
    return F.when(c.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(c))


def floor_int(value: Column | str) -> Column:
    """Whole units of a double, rounded down, as an int; NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return F.floor(c).try_cast("int")


def username(first: str = "firstName", last: str = "lastName", user_id: str = "userId") -> Column:
    """``first_last_id`` from the non-NULL parts; NULL when there is no account id.

    The id keeps namesakes apart.
    """
    return F.when(F.col(user_id).isNotNull(),
                  F.concat_ws("_", F.col(first), F.col(last), F.col(user_id).cast("string")))


def listen_share(listened: str = "listen_duration", length: str = "song_duration") -> Column:
    """Played share of a song as a true ratio; NULL when either side is NULL or the length is 0."""
    return F.try_divide(F.col(listened).cast("double"), F.col(length).cast("double"))


def counted_stream(threshold: float = COUNTED_SHARE, listened: str = "listen_duration",
                   length: str = "song_duration") -> Column:
    """True when strictly more than ``threshold`` of the song was played.

    The share is a true ratio, so 31 of 100 counts and 30 of 100 does not. A
    NULL side or a zero length never counts, and a share above 1 does.
    """
    return F.coalesce(listen_share(listened, length) > F.lit(threshold), F.lit(False))


def hour_label(ts: str | Column) -> Column:
    """Hour of a timestamp as ``HH:00:00`` text (session time zone, UTC here)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.date_trunc("hour", c), "HH:mm:ss")
