"""Topics of the activity stream and the schemas of each layer.

Three broker topics carry one JSON object per record. Each topic has a wire
schema (how its JSON is typed), a stage schema (the parsed, day-partitioned
Parquet copy) and a core schema (the warehouse fact table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LISTEN_EVENTS = "listen_events"
PAGE_VIEW_EVENTS = "page_view_events"
AUTH_EVENTS = "auth_events"
TOPIC_NAMES = (LISTEN_EVENTS, PAGE_VIEW_EVENTS, AUTH_EVENTS)

# Partition columns of every stage folder.
STAGE_PARTITIONS = ("year", "month", "day")
# Partition column of every core table.
CORE_PARTITION = "t_date"


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


# Fields every topic carries, in wire order.
_COMMON_HEAD = _fields(("ts", T.LongType()))
_COMMON_USER = _fields(
    ("itemInSession", T.IntegerType()),
    ("userId", T.LongType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("gender", T.StringType()),
    ("level", T.StringType()),
    ("registration", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("userAgent", T.StringType()),
)
_TRACK = _fields(("artist", T.StringType()), ("song", T.StringType()), ("duration", T.DoubleType()))

# JSON schemas used to parse each topic. Listen records may spell the session
# id either way; both are read and folded into sessionId after parsing.
LISTEN_JSON = T.StructType(
    _COMMON_HEAD
    + _fields(("sessionId", T.IntegerType()), ("sessionid", T.IntegerType()))
    + _COMMON_USER
    + _fields(("auth", T.StringType()))
    + _TRACK
)
PAGE_VIEW_JSON = T.StructType(
    _COMMON_HEAD
    + _fields(("sessionId", T.IntegerType()))
    + _COMMON_USER
    + _fields(("auth", T.StringType()), ("page", T.StringType()), ("method", T.StringType()),
              ("status", T.IntegerType()))
    + _TRACK
)
AUTH_JSON = T.StructType(
    _COMMON_HEAD
    + _fields(("sessionId", T.IntegerType()))
    + _COMMON_USER
    + _fields(("success", T.BooleanType()))
)

_DAY_PARTS = _fields(("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType()))


def _stage_schema(json_schema: T.StructType) -> T.StructType:
    fields = []
    for f in json_schema.fields:
        if f.name == "sessionid":
            continue
        dtype = T.TimestampType() if f.name == "ts" else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields + _DAY_PARTS)


LISTEN_STAGE = _stage_schema(LISTEN_JSON)
PAGE_VIEW_STAGE = _stage_schema(PAGE_VIEW_JSON)
AUTH_STAGE = _stage_schema(AUTH_JSON)

# Core fact tables: the warehouse columns plus the day partition.
LISTEN_CORE = T.StructType(_fields(
    ("sk", T.StringType()), ("event_ts", T.TimestampType()), ("artist", T.StringType()),
    ("song", T.StringType()), ("listen_duration", T.IntegerType()), ("song_duration", T.IntegerType()),
    ("state", T.StringType()), ("city", T.StringType()), ("username", T.StringType()),
    ("user_gender", T.StringType()), ("user_type", T.StringType()), ("t_date", T.DateType()),
))
PAGE_VIEW_CORE = T.StructType(_fields(
    ("sk", T.StringType()), ("event_ts", T.TimestampType()), ("page", T.StringType()),
    ("duration", T.IntegerType()), ("artist", T.StringType()), ("state", T.StringType()),
    ("city", T.StringType()), ("user_gender", T.StringType()), ("user_type", T.StringType()),
    ("username", T.StringType()), ("t_date", T.DateType()),
))
AUTH_CORE = T.StructType(_fields(
    ("sk", T.StringType()), ("artist", T.StringType()), ("state", T.StringType()),
    ("city", T.StringType()), ("registration_ts", T.TimestampType()), ("t_date", T.DateType()),
))

# Columns of a broker record as a batch table or a stream delivers it.
WIRE_SCHEMA = T.StructType(_fields(
    ("kafka_offset", T.LongType()), ("kafka_partition", T.IntegerType()),
    ("kafka_ts", T.TimestampType()), ("kafka_key", T.BinaryType()), ("value", T.BinaryType()),
))


@dataclass(frozen=True)
class Topic:
    """Everything the pipeline needs to know about one topic."""

    name: str
    wire_table: str
    json_schema: T.StructType
    stage_schema: T.StructType
    core_schema: T.StructType
    time_column: str

    @property
    def stage_columns(self) -> list[str]:
        return self.stage_schema.fieldNames()

    @property
    def core_columns(self) -> list[str]:
        return self.core_schema.fieldNames()


LISTENS = Topic(LISTEN_EVENTS, "listen_wire", LISTEN_JSON, LISTEN_STAGE, LISTEN_CORE, "event_ts")
PAGE_VIEWS = Topic(PAGE_VIEW_EVENTS, "page_view_wire", PAGE_VIEW_JSON, PAGE_VIEW_STAGE,
                   PAGE_VIEW_CORE, "event_ts")
AUTHS = Topic(AUTH_EVENTS, "auth_wire", AUTH_JSON, AUTH_STAGE, AUTH_CORE, "registration_ts")

TOPICS = {t.name: t for t in (LISTENS, PAGE_VIEWS, AUTHS)}


def topic(name: str) -> Topic:
    """Look a topic up by its broker name; raises KeyError for an unknown one."""
    return TOPICS[name]
