"""Checks on the raw records: unreadable payloads, repeated deliveries, late arrivals.

Repeated deliveries are recognised by identical payload bytes. Grouping
compares a SHA-256 digest of the payload rather than the payload itself, so a
shuffle moves 32 bytes per record instead of the whole JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.parse import is_readable, payload_text

UNREADABLE = "unreadable"
NO_EVENT_TIME = "no_event_time"


def payload_digest(value: str = "value") -> Column:
    """SHA-256 of the payload bytes; NULL for a NULL payload."""
    return F.sha2(F.col(value), 256)


def with_topic(df: DataFrame, topic_name: str) -> DataFrame:
    return df.withColumn("topic", F.lit(topic_name))


def quarantine(parsed_wire: DataFrame) -> DataFrame:
    """Records that can never reach a core table, with the reason.

    Expects parsed rows that kept the ``topic``, ``kafka_offset`` and ``value``
    wire columns. ``unreadable``: the payload is NULL, empty, not JSON or not
    an object. ``no_event_time``: readable, but ``ts`` is missing, of another
    type or out of range. ``raw_value`` is the payload as UTF-8 text with
    invalid bytes replaced.
    """
    readable = is_readable()
    reason = F.when(~readable, F.lit(UNREADABLE)).when(F.col("ts").isNull(), F.lit(NO_EVENT_TIME))
    return (parsed_wire.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic", "kafka_offset", "reason", F.make_valid_utf8(payload_text()).alias("raw_value")))


def duplicate_deliveries(parsed_wire: DataFrame) -> DataFrame:
    """Groups of two or more readable, timed records of one topic with identical payload bytes.

    Expects parsed rows with ``topic``, ``kafka_offset`` and ``value``.
    """
    rows = parsed_wire.where(F.col("ts").isNotNull())
    return (rows.groupBy("topic", payload_digest().alias("digest"))
            .agg(F.min("kafka_offset").alias("first_offset"), F.count("*").alias("copies"))
            .where(F.col("copies") >= 2).select("topic", "first_offset", "copies"))


def dedup(stage: DataFrame) -> DataFrame:
    """Timed stage rows with rows equal in every column collapsed to one."""
    return stage.where(F.col("ts").isNotNull()).dropDuplicates()


def topic_mismatches(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Events present as a listen or as a ``NextSong`` page view but not both.

    Identity is (userId, sessionId, itemInSession, ts), all non-NULL; repeats
    collapse. One full outer join on the identity finds both sides at once.
    """
    keys = ["userId", "sessionId", "itemInSession", "ts"]
    complete = F.col("userId").isNotNull() & F.col("sessionId").isNotNull() \
        & F.col("itemInSession").isNotNull() & F.col("ts").isNotNull()
    lst = listens.where(complete).select(*keys).distinct().withColumn("in_listens", F.lit(True))
    pvs = (page_views.where(complete & (F.col("page") == "NextSong")).select(*keys).distinct()
           .withColumn("in_page_views", F.lit(True)))
    both = lst.join(pvs, keys, "full_outer")
    return (both.where(F.col("in_listens").isNull() | F.col("in_page_views").isNull())
            .select(F.when(F.col("in_listens"), F.lit("listen_only")).otherwise(F.lit("page_view_only"))
                    .alias("side"), *keys))


def wire_quality(parsed_wire: DataFrame) -> DataFrame:
    """Per topic and event day (NULL for records without event time): totals and faults.

    ``repeats`` counts records whose payload equals that of an earlier record.
    Copies share their payload and so their event day, hence per day the
    repeats are the non-NULL payloads minus the distinct ones.
    """
    rows = parsed_wire.withColumns({
        "event_day": F.to_date("ts"),
        "readable": is_readable(),
        "digest": payload_digest(),
    })
    return rows.groupBy("topic", "event_day").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & F.col("userId").isNull()).alias("no_user"),
        (F.count("digest") - F.count_distinct("digest")).alias("repeats"),
    )


def late_arrivals(parsed_wire: DataFrame, load_hour: int = 1) -> DataFrame:
    """Per topic and event day: records, and those arriving after that day's load ran.

    A day D is loaded once at ``load_hour`` UTC on D + 1; a record whose broker
    time is later never reaches the core.
    """
    rows = parsed_wire.where(F.col("ts").isNotNull()).withColumn("event_day", F.to_date("ts"))
    load_time = F.timestamp_add("HOUR", F.lit(24 + load_hour), F.col("event_day").cast("timestamp"))
    return rows.groupBy("topic", "event_day").agg(
        F.count("*").alias("records"), F.count_if(F.col("kafka_ts") > load_time).alias("missed"))


def arrivals_after_day(parsed_wire: DataFrame) -> DataFrame:
    """Per event day: staged records and those whose broker time is at or after the next midnight."""
    rows = parsed_wire.where(F.col("ts").isNotNull()).withColumn("event_day", F.to_date("ts"))
    next_midnight = F.date_add("event_day", 1).cast("timestamp")
    return rows.groupBy("event_day").agg(
        F.count("*").alias("staged"), F.count_if(F.col("kafka_ts") >= next_midnight).alias("arrived_after_day"))


def name_variants(core: DataFrame, column: str = "artist") -> DataFrame:
    """Names that differ only by letter case or outer spaces, with their listens.

    Reports compare names exactly, so such variants split one artist's
    counts; this lists every stored spelling of a name that has more than
    one, keyed by the lower-cased, trimmed form.
    """
    rows = core.where(F.col(column).isNotNull()).withColumn("name_key", F.lower(F.trim(F.col(column))))
    per_variant = rows.groupBy("name_key", F.col(column).alias("variant")).agg(F.count("*").alias("listens"))
    keys = (per_variant.groupBy("name_key").agg(F.count("*").alias("variants"))
            .where(F.col("variants") > 1))
    return per_variant.join(keys, "name_key", "left_semi").join(keys, "name_key")


# Accuracy of the arrival delay quantile sketches.
_DELAY_ACCURACY = 10000


def arrival_delays(parsed_wire: DataFrame) -> DataFrame:
    """Per topic and event day: records, and how long after their event time they reached the broker.

    Delay is ``kafka_ts - ts`` in seconds; the median and 99th percentile are
    sketch estimates (rank error at most 1/10000 of the rows), the maximum and
    the count of records later than 72 hours are exact. The maximum bounds
    the lateness a stream must tolerate.
    """
    rows = (parsed_wire.where(F.col("ts").isNotNull())
            .withColumns({"event_day": F.to_date("ts"),
                          "delay_s": (F.unix_millis("kafka_ts") - F.unix_millis("ts")) / 1000.0}))
    q = F.percentile_approx("delay_s", [0.5, 0.99], _DELAY_ACCURACY)
    return (rows.groupBy("topic", "event_day").agg(
        F.count("*").alias("records"), q.alias("_q"), F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 72 * 3600).alias("over_72h"))
        .select("topic", "event_day", "records", F.col("_q")[0].alias("p50_delay_s"),
                F.col("_q")[1].alias("p99_delay_s"), "max_delay_s", "over_72h"))


def core_day_gaps(stage: DataFrame, core: DataFrame) -> DataFrame:
    """Per event day up to the core's latest day: staged records, core rows and the difference.

    A day loaded before all its records arrived keeps fewer core rows than
    the stage now holds; ``missing`` is what replacing that day would add
    (negative when the core holds rows the stage no longer has). Both sides
    are counted per day before the join, so only one row per day is joined.
    """
    staged = (stage.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("t_date"))
              .agg(F.count("*").alias("staged")))
    loaded = core.groupBy("t_date").agg(F.count("*").alias("in_core"))
    mark = core.agg(F.max("t_date").alias("mark"))
    days = staged.join(loaded, "t_date", "full_outer").join(F.broadcast(mark), F.col("t_date") <= F.col("mark"))
    return days.select("t_date", F.coalesce("staged", F.lit(0)).alias("staged"),
                       F.coalesce("in_core", F.lit(0)).alias("in_core"),
                       (F.coalesce("staged", F.lit(0)) - F.coalesce("in_core", F.lit(0))).alias("missing"))
