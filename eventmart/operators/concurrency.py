"""How many accounts listen at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds


def peak_listeners(core: DataFrame) -> DataFrame:
    """Per UTC day with any listening: the most accounts listening at one moment, and the first such moment.

    A listen plays from ``event_ts`` (included) for ``listen_duration``
    seconds (end excluded). An account with overlapping listens counts once.
    Rows without account or with no played time are ignored.

    Listens are cut at clock hours, and each hour is counted on its own, so
    neither a busy day nor a busy account ends up in one task.
    """
    start = F.unix_micros("event_ts")
    plays = core.where(F.col("username").isNotNull() & (F.col("listen_duration") > 0)).select(
        "username", start.alias("start"), (start + F.col("listen_duration").cast("long") * 1_000_000).alias("end"))
    first, last = F.floor(F.col("start") / _HOUR), F.floor((F.col("end") - 1) / _HOUR)
    parts = plays.select("username", "start", "end", F.explode(F.sequence(first, last)).alias("hour")).select(
        "username", "hour", F.greatest("start", F.col("hour") * _HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * _HOUR).alias("end"))
    parts = parts.groupBy("username", "hour", "start").agg(F.max("end").alias("end"))

    # Of each listen, only the time that the account's earlier ones leave uncovered.
    earlier = Window.partitionBy("username", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    own = parts.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    changes = own.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("hour", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    listening = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The greatest number, and of equal ones the earliest moment.
    peak = F.max(F.struct(F.col("listeners"), (-F.col("at")).alias("before")))
    return (moments.withColumn("listeners", listening)
            .groupBy(F.to_date(F.timestamp_micros(F.col("hour") * _HOUR)).alias("event_day")).agg(peak.alias("peak"))
            .select("event_day", F.col("peak.listeners").alias("peak_listeners"),
                    F.timestamp_micros(-F.col("peak.before")).alias("peak_at")))
