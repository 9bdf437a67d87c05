"""Artist payouts: every paying listener's fee goes to the artists that this listener streamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.marts import counted_streams


def artist_payouts(core: DataFrame) -> DataFrame:
    """Per month and artist: counted streams, listeners, and the payout in monthly fees.

    A paying listener with streams in a month brings one fee, split over
    artists in proportion to the listener's streams of them, so a month's
    payouts add up to its paying listeners. Rows that differ only in their
    surrogate key are one listen that was loaded twice, and pay once. Rows
    without listener or artist take no part.
    """
    paid = counted_streams(core).where(
        (F.col("user_type") == "paid") & F.col("username").isNotNull() & F.col("artist").isNotNull())
    streams = paid.drop("sk").distinct().groupBy(
        F.date_format("t_date", "yyyy-MM").alias("month"), "username", "artist").agg(F.count("*").alias("n"))
    # At most one row for each artist of a listener is left to sum up here.
    total = F.sum("n").over(Window.partitionBy("month", "username"))
    return streams.withColumn("part", F.col("n") / total).groupBy("month", "artist").agg(
        F.sum("n").alias("streams"), F.count("*").alias("listeners"), F.sum("part").alias("payout"))
