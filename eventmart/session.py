"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so event days never follow the host clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int = 8, app: str = "eventmart") -> SparkSession:
    """A local session tuned for this workload (tests, examples, single-node runs).

    Adaptive execution re-plans shuffles at run time: it coalesces small
    partitions, splits skewed ones and rebalances file writes.
    """
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(cores))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    return spark
