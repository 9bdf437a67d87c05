"""The stage: a topic's parsed records as Parquet partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.sources.compaction import current_files, read_files
from eventmart.topics import STAGE_PARTITIONS, Topic


def read_stage(spark: SparkSession, path: str, topic: Topic) -> DataFrame:
    """Batch scan of a stage folder with the topic's explicit schema.

    An explicit schema keeps the read independent of which files survive
    retention, and the ``year/month/day`` folders give partition pruning to
    any filter on those columns. Where small files were merged, the merged
    ones are read instead.
    """
    files = current_files(spark, path)
    if files:
        return read_files(spark, files, topic)
    return spark.read.schema(topic.stage_schema).parquet(path)


def write_stage(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write parsed records to a stage folder, one directory per event day.

    Rows without an event time land in the null partition and are never dropped.
    The rebalance hint clusters rows by day so each day gets few files, while
    adaptive execution splits a heavy day over several tasks instead of one.
    """
    (df.hint("rebalance", *STAGE_PARTITIONS)
       .write.mode(mode).partitionBy(*STAGE_PARTITIONS).parquet(path))
