"""Stream broker records into each topic's day-partitioned Parquet stage.

The stream is stateless: records are parsed and appended to the folder of
their own event day, whenever they arrive, so late records land in their
day and nothing is dropped. The checkpoint beside the stage records offsets
and the sink's file log, so a restart resumes where the last committed batch
ended and no row is written twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventmart.operators.parse import parse_records
from eventmart.session import ensure_utc
from eventmart.topics import STAGE_PARTITIONS, Topic

# How often a running ingest stream starts a micro-batch.
DEFAULT_TRIGGER = "120 seconds"


def stage_paths(root: str, topic: Topic) -> tuple[str, str]:
    """Stage data folder and its checkpoint folder, side by side under ``root``."""
    base = f"{root.rstrip('/')}/{topic.name}"
    return f"{base}/data", f"{base}/checkpoints"


def stage_writer(wire_stream: DataFrame, topic: Topic, stage_path: str, checkpoint_path: str,
                 trigger: str | None = DEFAULT_TRIGGER) -> DataStreamWriter:
    """Writer that appends parsed records to the stage; not started.

    ``trigger`` is a processing-time interval; None drains every record
    available now, in as many batches as the source's limits allow, then stops.
    """
    writer = (parse_records(wire_stream, topic, keep=()).writeStream
              .format("parquet")
              .partitionBy(*STAGE_PARTITIONS)
              .option("path", stage_path)
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_ingest(spark: SparkSession, streams: dict[Topic, DataFrame], root: str,
                 trigger: str | None = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Start one stage stream per topic, each with its own stage and checkpoint under ``root``."""
    ensure_utc(spark)
    queries = []
    for topic, wire in streams.items():
        data, checkpoint = stage_paths(root, topic)
        queries.append(stage_writer(wire, topic, data, checkpoint, trigger)
                       .queryName(f"stage_{topic.name}").start())
    return queries


def supervise(spark: SparkSession, queries: Iterable[StreamingQuery], bounded: bool) -> None:
    """Keep the streams together: when one stops, all stop.

    A bounded run lets every stream drain, but a failure in any stream stops
    the others at once and is raised. An unbounded run stops the rest as
    soon as one stream ends for any reason. Other streams of the session
    are neither waited for nor touched.
    """
    queries = list(queries)
    try:
        while running := [q for q in queries if q.isActive]:
            ended = [q for q in queries if not q.isActive]
            if any(q.exception() is not None for q in ended) or (ended and not bounded):
                break
            running[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
