"""Streaming sources of broker records.

Both sources deliver the same wire columns (``kafka_offset``,
``kafka_partition``, ``kafka_ts``, ``kafka_key``, ``value``), so parsing and
staging do not care where records come from:

* :func:`read_kafka_stream` subscribes to a Kafka topic (needs the
  ``spark-sql-kafka-0-10`` package on the classpath);
* :func:`read_landing_stream` follows a folder of Parquet files holding
  broker records, the form in which topics are commonly archived or
  replayed; new files are picked up as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.topics import WIRE_SCHEMA


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options of the Kafka source for one topic.

    The stream starts at the earliest retained offset and carries on past
    offsets that expired before they were read. ``max_offsets_per_trigger``
    bounds a micro-batch and ``min_partitions`` splits a broker partition over
    several tasks, which matters when a topic has few partitions.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def _as_wire(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("kafka_key"),
        F.col("value"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      **options) -> DataFrame:
    """Stream one Kafka topic as wire columns; keyword options go to :func:`kafka_options`."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **options))
    return _as_wire(reader.load())


def read_landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker records from Parquet files landing in ``folder``, oldest file first.

    ``files_per_trigger`` bounds a micro-batch the way ``maxOffsetsPerTrigger``
    does for Kafka.
    """
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder).select(*WIRE_SCHEMA.fieldNames())
