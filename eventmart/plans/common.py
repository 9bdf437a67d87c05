"""Reading helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.parse import parse_records
from eventmart.session import ensure_utc
from eventmart.sources.tables import read_table, read_wire, workspace
from eventmart.topics import Topic


def parsed(spark: SparkSession, tables: str, topic: Topic,
           keep: Sequence[str] = ("kafka_offset",), fields: Sequence[str] | None = None) -> DataFrame:
    """The topic's broker records parsed into stage columns (``fields``, or all), with ``keep`` wire columns first."""
    ensure_utc(spark)
    return parse_records(read_wire(spark, tables, topic.wire_table), topic, keep, fields)


def listen_core(spark: SparkSession, tables: str) -> DataFrame:
    """The loaded core listen table."""
    ensure_utc(spark)
    return read_table(spark, tables, "listen_core")


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the job's folder and read back, so that several uses compute them once."""
    path = workspace(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
