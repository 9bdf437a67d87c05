"""Checks over the raw broker records of all topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import inventory, quality
from eventmart.plans.common import listen_core, parsed
from eventmart.session import ensure_utc
from eventmart.sources.tables import read_wire, workspace
from eventmart.topics import LISTENS, PAGE_VIEWS, TOPICS

_WIRE_KEEP = ("kafka_offset", "kafka_ts", "value")


def all_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed records of the three topics with the columns they share and their topic name."""
    frames = []
    for t in TOPICS.values():
        p = parsed(spark, tables, t, keep=_WIRE_KEEP, fields=("ts", "userId"))
        frames.append(quality.with_topic(p, t.name).select("topic", *_WIRE_KEEP, "ts", "userId"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_unreadable_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records that cannot reach the core, written to a quarantine folder and read back."""
    folder = workspace(spark, "quarantine") + "/records"
    unreadable = quality.quarantine(all_topics(spark, tables))
    unreadable.write.partitionBy("topic").parquet(folder)
    return spark.read.schema(unreadable.schema).parquet(folder).select("topic", "kafka_offset", "reason", "raw_value")


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of records delivered more than once per topic."""
    return quality.duplicate_deliveries(all_topics(spark, tables))


def dedup_listens(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly-once listens: staged listen rows with repeated deliveries collapsed."""
    return quality.dedup(parsed(spark, tables, LISTENS, keep=()))


def topic_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Listens without a NextSong page view and the reverse."""
    identity = ("ts", "userId", "sessionId", "itemInSession")
    return quality.topic_mismatches(parsed(spark, tables, LISTENS, keep=(), fields=identity),
                                    parsed(spark, tables, PAGE_VIEWS, keep=(), fields=(*identity, "page")))


def wire_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Totals, unreadable payloads, missing accounts and repeats per topic and day."""
    return quality.wire_quality(all_topics(spark, tables))


def late_rows_missed_by_core(spark: SparkSession, tables: str) -> DataFrame:
    """Records per topic and day arriving after that day's daily load."""
    return quality.late_arrivals(all_topics(spark, tables))


def ingest_late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Per event day: staged listens and those arriving after the day ended."""
    return quality.arrivals_after_day(parsed(spark, tables, LISTENS, keep=("kafka_ts",), fields=("ts",)))


def artist_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Artist names in the core that differ only by case or outer spaces."""
    return quality.name_variants(listen_core(spark, tables)).select("name_key", "variant", "listens", "variants")


def arrival_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How late records of each topic and day reached the broker."""
    return quality.arrival_delays(all_topics(spark, tables))


def core_day_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Listen days whose core rows fall short of the staged records, up to the latest loaded day."""
    return quality.core_day_gaps(parsed(spark, tables, LISTENS, keep=(), fields=("ts",)), listen_core(spark, tables))


def wire_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every field that records of each topic carry, with its JSON types."""
    ensure_utc(spark)
    frames = [inventory.field_inventory(read_wire(spark, tables, t.wire_table), t) for t in TOPICS.values()]
    return reduce(DataFrame.unionByName, frames)
