"""Event-time windowed counts over a stream, tolerant of late records.

Both aggregations keep their state in the checkpoint and emit changed
windows every micro-batch (update mode). The watermark trails the latest
event time by the lateness bound, so state of older windows is released
while no record within the bound is dropped. Emitted rows go to an
idempotent per-batch sink; the final value of a window is its row from the
latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Largest delay between an event and its arrival that must still count.
LATENESS = "72 hours"
# Log2 register count of the distinct-account sketches.
SKETCH_LG_K = 14


def artist_window_counts(listens: DataFrame, width: str = "10 minutes", lateness: str = LATENESS) -> DataFrame:
    """Listens per artist in epoch-aligned event-time windows of ``width``; NULL artist is a group."""
    return (listens.where(F.col("ts").isNotNull())
            .withWatermark("ts", lateness)
            .groupBy(F.window("ts", width).alias("w"), "artist")
            .agg(F.count("*").alias("listens"))
            .select(F.col("w.start").alias("window_start"), "artist", "listens"))


def hourly_active_accounts(page_views: DataFrame, lateness: str = LATENESS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct accounts per UTC clock hour of event time.

    A HyperLogLog sketch per window is the streaming state, a few kilobytes
    however many accounts are active; it is exact while a window has few.
    """
    return (page_views.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
            .withWatermark("ts", lateness)
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.hll_sketch_agg("userId", lg_k).alias("sketch"))
            .select(F.col("w.start").alias("window_start"),
                    F.hll_sketch_estimate("sketch").alias("users")))


def update_log_writer(updates: DataFrame, log_path: str, checkpoint_path: str,
                      trigger: str | None = None) -> DataStreamWriter:
    """Sink of an update-mode aggregation: each batch's changed rows, tagged with the batch id.

    A batch rewrites only its own folder, so a retried batch replaces its
    earlier attempt instead of adding to it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}"))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def latest_values(spark: SparkSession, log_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Final state of every key: its values from the latest batch that emitted it."""
    log = spark.read.parquet(log_path)
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return picked.select(*keys, *[F.col("v")[c].alias(c) for c in values])
