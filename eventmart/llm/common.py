"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.sources.tables import workspace

_SCALE = 1 << 30


def saved(df: DataFrame, label: str, **options: int) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs a re-read instead
    of the whole computation, and the work is not repeated.
    """
    path = f"{workspace(df.sparkSession, label)}/data"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame, name: str) -> DataFrame:
    """``df``, read from files that Spark wrote, with ``name``: 0, 1, 2, ... in the order in which it was written.

    An existing column of that name is replaced.
    """
    kept = [c for c in df.columns if c != name]
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    rows = df.select("*", file.alias("_file"), row.alias("_row"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_file").select(*kept, (F.col("_start") + F.col("_row")).alias(name))


def id_remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: a split that no rerun changes."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def sample_by_label(df: DataFrame, label: str, doc_id: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id; every row where there are fewer.

    The sizes come from a count over all rows, so the expected size is
    bounded at any scale. Rows with a null label or id are left out.
    """
    df = df.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    counts = df.groupBy(label).count().toLocalIterator()
    share = F.lit(0)
    for row in counts:
        bound = min(_SCALE, int(_SCALE * per_label / row["count"]))
        share = F.when(F.col(label) == F.lit(row[label]), F.lit(bound)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(_SCALE)) < share)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df`` inside the tasks; no shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)
    return df.mapInArrow(run, schema)


def broadcast_value(spark: SparkSession, value):
    """A model of fixed size, sent to each executor once."""
    return spark.sparkContext.broadcast(value)
