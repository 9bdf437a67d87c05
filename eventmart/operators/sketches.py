"""Heavy hitters with a bounded overcount, from mergeable per-partition summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counters each partition's summary keeps.
SUMMARY_SIZE = 1000
# A task prunes its counters to the summary's size when it holds this many times more.
PRUNE_ABOVE = 20


def _summaries(keys: list[str], k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, n, cut = None, 0, 0
        for batch in batches:
            found = batch.groupby(keys, dropna=False, sort=False).size()
            n += int(found.sum())
            if counts is not None:
                found = pd.concat([counts, found]).groupby(
                    level=list(range(len(keys))), dropna=False, sort=False).sum()
            counts = found
            if len(counts) > PRUNE_ABOVE * k:
                # Lower every counter by the largest one to go; what was cut belongs to the floor.
                lowest = int(counts.nlargest(k + 1).iloc[-1])
                counts = counts[counts > lowest] - lowest
                cut += lowest
        if counts is None:
            return
        ordered = counts.sort_values(ascending=False, kind="stable")
        kept = ordered.iloc[:k]
        floor = int(ordered.iloc[k]) if len(ordered) > k else 0
        out = kept.reset_index(name="count")
        out["excess"] = out["count"] - floor
        out["kind"] = "key"
        out["floor"] = 0
        out["rows"] = 0
        total = pd.DataFrame([{**{c: None for c in keys}, "count": 0, "excess": 0, "kind": "total",
                               "floor": floor + cut, "rows": n}])
        yield pd.concat([out, total], ignore_index=True)[[*keys, "excess", "kind", "floor", "rows"]]
    return summarize


def partition_summaries(df: DataFrame, keys: list[str], k: int = SUMMARY_SIZE) -> DataFrame:
    """Per partition: its ``k`` most frequent keys with count minus the partition's floor, plus one total row.

    The floor is the largest count the partition dropped, so any key's true
    count in the partition is at most its kept count, or the floor if dropped.
    """
    key_fields = [df.schema[c] for c in keys]
    schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                           T.StructField("excess", T.LongType()), T.StructField("kind", T.StringType()),
                           T.StructField("floor", T.LongType()), T.StructField("rows", T.LongType())])
    return df.select(*keys).mapInPandas(_summaries(keys, k), schema)


def heavy_hitters(summaries: DataFrame, keys: list[str], support: float) -> DataFrame:
    """Keys whose estimated count exceeds ``support`` of all rows, from :func:`partition_summaries`.

    The estimate sums kept counts and, where a partition dropped the key, that
    partition's floor. It is never below the true count and exceeds it by at
    most the sum of floors, which is below rows / (k + 1). Any key above the
    support is kept by some partition, so none is missed. ``summaries``
    should be checkpointed: it is read twice.
    """
    totals = summaries.where(F.col("kind") == "total").agg(
        F.coalesce(F.sum("floor"), F.lit(0)).alias("floors"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    ).first()
    floors, rows = int(totals["floors"]), int(totals["rows"])
    est = (summaries.where(F.col("kind") == "key").groupBy(*keys)
           .agg((F.sum("excess") + F.lit(floors)).alias("streams")))
    return est.where(F.col("streams") > F.lit(support * rows))
