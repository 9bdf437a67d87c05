"""The next row's values within an ordered group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              keyed: Column, time: str = "ts", bucket_unit: str = "hour", prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><v>`` for each ``v`` in ``values``: its value on the next row of the group.

    Groups are ``keys``, ordered by ``order``, whose first column is ``time``.
    A group is cut into clock buckets of ``bucket_unit``; each bucket is
    ordered on its own, and a small table with one row per (group, bucket)
    supplies, for a bucket's last row, the first row of the next bucket. So
    a single group holding a large share of all rows is still spread over
    many tasks. Rows where ``keyed`` is false take no part: each gets a
    bucket of its own from a row hash and NULL next values.
    """
    keys, order, values = list(keys), list(order), list(values)
    scatter = F.xxhash64(*df.columns)
    d = df.withColumns({
        "_keyed": keyed,
        "_bucket": F.when(keyed, F.unix_seconds(F.date_trunc(bucket_unit, time))).otherwise(scatter),
    })
    part = [*keys, "_bucket"]
    w_in = Window.partitionBy(*part).orderBy(*order)
    d = d.withColumns({f"_in_{v}": F.lead(v).over(w_in) for v in values})
    d = d.withColumn("_last_in_bucket", F.lead(F.lit(1)).over(w_in).isNull())

    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
    firsts = d.where(F.col("_keyed")).groupBy(*part).agg(first.alias("_first"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    firsts = firsts.select(*part, *[F.lead(F.col("_first")[f"_v_{v}"]).over(w_b).alias(f"_nb_{v}") for v in values])

    d = d.join(firsts, part, "left")
    d = d.withColumns({
        f"{prefix}{v}": F.when(~F.col("_keyed"), F.lit(None))
        .when(F.col("_last_in_bucket"), F.col(f"_nb_{v}")).otherwise(F.col(f"_in_{v}"))
        for v in values
    })
    return d.drop("_keyed", "_bucket", "_last_in_bucket", *[f"_in_{v}" for v in values],
                  *[f"_nb_{v}" for v in values])
