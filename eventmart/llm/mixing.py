"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks. Block ``i`` of a source with weight
``w`` may not come before position ``i / w`` and must come by ``(i + 1) / w``;
among the blocks released so far the one with the earliest deadline is next.
So at every position each source is less than one block away from its
weight. Releases and deadlines are computed in whole numbers from the exact
weights, over all blocks, so no error builds up however long the table is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.numbering import numbered
from eventmart.sources.tables import workspace

BLOCK_DOCUMENTS = 16
#: Turns that the driver holds at once.
_TURNS = 1_000_000


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the same proportions, without the sources that have no positive weight."""
    exact = {source: Fraction(w) for source, w in weights.items() if w > 0}
    # Denominators of floats are powers of two, so the largest is a multiple of all.
    scale = max((w.denominator for w in exact.values()), default=1)
    return {source: int(w * scale) for source, w in exact.items()}


def schedule(turns: dict[str, int], blocks: dict[str, int] | None = None) -> Iterator[tuple[str, int, int]]:
    """(source, its block number, position) of every block, earliest deadline first.

    ``turns`` are whole weights and ``blocks`` the number of blocks of each
    source, by default as many as its turns. Positions at which only sources
    without further blocks are due stay free.
    """
    total, blocks = sum(turns.values()), turns if blocks is None else blocks
    released: list[tuple[int, str, int]] = []
    waiting = [(0, source, 0) for source in turns if blocks.get(source)]
    heapq.heapify(waiting)
    position = 0
    while waiting or released:
        if not released:
            position = max(position, waiting[0][0])
        while waiting and waiting[0][0] <= position:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * total // turns[source]), source, block))
        _, source, block = heapq.heappop(released)
        yield source, block, position
        position += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // turns[source], source, block + 1))


def _stored(spark: SparkSession, turns: Iterator[tuple[str, int, int]]) -> DataFrame:
    """The schedule as a table, written part by part so that its length is not bounded by the driver's memory."""
    path = f"{workspace(spark, 'turns')}/data"
    schema = pa.schema([("_source", pa.string()), ("_block", pa.int64()), ("_turn", pa.int64())])
    parts = batched(turns, _TURNS)
    part = next(parts, ())
    while True:
        columns = zip(*part, strict=True) if part else ([], [], [])
        rows = pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        spark.createDataFrame(rows).write.mode("append").parquet(path)
        if not (part := next(parts, ())):
            return spark.read.schema("_source string, _block long, _turn long").parquet(path)


def _sizes(docs: DataFrame, source: str) -> dict[str, int]:
    """Documents of each source; a null source counts as ``""``."""
    counts = docs.groupBy(F.coalesce(source, F.lit("")).alias("source")).count()
    return {row["source"]: row["count"] for row in counts.toLocalIterator()}


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str, float]:
    """Each source's number of documents to a power below one, so that small sources come up more often.

    A null source counts as the source ``""``. There may be any number of sources that the driver can list.
    """
    return {name: count ** power for name, count in _sizes(docs, source).items()}


def mix(docs: DataFrame, weights: dict[str, float], source: str = "source", doc_id: str = "doc_id",
        block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """All rows and columns of ``docs`` with ``mix_block`` (number in its source) and ``mix_position``.

    Sorted by ``mix_position``, the sources follow ``weights`` to less than
    one block of ``block`` documents, until a source has no more; from there
    on its turns are skipped. Inside a source the order is shuffled by a hash
    of the id. A null source counts as ``""``. Sources without a positive
    weight come last. No row is dropped or repeated; repeated rows each get
    a position. An empty table gives an empty result. The driver makes the
    schedule, one step for each block.
    """
    blocks = {name: -(-count // block) for name, count in _sizes(docs, source).items()}
    turns = _stored(docs.sparkSession, schedule(whole_weights(weights), blocks))
    kept = [c for c in docs.columns if c not in ("mix_block", "mix_position")]
    keyed = docs.select(*kept, F.coalesce(source, F.lit("")).alias("_key"))
    rows = numbered(keyed, "_key", [doc_id], "_number").withColumn("mix_block", F.floor(F.col("_number") / block))
    rows = rows.join(turns, (F.col("_key") == F.col("_source")) & (F.col("mix_block") == F.col("_block")), "left")
    position = F.coalesce(F.col("_turn") * block + F.col("_number") % block, F.lit(2**62) + F.col("_number"))
    return rows.select(*kept, "mix_block", position.cast("long").alias("mix_position"))
