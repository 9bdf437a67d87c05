"""Exact nearest vectors by inner product, through vector-approximation files.

Vectors and queries are dealt into blocks, and every block of queries meets
every block of vectors once. Inside such a pair each vector is first seen
only as a cell of a coarse grid, which bounds its score from both sides.
Exact vectors are then read in the order of their upper bounds, until the
k-th best exact score is at least the next bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
CELLS = 16
#: Exact vectors read at a time.
READ = 32


def _best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, score) of the k best vectors for each query; ties go to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    low, width = vectors.min(axis=0), np.ptp(vectors, axis=0) / CELLS
    cells = np.minimum((vectors - low) / np.where(width > 0, width, 1), CELLS - 1).astype(np.uint8)
    middle = queries @ (low + (cells + 0.5) * width).T
    slack = np.abs(queries) @ (width / 2)
    bounds = middle + (slack + 1e-9 * np.abs(queries).sum(axis=1) * (np.abs(vectors).max() + 1))[:, None]
    exact, found = vectors.astype(np.int64), []
    for query, q, upper in zip(query_ids.tolist(), queries.astype(np.int64), bounds, strict=True):
        order = np.argsort(-upper, kind="stable")
        order = order[ids[order] != query]
        best = np.empty((0, 2), np.int64)
        for start in range(0, len(order), READ):
            if len(best) == k and best[-1, 0] > upper[order[start]]:
                break
            read = order[start:start + READ]
            best = np.concatenate([best, np.stack([exact[read] @ q, ids[read]], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        found += [(query, int(i), int(score)) for score, i in best]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles. A query is compared with every vector of its length but those
    with its own id; where fewer than ``k`` exist, all are returned. Ties go
    to the smaller id. Rows with a null id or vector take no part, other
    columns are ignored, and empty tables give an empty result.
    """
    def blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        rows = df.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("d"))
        n = max(1, -(-rows.count() // BLOCK_ROWS))
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n))), n

    left, n_left = blocks(vectors, "v")
    right, n_right = blocks(queries, "q")
    left = left.withColumn("q", F.explode(F.expr(f"sequence(0L, {n_right - 1}L)")))
    right = right.withColumn("v", F.explode(F.expr(f"sequence(0L, {n_left - 1}L)")))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        rows = []
        if ours.num_rows and theirs.num_rows:
            (ids, vecs), (query_ids, asked) = ((
                t["vec_id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                .reshape(t.num_rows, -1)) for t in (ours, theirs))
            rows = _best_in_block(ids, vecs, query_ids, asked, k)
        return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                        names=["query_id", "vec_id", "score"])

    found = (left.groupBy("v", "q", "d").cogroup(right.groupBy("v", "q", "d"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
