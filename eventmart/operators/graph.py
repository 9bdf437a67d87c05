"""Artist graphs from listening sessions: transitions, influence rank, co-occurrence."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.sequence import with_next

# PageRank damping factor.
DAMPING = 0.85
# Largest change of any rank at which the iteration stops.
TOLERANCE = 1e-12
MAX_ITERATIONS = 200
# Iterations between reliable checkpoints of the ranks; in between they are
# kept in memory and on disk, and recomputed from the last checkpoint if an
# executor is lost.
CHECKPOINT_EVERY = 10


def session_listens(listens: DataFrame) -> DataFrame:
    """Listens with event time, account and session, repeated deliveries collapsed."""
    fields = [c for c in listens.columns if c != "kafka_offset"]
    return (listens.where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
            .select(*fields).dropDuplicates())


def transitions(listens: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): how often a session plays artist dst right after src, src != dst.

    The next listen of a session is found in hourly buckets, so one very
    long session is not sorted in a single task.
    """
    rows = session_listens(listens).select("userId", "sessionId", "ts", "itemInSession", "artist")
    rows = with_next(rows, ["userId", "sessionId"], ["ts", "itemInSession"], ["artist"], F.lit(True))
    pairs = rows.select(F.col("artist").alias("src"), F.col("next_artist").alias("dst"))
    return (pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count("*").cast("double").alias("w")))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Weighted PageRank over ``edges`` (src, dst, w); ranks sum to 1.

    Nodes are the artists on any edge. A node without out-edges spreads its
    rank evenly over all nodes. Each iteration is one join of ranks with
    edges, one aggregation and one small action (largest change and the
    rank held by nodes without out-edges). Ranks are kept in memory and on
    disk, and checkpointed to the session's checkpoint folder every
    ``CHECKPOINT_EVERY`` iterations, so lineage stays short and a lost
    executor costs at most that many iterations.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = (edges.select(F.col("src").alias("artist")).union(edges.select(F.col("dst").alias("artist")))
             .distinct().join(out_w.select(F.col("src").alias("artist"), F.lit(True).alias("has_out")),
                              "artist", "left")
             .checkpoint())
    # Transition shares, plus a zero-weight self row per node that carries the
    # node's current rank and sink flag through the same join, so each
    # iteration reads the previous ranks once and its plan grows by one join.
    moves = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.lit(False).alias("self")))
    stays = nodes.select(F.col("artist").alias("src"), F.col("artist").alias("dst"), F.lit(0.0).alias("p"),
                         F.lit(True).alias("self"))
    norm = moves.unionByName(stays).checkpoint()
    sizes = nodes.agg(F.count("*").alias("n"), F.count_if(F.col("has_out").isNull()).alias("sinks")).first()
    n = sizes["n"]
    if n == 0:
        return nodes.select("artist", F.lit(0.0).alias("rank"))
    ranks = nodes.select("artist", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = sizes["sinks"] / n
    previous = ranks
    for iteration in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        cached = (ranks.join(norm, ranks["artist"] == norm["src"])
                  .groupBy(F.col("dst").alias("artist"))
                  .agg(F.max(F.when(F.col("self"), F.col("has_out"))).alias("has_out"),
                       F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
                       F.sum(F.col("rank") * F.col("p")).alias("c"))
                  .select("artist", "has_out", "old", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        new = cached
        if iteration % CHECKPOINT_EVERY == 0:
            new = cached.checkpoint()
            cached.unpersist()
        # One pass gives both the largest change and the next round's dangling mass.
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))), F.lit(0.0))
                        .alias("dangling")).first()
        previous.unpersist()
        previous = new
        ranks = new.drop("old")
        dangling = stats["dangling"]
        if stats["delta"] is None or stats["delta"] < tol:
            return ranks.select("artist", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} iterations")


def co_session_pairs(listens: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Unordered artist pairs (a < b) played together in at least ``min_sessions`` sessions.

    Support pruning comes first: an artist in fewer sessions than the
    threshold cannot be in a qualifying pair, so only frequent artists enter
    the self-join on the session. Pairs are aggregated with a partial count
    per task; adaptive execution splits an oversized session's join partition
    (skew join) rather than leaving it to one task.
    """
    sets = (session_listens(listens).where(F.col("artist").isNotNull())
            .select("userId", "sessionId", "artist").distinct())
    frequent = (sets.groupBy("artist").agg(F.count("*").alias("n"))
                .where(F.col("n") >= min_sessions).select("artist"))
    kept = sets.join(frequent, "artist", "left_semi").checkpoint()
    a = kept.select("userId", "sessionId", F.col("artist").alias("artist_a"))
    b = kept.select("userId", "sessionId", F.col("artist").alias("artist_b"))
    pairs = a.join(b, ["userId", "sessionId"]).where(F.col("artist_a") < F.col("artist_b"))
    return (pairs.groupBy("artist_a", "artist_b").agg(F.count("*").alias("sessions"))
            .where(F.col("sessions") >= min_sessions))
