"""Artist discovery and account models: graphs, heavy hitters, recommendations, clusters, churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import graph, learning, marts, sketches
from eventmart.plans.common import listen_core, parsed
from eventmart.session import ensure_utc
from eventmart.sources.tables import read_table, workspace
from eventmart.topics import LISTENS, PAGE_VIEWS

# Last day of the training period of the recommender; later days are held out.
TRAIN_UNTIL = dt.date(2026, 2, 15)
# Share of counted streams above which a song is reported as a heavy hitter.
HEAVY_HITTER_SUPPORT = 0.005


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        workspace(spark, "checkpoints")


def artist_transition_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted PageRank of artists in the graph of which artist is played next."""
    _ensure_checkpoint_dir(spark)
    edges = graph.transitions(parsed(spark, tables, LISTENS, keep=()))
    return graph.pagerank(spark, edges.checkpoint())


def artist_pairs_in_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Artist pairs played together in at least five sessions."""
    _ensure_checkpoint_dir(spark)
    plays = parsed(spark, tables, LISTENS, keep=(), fields=("ts", "userId", "sessionId", "artist"))
    return graph.co_session_pairs(plays)


def top_songs_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Songs above half a percent of all counted streams, with a bounded overcount."""
    _ensure_checkpoint_dir(spark)
    counted = marts.counted_streams(listen_core(spark, tables))
    keys = ["artist", "song"]
    summaries = sketches.partition_summaries(counted, keys).checkpoint()
    return sketches.heavy_hitters(summaries, keys, HEAVY_HITTER_SUPPORT)


def artist_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten unheard artists per panel listener from collaborative filtering on plays up to the training cut-off."""
    _ensure_checkpoint_dir(spark)
    ensure_utc(spark)
    plays = learning.play_counts(read_table(spark, tables, "listen_panel"), until=TRAIN_UNTIL)
    return learning.recommend_artists(plays)


def listener_taste_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts grouped into taste clusters by their artist play shares."""
    return learning.taste_clusters(listen_core(spark, tables))


def churn_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Churn probability per account from activity before cancelling."""
    return learning.churn_predictions(parsed(spark, tables, PAGE_VIEWS, keep=()))
