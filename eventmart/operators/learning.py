"""Models learned from listening and page activity, with Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANCEL_PAGE = "Cancellation Confirmation"


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number the distinct values of ``column`` 0..n-1 without a global sort.

    Each partition numbers its own values; a table with one row per partition
    gives each partition's offset. Only that small table is gathered. The
    numbered values are checkpointed first, so both uses see one partition
    assignment even if a stage is recomputed. Needs the session's
    checkpoint folder.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    with_pid = distinct.withColumn("_pid", F.spark_partition_id())
    local = (with_pid.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - 1)
             .checkpoint())
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_offset", F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(id_column)))


# ---- artist recommendations -------------------------------------------------

def play_counts(core: DataFrame, until: dt.date | None = None, after: dt.date | None = None) -> DataFrame:
    """(username, artist, plays) over listens with both set, optionally limited to a day range."""
    rows = core.where(F.col("username").isNotNull() & F.col("artist").isNotNull())
    if until is not None:
        rows = rows.where(F.col("t_date") <= F.lit(until))
    if after is not None:
        rows = rows.where(F.col("t_date") > F.lit(after))
    return rows.groupBy("username", "artist").agg(F.count("*").alias("plays"))


def recommend_artists(plays: DataFrame, k: int = 10, rank: int = 8, reg: float = 0.1, alpha: float = 1.0,
                      iterations: int = 15, seed: int = 7, light_heard: int = 100) -> DataFrame:
    """Top ``k`` artists per account that it has not played, by implicit-feedback ALS.

    Play counts are confidence weights. Every account with training plays
    gets ranks 1..k (fewer only when fewer unplayed artists exist). Scores
    are exact top lists. An account needs ``k`` candidates more than the
    artists it played, so accounts are scored in groups that double in that
    number, from ``light_heard`` on: no account runs short, and none gets
    more than about twice the candidates it needs beyond the first group.
    """
    users = dense_ids(plays, "username", "uid")
    items = dense_ids(plays, "artist", "iid")
    data = (plays.join(users, "username").join(items, "artist")
            .select("uid", "iid", F.log1p(F.col("plays").cast("double")).alias("strength")).checkpoint())
    model = ALS(userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=rank,
                regParam=reg, alpha=alpha, maxIter=iterations, seed=seed, coldStartStrategy="drop",
                nonnegative=True).fit(data)
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.col("heard") / light_heard))).cast("int")
    heard = data.groupBy("uid").agg(F.count("*").alias("heard")).withColumn("doublings", doublings)
    flat = None
    # One row for each doubling, so a few dozen at the very most.
    for group in heard.groupBy("doublings").agg(F.max("heard").alias("most")).orderBy("doublings").collect():
        accounts = heard.where(F.col("doublings") == group["doublings"]).select("uid")
        recs = model.recommendForUserSubset(accounts, k + group["most"]).select(
            "uid", F.posexplode("recommendations").alias("pos", "r"))
        flat = recs if flat is None else flat.unionByName(recs)
    if flat is None:
        return plays.sparkSession.createDataFrame([], "username string, rank int, artist string, score double")
    flat = flat.select("uid", F.col("r.iid").alias("iid"), F.col("r.rating").cast("double").alias("score"), "pos")
    flat = flat.join(data.select("uid", "iid"), ["uid", "iid"], "left_anti")
    w = Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("pos"))
    top = flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(users, "uid").join(items, "iid")
            .select("username", F.col("rank").cast("int").alias("rank"), "artist", "score"))


def popular_artists(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists overall: the baseline a recommender must beat."""
    return (plays.groupBy("artist").agg(F.sum("plays").alias("plays"))
            .orderBy(F.desc("plays"), F.asc("artist")).limit(k))


def recall_at_k(recommended: DataFrame, held_out: DataFrame) -> float:
    """Mean over accounts with new held-out artists of the share of them recommended."""
    truth = held_out.select("username", "artist").distinct()
    hits = truth.join(recommended.select("username", "artist"), ["username", "artist"], "left_semi") \
        .groupBy("username").agg(F.count("*").alias("hits"))
    per_user = (truth.groupBy("username").agg(F.count("*").alias("n"))
                .join(hits, "username", "left").fillna(0, ["hits"]))
    r = per_user.agg(F.avg(F.col("hits") / F.col("n"))).first()[0]
    return float(r or 0.0)


# ---- taste clusters --------------------------------------------------------

def taste_features(core: DataFrame, columns: int = 256) -> DataFrame:
    """Per account, the shares of its plays by artist, summed into ``columns`` hashed, signed columns.

    Every artist counts, and vectors stay small however many there are. The
    sign, from a second hash, keeps artists that meet in a column from
    looking alike on average.
    """
    rows = core.where(F.col("username").isNotNull() & F.col("artist").isNotNull())
    column = F.pmod(F.xxhash64("artist"), F.lit(columns)).cast("int")
    sign = F.when(F.hash("artist") % 2 == 0, 1.0).otherwise(-1.0)
    sums = rows.groupBy("username", column.alias("column")).agg(F.sum(sign).alias("plays"), F.count("*").alias("n"))
    shares = sums.groupBy("username").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "plays"))).alias("plays"), F.sum("n").alias("total"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(columns - 1)),
                        lambda i: F.coalesce(F.try_element_at("plays", i), F.lit(0.0)) / F.col("total"))
    return shares.select("username", array_to_vector(dense).alias("features"))


def taste_clusters(core: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Accounts grouped by artist play shares with k-means, iterated until the centres settle.

    Returns each account's cluster and its distance to the cluster centre.
    """
    vec = taste_features(core)
    rounds = 50
    while (model := KMeans(k=k, seed=seed, maxIter=rounds, tol=1e-6).fit(vec)).summary.numIter >= rounds:
        rounds *= 2
    out = model.transform(vec)
    centres = out.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "prediction int, centre array<double>")
    out = out.join(F.broadcast(centres), "prediction")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), F.col("centre"),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return out.select("username", F.col("prediction").alias("cluster"), dist.alias("distance"))


# ---- churn ------------------------------------------------------------------

def churn_features(page_views: DataFrame, cut: dt.datetime, horizon_days: int) -> tuple[DataFrame, list[str]]:
    """Per account still there at ``cut``: activity before it, and whether it cancels in the ``horizon_days`` after.

    All accounts are observed up to the same moment, so the amount of
    activity says nothing about the outcome by itself. Every page name in
    the activity is a feature of its own.
    """
    rows = page_views.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    cancel = rows.where(F.col("page") == CANCEL_PAGE).groupBy("userId").agg(F.min("ts").alias("cancel_ts"))
    before = (rows.where(F.col("ts") < F.lit(cut)).join(cancel, "userId", "left")
              .where(F.col("cancel_ts").isNull() | (F.col("cancel_ts") >= F.lit(cut))))
    # The apps have a few dozen pages.
    pages = sorted(r["page"] for r in before.where(F.col("page").isNotNull()).select("page").distinct().collect())
    aggs = [F.count("*").alias("events"),
            F.count_distinct("sessionId").alias("sessions"),
            F.count_distinct(F.to_date("ts")).alias("active_days"),
            F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
            ((F.unix_millis(F.max("ts")) - F.unix_millis(F.min("ts"))) / 86400000.0).alias("span_days")]
    names = ["events", "sessions", "active_days", "paid_share", "span_days"]
    for i, p in enumerate(pages):
        aggs.append((F.count_if(F.col("page") == p) / F.count("*")).alias(f"rate_{i}"))
        names.append(f"rate_{i}")
    until = F.lit(cut + dt.timedelta(days=horizon_days))
    labels = cancel.where(F.col("cancel_ts") < until).select("userId", F.lit(1.0).alias("label"))
    return (before.groupBy("userId").agg(*aggs).join(labels, "userId", "left").fillna(0.0, ["label", "paid_share"]),
            names)


def churn_predictions(page_views: DataFrame, horizon_days: int = 14, test_share: float = 0.3,
                      seed: int = 5) -> DataFrame:
    """Probability that an account cancels in the last ``horizon_days``, from its activity before them.

    Accounts are split into training and held-out sets by a hash of the id, so
    the split is stable across runs; ``held_out`` marks accounts the model
    did not train on.
    """
    last = page_views.where(F.col("ts") <= F.current_timestamp()).agg(F.max("ts")).first()[0] or dt.datetime(1970, 1, 1)
    feats, names = churn_features(page_views, last - dt.timedelta(days=horizon_days), horizon_days + 1)
    feats = feats.withColumn("held_out", (F.abs(F.xxhash64("userId", F.lit(seed))) % 1000) < int(test_share * 1000))
    vec = VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep").transform(feats.fillna(0.0, names))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        vec.where(~F.col("held_out")))
    scaled = scaler.transform(vec)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01).fit(scaled.where(~F.col("held_out")))
    out = lr.transform(scaled)
    return out.select("userId", (F.col("label") > 0).alias("churned"),
                      vector_to_array("probability")[1].alias("churn_probability"),
                      (F.col("prediction") > 0).alias("predicted"), "held_out")
