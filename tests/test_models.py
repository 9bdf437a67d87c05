"""Models checked by held-out accuracy on made-up data with a planted structure."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventmart.operators import learning

CORE = ("sk string, event_ts timestamp, artist string, song string, listen_duration int, song_duration int, "
        "state string, city string, username string, user_gender string, user_type string, t_date date")


def taste_core(spark, users_per_group=30, seed=2):
    """Made-up listens: three taste groups, each playing its own ten artists, plus one artist everyone plays."""
    rnd = random.Random(seed)
    rows = []
    for g in range(3):
        pool = [f"g{g}_artist{i}" for i in range(10)]
        for u in range(users_per_group):
            name = f"user{g}_{u}"
            for d in range(1, 29):
                day = dt.date(2026, 2, d)
                picks = rnd.sample(pool, 2) + ["everyone"]
                for a in picks:
                    rows.append((f"{name}-{d}-{a}", dt.datetime(2026, 2, d, 12), a, "s", 100, 100, "CA", "c",
                                 name, "F", "free", day))
    return spark.createDataFrame(rows, CORE)


def test_recommendations_beat_popularity_on_planted_tastes(spark):
    core = taste_core(spark)
    cut = dt.date(2026, 2, 10)
    train = learning.play_counts(core, until=cut)
    held = learning.play_counts(core, after=cut).join(train, ["username", "artist"], "left_anti")
    recs = learning.recommend_artists(train, k=3, rank=4, alpha=1.0, reg=0.05)
    assert recs.groupBy("username").agg(F.max("rank")).where(F.col("max(rank)") > 3).count() == 0
    assert recs.join(train, ["username", "artist"], "left_semi").count() == 0
    popular = train.select("username").distinct().crossJoin(learning.popular_artists(train, 3).select("artist"))
    model_recall = learning.recall_at_k(recs, held)
    baseline = learning.recall_at_k(popular, held)
    assert model_recall >= 2 * baseline and model_recall > 0.5


def test_taste_clusters_recover_planted_groups(spark):
    core = taste_core(spark, seed=5)
    clusters = learning.taste_clusters(core, k=3)
    purity = (clusters.withColumn("group", F.substring("username", 5, 1))
              .groupBy("cluster").agg(F.count_distinct("group").alias("groups")))
    assert clusters.select("cluster").distinct().count() == 3
    assert purity.where(F.col("groups") > 1).count() == 0


def test_churn_model_separates_planted_behaviour(spark):
    """Made-up page views: accounts that cancel thumbs down and see errors first; others thumbs up."""
    rnd = random.Random(3)
    rows = []
    for u in range(400):
        churner = u % 4 == 0
        t = dt.datetime(2026, 2, 1)
        for i in range(60):
            t += dt.timedelta(minutes=rnd.randint(300, 1000))
            if churner:
                page = rnd.choice(["Thumbs Down", "Error", "NextSong", "Downgrade", "Roll Advert"])
            else:
                page = rnd.choice(["Thumbs Up", "NextSong", "NextSong", "Add to Playlist", "Add Friend"])
            rows.append((t, u, u * 10 + i // 20, i, page, "free"))
        if churner:
            rows.append((t + dt.timedelta(minutes=1), u, u * 10 + 9, 99, "Cancellation Confirmation", "free"))
    pv = spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, itemInSession int, page string, level string")
    out = learning.churn_predictions(pv)
    held = out.where("held_out").select("churned", "churn_probability").collect()
    pos = [r[1] for r in held if r[0]]
    neg = [r[1] for r in held if not r[0]]
    auc = sum(p > n for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.95


def test_every_account_gets_k_unheard_artists_in_both_tiers(spark):
    # Made-up plays: two accounts heard many artists, the rest few.
    heard = {0: 25, 1: 20}
    rows = [(f"u{u}", f"a{a}", 1 + (u * a) % 3) for u in range(12) for a in range(heard.get(u, 3))]
    plays = spark.createDataFrame(rows, "username string, artist string, plays long")
    recs = learning.recommend_artists(plays, k=3, light_heard=5)
    per_user = {r["username"]: r["n"] for r in recs.groupBy("username").count().withColumnRenamed("count", "n").collect()}
    assert per_user == {f"u{u}": 3 for u in range(1, 12)}  # u0 heard all 25 artists; u1 needs 23 candidates
    assert recs.join(plays, ["username", "artist"], "left_semi").count() == 0


def test_taste_clusters_see_rarely_played_artists(spark):
    # Made-up plays: everyone plays the same 220 popular artists; two groups differ only in 30 rarer ones each.
    rows = []
    for u in range(40):
        rows += [(f"user{u}", f"popular{a}") for a in range(220)]
        rows += [(f"user{u}", f"rare{u % 2}_{a}") for a in range(30) for _ in range(3)]
    core = spark.createDataFrame(rows, "username string, artist string")
    got = {r["username"]: r["cluster"] for r in learning.taste_clusters(core, k=2).collect()}
    groups = [{c for name, c in got.items() if int(name[4:]) % 2 == g} for g in (0, 1)]
    assert len(groups[0]) == len(groups[1]) == 1 and groups[0] != groups[1]


def test_churn_features_end_at_the_cut(spark):
    # Made-up page views: one account before the cut, one that cancels after it, one that cancelled before.
    t = [dt.datetime(2026, 2, d) for d in (1, 2, 20)]
    rows = [(t[0], 1, 1, "Home", "free"), (t[2], 1, 1, "Help", "free"), (t[0], 2, 2, "Home", "free"),
            (t[2], 2, 2, "Cancellation Confirmation", "free"), (t[0], 3, 3, "Home", "free"),
            (t[1], 3, 3, "Cancellation Confirmation", "free")]
    pv = spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, page string, level string")
    feats, names = learning.churn_features(pv, dt.datetime(2026, 2, 10), 14)
    assert {(r["userId"], r["label"], r["events"]) for r in feats.collect()} == {(1, 0.0, 1), (2, 1.0, 1)}
    assert sum(n.startswith("rate_") for n in names) == 1
