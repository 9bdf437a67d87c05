"""Payouts, concurrent listeners, the star schema and heavy hitters on small hand-built rows."""

import datetime as dt
from collections import Counter

import pandas as pd

from eventmart.operators import sketches
from eventmart.operators.concurrency import peak_listeners
from eventmart.operators.payouts import artist_payouts
from eventmart.plans import star
from eventmart.topics import LISTEN_CORE

MIDNIGHT = dt.datetime(2024, 3, 2)


def core(spark, rows):
    """Core listens from (account, artist, seconds after midnight, seconds played)."""
    out = []
    for i, (account, artist, at, played) in enumerate(rows):
        ts = MIDNIGHT + dt.timedelta(seconds=at)
        out.append((str(i), ts, artist, "song", played, 100, None, "", account, None, "paid", ts.date()))
    return spark.createDataFrame(out, LISTEN_CORE)


def test_overlaps_of_one_account_count_once_and_ends_are_excluded(spark):
    rows = [("a", "x", -60, 120), ("a", "x", -30, 60), ("b", "x", 60, 10), ("c", "x", 65, 10),
            ("d", "x", 7190, 20), (None, "x", 66, 10), ("e", "x", 66, 0), ("e", "x", 66, None)]
    got = [tuple(r) for r in peak_listeners(core(spark, rows)).orderBy("event_day").collect()]
    assert got == [(dt.date(2024, 3, 1), 1, MIDNIGHT - dt.timedelta(seconds=60)),
                   (dt.date(2024, 3, 2), 2, MIDNIGHT + dt.timedelta(seconds=65))]


def test_each_paying_listener_brings_one_fee(spark):
    rows = [("a", "x", 1, 90), ("a", "x", 2, 90), ("a", "x", 3, 90), ("a", "y", 4, 90), ("b", "y", 5, 90), ("c", "y", 6, 5)]
    listens = core(spark, rows)
    got = {r["artist"]: (r["streams"], r["listeners"], r["payout"])
           for r in artist_payouts(listens.unionByName(listens)).collect()}
    assert got == {"x": (3, 1, 0.75), "y": (2, 2, 1.25)}


def test_star_schema_gives_the_listens_back(spark, tmp_path):
    listens = core(spark, [("a", "x", -9, 90), ("a", None, -8, 90), (None, "", 1, 90), ("a", "X", 2, 90), ("b", "x", 3, 90)])
    root = str(tmp_path / "star")
    star.add_days(spark, listens.where("t_date = '2024-03-01'"), root)
    for _ in range(2):  # a repeated load changes nothing
        star.add_days(spark, listens.where("t_date = '2024-03-02'"), root)
    back = star.joined_listens(spark, root).select(*listens.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, listens.collect()))
    assert {r["table_name"]: r["rows"] for r in star.table_sizes(spark, root).collect()} == {
        "listens": 5, "artists": 4, "songs": 4, "accounts": 3, "places": 1}
    assert set(star.facts_without_dimension(spark, root).values()) == {0}


def test_pruned_summaries_keep_the_error_bound():
    k, batches = 5, []
    for i in range(40):  # one frequent key, a steady one, and many that never come back
        batches.append(pd.DataFrame({"song": ["hit"] * 30 + ["steady"] * 10 + [f"{i}-{j}" for j in range(60)]}))
    (out,) = sketches._summaries(["song"], k)(iter(batches))
    true = Counter(s for b in batches for s in b["song"])
    total = out[out["kind"] == "total"].iloc[0]
    assert total["rows"] == 4000 and total["floor"] <= 4000 / (k + 1)
    estimates = {r["song"]: r["excess"] + total["floor"] for _, r in out[out["kind"] == "key"].iterrows()}
    for song in ("hit", "steady"):
        assert true[song] <= estimates[song] <= true[song] + total["floor"]
