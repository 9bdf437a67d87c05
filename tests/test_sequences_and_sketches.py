"""Per-account sequences, heavy hitters and graphs against brute-force versions."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np

from eventmart.operators import accounts, graph, sessions, sketches

BASE = dt.datetime(2026, 2, 1, 22, 0)


def page_view_rows(seed=3, users=(1, 2, 3), n=300):
    """Made-up page views: account 1 is heavy, gaps straddle the 30-minute line and hour edges."""
    rnd = random.Random(seed)
    rows = []
    for u in users:
        t = BASE
        for i in range(n if u == 1 else n // 10):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 90]), milliseconds=rnd.randint(0, 999))
            level = "paid" if (i // 17) % 2 else "free"
            rows.append((t, u, 7, i, level))
            if rnd.random() < 0.1:
                rows.append((t, u, 7, i, level))
    rows.append((BASE, None, 1, 0, "free"))
    return rows


def pv_frame(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, itemInSession int, level string")


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for ts, u, *_ in rows:
        if u is not None:
            by_user[u].append(ts)
    out = set()
    for u, tss in by_user.items():
        counts = Counter(tss)
        points = sorted(counts)
        start, prev, n = points[0], points[0], 0
        for t in points:
            if t - prev > gap:
                out.add((u, start, prev, n))
                start, n = t, 0
            n += counts[t]
            prev = t
        out.add((u, start, prev, n))
    return out


def test_sessionize_matches_brute_force(spark):
    rows = page_view_rows()
    got = {tuple(r) for r in sessions.sessionize(pv_frame(spark, rows))
           .select("userId", "session_start", "session_end", "events").collect()}
    assert got == brute_sessions(rows)


def brute_levels(rows):
    by_user = defaultdict(list)
    for ts, u, _, item, level in rows:
        if u is not None and level is not None:
            by_user[u].append((ts, item, level))
    out = set()
    for u, evs in by_user.items():
        evs.sort()
        starts = [(ts, lv) for i, (ts, _, lv) in enumerate(evs) if i == 0 or evs[i - 1][2] != lv]
        for i, (ts, lv) in enumerate(starts):
            out.add((u, lv, ts, starts[i + 1][0] if i + 1 < len(starts) else None))
    return out


def test_level_history_matches_brute_force(spark):
    rows = page_view_rows(seed=9)
    got = {tuple(r) for r in accounts.level_history(pv_frame(spark, rows)).collect()}
    assert got == brute_levels(rows)


def test_merge_level_history_closes_open_interval(spark):
    h = spark.createDataFrame([(1, "free", BASE, None)], "userId long, level string, valid_from timestamp, valid_to timestamp")
    new = spark.createDataFrame([(1, "paid", BASE + dt.timedelta(days=1), None), (2, "free", BASE, None)],
                                "userId long, level string, valid_from timestamp, valid_to timestamp")
    got = {tuple(r) for r in accounts.merge_level_history(h, new).collect()}
    assert got == {(1, "free", BASE, BASE + dt.timedelta(days=1)), (1, "paid", BASE + dt.timedelta(days=1), None),
                   (2, "free", BASE, None)}


def test_profile_upsert_keeps_unseen_and_takes_newer(spark):
    def profile(user, level, hours, item):
        return (user, "a", "b", "F", level, 1, "c", "CA", "1", BASE + dt.timedelta(hours=hours), item)

    cur = spark.createDataFrame([profile(1, "free", 0, 0), profile(2, "paid", 0, 0), profile(4, "paid", 0, 1)],
                                accounts.PROFILE_SCHEMA)
    upd = spark.createDataFrame([profile(1, "paid", 1, 0), profile(3, "free", 0, 0), profile(4, "free", 0, 2)],
                                accounts.PROFILE_SCHEMA)
    got = {r["userId"]: r["level"] for r in accounts.merge_profiles(cur, upd).collect()}
    assert got == {1: "paid", 2: "paid", 3: "free", 4: "free"}  # at the same time the later item counts


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    keys = [("hot", "s")] * 3000 + [(f"a{i % 40}", f"s{i % 7}") for i in range(20000)] \
        + [(None, "s")] * 500 + [(f"rare{i}", None) for i in range(3000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame(keys, "artist string, song string").repartition(6)
    summaries = sketches.partition_summaries(df, ["artist", "song"], k=50).checkpoint()
    support = 0.005
    got = {(r["artist"], r["song"]): r["streams"] for r in sketches.heavy_hitters(summaries, ["artist", "song"], support).collect()}
    truth = Counter(keys)
    n = len(keys)
    for key, c in truth.items():
        if c > support * n:
            assert key in got
        if c < (support - 1 / 51) * n:
            assert key not in got
    for key, est in got.items():
        assert truth[key] <= est <= truth[key] + n / 51


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 1.0), ("c", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["artist"]: r["rank"] for r in graph.pagerank(spark, df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in nodes:
        assert abs(got[a] - r[idx[a]]) < 1e-9


def test_transitions_skip_repeats_and_nulls(spark):
    t = BASE
    rows = [(t, 1, 1, 0, "a"), (t + dt.timedelta(minutes=1), 1, 1, 1, "a"), (t + dt.timedelta(minutes=2), 1, 1, 2, "b"),
            (t + dt.timedelta(minutes=2), 1, 1, 2, "b"), (t + dt.timedelta(minutes=3), 1, 1, 3, None),
            (t + dt.timedelta(minutes=4), 1, 1, 4, "c"), (t, 2, 1, 0, "b"), (t + dt.timedelta(minutes=1), 2, 1, 1, "a")]
    df = spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, itemInSession int, artist string")
    got = {(r["src"], r["dst"]): r["w"] for r in graph.transitions(df).collect()}
    assert got == {("a", "b"): 1.0, ("b", "a"): 1.0}


def test_co_session_pairs_match_brute_force(spark):
    rnd = random.Random(4)
    rows = []
    for s in range(60):
        for i in range(rnd.randint(1, 8)):
            rows.append((BASE + dt.timedelta(minutes=i), s % 7, s, i, rnd.choice("abcdefg")))
    df = spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, itemInSession int, artist string")
    got = {(r["artist_a"], r["artist_b"]): r["sessions"] for r in graph.co_session_pairs(df, 5).collect()}
    sets = defaultdict(set)
    for _, u, s, _, a in rows:
        sets[(u, s)].add(a)
    c = Counter(p for v in sets.values() for p in itertools.combinations(sorted(v), 2))
    assert got == {p: n for p, n in c.items() if n >= 5}


def test_session_summary_counts_items_once(spark):
    rows = [(BASE, 1, 1, 0, "Home"), (BASE, 1, 1, 0, "Home"), (BASE + dt.timedelta(hours=3), 1, 1, 1, "NextSong"),
            (BASE, None, 1, 0, "Home")]
    df = spark.createDataFrame(rows, "ts timestamp, userId long, sessionId int, itemInSession int, page string")
    r = sessions.session_summary(df).collect()
    assert len(r) == 1 and (r[0]["events"], r[0]["listens"]) == (2, 1)
    assert r[0]["last_ts"] - r[0]["first_ts"] == dt.timedelta(hours=3)


def test_with_next_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from eventmart.operators.sequence import with_next

    rnd = random.Random(8)
    rows = []
    for i in range(600):
        key = rnd.choice([1, 2, 3, None])
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 400), seconds=rnd.randint(0, 59))
        rows.append((key, t, i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k long, ts timestamp, item int, artist string")
    got = {r["item"]: (r["next_ts"], r["next_artist"]) for r in
           with_next(df, ["k"], ["ts", "item"], ["ts", "artist"], F.col("k").isNotNull()).collect()}
    want = {}
    for k in {r[0] for r in rows if r[0] is not None}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[a[2]] = (b[1], b[3]) if b else (None, None)
    for r in rows:
        if r[0] is None:
            want[r[2]] = (None, None)
    assert got == want
