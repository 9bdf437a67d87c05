"""Approximate and iterative jobs against exact values computed by DuckDB."""

import math
from collections import defaultdict

import numpy as np
import pytest

from eventmart.plans import activity, discovery, reports
from eventmart.plans import reference_sql as R
from tests.helpers import duck


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def _rank_ok(values, q, phi):
    """True when q sits at a rank within 1% of the group size (plus one for the rank convention) of phi."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - q) < 1e-9]
    return any(abs(r - phi * n) <= 0.01 * n + 1 for r in ranks)


def test_listen_ratio_quantiles(spark, tables, con):
    exact = defaultdict(list)
    for artist, ratio in con.sql("SELECT artist, listen_duration / song_duration FROM listen_core "
                                 "WHERE listen_duration IS NOT NULL AND song_duration > 0").fetchall():
        exact[artist].append(ratio)
    rows = reports.listen_ratio_quantiles(spark, tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        vals = sorted(exact[r["artist"]])
        assert r["listens"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_session_length_quantiles(spark, tables, con):
    exact = defaultdict(list)
    for day, length in con.sql(f"SELECT CAST(first_ts AS DATE), (epoch_ms(last_ts) - epoch_ms(first_ts)) / 1000.0 "
                               f"FROM ({R.SESSION_SUMMARY_SQL})").fetchall():
        exact[day].append(length)
    rows = activity.session_length_quantiles(spark, tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        vals = sorted(exact[r["event_day"]])
        assert r["sessions"] == len(vals)
        for phi, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], phi)


def test_top_songs_bounds(spark, tables, con):
    counts = {(a, s): n for a, s, n in con.sql(
        "SELECT artist, song, COUNT(*) FROM listen_core WHERE listen_duration / nullif(song_duration, 0) > 0.3 "
        "GROUP BY ALL").fetchall()}
    n = sum(counts.values())
    got = {(r["artist"], r["song"]): r["streams"] for r in discovery.top_songs_approx(spark, tables).collect()}
    for key, c in counts.items():
        if c > 0.005 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, est in got.items():
        assert counts[key] <= est <= counts[key] + 0.001 * n


TRANSITIONS_SQL = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (kafka_offset, kafka_ts, value) FROM {R.PARSED_LISTENS}
           WHERE ts IS NOT NULL AND "userId" IS NOT NULL AND "sessionId" IS NOT NULL),
p AS (SELECT artist AS src, lead(artist) OVER (PARTITION BY "userId", "sessionId"
                                              ORDER BY ts, "itemInSession" NULLS FIRST) AS dst FROM l)
SELECT src, dst, COUNT(*) FROM p WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY ALL"""


def test_transition_rank_matches_power_iteration(spark, tables, con):
    edges = con.sql(TRANSITIONS_SQL).fetchall()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    p = m / np.where(out > 0, out, 1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (p @ r + r[out == 0].sum() / n)
        done = np.abs(nxt - r).max() < 1e-15
        r = nxt
        if done:
            break
    got = {row["artist"]: row["rank"] for row in discovery.artist_transition_rank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for a in nodes:
        assert abs(got[a] - r[idx[a]]) < 1e-9
