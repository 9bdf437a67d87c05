"""Merging a stage's files, erasing accounts and sign-in waits, on small made-up records."""

import datetime as dt
import random

import pytest

from eventmart.operators.parse import parse_records
from eventmart.sources import compaction
from eventmart.sources.broker import read_landing_stream
from eventmart.sources.stage import read_stage
from eventmart.streaming import ingest, waits, windows
from eventmart.topics import AUTHS, LISTENS, WIRE_SCHEMA

DAY = 86_400_000
T0 = 1_770_000_000_000


def records(spark, values):
    """Broker records of ``(arrival in ms, JSON)``."""
    rows = [(i, 0, dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc), None, text.encode()) for i, (at, text) in enumerate(values)]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merged_stage_holds_the_same_rows_and_the_stream_goes_on(spark, tmp_path, monkeypatch):
    data, checkpoint = ingest.stage_paths(str(tmp_path), LISTENS)
    landing = str(tmp_path / "landing")

    def land(first, last):
        for i in range(first, last):
            values = [(T0, f'{{"ts":{T0 + (i + j) % 3 * DAY},"userId":{j}}}') for j in range(6)] + [(T0, "junk"), (T0, "junk")]
            records(spark, values).coalesce(1).write.mode("append").parquet(landing)
        q = ingest.stage_writer(read_landing_stream(spark, landing, 1), LISTENS, data, checkpoint, None).start()
        ingest.supervise(spark, [q], bounded=True)

    def wanted():
        return parse_records(spark.read.parquet(landing), LISTENS, keep=())

    land(0, 4)
    written = compaction._written

    def stopped(session, path):
        if "_merged" in path:
            raise RuntimeError("stopped")
        return written(session, path)

    with monkeypatch.context() as patched:  # a merge that fails once its files are written changes nothing for readers
        patched.setattr(compaction, "_written", stopped)
        with pytest.raises(RuntimeError):
            compaction.compact_stage(spark, data, LISTENS)
    assert same(read_stage(spark, data, LISTENS), wanted())
    assert compaction.compact_stage(spark, data, LISTENS) > 4
    assert same(read_stage(spark, data, LISTENS), wanted())
    assert compaction.stage_files(spark, data, LISTENS).count() == 4
    assert compaction.compact_stage(spark, data, LISTENS) == 0
    land(4, 6)
    assert same(read_stage(spark, data, LISTENS), wanted())
    compaction.compact_stage(spark, data, LISTENS, file_bytes=4000)
    assert same(read_stage(spark, data, LISTENS), wanted())


def test_waits_equal_a_plain_search_and_state_is_released(spark, tmp_path):
    rnd, hour = random.Random(5), 3_600_000
    signs, songs = [], []
    for session in range(40):
        start = T0 + session * 12 * hour
        for at in [start + rnd.randrange(3) * hour for _ in range(rnd.randrange(3))]:
            signs.append((at + rnd.choice([0, 0, 70 * hour]), session, at, rnd.random() < 0.8))
        for at in [start + rnd.randrange(-2, 30) * hour for _ in range(rnd.randrange(4))]:
            songs.append((at + rnd.choice([0, 0, 70 * hour]), session, at, None))
    signs, songs = signs + signs[:5], songs + songs[:5]
    end = max(r[0] for r in signs + songs)
    edges = [T0 - DAY, *[T0 + i * (end - T0) // 4 for i in (1, 2, 3)], end + 1]
    for lo, hi in zip(edges, edges[1:]):
        streams = []
        for topic, rows in ((AUTHS, signs), (LISTENS, songs)):
            texts = [(a, f'{{"ts":{at},"userId":7,"sessionId":{s},"success":{str(bool(ok)).lower()}}}') for a, s, at, ok in rows if lo <= a < hi]
            landing = str(tmp_path / topic.name)
            records(spark, sorted(texts)).coalesce(1).write.mode("append").parquet(landing)
            streams.append(parse_records(read_landing_stream(spark, landing), topic, keep=("kafka_ts",)))
        q = windows.update_log_writer(waits.first_listen_waits(*streams), str(tmp_path / "log"), str(tmp_path / "cp")).start()
        ingest.supervise(spark, [q], bounded=True)
    want = {}
    for session in range(40):
        ok = [at for _, s, at, success in signs if s == session and success]
        if ok:
            heard = [at for _, s, at, _ in songs if s == session and min(ok) <= at <= min(ok) + 24 * hour]
            want[session] = min(heard) - min(ok) if heard else None
    assert {r["sessionId"]: r["wait_ms"] for r in waits.settled_waits(spark.read.parquet(str(tmp_path / "log"))).collect()} == want
    kept = q.lastProgress.stateOperators[0].numRowsTotal
    assert kept < len({r[1] for r in signs + songs})
