"""Daily loads, published views and streams on small hand-built records."""

import datetime as dt
import time
import json

import pytest
from pyspark.sql import functions as F

from eventmart.operators.parse import parse_records
from eventmart.plans import  views
from eventmart.sources.broker import kafka_options, read_landing_stream
from eventmart.sources.stage import read_stage
from eventmart.streaming import ingest, windows
from eventmart.topics import LISTENS, WIRE_SCHEMA


def ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def listen(t, item, user=1, artist="A", duration=200.0):
    """A made-up listen record for the tests."""
    return json.dumps({"ts": ms(t), "userId": user, "sessionId": 5, "itemInSession": item, "artist": artist,
                       "song": "s", "duration": duration, "level": "free", "firstName": "F", "lastName": "L"})


def wire(spark, values, start=0, arrived=None):
    arrived = arrived or dt.datetime(2024, 3, 5)
    return spark.createDataFrame([(start + i, 0, arrived, None, v.encode() if v is not None else None)
                                  for i, v in enumerate(values)], WIRE_SCHEMA)


D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def land(spark, folder, values, start):
    wire(spark, values, start=start).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_writes_every_record_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    data, checkpoint = ingest.stage_paths(str(tmp_path / "stage"), LISTENS)
    first = [listen(dt.datetime(2024, 3, 1, 10, i), i) for i in range(5)] + ["{}", None]
    late = [listen(dt.datetime(2024, 2, 28, 23, 59), 1)]
    second = [listen(dt.datetime(2024, 3, 2, 0, i), i) for i in range(3)]
    land(spark, landing, first, 0)
    q = ingest.stage_writer(read_landing_stream(spark, landing, 1), LISTENS, data, checkpoint, None).start()
    ingest.supervise(spark, [q], bounded=True)
    land(spark, landing, late, 100)
    land(spark, landing, second, 200)
    q = ingest.stage_writer(read_landing_stream(spark, landing, 1), LISTENS, data, checkpoint, None).start()
    ingest.supervise(spark, [q], bounded=True)
    counts = {(r["year"], r["month"], r["day"]): r["n"] for r in read_stage(spark, data, LISTENS)
              .groupBy("year", "month", "day").agg(F.count("*").alias("n")).collect()}
    assert counts == {(2024, 3, 1): 5, (None, None, None): 2, (2024, 2, 28): 1, (2024, 3, 2): 3}


def test_stream_window_counts_keep_late_records(spark, tmp_path):
    landing = str(tmp_path / "landing")
    t = dt.datetime(2024, 3, 1, 10, 3)
    land(spark, landing, [listen(t, 0), listen(t + dt.timedelta(hours=50), 1)], 0)
    land(spark, landing, [listen(t + dt.timedelta(minutes=2), 2), listen(t + dt.timedelta(minutes=20), 3, artist=None)], 10)
    parsed = parse_records(read_landing_stream(spark, landing, 1), LISTENS, keep=())
    q = windows.update_log_writer(windows.artist_window_counts(parsed), str(tmp_path / "log"),
                                  str(tmp_path / "cp")).start()
    q.awaitTermination()
    got = {(r["window_start"], r["artist"]): r["listens"] for r in
           windows.latest_values(spark, str(tmp_path / "log"), ["window_start", "artist"], ["listens"]).collect()}
    assert got == {(dt.datetime(2024, 3, 1, 10, 0), "A"): 2, (dt.datetime(2024, 3, 1, 10, 20), None): 1,
                   (dt.datetime(2024, 3, 3, 12, 0), "A"): 1}


def test_kafka_options_map_reader_settings():
    opts = kafka_options("broker:9092", "listen_events", max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "listen_events",
                    "startingOffsets": "earliest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "1000"}


def test_incremental_profiles_equal_one_pass(spark, tables):
    from eventmart.operators import accounts
    from eventmart.plans import activity
    from eventmart.plans.common import parsed
    from eventmart.topics import PAGE_VIEWS

    inc = activity.user_profile_latest(spark, tables)
    fresh = accounts.latest_profiles(parsed(spark, tables, PAGE_VIEWS, keep=())).drop("itemInSession")
    assert inc.count() == fresh.count()
    assert inc.exceptAll(fresh).count() == 0 and fresh.exceptAll(inc).count() == 0


def test_a_failing_stream_stops_the_others(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    landing = str(tmp_path / "landing")
    land(spark, landing, [listen(dt.datetime(2024, 3, 1, 10), 0)], 0)
    good = ingest.stage_writer(read_landing_stream(spark, landing, 1), LISTENS,
                               str(tmp_path / "a" / "data"), str(tmp_path / "a" / "cp"), "1 second").start()

    def explode(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    bad = (read_landing_stream(spark, landing, 1).writeStream.foreachBatch(explode)
           .option("checkpointLocation", str(tmp_path / "b" / "cp")).start())
    with pytest.raises(StreamingQueryException):
        ingest.supervise(spark, [good, bad], bounded=True)
    assert not good.isActive and not bad.isActive


def test_ingest_is_independent_of_other_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [listen(dt.datetime(2024, 3, 1, 10), 0)], 0)

    def explode(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    other = (read_landing_stream(spark, landing, 1).writeStream.foreachBatch(explode)
             .option("checkpointLocation", str(tmp_path / "other")).start())
    while other.isActive:
        time.sleep(0.05)
    data = str(tmp_path / "data")
    healthy = ingest.stage_writer(read_landing_stream(spark, landing), LISTENS, data, str(tmp_path / "cp"), None).start()
    ingest.supervise(spark, [healthy], bounded=True)
    assert spark.read.parquet(data).count() == 1
