"""Parsing, conforming and marts on small hand-built rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import marts
from eventmart.operators.conform import conform_listens, derive_inactivity_listen_time, derive_listen_time
from eventmart.operators.parse import is_readable, parse_records
from eventmart.topics import AUTHS, LISTENS, PAGE_VIEWS, WIRE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 10, 0, 0, 123000)


def wire(spark, values):
    rows = [(i, 0, dt.datetime(2024, 3, 1), None, v.encode() if v is not None else None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_parse_listen_edge_cases(spark):
    values = [
        '{"ts":1709287200123,"sessionId":7}',
        '{"ts":1709287200123,"sessionid":7}',
        '{"ts":1709337599999}',
        '{"ts":1709337600000}',
        '{"ts":1709287200123,"zip":"02134","extra":1}',
        '{"ts":1709287200123,"zip":2134}',
        '{"ts":1709287200123,"userId":""}',
        '{"ts":9000000000000000000}',
        '{"ts":1709287200123,"lon":"NaN","sessionId":"7"}',
        '{}', 'nope', '{"ts":1709287200123,"artist":"x"', '', None, '[]', 'null',
    ]
    rows = {r["kafka_offset"]: r for r in parse_records(wire(spark, values), LISTENS).collect()}
    assert rows[0]["ts"] == T0 and (rows[0]["year"], rows[0]["month"], rows[0]["day"]) == (2024, 3, 1)
    assert rows[0]["sessionId"] == 7 and rows[1]["sessionId"] == 7
    assert rows[2]["ts"] == dt.datetime(2024, 3, 1, 23, 59, 59, 999000) and rows[2]["day"] == 1
    assert rows[3]["ts"] == dt.datetime(2024, 3, 2) and rows[3]["day"] == 2
    assert rows[4]["zip"] == "02134" and rows[5]["zip"] == "2134"
    assert rows[6]["userId"] is None and rows[6]["ts"] == T0
    assert rows[7]["ts"] is None and rows[7]["year"] is None
    assert rows[8]["lon"] is None and rows[8]["sessionId"] is None and rows[8]["ts"] == T0
    for i in range(9, 16):
        assert all(rows[i][c] is None for c in LISTENS.stage_columns), i
    assert list(parse_records(wire(spark, values), LISTENS).columns) == ["kafka_offset", *LISTENS.stage_columns]


def test_readable_means_json_object(spark):
    values = ['{"a":1}', '{}', '[]', 'null', 'nope', '', None, '{"ts":1', '"text"']
    got = [r[0] for r in wire(spark, values).orderBy("kafka_offset").select(is_readable()).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_other_topics_parse_their_fields(spark):
    pv = parse_records(wire(spark, ['{"ts":1709287200123,"page":"Home","status":404,"userId":5}']),
                       PAGE_VIEWS).first()
    assert (pv["page"], pv["status"], pv["userId"]) == ("Home", 404, 5)
    au = parse_records(wire(spark, ['{"ts":1709287200123,"success":false,"userId":""}']), AUTHS).first()
    assert au["success"] is False and au["userId"] is None


CORE_COLUMNS = ("sk string, event_ts timestamp, artist string, song string, listen_duration int, "
                "song_duration int, state string, city string, username string, user_gender string, "
                "user_type string, t_date date")


@pytest.fixture()
def core(spark):
    # Listeners, places and tracks here are made up for the test.
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [
        ("1", dt.datetime(2024, 3, 1, 10), "A", "Intro", 31, 100, "CA", "c", "ann", "F", "paid", d1),
        ("2", dt.datetime(2024, 3, 1, 10, 59, 59, 999000), "B", "Intro", 100, 100, "CA", "c", "ann", "F", "paid", d1),
        ("3", dt.datetime(2024, 3, 1, 11), "A", "Intro", 30, 100, "NY", "c", "bob", "M", "free", d1),
        ("4", dt.datetime(2024, 3, 1, 11, 30), "A", "Outro", 10, 0, "NY", "c", "bob", "M", "paid", d1),
        ("5", dt.datetime(2024, 3, 1, 23, 59, 59, 999000), "A", "Outro", 150, 100, None, "c", None, None, "free", d1),
        ("6", dt.datetime(2024, 3, 2), "B", "Intro", None, 100, "TX", "c", "ann", "F", "paid", d2),
        ("7", dt.datetime(2024, 3, 2, 0, 10), "B", "Intro", 1, 3, "TX", "c", "cy", "F", "paid", d2),
    ]
    return spark.createDataFrame(rows, CORE_COLUMNS)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counted_stream_threshold(core):
    assert sorted(r["sk"] for r in marts.counted_streams(core).collect()) == ["1", "2", "5", "7"]


def test_marts_on_hand_built_rows(core):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert sorted(as_set(marts.daily_users(core)), key=str) == sorted([
        (d1, "F", "paid", 1), (d1, "M", "free", 1), (d1, "M", "paid", 1), (d1, None, "free", 0),
        (d2, "F", "paid", 2)], key=str)
    assert sorted(as_set(marts.song_streams(core)), key=str) == sorted([
        (d1, "Intro", 1), (d1, "Intro", 1), (d1, "Outro", 1), (d2, "Intro", 1)], key=str)
    assert sorted(as_set(marts.artist_streams(core)), key=str) == sorted([
        (d1, "A", 2), (d1, "B", 1), (d2, "B", 1)], key=str)
    assert sorted(as_set(marts.state_activity(core)), key=str) == sorted([
        (d1, "US-CA", 2), (d1, None, 1), (d2, "US-TX", 1)], key=str)
    assert sorted(as_set(marts.hourly_streams(core)), key=str) == sorted([
        (d1, "10:00:00", 2), (d1, "23:00:00", 1), (d2, "00:00:00", 1)], key=str)
    top = [tuple(r) for r in marts.top_artists_overall(core, k=2).collect()]
    assert top == [(d1, "A", 2), (d1, "B", 1)]


def test_marts_sum_to_counted_rows(core):
    n = marts.counted_streams(core).count()
    for build in (marts.song_streams, marts.artist_streams, marts.state_activity, marts.hourly_streams):
        assert build(core).agg(F.sum("streams")).first()[0] == n


def test_listen_time_from_next_listen(spark):
    base = dt.datetime(2024, 3, 1, 23, 50)
    rows = [
        (base, 1, 1, 0, 300.7),
        (base + dt.timedelta(seconds=100.9), 1, 1, 1, 50.0),
        (base + dt.timedelta(seconds=400), 1, 1, 2, 200.0),
        (base + dt.timedelta(minutes=15), 1, 1, 3, 100.0),
        (base, None, 2, 0, 90.0),
        (base, 3, 3, 0, None),
    ]
    df = spark.createDataFrame([(*r, "artist", "song") for r in rows],
                               "ts timestamp, userId long, sessionId int, itemInSession int, duration double, "
                               "artist string, song string")
    got = [(r["itemInSession"], r["userId"], r["listen_duration"], r["song_duration"])
           for r in derive_listen_time(df).collect()]
    assert sorted(got, key=str) == sorted([
        (0, 1, 100, 300), (1, 1, 50, 50), (2, 1, 200, 200), (3, 1, 100, 100), (0, None, 90, 90), (0, 3, None, None)],
        key=str)


def test_listen_time_under_both_session_rules(spark):
    def at(h, m, s=0):
        return dt.datetime(2024, 3, 1) + dt.timedelta(hours=h, minutes=m, seconds=s)

    # (offset, ts, userId, sessionId, itemInSession, duration)
    rows = [
        (0, at(10, 0), 1, 1, 0, 400.5),     # app session 1 ends here; the account goes on 5 min later
        (1, at(10, 5), 1, 2, 0, 2000.0),    # next listen exactly 30 min later: same inactivity session
        (2, at(10, 35), 1, 2, 1, 2500.0),   # next listen 30 min 1 s later: a new inactivity session
        (3, at(11, 5, 1), 1, 2, 2, 100.0),  # delivered twice
        (4, at(11, 5, 1), 1, 2, 2, 100.0),
        (5, at(23, 59, 50), 1, 2, 3, 60.0),  # last listen of the day
        (6, at(24, 0, 10), 1, 2, 4, 30.0),
        (7, at(10, 0), None, 9, 0, 90.0),
        (8, at(10, 0), 3, 3, 0, None),
    ]
    df = spark.createDataFrame([(*r, "artist", "song") for r in rows],
                               "kafka_offset long, ts timestamp, userId long, sessionId int, itemInSession int, "
                               "duration double, artist string, song string")
    both = derive_inactivity_listen_time(derive_listen_time(df, ["kafka_offset"]), tiebreak=["kafka_offset"])
    got = {r["kafka_offset"]: (r["listen_duration"], r["inactivity_listen_duration"]) for r in both.collect()}
    assert got == {0: (400, 300), 1: (1800, 1800), 2: (1801, 2500), 3: (0, 0), 4: (100, 100),
                   5: (60, 60), 6: (30, 30), 7: (90, 90), 8: (None, None)}
    per_day = {tuple(r) for r in marts.streams_by_session_rule(both).collect()}
    assert per_day == {(dt.date(2024, 3, 1), 8, 6, 6, 2), (dt.date(2024, 3, 2), 1, 1, 1, 0)}


def test_conform_listens_username_and_day(spark):
    # Names are made up for the test.
    stage = parse_records(wire(spark, [
        '{"ts":1709287200123,"userId":12,"firstName":"Ann","lastName":"Lee","gender":"F","level":"paid",'
        '"duration":99.9,"artist":" X ","song":"s"}',
        '{"ts":1709287200123,"firstName":"Guest","duration":10}',
        '{"sessionId":1}']), LISTENS)
    rows = sorted(conform_listens(stage).collect(), key=lambda r: str(r["username"]))
    assert len(rows) == 2
    assert rows[0]["username"] == "Ann_Lee_12" and rows[0]["artist"] == " X " and rows[0]["song_duration"] == 99
    assert rows[1]["username"] is None and rows[0]["t_date"] == dt.date(2024, 3, 1)


def test_single_quoted_payloads_are_not_json(spark):
    # Payloads are made up for the test.
    payloads = ['{"artist": "A", "userId": 1}', "{'artist': 'A', 'userId': 1}", '{"artist": "it\'s"}', "{}", "[1]", "", None]
    wire = spark.createDataFrame([(i, None if p is None else p.encode()) for i, p in enumerate(payloads)], "kafka_offset long, value binary")
    artists = {r["kafka_offset"]: r["artist"] for r in parse_records(wire, LISTENS).collect()}
    assert artists == {0: "A", 1: None, 2: "it's", 3: None, 4: None, 5: None, 6: None}
    readable = {r[0]: r[1] for r in wire.select("kafka_offset", is_readable()).collect()}
    assert readable == {0: True, 1: False, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_text_fields_must_be_json_text_and_payloads_one_value(spark):
    # Deliberately corrupted records, made up for the test.
    values = ['{"ts":1,"artist":5,"level":true,"city":{"a":1},"zip":2134}', '{"ts":1,"artist":"5","level":null}',
              '{"ts":1} trailing', '{"ts":1},{"ts":2}', '{"ts":1}]', '{"ts":1}],[', ' {"ts":1}\n']
    df = parse_records(wire(spark, values), LISTENS, keep=("kafka_offset", "value")).withColumn("ok", is_readable())
    rows = {r["kafka_offset"]: r for r in df.collect()}
    assert (rows[0]["artist"], rows[0]["level"], rows[0]["city"], rows[0]["zip"]) == (None, None, None, "2134")
    assert (rows[1]["artist"], rows[1]["level"]) == ("5", None)
    assert [rows[i]["ok"] for i in range(7)] == [True, True, False, False, False, False, True]
    assert [rows[i]["ts"] is not None for i in range(7)] == [True, True, False, False, False, False, True]


def test_zip_takes_text_and_numbers_and_nothing_may_follow_the_object(spark):
    # Deliberately corrupted records, made up for the test.
    values = ['{"ts":1,"zip":{"a":1}}', '{"ts":1,"zip":true}', '{"ts":1,"zip":"true"}', '{"ts":1,"zip":[1]}',
              '{"ts":1,"zip":"{1}"}', '{"ts":1,"zip":7}', '{"ts":1},{}] junk', '{"ts":1,"song":"99","artist":"{x","city":-1}']
    df = parse_records(wire(spark, values), LISTENS, keep=("kafka_offset", "value")).withColumn("ok", is_readable())
    rows = {r["kafka_offset"]: r for r in df.collect()}
    assert [rows[i]["zip"] for i in range(6)] == [None, None, "true", None, "{1}", "7"]
    assert rows[6]["ts"] is None and [rows[i]["ok"] for i in range(8)] == [True] * 6 + [False, True]
    assert (rows[7]["song"], rows[7]["artist"], rows[7]["city"]) == ("99", "{x", None)


def test_only_wanted_fields_are_read_and_each_record_once(spark):
    df = parse_records(wire(spark, ['{"ts":1709287200123,"sessionid":7,"artist":"x"}']), LISTENS, keep=(), fields=["artist", "ts", "sessionId"])
    assert df.columns == ["ts", "sessionId", "artist"] and df.first()["sessionId"] == 7
    plan = df.select("ts").where("ts IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
