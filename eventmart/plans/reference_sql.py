"""Reference SQL, in DuckDB's dialect, for checking the jobs with a second engine.

Each constant computes what the job of the same name returns, over the
tables registered as views under their own names. Parsing follows the same
rules as the Spark jobs: a field of another JSON type is NULL, numbers read
as text keep their digits, and ``ts`` outside years 1 to 9999 is NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

from eventmart.topics import AUTHS, LISTENS, PAGE_VIEWS, Topic

_INT_TYPES = "('BIGINT', 'UBIGINT')"


def _field(name: str, dtype: T.DataType) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type(o, {path})"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {jt} IN {_INT_TYPES} THEN TRY_CAST(o->>{path} AS BIGINT) END"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN {jt} IN {_INT_TYPES} THEN TRY_CAST(o->>{path} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {jt} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(o->>{path} AS DOUBLE) END"
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN TRY_CAST(o->>{path} AS BOOLEAN) END"
    kinds = "('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')" if name == "zip" else "('VARCHAR')"
    return f"CASE WHEN {jt} IN {kinds} THEN o->>{path} END"


def _parse_sql(topic: Topic) -> str:
    # DuckDB column names ignore case, so the lower-case session id spelling gets its own alias.
    alias = {"sessionid": "sessionid_lower"}
    typed = ",\n    ".join(f"{_field(f.name, f.dataType)} AS \"{alias.get(f.name, f.name)}\""
                            for f in topic.json_schema.fields)
    cols = []
    for name in topic.stage_columns:
        if name == "ts":
            cols.append("CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts * 1000) END AS ts")
        elif name == "sessionId" and "sessionid" in topic.json_schema.fieldNames():
            cols.append("coalesce(\"sessionId\", \"sessionid_lower\") AS \"sessionId\"")
        elif name in ("year", "month", "day"):
            continue
        else:
            cols.append(f"\"{name}\"")
    return f"""(
  SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day
  FROM (
    SELECT kafka_offset, kafka_ts, value, {", ".join(cols)}
    FROM (
      SELECT kafka_offset, kafka_ts, value, {typed}
      FROM (
        SELECT kafka_offset, kafka_ts, value,
               CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
        FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS j FROM {topic.wire_table})
      )
    )
  )
)"""


PARSED_LISTENS = _parse_sql(LISTENS)
PARSED_PAGE_VIEWS = _parse_sql(PAGE_VIEWS)
PARSED_AUTHS = _parse_sql(AUTHS)


def _stage_select(topic: Topic, with_offset: bool = True) -> str:
    cols = ", ".join(f"\"{c}\"" for c in topic.stage_columns)
    return f"SELECT {'kafka_offset, ' if with_offset else ''}{cols} FROM "


PARSE_LISTEN_RECORDS_SQL = _stage_select(LISTENS) + PARSED_LISTENS
PARSE_PAGE_VIEW_RECORDS_SQL = _stage_select(PAGE_VIEWS) + PARSED_PAGE_VIEWS
PARSE_AUTH_RECORDS_SQL = _stage_select(AUTHS) + PARSED_AUTHS

STAGE_DAY_SLICE_SQL = (_stage_select(LISTENS, with_offset=False) + PARSED_LISTENS
                       + " WHERE year = 2026 AND month = 2 AND day = 21")

# Listen time: the gap to the same session's next listen that UTC day, capped at the song length.
_LISTEN_TIME = f"""(
  SELECT *, CASE WHEN song_duration IS NULL THEN NULL
                 WHEN next_ts IS NULL THEN song_duration
                 ELSE CAST(least(song_duration, floor((epoch_ms(next_ts) - epoch_ms(ts)) / 1000)) AS INTEGER)
            END AS listen_duration
  FROM (
    SELECT *, TRY_CAST(floor(duration) AS INTEGER) AS song_duration,
           CASE WHEN "userId" IS NOT NULL AND "sessionId" IS NOT NULL THEN
             lead(ts) OVER (PARTITION BY "userId", "sessionId", CAST(ts AS DATE)
                            ORDER BY ts, "itemInSession" NULLS FIRST, kafka_offset) END AS next_ts
    FROM {PARSED_LISTENS} WHERE ts IS NOT NULL
  )
)"""

DERIVE_LISTEN_TIME_SQL = f"SELECT kafka_offset, listen_duration, song_duration FROM {_LISTEN_TIME}"

# Listen time under inactivity sessions: the gap to the account's next listen that UTC day,
# capped at the song length, when it is at most 30 minutes; otherwise the whole song.
SESSIONIZED_LISTEN_TIME_SQL = f"""
SELECT kafka_offset, "userId", ts, song_duration, listen_duration,
       CASE WHEN song_duration IS NULL THEN NULL
            WHEN acct_next_ts IS NOT NULL AND epoch_ms(acct_next_ts) - epoch_ms(ts) <= 1800000
              THEN CAST(least(song_duration, floor((epoch_ms(acct_next_ts) - epoch_ms(ts)) / 1000)) AS INTEGER)
            ELSE song_duration
       END AS inactivity_listen_duration
FROM (
  SELECT *, CASE WHEN "userId" IS NOT NULL THEN
              lead(ts) OVER (PARTITION BY "userId", CAST(ts AS DATE)
                             ORDER BY ts, "itemInSession" NULLS FIRST, kafka_offset) END AS acct_next_ts
  FROM {_LISTEN_TIME}
)"""

SESSION_RULE_COMPARISON_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS t_date, COUNT(*) AS listens,
       count_if(listen_duration / nullif(song_duration, 0) > 0.3) AS app_session_streams,
       count_if(inactivity_listen_duration / nullif(song_duration, 0) > 0.3) AS inactivity_session_streams,
       count_if(listen_duration IS DISTINCT FROM inactivity_listen_duration) AS listens_differing
FROM ({SESSIONIZED_LISTEN_TIME_SQL}) GROUP BY ALL"""

# Counted stream: strictly more than 30% of the song played, zero or NULL length never counts.
_COUNTED = "(listen_duration / nullif(song_duration, 0) > 0.3)"

WIRE_TO_STATE_ACTIVITY_SQL = f"""
SELECT CAST(ts AS DATE) AS t_date, 'US-' || state AS state_code, COUNT(*) AS streams
FROM {_LISTEN_TIME} WHERE {_COUNTED}
GROUP BY ALL"""

CORE_HIGH_WATER_MARK_SQL = "SELECT max(t_date) AS max_date FROM listen_core"

COUNTED_STREAMS_SQL = f"SELECT * FROM listen_core WHERE {_COUNTED}"

MART_DAILY_USERS_SQL = """
SELECT t_date, user_gender AS gender, user_type AS type, COUNT(DISTINCT username) AS amount
FROM listen_core GROUP BY ALL"""

MART_SONG_STREAMS_SQL = f"""
SELECT t_date, song, COUNT(*) AS streams FROM listen_core WHERE {_COUNTED} GROUP BY t_date, artist, song"""

MART_ARTIST_STREAMS_SQL = f"""
SELECT t_date, artist, COUNT(*) AS streams FROM listen_core WHERE {_COUNTED} GROUP BY ALL"""

MART_TOP_ARTISTS_TEN_SQL = MART_ARTIST_STREAMS_SQL + " ORDER BY streams DESC, t_date, artist NULLS LAST LIMIT 10"

MART_TOP_ARTISTS_PER_DAY_SQL = f"""
SELECT t_date, artist, streams FROM ({MART_ARTIST_STREAMS_SQL})
QUALIFY row_number() OVER (PARTITION BY t_date ORDER BY streams DESC, artist NULLS LAST) <= 10"""

MART_TOP_SONGS_PER_DAY_SQL = f"""
SELECT t_date, artist, song, COUNT(*) AS streams FROM listen_core WHERE {_COUNTED} GROUP BY t_date, artist, song
QUALIFY row_number() OVER (PARTITION BY t_date ORDER BY streams DESC, artist NULLS LAST, song NULLS LAST) <= 10"""

MART_STATE_ACTIVITY_SQL = f"""
SELECT t_date, 'US-' || state AS state_code, COUNT(*) AS streams FROM listen_core WHERE {_COUNTED} GROUP BY ALL"""

MART_HOURLY_STREAMS_SQL = f"""
SELECT t_date, strftime(event_ts, '%H:00:00') AS t_time, COUNT(*) AS streams
FROM listen_core WHERE {_COUNTED} GROUP BY ALL"""

COUNTED_STREAMS_BY_TIER_SQL = f"""
SELECT t_date, user_type, COUNT(*) AS streams, COUNT(DISTINCT username) AS listeners
FROM listen_core WHERE {_COUNTED} GROUP BY ALL"""

SONG_COMPLETION_RATES_SQL = """
SELECT artist, song, COUNT(*) AS listens,
       COUNT(*) FILTER (WHERE listen_duration / song_duration > 0.3) AS streams,
       avg(least(1.0, listen_duration / song_duration)) AS completion
FROM listen_core WHERE listen_duration IS NOT NULL AND song_duration > 0 GROUP BY ALL"""

_TIMED_PAGE_VIEWS = f"(SELECT *, CAST(ts AS DATE) AS event_day FROM {PARSED_PAGE_VIEWS} WHERE ts IS NOT NULL)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_day, COUNT(DISTINCT "userId") AS active_users, COUNT(*) AS events
FROM {_TIMED_PAGE_VIEWS} GROUP BY ALL"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT event_day, page, COUNT(*) AS views, COUNT(DISTINCT "userId") AS users
FROM {_TIMED_PAGE_VIEWS} GROUP BY ALL"""

ERROR_RATE_DAILY_SQL = f"""
SELECT event_day, COUNT(status) AS requests, COUNT(*) FILTER (WHERE status >= 400) AS errors,
       COUNT(*) FILTER (WHERE status >= 400) / nullif(COUNT(status), 0) AS error_rate
FROM {_TIMED_PAGE_VIEWS} GROUP BY ALL"""

HEAVIEST_USERS_DAILY_SQL = f"""
SELECT event_day, "userId", events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY events DESC, "userId") AS rank
  FROM (SELECT event_day, "userId", COUNT(*) AS events
        FROM {_TIMED_PAGE_VIEWS} WHERE "userId" IS NOT NULL GROUP BY event_day, "userId"))
WHERE rank <= 10"""

SESSION_SUMMARY_SQL = f"""
SELECT "userId", "sessionId", min(ts) AS first_ts, max(ts) AS last_ts,
       COUNT(DISTINCT "itemInSession") AS events,
       COUNT(DISTINCT "itemInSession") FILTER (WHERE page = 'NextSong') AS listens
FROM {_TIMED_PAGE_VIEWS} WHERE "userId" IS NOT NULL AND "sessionId" IS NOT NULL GROUP BY ALL"""

ROLLING_WEEKLY_ACTIVE_USERS_SQL = f"""
WITH days AS (SELECT DISTINCT event_day, "userId" FROM {_TIMED_PAGE_VIEWS}),
cal AS (SELECT CAST(unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY)) AS DATE) AS d FROM days)
SELECT d AS event_day,
       (SELECT COUNT(DISTINCT "userId") FROM days WHERE event_day BETWEEN d - 6 AND d) AS active_7d
FROM cal"""

AUTH_DAILY_OUTCOMES_SQL = f"""
SELECT CAST(ts AS DATE) AS event_day, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE success) AS successes, COUNT(*) FILTER (WHERE NOT success) AS failures,
       COUNT(DISTINCT "userId") FILTER (WHERE success) AS signed_in_users
FROM {PARSED_AUTHS} WHERE ts IS NOT NULL GROUP BY ALL"""

INGEST_LATE_RECORDS_SQL = f"""
SELECT CAST(ts AS DATE) AS event_day, COUNT(*) AS staged,
       COUNT(*) FILTER (WHERE kafka_ts >= CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS arrived_after_day
FROM {PARSED_LISTENS} WHERE ts IS NOT NULL GROUP BY ALL"""

DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS topic, min(kafka_offset) AS first_offset, COUNT(*) AS copies "
    f"FROM {sql} WHERE ts IS NOT NULL GROUP BY value HAVING COUNT(*) >= 2"
    for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))

LATE_ROWS_MISSED_BY_CORE_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS topic, CAST(ts AS DATE) AS event_day, COUNT(*) AS records, "
    f"COUNT(*) FILTER (WHERE kafka_ts > (CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC') AS missed "
    f"FROM {sql} WHERE ts IS NOT NULL GROUP BY ALL"
    for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))

ARTIST_NAME_VARIANTS_SQL = """
WITH v AS (SELECT lower(trim(artist)) AS name_key, artist AS variant, COUNT(*) AS listens
           FROM listen_core WHERE artist IS NOT NULL GROUP BY ALL),
k AS (SELECT name_key, COUNT(*) AS variants FROM v GROUP BY 1 HAVING COUNT(*) > 1)
SELECT name_key, variant, listens, variants FROM v JOIN k USING (name_key)"""

ARRIVAL_DELAY_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS topic, CAST(ts AS DATE) AS event_day, COUNT(*) AS records, "
    f"max((epoch_ms(kafka_ts) - epoch_ms(ts)) / 1000.0) AS max_delay_s, "
    f"COUNT(*) FILTER (WHERE (epoch_ms(kafka_ts) - epoch_ms(ts)) / 1000.0 > 72 * 3600) AS over_72h "
    f"FROM {sql} WHERE ts IS NOT NULL GROUP BY ALL"
    for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))

_USERNAME = ("CASE WHEN \"userId\" IS NOT NULL THEN "
             "concat_ws('_', \"firstName\", \"lastName\", CAST(\"userId\" AS VARCHAR)) END")

CONFORM_LISTENS_SQL = f"""
SELECT ts AS event_ts, artist, song, listen_duration, song_duration, state, city, {_USERNAME} AS username,
       gender AS user_gender, level AS user_type, CAST(ts AS DATE) AS t_date
FROM {_LISTEN_TIME}"""

CONFORM_PAGE_VIEWS_SQL = f"""
SELECT ts AS event_ts, page, TRY_CAST(floor(duration) AS INTEGER) AS duration, artist, state, city,
       gender AS user_gender, level AS user_type, {_USERNAME} AS username, CAST(ts AS DATE) AS t_date
FROM {PARSED_PAGE_VIEWS} WHERE ts IS NOT NULL"""

CONFORM_AUTH_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS artist, state, city, ts AS registration_ts, CAST(ts AS DATE) AS t_date
FROM {PARSED_AUTHS} WHERE ts IS NOT NULL"""

STAGE_RETENTION_WINDOW_SQL = (_stage_select(LISTENS, with_offset=False) + PARSED_LISTENS
                              + " WHERE make_date(year, month, day) BETWEEN DATE '2026-02-06' AND DATE '2026-03-07'")

DEDUP_LISTENS_SQL = "SELECT DISTINCT " + _stage_select(LISTENS, with_offset=False)[len("SELECT "):] \
    + PARSED_LISTENS + " WHERE ts IS NOT NULL"

_IDENTITY = '"userId", "sessionId", "itemInSession", ts'
_COMPLETE = '"userId" IS NOT NULL AND "sessionId" IS NOT NULL AND "itemInSession" IS NOT NULL AND ts IS NOT NULL'

TOPIC_CONSISTENCY_CHECK_SQL = f"""
WITH l AS (SELECT DISTINCT {_IDENTITY} FROM {PARSED_LISTENS} WHERE {_COMPLETE}),
p AS (SELECT DISTINCT {_IDENTITY} FROM {PARSED_PAGE_VIEWS} WHERE {_COMPLETE} AND page = 'NextSong')
SELECT 'listen_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM p)
UNION ALL
SELECT 'page_view_only' AS side, * FROM (SELECT * FROM p EXCEPT SELECT * FROM l)"""


def _quality_rows(topic: Topic, sql: str) -> str:
    return f"""
SELECT '{topic.name}' AS topic, CAST(ts AS DATE) AS event_day, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE json_type(TRY_CAST(TRY(decode(value)) AS JSON)) IS DISTINCT FROM 'OBJECT') AS unreadable,
       COUNT(*) FILTER (WHERE json_type(TRY_CAST(TRY(decode(value)) AS JSON)) = 'OBJECT' AND "userId" IS NULL) AS no_user,
       COUNT(value) - COUNT(DISTINCT value) AS repeats
FROM {sql} GROUP BY ALL"""


WIRE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _quality_rows(t, sql) for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))


def _quarantine_rows(topic: Topic, sql: str) -> str:
    readable = "json_type(TRY_CAST(TRY(decode(value)) AS JSON)) = 'OBJECT'"
    return f"""
SELECT '{topic.name}' AS topic, kafka_offset,
       CASE WHEN NOT coalesce({readable}, false) THEN 'unreadable' ELSE 'no_event_time' END AS reason,
       decode(value) AS raw_value
FROM {sql} WHERE NOT coalesce({readable}, false) OR ts IS NULL"""


QUARANTINE_UNREADABLE_RECORDS_SQL = " UNION ALL ".join(
    _quarantine_rows(t, sql) for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))

REGISTRATION_COHORT_RETENTION_SQL = f"""
SELECT strftime(make_timestamp(registration * 1000), '%Y-%m') AS cohort_month, event_day,
       COUNT(DISTINCT "userId") AS active_users
FROM {_TIMED_PAGE_VIEWS}
WHERE "userId" IS NOT NULL AND registration BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL"""

FAILED_SIGNIN_BURSTS_SQL = f"""
SELECT "userId", date_trunc('hour', ts) AS hour_start, COUNT(*) AS failures
FROM (SELECT DISTINCT {", ".join(f'"{c}"' for c in AUTHS.stage_columns)} FROM {PARSED_AUTHS}
      WHERE ts IS NOT NULL AND "userId" IS NOT NULL AND success = false)
GROUP BY ALL HAVING COUNT(*) >= 3"""

USER_PROFILE_LATEST_SQL = f"""
SELECT "userId", "firstName", "lastName", gender, level, registration, city, state, zip, ts AS last_seen
FROM {_TIMED_PAGE_VIEWS} WHERE "userId" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "userId" ORDER BY ts DESC, "itemInSession" DESC NULLS LAST,
                           "firstName" DESC NULLS LAST, "lastName" DESC NULLS LAST) = 1"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (
  SELECT "userId", level, ts, "itemInSession",
         lag(level) OVER (PARTITION BY "userId" ORDER BY ts, "itemInSession" NULLS FIRST) AS prev
  FROM {_TIMED_PAGE_VIEWS} WHERE "userId" IS NOT NULL AND level IS NOT NULL)
SELECT "userId", level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY "userId" ORDER BY ts, "itemInSession" NULLS FIRST) AS valid_to
FROM r WHERE prev IS NULL OR prev <> level"""

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH p AS (SELECT "userId", ts, COUNT(*) AS n FROM {_TIMED_PAGE_VIEWS} WHERE "userId" IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 1800000
                     THEN 1 ELSE 0 END AS is_start
      FROM p WINDOW w AS (PARTITION BY "userId" ORDER BY ts)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY "userId" ORDER BY ts) AS sid FROM s)
SELECT "userId", min(ts) AS session_start, max(ts) AS session_end, sum(n) AS events FROM g GROUP BY "userId", sid"""

# ---- streams: the stage holds every record once, parsed --------------------

INGEST_LISTEN_STREAM_SQL = _stage_select(LISTENS, with_offset=False) + PARSED_LISTENS
INGEST_PAGE_VIEW_STREAM_SQL = _stage_select(PAGE_VIEWS, with_offset=False) + PARSED_PAGE_VIEWS
INGEST_AUTH_STREAM_SQL = _stage_select(AUTHS, with_offset=False) + PARSED_AUTHS

INGEST_RESTART_AFTER_STOP_SQL = f"SELECT year, month, day, COUNT(*) AS rows FROM {PARSED_LISTENS} GROUP BY ALL"

INGEST_ALL_TOPICS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS topic, year, month, day, COUNT(*) AS rows FROM {sql} GROUP BY ALL"
    for t, sql in ((LISTENS, PARSED_LISTENS), (PAGE_VIEWS, PARSED_PAGE_VIEWS), (AUTHS, PARSED_AUTHS)))

STREAMING_ARTIST_WINDOW_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, artist, COUNT(*) AS listens
FROM {PARSED_LISTENS} WHERE ts IS NOT NULL GROUP BY ALL"""

STREAMING_ACTIVE_USERS_WINDOW_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, COUNT(DISTINCT "userId") AS users
FROM {PARSED_PAGE_VIEWS} WHERE ts IS NOT NULL AND "userId" IS NOT NULL GROUP BY ALL"""

STREAM_TO_MARTS_SQL = f"""
SELECT CAST(ts AS DATE) AS t_date, artist, COUNT(*) AS streams
FROM {_LISTEN_TIME} WHERE {_COUNTED} GROUP BY ALL"""

# ---- loads onto a copy of listen_core ---------------------------------------

_DAY_LISTENS = f"(SELECT * FROM {_LISTEN_TIME} WHERE CAST(ts AS DATE) = DATE '2026-02-21')"

CORE_SURROGATE_KEYS_SQL = f"""
SELECT COUNT(*) AS rows_loaded, COUNT(*) AS distinct_sk, CAST(0 AS BIGINT) AS null_sk FROM {_DAY_LISTENS}"""

LOAD_DAY_ALL_TOPICS_SQL = f"""
SELECT 'listen_events' AS topic, true AS loaded, COUNT(*) AS rows_written,
       CASE WHEN COUNT(*) > 0 THEN DATE '2026-02-21' ELSE DATE '2026-02-20' END AS mark_after
FROM {PARSED_LISTENS} WHERE CAST(ts AS DATE) = DATE '2026-02-21'
UNION ALL
SELECT 'page_view_events', true, COUNT(*), CASE WHEN COUNT(*) > 0 THEN DATE '2026-02-21' END
FROM {PARSED_PAGE_VIEWS} WHERE CAST(ts AS DATE) = DATE '2026-02-21'
UNION ALL
SELECT 'auth_events', true, COUNT(*), CASE WHEN COUNT(*) > 0 THEN DATE '2026-02-21' END
FROM {PARSED_AUTHS} WHERE CAST(ts AS DATE) = DATE '2026-02-21'"""

BACKFILL_MISSED_DAYS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-21', DATE '2026-03-07', INTERVAL 1 DAY)) AS DATE) AS load_day),
n AS (SELECT CAST(ts AS DATE) AS load_day, COUNT(*) AS rows_written FROM {PARSED_LISTENS} WHERE ts IS NOT NULL GROUP BY 1)
SELECT load_day, coalesce(rows_written, 0) AS rows_written,
       coalesce(max(CASE WHEN rows_written > 0 THEN load_day END) OVER (ORDER BY load_day), DATE '2026-02-20') AS mark_after
FROM days LEFT JOIN n USING (load_day)"""

_CORE_AFTER_BACKFILL = f"""(
  SELECT t_date, artist, song, listen_duration, song_duration, state, username, user_gender, user_type, event_ts
  FROM listen_core
  UNION ALL
  SELECT CAST(ts AS DATE), artist, song, listen_duration, song_duration, state,
         {_USERNAME}, gender, level, ts
  FROM {_LISTEN_TIME} WHERE CAST(ts AS DATE) BETWEEN DATE '2026-02-21' AND DATE '2026-03-07'
)"""

MATERIALIZE_MARTS_INCREMENTAL_SQL = f"""
WITH c AS {_CORE_AFTER_BACKFILL}
SELECT 'users' AS mart, t_date, COUNT(*) AS rows, CAST(sum(amount) AS BIGINT) AS total FROM (
  SELECT t_date, COUNT(DISTINCT username) AS amount FROM c GROUP BY t_date, user_gender, user_type) GROUP BY ALL
UNION ALL
SELECT 'song_streams', t_date, COUNT(*), CAST(sum(streams) AS BIGINT) FROM (
  SELECT t_date, COUNT(*) AS streams FROM c WHERE {_COUNTED} GROUP BY t_date, artist, song) GROUP BY ALL
UNION ALL
SELECT 'artist_streams', t_date, COUNT(*), CAST(sum(streams) AS BIGINT) FROM (
  SELECT t_date, COUNT(*) AS streams FROM c WHERE {_COUNTED} GROUP BY t_date, artist) GROUP BY ALL
UNION ALL
SELECT 'state_activity', t_date, COUNT(*), CAST(sum(streams) AS BIGINT) FROM (
  SELECT t_date, COUNT(*) AS streams FROM c WHERE {_COUNTED} GROUP BY t_date, 'US-' || state) GROUP BY ALL
UNION ALL
SELECT 'hourly_streams', t_date, COUNT(*), CAST(sum(streams) AS BIGINT) FROM (
  SELECT t_date, COUNT(*) AS streams FROM c WHERE {_COUNTED} GROUP BY t_date, strftime(event_ts, '%H')) GROUP BY ALL"""

PUBLISH_MART_VIEWS_SQL = f"""
SELECT 'v_users' AS view_name, COUNT(*) AS rows FROM ({MART_DAILY_USERS_SQL})
UNION ALL SELECT 'v_top_songs', COUNT(*) FROM ({MART_SONG_STREAMS_SQL})
UNION ALL SELECT 'v_top_artists', COUNT(*) FROM ({MART_TOP_ARTISTS_TEN_SQL})
UNION ALL SELECT 'v_state_activeness', COUNT(*) FROM ({MART_STATE_ACTIVITY_SQL})
UNION ALL SELECT 'v_streams_permutation', COUNT(*) FROM ({MART_HOURLY_STREAMS_SQL})"""

# ---- artist graphs -----------------------------------------------------------

ARTIST_PAIRS_IN_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT "userId", "sessionId", artist FROM {PARSED_LISTENS}
           WHERE ts IS NOT NULL AND "userId" IS NOT NULL AND "sessionId" IS NOT NULL AND artist IS NOT NULL)
SELECT a.artist AS artist_a, b.artist AS artist_b, COUNT(*) AS sessions
FROM s a JOIN s b ON a."userId" = b."userId" AND a."sessionId" = b."sessionId" AND a.artist < b.artist
GROUP BY ALL HAVING COUNT(*) >= 5"""

CORE_DAY_GAPS_SQL = f"""
WITH s AS (SELECT CAST(ts AS DATE) AS t_date, COUNT(*) AS staged FROM {PARSED_LISTENS} WHERE ts IS NOT NULL GROUP BY 1),
c AS (SELECT t_date, COUNT(*) AS in_core FROM listen_core GROUP BY 1)
SELECT coalesce(s.t_date, c.t_date) AS t_date, coalesce(staged, 0) AS staged, coalesce(in_core, 0) AS in_core,
       coalesce(staged, 0) - coalesce(in_core, 0) AS missing
FROM s FULL OUTER JOIN c ON s.t_date = c.t_date
WHERE coalesce(s.t_date, c.t_date) <= (SELECT max(t_date) FROM listen_core)"""

# Each paying listener's monthly fee of 1, split over artists by counted streams.
ARTIST_PAYOUTS_SQL = """
SELECT month, artist, CAST(sum(n) AS BIGINT) AS streams, count(*) AS listeners, sum(n / total) AS payout
FROM (
  SELECT month, username, artist, count(*) AS n, sum(count(*)) OVER (PARTITION BY month, username) AS total
  FROM (SELECT DISTINCT * EXCLUDE (sk), strftime(t_date, '%Y-%m') AS month FROM listen_core)
  WHERE listen_duration / nullif(song_duration, 0) > 0.3 AND user_type = 'paid'
    AND username IS NOT NULL AND artist IS NOT NULL
  GROUP BY month, username, artist
)
GROUP BY month, artist"""

# Accounts playing at every moment at which a play starts or a day begins, and each day's greatest number.
PEAK_CONCURRENT_LISTENERS_SQL = """
WITH plays AS (
  SELECT username, event_ts AS s, event_ts + to_seconds(listen_duration) AS e
  FROM listen_core WHERE username IS NOT NULL AND listen_duration > 0
), moments AS (
  SELECT s AS m FROM plays
  UNION
  SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM plays
), counts AS (
  SELECT m, count(DISTINCT username) AS n FROM moments JOIN plays ON s <= m AND m < e GROUP BY m
)
SELECT CAST(m AS DATE) AS event_day, n AS peak_listeners, m AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY CAST(m AS DATE) ORDER BY n DESC, m) = 1"""

UPGRADE_FUNNEL_SQL = f"""
WITH views AS (SELECT "userId" AS u, ts, page FROM {PARSED_PAGE_VIEWS} WHERE ts IS NOT NULL AND "userId" IS NOT NULL),
adverts AS (SELECT u, min(ts) AS advert FROM views WHERE page = 'Roll Advert' GROUP BY u),
upgrades AS (SELECT u, min(ts) AS upgrade FROM views JOIN adverts USING (u)
             WHERE page = 'Upgrade' AND ts > advert GROUP BY u),
submits AS (SELECT u, min(ts) AS submit FROM views JOIN upgrades USING (u)
            WHERE page = 'Submit Upgrade' AND ts > upgrade GROUP BY u)
SELECT CAST(advert AS DATE) AS event_day, count(*) AS saw_advert, count(upgrade) AS opened_upgrade,
       count(submit) AS submitted_upgrade
FROM adverts LEFT JOIN upgrades USING (u) LEFT JOIN submits USING (u) GROUP BY ALL"""


def _inventory_sql(topic: Topic) -> str:
    staged = ", ".join(f"'{name}'" for name in topic.json_schema.fieldNames())
    return f"""
SELECT '{topic.name}' AS topic, field, json_type, count(*) AS records, min(kafka_ts) AS first_seen,
       field IN ({staged}) AS staged
FROM (
  SELECT kafka_ts, field, CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM (SELECT kafka_ts, j, unnest(json_keys(j)) AS field
        FROM (SELECT kafka_ts, TRY_CAST(TRY(decode(value)) AS JSON) AS j FROM {topic.wire_table})
        WHERE json_type(j) = 'OBJECT')
)
GROUP BY ALL"""


WIRE_FIELD_INVENTORY_SQL = " UNION ALL ".join(_inventory_sql(t) for t in (LISTENS, PAGE_VIEWS, AUTHS))

# Rows of the fact table and distinct values of each dimension, after the first days and after all.
STAR_SCHEMA_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM (SELECT {columns} FROM listen_core WHERE t_date <= DATE '2026-02-10')) AS rows_first,
       (SELECT count(*) FROM (SELECT {columns} FROM listen_core)) AS rows_final"""
    for table, columns in (("listens", "sk"), ("artists", "DISTINCT artist"), ("songs", "DISTINCT artist, song"),
                           ("accounts", "DISTINCT username"), ("places", "DISTINCT state, city")))


_CANCELLED = f"""(SELECT DISTINCT "userId" FROM {PARSED_PAGE_VIEWS}
  WHERE page = 'Cancellation Confirmation' AND "userId" IS NOT NULL)"""
ERASE_CANCELLED_ACCOUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS rows_before, count_if(gone) AS rows_deleted, count_if(NOT gone) AS rows_after
        FROM (SELECT coalesce({account} IN (SELECT CAST("userId" AS VARCHAR) FROM {_CANCELLED}), false) AS gone FROM {rows})"""
    for dataset, rows, account in (
        ("listen_stage", PARSED_LISTENS, 'CAST("userId" AS VARCHAR)'),
        ("page_view_stage", PARSED_PAGE_VIEWS, 'CAST("userId" AS VARCHAR)'),
        ("auth_stage", PARSED_AUTHS, 'CAST("userId" AS VARCHAR)'),
        ("listen_core", "listen_core", "string_split(username, '_')[-1]")))

COMPACT_STAGE_FILES_SQL = f"""
SELECT CAST(ts AS DATE) AS event_day, count(*) AS rows, 1 AS files_after FROM {PARSED_LISTENS} GROUP BY ALL"""

SIGNIN_TO_FIRST_LISTEN_SQL = f"""
WITH sign_ins AS (
  SELECT "userId", "sessionId", min(ts) AS signin_ts FROM {PARSED_AUTHS}
  WHERE success AND ts IS NOT NULL AND "userId" IS NOT NULL AND "sessionId" IS NOT NULL GROUP BY ALL
), firsts AS (
  SELECT s."userId", s."sessionId", signin_ts, min(l.ts) AS first_listen_ts
  FROM sign_ins s LEFT JOIN {PARSED_LISTENS} l
    ON l."userId" = s."userId" AND l."sessionId" = s."sessionId" AND l.ts BETWEEN signin_ts AND signin_ts + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT *, epoch_ms(first_listen_ts) - epoch_ms(signin_ts) AS wait_ms FROM firsts"""
