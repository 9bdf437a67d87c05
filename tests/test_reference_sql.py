"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from eventmart.plans import activity, pipeline, quality, reports, star
from eventmart.plans import reference_sql as R
from tests.helpers import assert_same_rows, duck

CASES = {
    "parse_listen_records": (pipeline.parse_listen_records, R.PARSE_LISTEN_RECORDS_SQL),
    "parse_page_view_records": (pipeline.parse_page_view_records, R.PARSE_PAGE_VIEW_RECORDS_SQL),
    "parse_auth_records": (pipeline.parse_auth_records, R.PARSE_AUTH_RECORDS_SQL),
    "derive_listen_time": (pipeline.listen_time, R.DERIVE_LISTEN_TIME_SQL),
    "sessionized_listen_time": (pipeline.sessionized_listen_time, R.SESSIONIZED_LISTEN_TIME_SQL),
    "session_rule_comparison_daily": (pipeline.session_rule_comparison_daily,
                                      R.SESSION_RULE_COMPARISON_DAILY_SQL),
    "wire_to_state_activity": (pipeline.wire_to_state_activity, R.WIRE_TO_STATE_ACTIVITY_SQL),
    "stage_day_slice": (pipeline.stage_day_slice, R.STAGE_DAY_SLICE_SQL),
    "core_high_water_mark": (reports.core_high_water_mark, R.CORE_HIGH_WATER_MARK_SQL),
    "counted_streams": (reports.counted_streams, R.COUNTED_STREAMS_SQL),
    "mart_daily_users": (reports.mart_daily_users, R.MART_DAILY_USERS_SQL),
    "mart_daily_users_approx": (reports.mart_daily_users_approx, R.MART_DAILY_USERS_SQL),
    "mart_song_streams": (reports.mart_song_streams, R.MART_SONG_STREAMS_SQL),
    "mart_artist_streams": (reports.mart_artist_streams, R.MART_ARTIST_STREAMS_SQL),
    "mart_top_artists_ten": (reports.mart_top_artists_ten, R.MART_TOP_ARTISTS_TEN_SQL),
    "mart_top_artists_per_day": (reports.mart_top_artists_per_day, R.MART_TOP_ARTISTS_PER_DAY_SQL),
    "mart_top_songs_per_day": (reports.mart_top_songs_per_day, R.MART_TOP_SONGS_PER_DAY_SQL),
    "mart_state_activity": (reports.mart_state_activity, R.MART_STATE_ACTIVITY_SQL),
    "mart_hourly_streams": (reports.mart_hourly_streams, R.MART_HOURLY_STREAMS_SQL),
    "counted_streams_by_tier": (reports.counted_streams_by_tier, R.COUNTED_STREAMS_BY_TIER_SQL),
    "song_completion_rates": (reports.song_completion_rates, R.SONG_COMPLETION_RATES_SQL),
    "daily_active_users": (activity.daily_active_users, R.DAILY_ACTIVE_USERS_SQL),
    "rolling_weekly_active_users": (activity.rolling_weekly_active_users, R.ROLLING_WEEKLY_ACTIVE_USERS_SQL),
    "page_counts_daily": (activity.page_counts_daily, R.PAGE_COUNTS_DAILY_SQL),
    "error_rate_daily": (activity.error_rate_daily, R.ERROR_RATE_DAILY_SQL),
    "heaviest_users_daily": (activity.heaviest_users_daily, R.HEAVIEST_USERS_DAILY_SQL),
    "session_summary": (activity.session_summary, R.SESSION_SUMMARY_SQL),
    "auth_daily_outcomes": (activity.auth_daily_outcomes, R.AUTH_DAILY_OUTCOMES_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries, R.DUPLICATE_DELIVERIES_SQL),
    "late_rows_missed_by_core": (quality.late_rows_missed_by_core, R.LATE_ROWS_MISSED_BY_CORE_SQL),
    "ingest_late_records": (quality.ingest_late_records, R.INGEST_LATE_RECORDS_SQL),
    "artist_name_variants": (quality.artist_name_variants, R.ARTIST_NAME_VARIANTS_SQL),
    "conform_listens": (pipeline.conform_listen_records, R.CONFORM_LISTENS_SQL),
    "conform_page_views": (pipeline.conform_page_view_records, R.CONFORM_PAGE_VIEWS_SQL),
    "conform_auth": (pipeline.conform_auth_records, R.CONFORM_AUTH_SQL),
    "stage_retention_window": (pipeline.stage_retention_window, R.STAGE_RETENTION_WINDOW_SQL),
    "dedup_listens": (quality.dedup_listens, R.DEDUP_LISTENS_SQL),
    "topic_consistency_check": (quality.topic_consistency_check, R.TOPIC_CONSISTENCY_CHECK_SQL),
    "wire_quality_report": (quality.wire_quality_report, R.WIRE_QUALITY_REPORT_SQL),
    "quarantine_unreadable_records": (quality.quarantine_unreadable_records, R.QUARANTINE_UNREADABLE_RECORDS_SQL),
    "registration_cohort_retention": (activity.registration_cohort_retention, R.REGISTRATION_COHORT_RETENTION_SQL),
    "failed_signin_bursts": (activity.failed_signin_bursts, R.FAILED_SIGNIN_BURSTS_SQL),
    "user_profile_latest": (activity.user_profile_latest, R.USER_PROFILE_LATEST_SQL),
    "user_level_history": (activity.user_level_history, R.USER_LEVEL_HISTORY_SQL),
    "sessionize_by_inactivity": (activity.sessionize_by_inactivity, R.SESSIONIZE_BY_INACTIVITY_SQL),
    "core_day_gaps": (quality.core_day_gaps, R.CORE_DAY_GAPS_SQL),
    "artist_payouts": (reports.artist_payouts, R.ARTIST_PAYOUTS_SQL),
    "peak_concurrent_listeners": (reports.peak_concurrent_listeners, R.PEAK_CONCURRENT_LISTENERS_SQL),
    "upgrade_funnel": (activity.upgrade_funnel, R.UPGRADE_FUNNEL_SQL),
    "wire_field_inventory": (quality.wire_field_inventory, R.WIRE_FIELD_INVENTORY_SQL),
    "star_schema_sizes": (star.star_schema_sizes, R.STAR_SCHEMA_SIZES_SQL),
}


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), con, sql)


@pytest.fixture(scope="module")
def odd_con(tables_root):
    return duck(f"{tables_root}/odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, tables_root, odd_con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{tables_root}/odd"), odd_con, sql)


def test_arrival_delays_exact_parts_and_quantiles(spark, tables, con):
    df = quality.arrival_delay_profile(spark, tables)
    assert_same_rows(df.select("topic", "event_day", "records", "max_delay_s", "over_72h"), con,
                     R.ARRIVAL_DELAY_EXACT_SQL)
    for r in df.collect():
        assert r["p50_delay_s"] <= r["p99_delay_s"] <= r["max_delay_s"]
