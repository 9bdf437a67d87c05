"""Physical plans: partition pruning, column pruning, partial top-k, and no Python in the main jobs."""

import datetime as dt

import pytest
from eventmart.plans import activity, pipeline, quality, reports


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_marts_read_only_their_columns(spark, tables, capsys):
    plan = plan_of(reports.mart_state_activity(spark, tables), capsys)
    assert "ReadSchema: struct<listen_duration:int,song_duration:int,state:string,t_date:date>" in plan


def test_top_k_per_day_limits_before_the_shuffle(spark, tables, capsys):
    for df in (reports.mart_top_artists_per_day(spark, tables), activity.heaviest_users_daily(spark, tables)):
        assert "WindowGroupLimit" in plan_of(df, capsys) and "Partial" in plan_of(df, capsys)


@pytest.mark.parametrize("job", [pipeline.wire_to_state_activity, reports.mart_daily_users,
                                 activity.sessionize_by_inactivity, activity.user_level_history,
                                 quality.wire_quality_report, quality.topic_consistency_check,
                                 pipeline.sessionized_listen_time])
def test_main_jobs_run_no_python(spark, tables, capsys, job):
    plan = plan_of(job(spark, tables), capsys)
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan
