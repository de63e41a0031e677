"""Test the lookup of pollution levels as of forecast issue time against a brute-force search."""

import random
from statistics import fmean

from hazecast.operators.weather import join_forecasts_with_outcomes
from hazecast.schemas import TARGET
from tests.helpers import (
    forecast,
    make_forecasts,
    make_df,
    get_query_plan,
    collect_tuples,
)


def test_history_is_looked_up_only_at_forecast_issue_times(spark, capsys):
    rng = random.Random(2)
    hours = [hour for hour in range(3, 101) if hour % 7 and not 40 < hour < 70]
    levels = [(s, h, rng.random() if h % 5 else None) for s in range(20) for h in hours]
    issue_keys = [
        (site, issued_at)
        for site in range(20)
        for issued_at in (0, 3, 4, 30.5, 31, 69, 99.5)
    ]
    hourly_df = make_df(
        spark, f"location_id bigint, datetime timestamp, {TARGET} double", levels
    )
    forecast_rows = [
        forecast(site, issued_at, 100) for site, issued_at in [*issue_keys, (77, 9)]
    ]
    joined_df = join_forecasts_with_outcomes(
        make_forecasts(spark, *forecast_rows), hourly_df
    )

    expected = []
    for site, issued_at in issue_keys:
        history = [
            (hour, level)
            for s, hour, level in levels
            if s == site and hour + 1 <= issued_at
        ]
        non_null = [(hour, level) for hour, level in history if level is not None]
        past_day = [level for hour, level in non_null if hour >= issued_at - 24]
        latest = (
            (history[-1][0], round(non_null[-1][1], 6)) if history else (None, None)
        )
        expected.append(
            (site, issued_at, *latest, round(fmean(past_day), 6) if past_day else None)
        )
    columns = ("location_id", "issued_at", "last_hour", "last_pm25", "past_day_mean")
    assert collect_tuples(joined_df, *columns) == expected
    assert "Window" not in get_query_plan(joined_df, capsys)
