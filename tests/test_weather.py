from hazecast.operators import weather
from tests.helpers import (
    NAN,
    SITE_SERIES_SCHEMA,
    forecast,
    make_forecasts,
    make_df,
    report,
    site_weather,
    collect_tuples,
)


def test_aggregates_reports_hourly_with_circular_mean_wind_direction(spark):
    reports = site_weather(
        spark,
        *[report(1, 0, 2, winddir=350)] * 2,
        report(1, 0.5, 4, winddir=10),
        report(1, 1, NAN, winddir=90),
        report(1, 1, None, winddir=90),
        report(1, 1, None, winddir=270),
        *[report(1, 2, winddir=360), report(1, None)],
    )
    hourly_rows = collect_tuples(
        weather.aggregate_hourly_weather(reports),
        "datetime",
        "n_reports",
        "temperature",
        "winddir",
    )
    assert hourly_rows == [(0, 2, 3, 0), (1, 2, None, None), (2, 1, 1, 0)]


def test_joins_single_latest_weather_report_within_three_hours(spark):
    series = make_df(
        spark,
        SITE_SERIES_SCHEMA,
        [(1, hour, 9) for hour in (0, 1, 4, 5, 11, 13, 14)] + [(2, 1, 9)],
    )
    reports = site_weather(
        spark,
        report(1, 1, NAN, humidity=99),
        report(1, 1, 5, humidity=None),
        report(1, 1, 4, humidity=80),
        *[report(1, 10.25, 9), report(1, 10.5, 7), report(1, None)],
    )
    joined = weather.join_latest_weather(series, reports)
    assert collect_tuples(
        joined, "location_id", "datetime", "weather_time", "temperature", "humidity"
    ) == [
        (1, 0, None, None, None),
        (1, 1, 1, 5, None),
        (1, 4, 1, 5, None),
        (1, 5, None, None, None),
        (1, 11, 10.5, 7, 50),
        (1, 13, 10.5, 7, 50),
        (1, 14, None, None, None),
        (2, 1, None, None, None),
    ]


def test_weather_join_audit_counts_unmatched_and_duplicated_hours(spark):
    series = make_df(spark, SITE_SERIES_SCHEMA, [(1, 0, 9), (1, 1, 9), (2, 0, 9)])
    reports = [
        report(1, 0),
        report(1, 0),
        report(1, 1.5),
        report(1, None),
        report(3, 0),
    ]
    assert collect_tuples(
        weather.audit_weather_join(series, site_weather(spark, *reports))
    ) == [
        (1, 2, 1, 1, 4, 2, 1),
        (2, 1, 1, 0, 0, 0, 0),
        (3, 0, 0, 0, 1, 0, 0),
    ]


def test_forecast_errors_count_duplicate_forecasts_once(spark):
    forecasts = make_forecasts(
        spark,
        *[forecast(1, 0.5, 2, temperature=5)] * 2,
        forecast(2, 1, 2, temperature=0),
        forecast(1, 2, 2, temperature=99),
        forecast(1, 0, 2, temperature=NAN),
    )
    observations = site_weather(
        spark, report(1, 2, 1), report(1, 2, 3), report(2, 2, 4)
    )
    errors = weather.compute_forecast_errors(forecasts, observations).where(
        "measure = 'temperature'"
    )
    assert collect_tuples(errors) == [("temperature", 1, 2, -0.5, 3.5, 3.535534)]


def test_forecast_features_use_only_hours_completed_by_issue_time(spark):
    series = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, hour, hour) for hour in (0, 1, 23, 24, 100)]
    )
    forecast_rows = [
        forecast(1, issued_at, 100) for issued_at in (0.5, 24, 24, 24.5, 90, 100)
    ]
    joined = weather.join_forecasts_with_outcomes(
        make_forecasts(spark, *forecast_rows, forecast(1, 24, 99)), series
    )
    assert collect_tuples(
        joined, "issued_at", "lead_hours", "last_hour", "last_pm25", "past_day_mean"
    ) == [
        (0.5, 99, None, None, None),
        (24, 76, 23, 23, 8),
        (24.5, 75, 23, 23, 12),
        (90, 10, 24, 24, None),
    ]
