"""Tests for forecast replay and model stability."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from hazecast.models import horizons, outlook
from hazecast.models.grids import Grid, fit_grids
from hazecast.models.pooled import Examples
from hazecast.operators.training_table import build_pooled_training_table
from hazecast.plans import features, series
from hazecast.plans.forecasts import (
    forecast_horizon_errors,
    forest_stability_report,
    train_model,
)
from hazecast.schemas import BY_SITE, TARGET
from tests.compare import as_pandas, assert_same_rows, run_sql
from tests.helpers import (
    SITE_SERIES_SCHEMA,
    SMALL_FOREST,
    at,
    forecast,
    make_forecasts,
    make_df,
    report,
    make_seasonal_data,
    site_weather,
    collect_tuples,
)

NAIVE_ERRORS_SQL = f"""
WITH examples AS MATERIALIZED ({features.CHRONOLOGICAL_SPLIT_SQL}),
train AS (SELECT max(datetime) AS until, avg(label) AS mean FROM examples WHERE split = 'train'),
issues AS (
  SELECT location_id, make_timestamp(epoch_us(issued_at)) AS datetime FROM weather_forecasts),
origins AS (
  SELECT DISTINCT location_id, datetime AS origin, label, mean
  FROM examples JOIN issues USING (location_id, datetime), train WHERE datetime > until)
SELECT date_diff('hour', origin, datetime)::INT AS horizon, count(*) AS n_pairs,
       avg({TARGET}) AS observed_mean, sqrt(avg(pow(label - {TARGET}, 2))) AS persistence_rmse,
       sqrt(avg(pow(mean - {TARGET}, 2))) AS baseline_rmse
FROM origins JOIN ({series.SITE_LEVELS_SQL}) USING (location_id)
WHERE horizon BETWEEN 1 AND 24 GROUP BY horizon
"""


def test_replay_matches_forecast_from_history_truncated_at_origin(spark):
    levels, reports = make_seasonal_data(200)
    levels = [row for row in levels if row[1] not in (172, 185)]
    duplicates = [report(1, 168), report(1, 170), *[report(1, 189)] * 30]
    hourly_df = make_df(spark, SITE_SERIES_SCHEMA, levels)
    weather_df = site_weather(spark, *reports, *duplicates)
    examples = Examples.of(build_pooled_training_table(hourly_df, weather_df, BY_SITE))
    split_df = examples.rows.withColumn(
        "split", expr("if(position <= 161, 'train', 'holdout')")
    )
    forecaster = examples.fit(161, SMALL_FOREST)
    weather_forecasts = [
        forecast(1, issued_at, hour, windspeed=(issued_at + hour) % 10)
        for issued_at in (150, 160, 170, 170, 175.5, 185, 190)
        for hour in range(int(issued_at) + 1, int(issued_at) + 30, 2)
    ]
    weather_forecasts = make_forecasts(spark, *weather_forecasts)

    replayed_df = horizons.replay_forecasts(
        forecaster, split_df, weather_forecasts
    ).cache()
    assert collect_tuples(replayed_df.groupBy("origin").count()) == [
        (170, 24),
        (190, 24),
    ]
    for origin in map(at, (170, 190)):
        history_df = split_df.where(col("datetime") <= origin)
        expected = outlook.forecast_recursively(
            forecaster, history_df, weather_forecasts
        )
        actual = replayed_df.where(col("origin") == origin)
        assert collect_tuples(actual, *expected.columns) == collect_tuples(expected)


def test_errors_by_horizon_on_sample_tables(spark, data_dir):
    result = forecast_horizon_errors(spark, data_dir).toArrow()
    expected = run_sql(NAIVE_ERRORS_SQL, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result.select(expected.column_names), expected)
    metrics = as_pandas(result)
    assert (metrics.bias.abs() <= metrics.mae).all() and (
        metrics.mae <= metrics.rmse
    ).all()


def test_forest_is_deterministic_and_robust_to_outlier(spark, data_dir):
    trials = as_pandas(forest_stability_report(spark, data_dir)).set_index("trial")
    table = as_pandas(run_sql(features.PREPARE_TRAINING_TABLE_SQL, data_dir))
    train_labels = table.query("split == 'train'")[TARGET]
    holdout = as_pandas(train_model(spark, data_dir))
    predictions = (train_labels.mean(), holdout.prediction)
    median_errors = [
        (holdout.label - prediction).abs().median() for prediction in predictions
    ]
    for trial in ("original", "repeated"):
        expected = [
            len(train_labels),
            len(holdout),
            train_labels.max(),
            *median_errors,
            0,
        ]
        assert list(trials.loc[trial]) == pytest.approx(expected, abs=1e-9)
    faulty = trials.loc["faulty"]
    assert (faulty.train_rows, faulty.holdout_rows) == (len(train_labels), len(holdout))
    assert faulty.max_label > 1000 and faulty.max_shift > 0
    assert faulty.median_error < faulty.baseline_error


def test_midpoint_binning_is_stable_under_rounding_error(spark):
    values = np.arange(0, 40, 2) / 10
    fitted = fit_grids(
        make_df(spark, "reading double", zip(values)), {"reading": 48}
    ).first()
    grid = Grid(fitted["edges"], fitted["median"])
    midpoints = values[:-1] + 0.1
    assert list(grid.cells(midpoints - 1e-13)) == list(grid.cells(midpoints + 1e-13))


def test_forecasts_outside_horizon_are_filtered_before_shuffle(spark, monkeypatch):
    distinct_forecasts = outlook.distinct_forecasts
    shuffled_rows = []

    def spy_distinct_forecasts(df):
        shuffled_rows.extend(collect_tuples(df, "location_id", "datetime"))
        return distinct_forecasts(df)

    monkeypatch.setattr(outlook, "distinct_forecasts", spy_distinct_forecasts)
    origins_df = make_df(
        spark, "location_id bigint, origin timestamp", [(1, 10), (2, 20)]
    )
    forecasts_df = make_forecasts(
        spark, *[forecast(site, 0, hour) for site in (1, 2, 3) for hour in range(22)]
    )
    actual = collect_tuples(
        outlook._join_weather_forecasts(origins_df, forecasts_df, 2),
        "datetime",
        "issued_at",
    )
    assert actual == [(11, 0), (12, 0), (21, 0), (22, None)]
    assert shuffled_rows == [(1, 11), (1, 12), (2, 21)]
