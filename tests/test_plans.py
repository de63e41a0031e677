"""Tests for built-in queries on the sample tables, using reference SQL or property checks."""

import numpy as np
import pytest

from hazecast.plans import (
    estimates,
    features,
    files,
    forecasts,
    merges,
    reports,
    sensors,
    series,
    streams,
    weather,
)
from tests.compare import as_pandas, assert_same_rows, run_sql
from tests.helpers import get_query_plan

WITH_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        series,
        weather,
        features,
        files,
        merges,
        reports,
        sensors,
        forecasts,
        streams,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture
def sql(data_dir):
    return lambda statement: as_pandas(run_sql(statement, data_dir))


def rmse(errors) -> float:
    return np.sqrt(np.mean(errors**2))


def assert_within_rank_error(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1


@pytest.mark.parametrize(("query", "statement"), WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_series_scan_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, capsys
):
    plan = get_query_plan(series.combine_sensors(spark, data_dir), capsys)
    columns = "sensors_id:bigint,datetime:timestamp,parameter:string,value:double"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "EqualTo(parameter,pm25)" in plan
    assert "LessThan(value,Infinity)" in plan


def test_approx_sensor_cutoffs(spark, data_dir, sql):
    sensor_groups = (
        sql(series.USABLE_READINGS_SQL)
        .query("parameter == 'pm25'")
        .groupby("sensors_id")
    )
    actual = estimates.approx_sensor_cutoffs(spark, data_dir).collect()
    assert len(actual) == len(sensor_groups)
    for sensor, n_values, cutoff, n_above in actual:
        values = sensor_groups.get_group(sensor)["value"]
        assert (n_values, n_above) == (len(values), (values > cutoff).sum())
        assert_within_rank_error(values, cutoff, 0.99, 0.001)


def test_approx_running_cutoffs(spark, data_dir, sql):
    rows = (
        sql(series.USABLE_READINGS_SQL)
        .query("parameter == 'pm25'")
        .dropna(subset="datetime")
    )
    rows["month"] = rows["datetime"].dt.strftime("%Y-%m")
    actual = estimates.approx_running_cutoffs(spark, data_dir).collect()
    assert len(actual) == len(rows.groupby(["sensors_id", "month"]))
    for sensor, month, month_values, n_values, cutoff in actual:
        cumulative_rows = rows[
            (rows["sensors_id"] == sensor) & (rows["month"] <= month)
        ]
        assert (month_values, n_values) == (
            (cumulative_rows["month"] == month).sum(),
            len(cumulative_rows),
        )
        assert_within_rank_error(cumulative_rows["value"], cutoff, 0.99, 0.005)


def test_approx_weather_medians(spark, data_dir, sql):
    rows = sql(weather.SITE_WEATHER_SQL)
    actual = estimates.approx_weather_medians(spark, data_dir).collect()
    assert len(actual) == 4
    for measure, n_values, n_missing, median in actual:
        assert (n_values, n_missing) == (
            rows[measure].count(),
            rows[measure].isna().sum(),
        )
        assert_within_rank_error(rows[measure].dropna(), median, 0.5, 0.001)


def test_approx_daily_summary(spark, data_dir, sql):
    rows = sql(series.USABLE_READINGS_SQL).dropna(subset="datetime")
    daily_groups = rows.groupby(["parameter", rows["datetime"].dt.date])
    actual = estimates.approx_daily_summary(spark, data_dir).collect()
    assert len(actual) == len(daily_groups)
    for parameter, day, n_values, n_sensors, p50, p95 in actual:
        group = daily_groups.get_group((parameter, day))
        assert n_values == len(group)
        assert n_sensors == pytest.approx(
            group["sensors_id"].nunique(), rel=0.05, abs=2
        )
        assert_within_rank_error(group["value"], p50, 0.5, 0.01)
        assert_within_rank_error(group["value"], p95, 0.95, 0.01)


@pytest.mark.parametrize(
    ("query", "matrix", "margin"),
    [
        pytest.param(
            forecasts.train_model, features.FEATURE_MATRIX_SQL, 1.0, id="regional"
        ),
        pytest.param(
            forecasts.pooled_forest,
            features.POOLED_FEATURE_MATRIX_SQL,
            0.8,
            id="pooled",
        ),
    ],
)
def test_forest_outperforms_mean_baseline(spark, data_dir, sql, query, matrix, margin):
    rows = sql(matrix).sort_values("position")
    train, holdout = (
        rows.query(f"split == '{split}'")["label"] for split in ("train", "holdout")
    )
    actual = as_pandas(query(spark, data_dir)).sort_values("position")
    np.testing.assert_allclose(actual["label"], holdout, atol=1e-9)
    assert actual["prediction"].between(train.min(), train.max()).all()
    assert rmse(actual["prediction"] - actual["label"]) < margin * rmse(
        holdout - train.mean()
    )


def test_site_forests_outperform_per_site_mean_baseline(spark, data_dir, sql):
    rows = sql(features.SITE_FEATURE_MATRIX_SQL)
    labels = rows.query("split == 'train'").groupby("location_id")["label"]
    train_stats = labels.agg(["min", "mean", "max"])
    actual = as_pandas(forecasts.site_forests(spark, data_dir)).join(
        train_stats, "location_id"
    )
    assert len(actual) == (rows["split"] == "holdout").sum()
    assert (
        actual["prediction"].between(actual["min"], actual["max"])
        == actual["mean"].notna()
    ).all()
    assert rmse(actual["prediction"] - actual["label"]) < rmse(
        actual["mean"] - actual["label"]
    )


def test_regional_model_generalizes_to_sites(spark, data_dir, sql):
    train = sql(features.FEATURE_MATRIX_SQL).query("split == 'train'")["label"]
    actual = as_pandas(forecasts.batch_scoring(spark, data_dir))
    assert len(actual) == len(sql(features.SITE_TRAINING_TABLE_SQL))
    assert actual["prediction"].between(train.min(), train.max()).all()
    assert rmse(actual["prediction"] - actual["label"]) < rmse(
        train.mean() - actual["label"]
    )


def test_model_trained_from_files_outperforms_mean_baseline(spark, data_dir):
    actual = as_pandas(files.training_job(spark, data_dir))
    train = actual.query("split == 'train'")["label"]
    assert actual["prediction"].between(train.min(), train.max()).all()
    for _, split in actual.groupby("split"):
        assert rmse(split["prediction"] - split["label"]) < rmse(
            train.mean() - split["label"]
        )


def test_predicted_daily_means_track_observed_means(spark, data_dir, sql):
    training_table = sql(weather.FORECAST_TRAINING_TABLE_SQL)
    cutoff = (
        training_table["issued_at"].sort_values().iloc[int(0.8 * len(training_table))]
    )
    labels = training_table.loc[training_table["datetime"] < cutoff, "label"]
    actual = as_pandas(forecasts.predicted_poor_air_days(spark, data_dir))
    hours_by_split = actual.groupby("split")["n_hours"].sum().to_dict()
    assert hours_by_split == {
        "train": len(labels),
        "holdout": (training_table["issued_at"] >= cutoff).sum(),
    }
    train = actual.query("split == 'train'")
    errors = train["predicted_mean"] - train["observed_mean"]
    assert rmse(errors) < rmse(labels.mean() - train["observed_mean"])
