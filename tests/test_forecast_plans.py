"""Test the model queries on sample data, reusing the training table and identical model fits."""

from functools import cache

import numpy as np
import pytest

from hazecast.models.forecaster import ForestSettings
from hazecast.models.pooled import Examples
from hazecast.operators.features import FeatureSpec
from hazecast.plans import features, files, forecasts, series, streams, weather
from hazecast.schemas import TARGET
from tests.compare import as_pandas, run_sql

FEATURE_NAMES = FeatureSpec().names


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    original_fit, model_cache = Examples.fit, {}

    def cached_fit(examples, up_to=None, settings=ForestSettings()):
        key = (examples.n_rows, examples.n_train if up_to is None else up_to, settings)
        if key not in model_cache:
            model_cache[key] = original_fit(examples, up_to, settings)
        return model_cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Examples, "fit", cached_fit)
        patch.setattr(forecasts, "pooled_examples", cache(forecasts.pooled_examples))
        yield


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return cache(lambda query: as_pandas(query(spark, data_dir)))


@pytest.fixture(scope="module")
def matrix(data_dir):
    return as_pandas(run_sql(features.POOLED_FEATURE_MATRIX_SQL, data_dir)).sort_values(
        "position"
    )


@pytest.fixture(scope="module")
def train(matrix):
    return matrix.query("split == 'train'")


def rmse(errors) -> float:
    return np.sqrt(np.mean(errors**2))


def test_stored_model_is_evaluated_on_exported_holdout(run, data_dir):
    holdout = as_pandas(run_sql(files.TRAIN_AND_EXPORT_HOLDOUT_SQL, data_dir))[TARGET]
    metrics = run(files.evaluation_job).iloc[0]
    assert (metrics.n_rows, metrics.label_variance) == pytest.approx(
        (len(holdout), np.var(holdout))
    )
    assert (metrics.rmse**2, metrics.r2) == pytest.approx(
        (metrics.mse, 1 - metrics.mse / np.var(holdout))
    )
    assert 0 <= metrics.mae <= metrics.rmse
    assert metrics.rmse < metrics.baseline_rmse or metrics.n_rows < 200


def test_linear_baseline_matches_closed_form_ridge_solution(run, train):
    rows = train.dropna(subset=FEATURE_NAMES)
    x = rows[FEATURE_NAMES] - rows[FEATURE_NAMES].mean()
    y = rows["label"]
    weights = np.linalg.solve(x.T @ x / len(x) + 0.01 * np.eye(16), x.T @ y / len(x))
    expected = dict(zip(FEATURE_NAMES, weights)) | {
        "intercept": y.mean() - rows[FEATURE_NAMES].mean() @ weights
    }
    result = run(forecasts.linear_baseline)
    assert dict(zip(result.term, result.coefficient)) == pytest.approx(
        expected, abs=1e-6
    )


def test_recent_pollution_dominates_feature_importance(run):
    result = run(forecasts.feature_importance).sort_values("position")
    assert list(result.feature) == FEATURE_NAMES
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance[:4].sum() > 0.5
    )


def test_recursive_forecast_uses_previous_prediction_as_lag(run, matrix, train):
    result = run(forecasts.recursive_forecast).sort_values("horizon")
    assert result.prediction.between(train.label.min(), train.label.max()).all()
    for site, history in matrix.groupby("location_id"):
        site_forecast = result[result.location_id == site]
        assert list(site_forecast.horizon) == list(range(1, 25))
        expected = [history.label.iloc[-1], *site_forecast.prediction[:-1]]
        assert list(site_forecast[f"{TARGET}_lag1"]) == pytest.approx(expected)


def test_every_forecast_site_gets_one_outdoor_window(run):
    sites = run(forecasts.recursive_forecast).location_id
    assert sorted(run(forecasts.best_outdoor_windows).location_id) == sorted(set(sites))


def test_spike_hits_and_misses_match_holdout_exceedances(run, matrix):
    holdout = matrix.query("split == 'holdout'").dropna(subset=f"{TARGET}_lag1")
    result = run(forecasts.spike_forecast_skill)
    assert len(result) == 6
    for row in result.itertuples():
        is_spike = holdout.label > row.level
        predicted_spike = holdout[f"{TARGET}_lag1"] > row.level
        assert (row.n_rows, row.hits + row.misses) == (len(holdout), is_spike.sum())
        assert (
            row.forecast == "forest" or row.hits == (is_spike & predicted_spike).sum()
        )


def test_backtest_folds_are_consecutive(run, matrix):
    result = run(forecasts.rolling_backtest)
    assert sorted(result.fold) == [1, 2, 3, 4]
    for row in result.itertuples():
        start, end = (fold * len(matrix) // 5 for fold in (row.fold, row.fold + 1))
        baseline_rmse = rmse(
            matrix.label.iloc[start:end] - matrix.label.iloc[:start].mean()
        )
        assert (row.train_rows, row.test_rows) == (start, end - start)
        assert row.mae <= row.rmse and row.baseline_rmse == pytest.approx(baseline_rmse)
    assert result.rmse.mean() < result.baseline_rmse.mean()


def test_tuning_selects_lowest_validation_rmse(run, train):
    result = run(forecasts.forest_tuning)
    (best,) = result[result.chosen].itertuples()
    assert len(result) == 6 and best.fit_rows + best.validation_rows == len(train)
    assert result.rmse.min() == best.rmse < best.baseline_rmse


def test_model_version_with_lowest_rmse_is_current(run, matrix, train):
    versions = run(forecasts.retrain_and_promote).sort_values("version")
    assert list(versions.train_rows) == [3 * len(matrix) // 5, len(train)]
    assert list(versions.is_current) == [i == versions.rmse.argmin() for i in range(2)]
    assert (versions.rmse < versions.baseline_rmse).all()


def test_prediction_intervals_cover_most_labels_and_are_narrow(run, train):
    result = run(forecasts.prediction_intervals)
    assert result.prediction.between(result.lower_bound, result.upper_bound).all()
    assert (
        0.75
        <= result.label.between(result.lower_bound, result.upper_bound).mean()
        <= 0.99
    )
    quantile_range = np.ptp(train.label.quantile([0.05, 0.95]))
    assert (result.upper_bound - result.lower_bound).mean() < quantile_range


def test_predicted_spikes_are_explained_by_recent_pollution(run, train):
    result = run(forecasts.prediction_explanations)
    assert len(result) and (result.prediction > train.label.quantile(0.95)).all()
    assert list(result.baseline) == pytest.approx(
        [train.label.mean()] * len(result), abs=0.5
    )
    assert (result.main_cause == "recent_pollution").mean() > 0.9


def test_stream_scoring_beats_training_mean_baseline(run, data_dir, train):
    timestamps = as_pandas(run_sql(weather.SITE_WEATHER_SQL, data_dir)).datetime
    result = run(streams.stream_scoring)
    assert len(result) == (timestamps == timestamps.dt.floor("h")).sum()
    labeled = result.merge(as_pandas(run_sql(series.SITE_LEVELS_SQL, data_dir)))
    assert rmse(labeled.prediction - labeled[TARGET]) < rmse(
        train.label.mean() - labeled[TARGET]
    )


def test_retraining_stream_scores_through_last_hour(run, matrix):
    log = run(streams.stream_retraining).sort_values("batch")
    assert (
        log.last_hour.max() >= matrix.datetime.max()
        and log.n_rows.sum() > 0.9 * len(matrix)
    )
    after_promotion = log[(log.action == "promoted").cumsum().shift(fill_value=0) > 0]
    assert len(after_promotion) and after_promotion.model_version.notna().all()
