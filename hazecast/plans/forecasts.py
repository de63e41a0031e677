"""Train, apply and evaluate forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.scoring import build_pooled_features, score_sites
from hazecast.models import baselines, horizons, outlook, pooled
from hazecast.models.forecaster import Forecaster, train_on_table
from hazecast.models.inspection import explain_predictions
from hazecast.models.registry import ModelRegistry
from hazecast.models.site_forests import SiteForests
from hazecast.models.skill import warning_skill
from hazecast.models.stability import check_stability
from hazecast.operators.air_quality import find_cleanest_window
from hazecast.operators.quantiles import overall_quantile
from hazecast.operators.training_table import HOLDOUT, TRAIN, in_split
from hazecast.plans.features import (
    LAG_ROLLING_FEATURES_SQL,
    lag_rolling_features,
    pooled_examples,
    prepare_training_table,
    site_training_table,
)
from hazecast.plans.series import SITE_LEVELS_SQL, site_levels
from hazecast.plans.weather import forecast_training_table
from hazecast.schemas import TARGET
from hazecast.session import new_scratch_path, stage
from hazecast.sources.tables import read_table

SPIKE_QUANTILE = 0.95

_POOLED_ROW = ("position", "location_id", "datetime", "label")


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for four naive baseline forecasts at each site."""
    return baselines.naive_errors(lag_rolling_features(spark, data_dir))


BASELINE_ERROR_METRICS_SQL = f"""
WITH guesses AS (
  SELECT location_id, pm25_hourly_avg AS y,
         unnest(['lag1', 'lag24', 'roll6', 'roll24']) AS baseline,
         unnest([pm25_hourly_avg_lag1, pm25_hourly_avg_lag24,
                 pm25_hourly_avg_roll6, pm25_hourly_avg_roll24]) AS guess
  FROM ({LAG_ROLLING_FEATURES_SQL})),
scored AS (
  SELECT location_id, baseline, count(*) AS n_rows, avg(pow(y - guess, 2)) AS mse,
         avg(abs(y - guess)) AS mae, var_pop(y) AS spread
  FROM guesses WHERE guess IS NOT NULL GROUP BY ALL)
SELECT location_id, baseline, n_rows, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN n_rows < 2 THEN NULL WHEN spread >= 1e-12 THEN 1 - mse / spread
            WHEN mse < 1e-12 THEN 1 ELSE 0 END AS r2
FROM scored
"""


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing per site, as a baseline that needs no weather data."""
    return baselines.fit_smoothing(site_levels(spark, data_dir))


SMOOTHING_BASELINE_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT location_id, pm25_hourly_avg AS y, count(*) OVER (PARTITION BY location_id) AS n,
         row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS t
  FROM ({SITE_LEVELS_SQL})),
steps AS (
  SELECT location_id, n, t, unnest(range(1, 11)) / 10 AS alpha, y AS forecast, NULL::DOUBLE AS miss
  FROM numbered WHERE t = 1 AND n >= 5
  UNION ALL
  SELECT s.location_id, s.n, r.t, alpha, alpha * y + (1 - alpha) * forecast, y - forecast
  FROM steps s JOIN numbered r ON r.location_id = s.location_id AND r.t = s.t + 1),
fits AS (
  SELECT location_id, n AS n_rows, alpha,
         sqrt(avg(miss * miss) FILTER (t <= floor(0.8 * n))) AS train_rmse,
         sqrt(avg(miss * miss) FILTER (t > floor(0.8 * n))) AS holdout_rmse,
         arg_max(forecast, t) AS next_forecast
  FROM steps GROUP BY location_id, n, alpha)
SELECT DISTINCT ON (location_id) *
FROM (FROM fits QUALIFY train_rmse <= min(train_rmse) OVER (PARTITION BY location_id) + 1e-9)
ORDER BY location_id, alpha
"""


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the forest's 16 features as an interpretable baseline."""
    examples = pooled_examples(spark, data_dir)
    features, _ = build_pooled_features(examples)
    return baselines.fit_ridge(features.where(in_split(TRAIN)), examples.spec.names)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regional forest from the tables and predict its holdout one step ahead."""
    forecaster, holdout = train_on_table(prepare_training_table(spark, data_dir))
    predictions = forecaster.predict(holdout, position="position")
    return predictions.select("position", "datetime", "label", "prediction")


def forest_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the regional forest is reproducible and robust to one extreme outlier."""
    readings = read_table(spark, data_dir, "readings")
    return check_stability(readings, read_table(spark, data_dir, "weather"))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the regional model, then score each site's full history."""
    model_uri = new_scratch_path(spark, "model")
    forecaster, _ = train_on_table(prepare_training_table(spark, data_dir))
    forecaster.save(spark, model_uri)
    site_table = site_training_table(spark, data_dir)
    return score_sites(site_table, model_uri, new_scratch_path(spark, "scores"))


def pooled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload one forest for all sites, then score the holdout."""
    examples = pooled_examples(spark, data_dir)
    model_uri = examples.fit().save(spark, new_scratch_path(spark, "model"))
    predictions = Forecaster.load(spark, model_uri).predict_from_history(
        examples.holdout
    )
    return predictions.select(*_POOLED_ROW, "prediction")


def site_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one forest per site, then score each site's holdout."""
    table = site_training_table(spark, data_dir)
    forests = SiteForests.fit(
        table.where(in_split(TRAIN)), new_scratch_path(spark, "site-forests")
    )
    return forests.predict(table.where(in_split(HOLDOUT)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled forest's 16 features in order, with their importances."""
    return pooled_examples(spark, data_dir).fit().importances(spark)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's next 24 hours from weather forecasts and earlier predictions."""
    examples = pooled_examples(spark, data_dir)
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    return outlook.forecast_recursively(examples.fit(), examples.rows, forecasts)


def forecast_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by horizon by replaying 24-hour forecasts from the holdout's issue times."""
    levels = stage(site_levels(spark, data_dir))
    weather = read_table(spark, data_dir, "site_weather")
    examples = pooled.Examples.of_series(levels, weather)
    forecaster = examples.fit()
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    replayed = horizons.replay_forecasts(forecaster, examples.rows, forecasts)
    return horizons.errors_by_horizon(forecaster, replayed, levels)


def best_outdoor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two-hour daytime window with the lowest PM2.5 in each site's 24-hour forecast."""
    return find_cleanest_window(recursive_forecast(spark, data_dir), "prediction")


def predicted_poor_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict poor air quality days up to three days ahead, alongside the observed outcomes."""
    return outlook.predict_poor_days(forecast_training_table(spark, data_dir))


def spike_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout hits, misses and false alarms for the forest and a persistence baseline."""
    examples = pooled_examples(spark, data_dir)
    predictions = examples.fit().predict_from_history(examples.holdout)
    return warning_skill(
        predictions, {"forest": "prediction", "persistence": f"{TARGET}_lag1"}
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pooled forest over four consecutive folds with an expanding training window."""
    return pooled.backtest(pooled_examples(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth and leaf size, refit and save the best model, and return validation errors."""
    scores, forecaster = pooled.tune(pooled_examples(spark, data_dir))
    forecaster.save(spark, new_scratch_path(spark, "model"))
    return scores


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 60% of rows, then retrain and promote the new model if it is better."""
    examples = pooled_examples(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.retrain(examples, up_to=3 * examples.n_rows // 5)
    registry.retrain(examples)
    return registry.history()


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each holdout row to indicate possible spikes."""
    intervals = pooled.predict_with_bounds(pooled_examples(spark, data_dir))
    return intervals.select(*_POOLED_ROW, "prediction", "lower_bound", "upper_bound")


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each predicted spike: a prediction above the 95th percentile of training labels."""
    examples = pooled_examples(spark, data_dir)
    threshold = overall_quantile(examples.train, "label", SPIKE_QUANTILE)
    return explain_predictions(
        examples.fit(), examples.rows, [*_POOLED_ROW, "split"], threshold
    )
