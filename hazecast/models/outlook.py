"""Multi-step forecasting driven by weather forecasts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hazecast.functions.clock import add_hours, calendar_fields, utc_date
from hazecast.models.forecaster import Forecaster, ForestSettings
from hazecast.models.inspection import broadcast_trees
from hazecast.models.leaf_masks import add_prediction
from hazecast.models.trees import Trees, as_lists, as_matrix
from hazecast.operators.air_quality import POOR_DAY_LEVEL, exceeds
from hazecast.operators.lags import next_row_features
from hazecast.operators.lookup import Lookup
from hazecast.operators.ordering import add_running_total
from hazecast.operators.training_table import HOLDOUT, TRAIN, TRAIN_SHARE, in_split
from hazecast.operators.trimming import filter_not_null
from hazecast.operators.weather import SITE_HOUR_KEYS, distinct_forecasts
from hazecast.schemas import BY_SITE, CALENDAR_FIELDS, MEASURES
from hazecast.session import materialize, stage_with

HORIZONS = 24
SITE_ORIGIN = ["location_id", "origin"]

_KNOWN_POLLUTION = ("last_pm25", "past_day_mean")
DAYS_AHEAD_FEATURES = (*MEASURES, "lead_hours", *_KNOWN_POLLUTION, *CALENDAR_FIELDS)


def forecast_recursively(
    forecaster: Forecaster,
    table: DataFrame,
    forecasts: DataFrame,
    horizons: int = HORIZONS,
) -> DataFrame:
    """Run :func:`forecast_from_origins` from each site's latest row in a training table."""
    spec, target = forecaster.spec, forecaster.target
    # Spark also applies the row number limit before the shuffle, so long site histories stay cheap.
    row_num = row_number().over(
        Window.partitionBy("location_id").orderBy(desc("position"))
    )
    origins = (
        table.select("location_id", "datetime", target, row_num.alias("age"))
        .where(col("age") <= spec.memory)
        .groupBy("location_id")
        .agg(
            F.max("datetime").alias("origin"),
            sort_array(collect_list(struct("age", target)))[target].alias("recent"),
        )
    )
    predictions = forecast_from_origins(forecaster, origins, forecasts, horizons)
    return predictions.drop("origin", "origin_level")


def forecast_from_origins(
    forecaster: Forecaster,
    origins: DataFrame,
    forecasts: DataFrame,
    horizons: int = HORIZONS,
) -> DataFrame:
    """Forecast the next hours per site and ``origin`` from its ``recent`` levels (newest first).

    Each prediction is fed back as history for the next hour. Weather features come from the latest
    forecast issued at or before the origin, or are null if there is none. Each origin's inputs fit
    in one fixed-size row, so all steps run in a single pass with no shuffle or job per hour.
    """
    spec, target = forecaster.spec, forecaster.target
    if list(spec.history) != [target] or min(spec.lags, default=1) < 1:
        raise ValueError(
            "a recursive forecast needs a model whose history is its target's past"
        )

    origins = materialize(origins)
    null_history = dict.fromkeys(spec.history_names, lit(None).cast("double"))
    steps = _join_weather_forecasts(origins, forecasts, horizons).withColumns(
        calendar_fields()
    )
    step = struct(
        "horizon", "datetime", "issued_at", vector_to_array("features").alias("points")
    )
    predictions = (
        forecaster.vectorize(steps.withColumns(null_history))
        .groupBy(*SITE_ORIGIN)
        .agg(sort_array(collect_list(step)).alias("ahead"))
        .join(origins, SITE_ORIGIN)
        .withColumn(
            "predicted", _predict_horizons(origins.sparkSession, forecaster, horizons)
        )
        .select(
            *SITE_ORIGIN, concat("predicted", "recent").alias("levels"), inline("ahead")
        )
    )

    prediction_idx = horizons - col("horizon")
    history = F.slice("levels", prediction_idx + 2, spec.memory)
    return (
        predictions.withColumns(
            next_row_features(history, target, spec.lags, spec.windows)
        )
        .withColumn("prediction", get("levels", prediction_idx))
        .withColumn("origin_level", get("levels", horizons))
        .drop("levels", "points")
    )


def _join_weather_forecasts(
    origins: DataFrame, forecasts: DataFrame, horizons: int
) -> DataFrame:
    """Explode origins to one row per horizon and join the latest forecast as of each origin."""
    horizon = explode(sequence(lit(1), lit(horizons))).alias("horizon")
    available = when(col("issued_at") <= col("origin"), struct("issued_at", *MEASURES))
    # Most archived forecasts are outside the required time range, so drop them before any shuffle.
    time_ranges = origins.groupBy(*BY_SITE).agg(
        F.min("origin").alias("_after"),
        add_hours(F.max("origin"), horizons).alias("_until"),
    )
    in_range = "datetime > _after AND datetime <= _until"
    forecasts = Lookup.of(time_ranges, BY_SITE).attach(forecasts, "left_semi", in_range)
    return (
        origins.select("location_id", "origin", horizon)
        .withColumn("datetime", add_hours("origin", col("horizon")))
        .join(distinct_forecasts(forecasts), SITE_HOUR_KEYS, "left")
        .groupBy(*SITE_HOUR_KEYS, "origin", "horizon")
        .agg(F.max(available).alias("latest"))
        .select(*SITE_HOUR_KEYS, "origin", "horizon", "latest.*")
    )


def _predict_horizons(
    spark: SparkSession, forecaster: Forecaster, horizons: int
) -> Column:
    """Build an array column of predictions, newest first, from ``recent`` and ``ahead``."""
    spec = forecaster.spec
    grids = forecaster.grid.by_column()
    lags = spec.lags
    windows = spec.windows
    lookback = spec.memory
    n_features = len(spec.names)
    bin_funcs = [grids[name].cells for name in spec.history_names]
    trees_broadcast = broadcast_trees(spark, forecaster.forest)

    @arrow_udf("array<double>")
    def predict(recent: pa.Array, features: pa.Array) -> pa.Array:
        trees, levels = Trees(*trees_broadcast.value), as_matrix(recent, lookback)
        for step_features in np.hsplit(
            as_matrix(features, horizons * n_features).copy(), horizons
        ):
            valid_levels = np.ma.masked_invalid(levels)
            history = [levels[:, lag - 1] for lag in lags]
            history += [
                valid_levels[:, :size].mean(axis=1).filled(np.nan) for size in windows
            ]
            for feature_idx, (bin_func, values) in enumerate(zip(bin_funcs, history)):
                step_features[:, feature_idx] = bin_func(values)
            levels = np.column_stack([trees.predict(step_features), levels])
        return as_lists(levels[:, :horizons])

    padded_history = array(*[get("recent", i) for i in range(lookback)])
    return predict(padded_history, flatten("ahead.points"))


def split_by_issue(df: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Split forecast-outcome pairs into train and holdout sets at an issue time cutoff.

    Training rows have outcomes before the cutoff, and holdout rows are issued at or after it.
    Rows that span the cutoff are dropped.
    """
    df, counts = stage_with(df, rows=count("*"))
    issue_counts = df.groupBy("issued_at").count()
    cutoff_micros = (
        add_running_total(issue_counts, "count", ["issued_at"], (), "so_far")
        .where(col("so_far") > math.floor(train_fraction * counts["rows"]))
        .agg(F.min(unix_micros("issued_at")))
        .first()[0]
    )
    cutoff = timestamp_micros(lit(cutoff_micros).cast("long"))
    split = when(col("datetime") < cutoff, TRAIN).when(
        col("issued_at") >= cutoff, HOLDOUT
    )
    return filter_not_null(df.withColumn("split", split), "split")


def predict_poor_days(
    joined_df: DataFrame,
    level: float = POOR_DAY_LEVEL,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each forecast hour directly, then compare predicted and observed daily means.

    ``joined_df`` is the output of :func:`~hazecast.operators.weather.join_forecasts_with_outcomes`.
    """
    df = split_by_issue(joined_df).withColumns(calendar_fields())
    train_df = df.where(in_split(TRAIN))
    grid = settings.grid(DAYS_AHEAD_FEATURES, _KNOWN_POLLUTION).fit(train_df)
    key_columns = ["issued_at", *SITE_HOUR_KEYS]
    forest = settings.fit(
        grid.transform(train_df), grid.n_rows, key_columns, grid.by_column()
    )
    observed = avg("label")
    predicted = avg("prediction")
    return (
        add_prediction(df, grid, forest)
        .groupBy("location_id", "issued_at", utc_date("datetime").alias("day"), "split")
        .agg(
            count("*").alias("n_hours"),
            observed.alias("observed_mean"),
            exceeds(observed, level).alias("observed_poor"),
            predicted.alias("predicted_mean"),
            exceeds(predicted, level).alias("predicted_poor"),
        )
    )
