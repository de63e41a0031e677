"""Pre-release check that training is reproducible and robust to a single extreme outlier."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when, xxhash64

from hazecast.models.forecaster import ForestSettings, train_on_table
from hazecast.models.pooled import run_in_parallel
from hazecast.operators.hourly import average_sensor_means, aggregate_sensor_hour_totals
from hazecast.operators.quantiles import exact_quantile
from hazecast.operators.scaling import unpivot_measures
from hazecast.operators.training_table import (
    HOLDOUT,
    TRAIN,
    in_split,
    build_training_table,
)
from hazecast.operators.trimming import trim_outliers, filter_valid_readings
from hazecast.schemas import TARGET
from hazecast.session import materialize, stage

OUTLIER_VALUE = 99999.0
ORIGINAL = "original"
REPEATED = "repeated"
FAULTY = "faulty"

_ERROR_COLUMNS = ["baseline_error", "median_error"]


def check_stability(
    readings: DataFrame,
    weather: DataFrame,
    outlier: float = OUTLIER_VALUE,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Refit the region's statistics and forest in three trials and compare the holdout results.

    ``original`` uses the input unchanged, and ``repeated`` reorders and repartitions the same rows.
    ``faulty`` injects one ``outlier`` reading from a new sensor halfway through the training rows.
    Each trial reports its median absolute error, that of a baseline predicting the mean training
    label, and ``max_shift``, the largest change in any prediction relative to ``original``.
    """

    def build_table(totals: DataFrame) -> DataFrame:
        return build_training_table(
            average_sensor_means(totals).select("datetime", TARGET), weather
        )

    totals = stage(
        aggregate_sensor_hour_totals(trim_outliers(filter_valid_readings(readings)))
    )
    original = build_table(totals)
    # Outliers are trimmed per sensor, so adding a sensor needs no second pass over the readings.
    injected = aggregate_sensor_hour_totals(
        trim_outliers(_make_outlier_reading(original, outlier))
    )
    trials = {
        ORIGINAL: original,
        REPEATED: _shuffle_rows(original),
        FAULTY: build_table(totals.unionByName(injected)),
    }
    # Materialize to preserve row order; the optimizer would otherwise drop the sort as redundant.
    return _compare_trials(
        {name: materialize(table) for name, table in trials.items()}, settings
    )


def _make_outlier_reading(table: DataFrame, value: float) -> DataFrame:
    midpoint = math.ceil(table.where(in_split(TRAIN)).count() / 2)
    return table.where(col("position") == midpoint).select(
        lit(0).cast("bigint").alias("sensors_id"), "datetime", lit(value).alias("value")
    )


def _shuffle_rows(df: DataFrame) -> DataFrame:
    n_partitions = df.select(spark_partition_id()).distinct().count()
    key = xxhash64("position")
    return df.repartition(n_partitions + 2, key).sortWithinPartitions(key)


def _compare_trials(
    trials: Mapping[str, DataFrame], settings: ForestSettings
) -> DataFrame:
    def fit_and_predict(trial: str) -> DataFrame:
        forecaster, holdout = train_on_table(trials[trial], settings=settings)
        return forecaster.predict(holdout, position="position").select(
            lit(trial).alias("trial"),
            "position",
            "prediction",
            F.abs(col("label") - forecaster.mean_label).alias("baseline_error"),
            F.abs(col("label") - col("prediction")).alias("median_error"),
        )

    def summarize_splits(trial: str) -> DataFrame:
        return trials[trial].agg(
            lit(trial).alias("trial"),
            count_if(in_split(TRAIN)).alias("train_rows"),
            count_if(in_split(HOLDOUT)).alias("holdout_rows"),
            F.max(when(in_split(TRAIN), col(TARGET))).alias("max_label"),
        )

    spark = trials[ORIGINAL].sparkSession
    results = materialize(
        reduce(DataFrame.union, run_in_parallel(spark, fit_and_predict, trials))
    )
    errors = unpivot_measures(results, _ERROR_COLUMNS, ["trial"])
    medians = (
        exact_quantile(errors, ["trial", "measure"], "value", 0.5)
        .groupBy("trial")
        .pivot("measure", _ERROR_COLUMNS)
        .max("quantile")
    )
    reference_df = results.where(col("trial") == ORIGINAL)
    shifts = (
        results.join(
            reference_df.select("position", col("prediction").alias("was")), "position"
        )
        .groupBy("trial")
        .agg(F.max(F.abs(col("prediction") - col("was"))).alias("max_shift"))
    )
    split_stats = reduce(DataFrame.union, map(summarize_splits, trials))
    return split_stats.join(medians, "trial", "left").join(shifts, "trial", "left")
