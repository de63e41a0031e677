"""Resample irregular readings into hourly series, weighting every sensor equally.

An hourly series has at most 8,784 rows a year per site or sensor, regardless of the number of
readings. Operators on such a series can therefore partition a window by site without skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lower, trim, when

from hazecast.functions.clock import floor_hour
from hazecast.operators.lookup import Lookup
from hazecast.operators.trimming import (
    CUTOFF_QUANTILE,
    filter_not_null,
    trim_outliers,
    filter_valid_readings,
    with_cutoffs,
)
from hazecast.schemas import BY_SITE, PM25, TARGET

UNKNOWN_DISTRICT = "unknown"


def aggregate_sensor_hour_totals(
    readings_df: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Compute the additive totals ``n_readings`` and ``value_sum`` per series, sensor and UTC hour."""
    return (
        filter_not_null(readings_df, "datetime", *series)
        .groupBy(*series, "sensors_id", floor_hour("datetime").alias("datetime"))
        .agg(count("*").alias("n_readings"), F.sum("value").alias("value_sum"))
    )


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Sum rows of :func:`aggregate_sensor_hour_totals` with the same series, sensor and hour."""
    sum_cols = ("n_readings", "value_sum")
    keys = [name for name in totals.columns if name not in sum_cols]
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sum_cols])


def compute_sensor_hour_means(
    totals: DataFrame, output_col: str = "pm25_hourly"
) -> DataFrame:
    """Replace the ``value_sum`` from :func:`aggregate_sensor_hour_totals` with the mean."""
    return totals.withColumn(output_col, col("value_sum") / col("n_readings")).drop(
        "value_sum"
    )


def average_sensor_means(
    totals: DataFrame, series: Sequence[str] = (), output_col: str = TARGET
) -> DataFrame:
    """Average the sensor means per series and hour, and report ``n_readings`` and ``n_sensors``."""
    return totals.groupBy(*series, "datetime").agg(
        F.sum("n_readings").alias("n_readings"),
        count("*").alias("n_sensors"),
        avg(col("value_sum") / col("n_readings")).alias(output_col),
    )


def hourly_series(
    readings_df: DataFrame,
    parameter: str | None = PM25,
    series: Sequence[str] = (),
    quantile: float = CUTOFF_QUANTILE,
    output_col: str = TARGET,
) -> DataFrame:
    """Trim one pollutant's outliers and compute a sensor-balanced mean per series and hour.

    Without ``series`` the result is one series for the whole network. Hours with no remaining
    readings are omitted.
    """
    trimmed_df = trim_outliers(filter_valid_readings(readings_df, parameter), quantile)
    return _compute_balanced_means(trimmed_df, series, output_col)


def build_pollutant_series(
    readings_df: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Build :func:`hourly_series` for all pollutants at once, as ``hourly_avg`` by ``parameter``."""
    valid_df = filter_valid_readings(readings_df, parameter=None, needs=["parameter"])
    trimmed_df = trim_outliers(valid_df, keys=["parameter", "sensors_id"])
    return _compute_balanced_means(trimmed_df, ["parameter", *series], "hourly_avg")


def pivot_pollutants(readings_df: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return one row per site and hour, with a column for each of ``parameters``."""
    selected_df = readings_df.where(col("parameter").isin(*parameters))
    level = col("hourly_avg")
    return (
        build_pollutant_series(selected_df, BY_SITE)
        .groupBy("location_id", "datetime")
        .agg(
            *[
                F.max(when(col("parameter") == name, level)).alias(name)
                for name in parameters
            ]
        )
    )


def build_district_series(
    readings_df: DataFrame, locations_df: DataFrame, parameter: str = PM25
) -> DataFrame:
    """Build :func:`hourly_series` per district, trimming and lowercasing the district names."""
    districts_df = locations_df.select(
        "location_id", lower(trim("district")).alias("district")
    )
    enriched_df = (
        Lookup.of(districts_df.where(col("district") != ""), BY_SITE)
        .attach(trim_outliers(filter_valid_readings(readings_df, parameter)), "left")
        .fillna({"district": UNKNOWN_DISTRICT})
    )
    return _compute_balanced_means(enriched_df, ["district"], TARGET)


def compute_trim_impact(readings_df: DataFrame, parameter: str = PM25) -> DataFrame:
    """Compute the raw mean, the sensor-balanced mean and the trimmed, balanced mean per hour."""
    value = col("value")
    within_cutoff = value <= col("cutoff")
    return (
        filter_not_null(
            with_cutoffs(filter_valid_readings(readings_df, parameter)), "datetime"
        )
        .groupBy("sensors_id", floor_hour("datetime").alias("datetime"))
        .agg(
            count("*").alias("n_readings"),
            count_if(~within_cutoff).alias("n_dropped"),
            F.sum(value).alias("value_sum"),
            avg(when(within_cutoff, value)).alias("trimmed_mean"),
        )
        .groupBy("datetime")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_dropped").alias("n_dropped"),
            (F.sum("value_sum") / F.sum("n_readings")).alias("raw_mean"),
            avg(col("value_sum") / col("n_readings")).alias("untrimmed_avg"),
            avg("trimmed_mean").alias("trimmed_avg"),
        )
    )


def _compute_balanced_means(
    trimmed_df: DataFrame, series: Sequence[str], output_col: str
) -> DataFrame:
    return average_sensor_means(
        aggregate_sensor_hour_totals(trimmed_df, series), series, output_col
    ).drop("n_readings")
