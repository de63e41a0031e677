"""Detect sensor faults that outlier trimming misses because each value looks plausible alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    isnull,
    lag,
    try_divide,
    var_pop,
    when,
)

from hazecast.functions.clock import epoch_hour, floor_hour, hours_between
from hazecast.functions.numbers import round_mean, finite, pearson
from hazecast.operators.hourly import (
    compute_sensor_hour_means,
    aggregate_sensor_hour_totals,
)
from hazecast.operators.lookup import Lookup
from hazecast.operators.trimming import trim_outliers, filter_valid_readings
from hazecast.schemas import BY_SENSOR, PM25
from hazecast.session import compute_with_bounded_tasks, stage

STUCK_HOURS = 6
VERDICTS = CLEAN, INCOMPLETE, NEGATIVE, STUCK, DRIFTING = (
    "clean",
    "incomplete",
    "negative",
    "stuck",
    "drifting",
)

_RUN_KEYS = ("sensors_id", "parameter", "run")


def classify_readings(readings: DataFrame, parameter: str = PM25) -> DataFrame:
    """Label each reading of one pollutant with the first ``verdict`` that applies.

    A reading is ``incomplete`` without a sensor, timestamp or finite value, ``negative`` below 0,
    ``stuck`` within one of its sensor's stuck periods, ``drifting`` if its sensor drifts, and
    otherwise ``clean``. Stuck periods and drift are detected on all readings, even faulty ones.
    """
    pollutant_readings = readings.where(col("parameter") == parameter)
    # List the individual stuck hours to allow an equi-join instead of a range join.
    stuck_hours = (
        _find_constant_hours(pollutant_readings)
        .withColumn("n_hours", count("*").over(Window.partitionBy(*_RUN_KEYS)))
        .where(col("n_hours") >= STUCK_HOURS)
        .selectExpr("sensors_id", "datetime AS _hour", "true AS _stuck")
    )
    trimmed = trim_outliers(filter_valid_readings(pollutant_readings, parameter))
    drifting_sensors = (
        measure_drift(compute_sensor_hour_means(aggregate_sensor_hour_totals(trimmed)))
        .where("drifting")
        .selectExpr("sensors_id", "true AS _drifting")
    )
    stuck_hours = compute_with_bounded_tasks(stuck_hours, pollutant_readings)
    flagged = pollutant_readings.withColumn("_hour", floor_hour("datetime"))
    flagged = Lookup.of(stuck_hours, ["sensors_id", "_hour"]).attach(flagged, "left")
    flagged = Lookup.of(drifting_sensors, BY_SENSOR).attach(flagged, "left")
    verdict = (
        when(
            isnull("sensors_id") | isnull("datetime") | finite("value").isNull(),
            INCOMPLETE,
        )
        .when(col("value") < 0, NEGATIVE)
        .when(col("_stuck"), STUCK)
        .when(col("_drifting"), DRIFTING)
        .otherwise(CLEAN)
    )
    return flagged.withColumn("verdict", verdict).drop("_hour", "_stuck", "_drifting")


def find_stuck_periods(
    readings: DataFrame, fewest_hours: int = STUCK_HOURS
) -> DataFrame:
    """Find maximal runs of at least ``fewest_hours`` hours in which a sensor's value is constant.

    Hours without a reading neither count towards a run nor end it. Readings are aggregated by hour
    first, so a sensor's sampling rate does not affect the size of its window partition.
    """
    periods = (
        _find_constant_hours(readings)
        .groupBy(*_RUN_KEYS)
        .agg(
            F.min("datetime").alias("first_hour"),
            F.max("datetime").alias("last_hour"),
            count("*").alias("n_hours"),
            F.sum("n_readings").alias("n_readings"),
            F.max("value").alias("value"),
        )
        .where(col("n_hours") >= fewest_hours)
        .drop("run")
    )
    return compute_with_bounded_tasks(periods, readings)


def _find_constant_hours(readings: DataFrame) -> DataFrame:
    """Find sensor-hours with a constant ``value``; consecutive equal values share a ``run`` ID."""
    keys = ["sensors_id", "parameter"]
    time_window = Window.partitionBy(*keys).orderBy("datetime")
    continues_run = (col("value") == lag("value").over(time_window)).eqNullSafe(True)
    return (
        filter_valid_readings(readings, parameter=None, needs=["parameter", "datetime"])
        .groupBy(*keys, floor_hour("datetime").alias("datetime"))
        .agg(
            count("*").alias("n_readings"),
            when(F.min("value") == F.max("value"), F.max("value")).alias("value"),
        )
        .withColumn("starts", ~continues_run)
        .withColumn("run", count_if("starts").over(time_window))
        .where(col("value").isNotNull())
    )


def measure_drift(
    sensor_hours: DataFrame,
    column: str = "pm25_hourly",
    fewest_hours: int = 72,
    min_drift: float = 5.0,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Fit a linear trend to each sensor's excess over the hourly mean of all other sensors.

    Returns ``n_hours``, ``mean_excess``, the least-squares ``drift_per_day``, the ``total_drift``
    from the first hour to the last, and the excess's ``correlation`` with time. A sensor is
    ``drifting`` if the last two both reach their thresholds in absolute value. Every sensor is
    returned; ``drifting`` is null if it overlaps with others for under ``fewest_hours`` hours.
    """
    staged = stage(
        sensor_hours.select("sensors_id", "datetime", col(column).alias("own"))
    )
    hour_totals = staged.groupBy("datetime").agg(
        F.sum("own").alias("total"), count("*").alias("sensors")
    )
    with_excess = (
        Lookup.of(hour_totals.where("sensors > 1"), ["datetime"])
        .attach(staged, "left")
        .withColumn("excess", expr("own - (total - own) / (sensors - 1)"))
        .withColumn("datetime", when(col("excess").isNotNull(), col("datetime")))
        .withColumn("day", epoch_hour("datetime") / 24)
    )
    covariance = covar_pop("excess", "day")
    slope = try_divide(covariance, var_pop("day"))
    has_large_drift = round_mean(F.abs("total_drift")) >= min_drift
    has_enough_hours = col("n_hours") >= fewest_hours
    is_correlated = round_mean(F.abs("correlation")) >= min_correlation
    return (
        with_excess.groupBy("sensors_id")
        .agg(
            count("excess").alias("n_hours"),
            avg("excess").alias("mean_excess"),
            slope.alias("drift_per_day"),
            (slope * hours_between(F.min("datetime"), F.max("datetime")) / 24).alias(
                "total_drift"
            ),
            pearson(covariance, var_pop("excess"), var_pop("day")).alias("correlation"),
        )
        .withColumn(
            "drifting",
            when(has_enough_hours, (has_large_drift & is_correlated).eqNullSafe(True)),
        )
    )
