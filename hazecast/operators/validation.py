"""Data quality checks to run on the raw feed before it is used for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from hazecast.functions.clock import is_late
from hazecast.functions.numbers import finite
from hazecast.session import compute_with_bounded_tasks

LOADED = "loaded"


def summarize_feed_quality(readings: DataFrame) -> DataFrame:
    """Count incomplete, negative, late, duplicate and conflicting readings per sensor.

    A measurement is keyed by sensor, pollutant and timestamp. ``repeats`` counts duplicate rows
    beyond the first, and ``conflicts`` counts keys that have more than one distinct value.
    """
    value = finite("value")
    checks = {
        "no_time": col("datetime").isNull(),
        "no_site": col("location_id").isNull(),
        "no_value": value.isNull(),
        "negative": value < 0,
        "late": is_late(),
    }
    has_key = col("datetime").isNotNull() & col("parameter").isNotNull()
    report = (
        readings.groupBy("sensors_id", "parameter", "datetime")
        .agg(
            count("*").alias("n_rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
            (F.min(value) < F.max(value)).alias("conflicting"),
        )
        .groupBy("sensors_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", *checks)],
            F.sum(when(has_key, col("n_rows") - 1).otherwise(0)).alias("repeats"),
            count_if(has_key & col("conflicting")).alias("conflicts"),
        )
    )
    return compute_with_bounded_tasks(report, readings)


def upload_row_status() -> Column:
    """Return the first validation check that an uploaded row fails, or ``loaded`` if it is valid."""
    return (
        when(col("datetime_text").isNull(), "no_time")
        .when(col("datetime").isNull(), "bad_time")
        .when(col("sensors_id").isNull(), "no_sensor")
        .when(col("parameter").isNull(), "no_parameter")
        .when(col("value").isNull(), "no_value")
        .otherwise(LOADED)
    )
