"""Iterative corrections for faulty sensors: constant offsets and spurious spikes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from hazecast.operators.lookup import Lookup
from hazecast.session import configured, materialize, stage

# Widens the clipping bounds slightly so rounding errors don't drop a constant sensor's values.
_TOLERANCE = 1e-6
# Without this, a cached table keeps the session's partition count regardless of its size.
_CACHED_PARTITIONING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def estimate_offsets(
    sensor_hours: DataFrame, column: str = "pm25_hourly", passes: int = 10
) -> DataFrame:
    """Fit ``reading = hourly level + sensor offset`` by alternating mean updates.

    Returns each sensor's ``n_hours``, ``sensor_offset`` and ``residual_rmse``. The input is
    repartitioned by sensor once, so each pass only shuffles partial sums per hour.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, got {passes}")
    readings = sensor_hours.select(
        "sensors_id", "datetime", col(column).alias("reading")
    )
    with configured(readings.sparkSession, _CACHED_PARTITIONING_CONF):
        readings = (
            readings.repartition("sensors_id")
            .sortWithinPartitions("sensors_id")
            .persist()
        )
    deviation = col("reading") - col("level")
    try:
        fitted_df = readings.withColumn("offset", lit(0.0))
        for _ in range(passes):
            hourly_levels = fitted_df.groupBy("datetime").agg(
                avg(col("reading") - col("offset")).alias("level")
            )
            fitted_df = (
                Lookup.of(hourly_levels, ["datetime"])
                .attach(readings)
                .withColumn(
                    "offset", avg(deviation).over(Window.partitionBy("sensors_id"))
                )
            )
        return materialize(
            fitted_df.groupBy("sensors_id").agg(
                count("*").alias("n_hours"),
                avg(deviation).alias("sensor_offset"),
                stddev_pop(deviation).alias("residual_rmse"),
            )
        )
    finally:
        readings.unpersist()


def sigma_clip(
    valid_readings: DataFrame,
    keys: Sequence[str] = ("sensors_id", "parameter"),
    n_sigma: float = 4.0,
    max_passes: int = 20,
) -> DataFrame:
    """Iteratively drop values more than ``n_sigma`` standard deviations from their group's mean.

    Returns ``n_values``, ``n_kept``, ``n_rounds`` (the number of passes that dropped values),
    ``kept_min``, ``kept_max`` and ``kept_mean`` per group. The retained values always form a range,
    so each pass only needs two bounds per group. A group converges once its min and max are within
    those bounds, and the data is restaged without converged groups when that is worth the cost.
    """
    values_df = valid_readings.select(*keys, "value")
    retained_df = values_df
    n_values = count("*")
    n_staged = None
    results = []

    margin = n_sigma * col("spread") + _TOLERANCE
    lower_bound = greatest("kept_min", col("kept_mean") - margin)
    upper_bound = least("kept_max", col("kept_mean") + margin)
    has_outliers = (lower_bound > col("kept_min")) | (upper_bound < col("kept_max"))

    for iteration in range(max_passes + 1):
        group_stats = retained_df.groupBy(*keys).agg(
            n_values.alias("n_values"),
            count("*").alias("n_kept"),
            lit(iteration).alias("n_rounds"),
            F.min("value").alias("kept_min"),
            F.max("value").alias("kept_max"),
            avg("value").alias("kept_mean"),
            stddev_pop("value").alias("spread"),
        )
        active = has_outliers & lit(iteration < max_passes)
        group_stats, totals = Lookup.with_totals(
            group_stats,
            keys,
            rows=F.sum("n_kept"),
            open_rows=F.sum(when(active, col("n_kept"))),
        )
        results.append(group_stats.table.where(~active).drop("spread"))
        if not totals["open_rows"]:
            break

        retained_df = (
            group_stats.where(active)
            .select("n_values", lower_bound.alias("low"), upper_bound.alias("high"))
            .attach(values_df)
            .where(col("value").between(col("low"), col("high")))
            .drop("low", "high")
        )
        n_values = F.max("n_values")
        n_staged = n_staged or totals["rows"]
        if 4 * totals["open_rows"] <= n_staged:
            retained_df = stage(retained_df)
            n_staged = totals["open_rows"]
            values_df = retained_df.drop("n_values")
    return reduce(DataFrame.unionByName, results)
