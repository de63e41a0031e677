"""Backtest 24-hour forecasts to measure accuracy by forecast horizon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    desc,
    flatten,
    least,
    lit,
    reverse,
    row_number,
    timestamp_micros,
    unix_micros,
)

from hazecast.functions import errors
from hazecast.models.forecaster import Forecaster
from hazecast.models.outlook import HORIZONS, SITE_ORIGIN, forecast_from_origins
from hazecast.operators.training_table import TRAIN, in_split
from hazecast.operators.weather import SITE_HOUR_KEYS


def replay_forecasts(
    forecaster: Forecaster,
    table: DataFrame,
    weather_df: DataFrame,
    horizons: int = HORIZONS,
) -> DataFrame:
    """Backtest from every weather forecast issued after the training period, without lookahead.

    An issue time is used as an ``origin`` only if the pooled training ``table`` has a row for that
    site and exact timestamp.
    """
    lookback = max(1, forecaster.spec.memory)
    train_end_micros = (
        table.where(in_split(TRAIN)).agg(F.max(unix_micros("datetime"))).first()[0]
    )
    cutoff = timestamp_micros(lit(train_end_micros).cast("bigint"))
    issue_times_df = weather_df.where(col("issued_at") > cutoff).select(
        "location_id", col("issued_at").alias("origin")
    )

    # All origins are after the cutoff, so only each site's last `lookback` rows up to it are needed.
    target_df = table.select(*SITE_HOUR_KEYS, forecaster.target)
    row_num = row_number().over(
        Window.partitionBy("location_id").orderBy(desc("datetime"))
    )
    ranked_df = target_df.where(col("datetime") <= cutoff).withColumn("age", row_num)
    lookback_df = ranked_df.where(col("age") <= lookback).drop("age")
    history_df = lookback_df.unionByName(target_df.where(col("datetime") > cutoff))

    # Rows for the same site and hour share a target value. Aggregating them bounds each window
    # partition by the number of hours.
    n_repeats = least(count("*"), lit(lookback)).cast("int")
    hourly_df = history_df.groupBy("location_id", col("datetime").alias("origin")).agg(
        array_repeat(F.max(forecaster.target), n_repeats).alias("levels")
    )
    window = (
        Window.partitionBy("location_id").orderBy("origin").rowsBetween(1 - lookback, 0)
    )
    origins_df = (
        hourly_df.withColumn("levels", collect_list("levels").over(window))
        .join(issue_times_df.distinct(), SITE_ORIGIN)
        .select(
            *SITE_ORIGIN,
            F.slice(reverse(flatten("levels")), 1, lookback).alias("recent")
        )
    )
    return forecast_from_origins(forecaster, origins_df, weather_df, horizons)


def errors_by_horizon(
    forecaster: Forecaster, backtest_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Compute error metrics per horizon for the output of :func:`replay_forecasts`.

    Only site-hours observed in ``hourly_df`` are scored. Also reports the RMSE of two baselines:
    persistence (repeating the value at the origin) and the mean training label.
    """
    observed = col("observed")
    error = col("prediction") - observed
    actuals_df = hourly_df.select(
        *SITE_HOUR_KEYS, col(forecaster.target).alias("observed")
    )
    return (
        backtest_df.join(actuals_df, SITE_HOUR_KEYS)
        .groupBy("horizon")
        .agg(
            count("*").alias("n_pairs"),
            avg(observed).alias("observed_mean"),
            errors.rmse(col("origin_level") - observed).alias("persistence_rmse"),
            errors.rmse(observed - forecaster.mean_label).alias("baseline_rmse"),
            avg(error).alias("bias"),
            errors.mae(error).alias("mae"),
            errors.rmse(error).alias("rmse"),
        )
    )
