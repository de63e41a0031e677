"""Air quality summaries from hourly site data: poor days, pollution episodes and cleanest hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, row_number, struct

from hazecast.functions.clock import add_hours, calendar_fields, epoch_hour, utc_date
from hazecast.functions.numbers import round_mean
from hazecast.schemas import TARGET

# PM2.5 thresholds in µg/m³ for a poor daily mean and for a high hourly mean or single reading.
POOR_DAY_LEVEL = 15.0
HIGH_LEVEL = 35.0


def exceeds(mean: Column | str, threshold: Column | float) -> Column:
    return round_mean(mean) > threshold


def summarize_days(hourly: DataFrame, threshold: float = POOR_DAY_LEVEL) -> DataFrame:
    """Aggregate by site and UTC day, flagging days with a mean above ``threshold`` as ``poor``."""
    return (
        hourly.groupBy("location_id", utc_date("datetime").alias("day"))
        .agg(
            count("*").alias("n_hours"),
            avg(TARGET).alias("daily_mean"),
            F.max(TARGET).alias("daily_max"),
        )
        .withColumn("poor", exceeds("daily_mean", threshold))
    )


def find_episodes(hourly: DataFrame, threshold: float = HIGH_LEVEL) -> DataFrame:
    """Find every maximal run of consecutive hours above ``threshold`` at each site."""
    # Gaps and islands: hour minus row number is constant within a run, so it serves as the run ID.
    row_num = row_number().over(Window.partitionBy("location_id").orderBy("datetime"))
    return (
        hourly.where(exceeds(TARGET, threshold))
        .withColumn("run", epoch_hour("datetime") - row_num)
        .groupBy("location_id", "run")
        .agg(
            F.min("datetime").alias("first_hour"),
            F.max("datetime").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max(TARGET).alias("peak"),
            avg(TARGET).alias("mean_level"),
        )
        .drop("run")
    )


def find_cleanest_window(
    hourly: DataFrame,
    column: str,
    hours: int = 2,
    first_hour: int = 6,
    last_hour: int = 20,
) -> DataFrame:
    """Find each site's window of ``hours`` consecutive hours with the lowest mean.

    Every hour must start between ``first_hour`` and ``last_hour`` UTC on the same day, and ties go
    to the earliest window. Returns ``starts_at``, ``ends_at``, ``mean_level`` and ``worst_level``
    (the highest mean of any eligible window).
    """
    window = (
        Window.partitionBy("location_id").orderBy("clock").rangeBetween(0, hours - 1)
    )
    best = F.min(struct(round_mean("level").alias("rank"), "datetime", "level"))
    return (
        hourly.withColumn("clock", epoch_hour("datetime"))
        .withColumns(
            {"level": avg(column).over(window), "known": count(column).over(window)}
        )
        .where(col("known") == hours)
        .where(pmod("clock", 24).between(first_hour, last_hour - hours + 1))
        .groupBy("location_id")
        .agg(
            best["datetime"].alias("starts_at"),
            add_hours(best["datetime"], hours).alias("ends_at"),
            best["level"].alias("mean_level"),
            F.max("level").alias("worst_level"),
        )
    )


def rank_cleanest_hours(hourly: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` lowest-mean hours per site and weekday; ties go to the earlier hour."""
    weekday_window = Window.partitionBy("location_id", "day_of_week")
    rank_window = weekday_window.orderBy(round_mean("mean_level"), "hour")
    return (
        hourly.withColumns(calendar_fields())
        .groupBy("location_id", "day_of_week", "hour")
        .agg(count("*").alias("n_days"), avg(TARGET).alias("mean_level"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("location_id", "day_of_week", "place", "hour", "n_days", "mean_level")
    )
