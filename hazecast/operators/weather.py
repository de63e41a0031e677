"""Clean site weather data, join it to hourly series and evaluate weather forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hazecast.functions import errors
from hazecast.functions.clock import (
    add_hours,
    ceil_hour,
    epoch_hour,
    floor_hour,
    hours_between,
    is_on_the_hour,
)
from hazecast.functions.numbers import finite, finite_columns, circular_mean
from hazecast.operators.known_levels import get_levels_as_of_issue
from hazecast.operators.lookup import Lookup
from hazecast.operators.scaling import unpivot_measures
from hazecast.operators.trimming import filter_not_null
from hazecast.schemas import BY_SITE, LINEAR_MEASURES, MEASURES, TARGET
from hazecast.session import compute_with_bounded_tasks, stage

SITE_HOUR_KEYS = ["location_id", "datetime"]


def aggregate_hourly_weather(
    weather: DataFrame, site_hours: Lookup | None = None
) -> DataFrame:
    """Deduplicate reports and average them per site and hour, with their count as ``n_reports``.

    If ``site_hours`` is given, only those keys are aggregated. They must be distinct.
    """
    reports = filter_not_null(weather, "datetime").select(
        "location_id",
        floor_hour("datetime").alias("datetime"),
        col("datetime").alias("reported_at"),
        *MEASURES,
    )
    return (
        (site_hours.attach(reports) if site_hours else reports)
        .withColumns(finite_columns(MEASURES))
        .distinct()
        .groupBy(*SITE_HOUR_KEYS)
        .agg(
            count("*").alias("n_reports"),
            *[avg(measure).alias(measure) for measure in LINEAR_MEASURES],
            circular_mean("winddir").alias("winddir"),
        )
    )


def join_latest_weather(
    hourly: DataFrame, weather: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each site-hour to the latest report at most ``tolerance_hours`` older, if any.

    Timestamp ties are broken by the measures. Reports are first reduced to one per hour, then
    exploded to the hours they cover until the next report, which turns the as-of join into a
    one-to-one equi-join.
    """
    report = struct(col("datetime").alias("weather_time"), *MEASURES)
    next_report_hour = lead("first_served").over(
        Window.partitionBy(*BY_SITE).orderBy("first_served")
    )
    max_age = least(
        hours_between("first_served", "next_served") - 1, lit(tolerance_hours)
    )
    latest_reports = (
        filter_not_null(weather, "datetime")
        .withColumns(finite_columns(MEASURES))
        .groupBy("location_id", ceil_hour("datetime").alias("first_served"))
        .agg(F.max(report).alias("report"))
        .withColumn("next_served", next_report_hour)
        .withColumn("age", explode(sequence(lit(0), max_age.cast("int"))))
        .withColumn("datetime", add_hours("first_served", col("age")))
        .where(col("datetime") <= add_hours("report.weather_time", tolerance_hours))
        .select(*SITE_HOUR_KEYS, "report")
    )
    joined = hourly.join(latest_reports, SITE_HOUR_KEYS, "left").select(
        *hourly.columns, "report.*"
    )
    return compute_with_bounded_tasks(joined, weather)


def audit_weather_join(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the hours per site that the exact weather join drops or duplicates, without joining."""
    all_keys = hourly.select(*SITE_HOUR_KEYS, lit(True).alias("in_series")).unionByName(
        weather.select(*SITE_HOUR_KEYS, lit(False).alias("in_series"))
    )
    in_series = col("in_series")
    n_reports = col("reports")
    return (
        all_keys.groupBy(*SITE_HOUR_KEYS)
        .agg(
            bool_or(in_series).alias("in_series"), count_if(~in_series).alias("reports")
        )
        .groupBy("location_id")
        .agg(
            count_if(in_series).alias("series_hours"),
            count_if(in_series & (n_reports == 0)).alias("lost_hours"),
            count_if(in_series & (n_reports > 1)).alias("multiplied_hours"),
            F.sum(n_reports).alias("weather_rows"),
            F.sum(when(in_series, n_reports).otherwise(0)).alias("joined_rows"),
            F.sum(when(~is_on_the_hour("datetime"), n_reports).otherwise(0)).alias(
                "off_hour_rows"
            ),
        )
    )


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts of future hours, null out non-finite measures and add ``lead_hours``."""
    return (
        forecasts.where(col("datetime") > col("issued_at"))
        .withColumns(finite_columns(MEASURES))
        .dropDuplicates(["location_id", "issued_at", "datetime"])
        .withColumn("lead_hours", hours_between("issued_at", "datetime"))
    )


def compute_forecast_errors(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of the weather forecasts per measure and lead time."""
    observed = weather.groupBy(*SITE_HOUR_KEYS).agg(
        *[
            avg(finite(measure)).alias(f"observed_{measure}")
            for measure in LINEAR_MEASURES
        ]
    )
    differences = (
        distinct_forecasts(forecasts)
        .join(observed, SITE_HOUR_KEYS)
        .withColumns(
            {name: col(name) - col(f"observed_{name}") for name in LINEAR_MEASURES}
        )
    )
    error = col("value")
    return (
        unpivot_measures(differences, LINEAR_MEASURES, ["lead_hours"])
        .groupBy("measure", "lead_hours")
        .agg(
            count("*").alias("n_pairs"),
            avg(error).alias("bias"),
            errors.mae(error).alias("mae"),
            errors.rmse(error).alias("rmse"),
        )
    )


def join_forecasts_with_outcomes(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join each weather forecast to the pollution as of its issue time and the actual ``label``.

    The point-in-time features use only hours that had ended by then: the latest level, however
    old, and the mean of the hours that began in the previous 24 hours.
    """
    n_forecasts = forecasts.count()
    forecasts = distinct_forecasts(forecasts).withColumn(
        "issue_hour", epoch_hour("issued_at")
    )
    issue_hours = forecasts.select("location_id", "issue_hour").distinct()
    hourly = stage(hourly.select(*SITE_HOUR_KEYS, TARGET))
    levels_at_issue = get_levels_as_of_issue(
        issue_hours, hourly, n_forecasts + hourly.count()
    )

    # For a forecast issued mid-hour, the 24th hour back began more than 24 hours earlier.
    past_day_mean = when(is_on_the_hour("issued_at"), col("mean_of_24")).otherwise(
        col("mean_of_23")
    )
    return (
        forecasts.join(levels_at_issue, ["location_id", "issue_hour"])
        .join(hourly, SITE_HOUR_KEYS)
        .select(
            "location_id",
            "issued_at",
            "datetime",
            "lead_hours",
            *MEASURES,
            "last_hour",
            "last_pm25",
            past_day_mean.alias("past_day_mean"),
            col(TARGET).alias("label"),
        )
    )
