"""Aggregate, join and standardize weather data, and evaluate weather forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.scoring import apply_weather_scaler, store_weather_scaler
from hazecast.operators import weather
from hazecast.operators.scaling import fit_statistics
from hazecast.plans.series import SITE_LEVELS_SQL, finite_list_sql, site_levels
from hazecast.schemas import LINEAR_MEASURES, MEASURES
from hazecast.session import new_scratch_path
from hazecast.sources.tables import read_table

MEASURE_LIST = ", ".join(MEASURES)

REGION_WEATHER_SQL = f"""
SELECT make_timestamp(epoch_us(datetime)) AS datetime, {finite_list_sql(MEASURES)} FROM weather
"""

SITE_WEATHER_SQL = f"""
SELECT location_id, make_timestamp(epoch_us(datetime)) AS datetime, {finite_list_sql(MEASURES)}
FROM site_weather
"""

FORECASTS_SQL = f"""
SELECT location_id, make_timestamp(epoch_us(issued_at)) AS issued_at,
       make_timestamp(epoch_us(datetime)) AS datetime, {finite_list_sql(MEASURES)}
FROM weather_forecasts
"""

_FUTURE_FORECASTS_SQL = f"""
SELECT DISTINCT *, (epoch_us(datetime) - epoch_us(issued_at)) // 3600000000 AS lead_hours
FROM ({FORECASTS_SQL}) WHERE datetime > issued_at
"""


def unpivot_sql(table: str, id_cols: str, measures=LINEAR_MEASURES) -> str:
    """Build a query that unpivots ``table`` into ``measure`` and ``value``, keeping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, '{name}' AS measure, {name} AS value FROM {table}"
        for name in measures
    )


def weather_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather to one row per site and hour, so joins don't drop or duplicate hours."""
    return weather.aggregate_hourly_weather(read_table(spark, data_dir, "site_weather"))


WEATHER_TO_HOURLY_SQL = f"""
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east * east + north * north) >= 1e-9
            THEN round((degrees(atan2(east, north)) + 360) % 360, 6) % 360 END AS winddir
FROM (SELECT location_id, date_trunc('hour', datetime) AS datetime, count(*) AS n_reports,
             {", ".join(f"avg({name}) AS {name}" for name in LINEAR_MEASURES)},
             avg(sin(radians(winddir))) AS east, avg(cos(radians(winddir))) AS north
      FROM (SELECT DISTINCT * FROM ({SITE_WEATHER_SQL}) WHERE datetime IS NOT NULL) GROUP BY ALL)
"""


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each site-hour to the latest weather in the preceding three hours, if any."""
    reports = read_table(spark, data_dir, "site_weather")
    return weather.join_latest_weather(site_levels(spark, data_dir), reports)


WEATHER_ASOF_JOIN_SQL = f"""
SELECT s.*, w.datetime AS weather_time, {MEASURE_LIST}
FROM ({SITE_LEVELS_SQL}) s
LEFT JOIN ({SITE_WEATHER_SQL}) w
  ON s.location_id = w.location_id
 AND w.datetime BETWEEN s.datetime - INTERVAL 3 HOUR AND s.datetime
QUALIFY row_number() OVER (
  PARTITION BY s.location_id, s.datetime
  ORDER BY w.datetime DESC, {", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)}) = 1
"""


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per site that the exact weather join silently drops or duplicates."""
    reports = read_table(spark, data_dir, "site_weather")
    return weather.audit_weather_join(site_levels(spark, data_dir), reports)


WEATHER_JOIN_AUDIT_SQL = f"""
WITH reports AS ({SITE_WEATHER_SQL}),
hours AS (
  SELECT s.location_id, s.datetime, count(reports.datetime) AS matches
  FROM ({SITE_LEVELS_SQL}) s LEFT JOIN reports USING (location_id, datetime) GROUP BY ALL),
of_series AS (
  SELECT location_id, count(*) AS series_hours, count(*) FILTER (matches = 0) AS lost_hours,
         count(*) FILTER (matches > 1) AS multiplied_hours, sum(matches)::BIGINT AS joined_rows
  FROM hours GROUP BY location_id),
of_weather AS (
  SELECT location_id, count(*) AS weather_rows,
         count(*) FILTER (datetime <> date_trunc('hour', datetime)) AS off_hour_rows
  FROM reports GROUP BY location_id)
SELECT location_id, coalesce(series_hours, 0) AS series_hours,
       coalesce(lost_hours, 0) AS lost_hours, coalesce(multiplied_hours, 0) AS multiplied_hours,
       coalesce(weather_rows, 0) AS weather_rows, coalesce(joined_rows, 0) AS joined_rows,
       coalesce(off_hour_rows, 0) AS off_hour_rows
FROM of_series FULL JOIN of_weather USING (location_id)
"""


def weather_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians, means and scales for imputing and standardizing weather measures."""
    return fit_statistics(read_table(spark, data_dir, "site_weather"), LINEAR_MEASURES)


WEATHER_FIT_STATISTICS_SQL = f"""
WITH reports AS ({SITE_WEATHER_SQL}),
centred AS (
  SELECT measure, value, coalesce(median(value) OVER (PARTITION BY measure), 0) AS median
  FROM ({unpivot_sql("reports", "location_id")})),
completed AS (SELECT *, coalesce(value, median) AS filled FROM centred)
SELECT measure, count(value) AS n_values, count(*) - count(value) AS n_missing, median,
       avg(filled) AS mean,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
FROM completed GROUP BY measure, median
"""


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize weather forecasts using stored statistics of observed weather."""
    scaler_path = new_scratch_path(spark, "weather-scaler")
    observed = read_table(spark, data_dir, "site_weather")
    store_weather_scaler(
        observed, scaler_path, keys=["location_id", "issued_at", "datetime"]
    )
    return apply_weather_scaler(
        read_table(spark, data_dir, "weather_forecasts"), scaler_path
    )


_SCALED_FORECASTS = ", ".join(
    f"""(SELECT CASE WHEN n_values = 0 THEN 0 ELSE (coalesce(f.{name}, median) - mean) / scale END
         FROM fitted WHERE measure = '{name}') AS {name}"""
    for name in LINEAR_MEASURES
)

WEATHER_FEATURES_SQL = f"""
WITH fitted AS ({WEATHER_FIT_STATISTICS_SQL})
SELECT location_id, issued_at, datetime, {_SCALED_FORECASTS} FROM ({FORECASTS_SQL}) f
"""


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast errors by lead time, since the model trains on observed weather."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    return weather.compute_forecast_errors(
        forecasts, read_table(spark, data_dir, "site_weather")
    )


WEATHER_FORECAST_ERRORS_SQL = f"""
WITH future AS ({_FUTURE_FORECASTS_SQL}), reports AS ({SITE_WEATHER_SQL}),
observed AS (
  SELECT location_id, datetime, measure, avg(value) AS truth
  FROM ({unpivot_sql("reports", "location_id, datetime")}) GROUP BY ALL)
SELECT measure, lead_hours, count(*) AS n_pairs, avg(value - truth) AS bias,
       avg(abs(value - truth)) AS mae, sqrt(avg(pow(value - truth, 2))) AS rmse
FROM ({unpivot_sql("future", "location_id, datetime, lead_hours")})
JOIN observed USING (location_id, datetime, measure)
WHERE value - truth IS NOT NULL GROUP BY ALL
"""


def forecast_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weather forecast with PM2.5 history as of issue time and the PM2.5 label."""
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    return weather.join_forecasts_with_outcomes(forecasts, site_levels(spark, data_dir))


FORECAST_TRAINING_TABLE_SQL = f"""
WITH future AS ({_FUTURE_FORECASTS_SQL}), levels AS ({SITE_LEVELS_SQL}),
past AS (
  SELECT location_id, issued_at, max(datetime) AS last_hour,
         arg_max(pm25_hourly_avg, datetime) AS last_pm25,
         avg(pm25_hourly_avg) FILTER (datetime >= issued_at - INTERVAL 24 HOUR) AS past_day_mean
  FROM (SELECT DISTINCT location_id, issued_at FROM future) JOIN levels USING (location_id)
  WHERE datetime + INTERVAL 1 HOUR <= issued_at GROUP BY location_id, issued_at)
SELECT location_id, issued_at, datetime, lead_hours, {MEASURE_LIST},
       last_hour, last_pm25, past_day_mean, pm25_hourly_avg AS label
FROM future JOIN levels USING (location_id, datetime) LEFT JOIN past USING (location_id, issued_at)
"""
