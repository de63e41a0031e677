"""Compute outlier cutoffs and hourly series from raw readings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import gaps, hourly, trimming
from hazecast.schemas import BY_SITE, TARGET
from hazecast.sources.tables import read_table


def finite_list_sql(columns: Iterable[str]) -> str:
    """Build a SELECT list that replaces NaN and infinite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


READINGS_SQL = f"""
SELECT sensors_id, location_id, make_timestamp(epoch_us(datetime)) AS datetime, parameter, units,
       {finite_list_sql(["value"])}, make_timestamp(epoch_us(received_at)) AS received_at
FROM readings
"""

USABLE_READINGS_SQL = f"""
SELECT * FROM ({READINGS_SQL})
WHERE sensors_id IS NOT NULL AND parameter IS NOT NULL AND value IS NOT NULL
"""


def with_cutoffs_sql(readings_sql: str) -> str:
    """Build a query that adds the 99th percentile per sensor and pollutant as ``cutoff``."""
    return f"""
    WITH usable AS ({readings_sql}),
    ranked AS (
      SELECT sensors_id, parameter, list(value ORDER BY value) AS sorted,
             0.99::DOUBLE * (count(*) - 1) AS place
      FROM usable GROUP BY ALL),
    ends AS (
      SELECT sensors_id, parameter, place - floor(place) AS fraction,
             sorted[floor(place)::BIGINT + 1] AS low, sorted[ceil(place)::BIGINT + 1] AS high
      FROM ranked)
    SELECT usable.*, low + fraction * (high - low) AS cutoff
    FROM usable JOIN ends USING (sensors_id, parameter)
    """


READINGS_WITH_CUTOFFS_SQL = with_cutoffs_sql(USABLE_READINGS_SQL)


def balanced_series_sql(trimmed_sql: str, series: str) -> str:
    """Build a query that averages hourly sensor means as ``level``, per ``series`` and hour."""
    return f"""
    SELECT {series}, datetime, sum(n)::BIGINT AS n_readings, count(*) AS n_sensors,
           avg(mean) AS level
    FROM (SELECT {series}, sensors_id, date_trunc('hour', datetime) AS datetime,
                 count(*) AS n, avg(value) AS mean
          FROM ({trimmed_sql}) WHERE datetime IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
    """


TRIMMED_READINGS_SQL = (
    f"SELECT * FROM ({READINGS_WITH_CUTOFFS_SQL}) WHERE value <= cutoff"
)


def read_valid_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimming.filter_valid_readings(read_table(spark, data_dir, "readings"))


def site_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`site_hourly_series` without sensor counts, as most downstream steps expect."""
    return site_hourly_series(spark, data_dir).drop("n_sensors")


def sensor_quantile_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each PM2.5 sensor's exact all-time 99th percentile and count readings above it."""
    return trimming.compute_sensor_cutoffs(read_valid_pm25(spark, data_dir))


SENSOR_QUANTILE_CUTOFF_SQL = f"""
SELECT sensors_id, count(*) AS n_values, cutoff, count(*) FILTER (value > cutoff) AS n_above
FROM ({READINGS_WITH_CUTOFFS_SQL}) WHERE parameter = 'pm25' GROUP BY sensors_id, cutoff
"""


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 readings at or below their sensor's 99th percentile."""
    trimmed = trimming.trim_outliers(read_valid_pm25(spark, data_dir))
    return trimmed.select("sensors_id", "location_id", "datetime", "value", "cutoff")


TRIM_OUTLIERS_SQL = f"""
SELECT sensors_id, location_id, datetime, value, cutoff
FROM ({TRIMMED_READINGS_SQL}) WHERE parameter = 'pm25'
"""


def sensor_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed PM2.5 mean per sensor and hour, regardless of sampling interval."""
    return hourly.compute_sensor_hour_means(
        hourly.aggregate_sensor_hour_totals(trim_outliers(spark, data_dir))
    )


SENSOR_HOURLY_MEAN_SQL = f"""
SELECT sensors_id, date_trunc('hour', datetime) AS datetime, count(*) AS n_readings,
       avg(value) AS pm25_hourly
FROM ({TRIM_OUTLIERS_SQL}) WHERE datetime IS NOT NULL GROUP BY ALL
"""


def pollutant_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional trimmed, sensor-balanced hourly series for each pollutant."""
    return hourly.build_pollutant_series(read_table(spark, data_dir, "readings"))


POLLUTANT_HOURLY_SERIES_SQL = f"""
SELECT parameter, datetime, n_sensors, level AS hourly_avg
FROM ({balanced_series_sql(TRIMMED_READINGS_SQL, "parameter")})
"""


def combine_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional outlier-trimmed hourly PM2.5 series, weighting all sensors equally."""
    return hourly.hourly_series(read_table(spark, data_dir, "readings")).select(
        "datetime", TARGET
    )


COMBINE_SENSORS_SQL = f"""
SELECT datetime, hourly_avg AS pm25_hourly_avg
FROM ({POLLUTANT_HOURLY_SERIES_SQL}) WHERE parameter = 'pm25'
"""


def site_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trimmed, sensor-balanced hourly PM2.5 series for each site."""
    return hourly.hourly_series(read_table(spark, data_dir, "readings"), series=BY_SITE)


SITE_HOURLY_SERIES_SQL = f"""
SELECT location_id, datetime, n_sensors, level AS pm25_hourly_avg
FROM ({balanced_series_sql(TRIM_OUTLIERS_SQL, "location_id")}) WHERE location_id IS NOT NULL
"""

SITE_LEVELS_SQL = f"SELECT * EXCLUDE (n_sensors) FROM ({SITE_HOURLY_SERIES_SQL})"


def district_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trimmed, sensor-balanced hourly PM2.5 per district, using the locations table."""
    readings, locations = (
        read_table(spark, data_dir, name) for name in ("readings", "locations")
    )
    return hourly.build_district_series(readings, locations)


_READINGS_BY_DISTRICT_SQL = f"""
SELECT coalesce(nullif(lower(trim(district, ' ')), ''), 'unknown') AS district,
       sensors_id, datetime, value
FROM ({TRIM_OUTLIERS_SQL}) LEFT JOIN locations USING (location_id)
"""

DISTRICT_HOURLY_SERIES_SQL = f"""
SELECT district, datetime, n_sensors, level AS pm25_hourly_avg
FROM ({balanced_series_sql(_READINGS_BY_DISTRICT_SQL, "district")})
"""


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly grid per site, interpolating gaps of up to three hours."""
    return gaps.fill_gaps(site_levels(spark, data_dir))


FILL_HOURLY_GAPS_SQL = f"""
WITH levels AS ({SITE_LEVELS_SQL}),
grid AS (
  SELECT location_id,
         unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
  FROM levels GROUP BY location_id),
framed AS (
  SELECT grid.*, a.pm25_hourly_avg AS earlier, b.pm25_hourly_avg AS later,
         date_diff('hour', a.datetime, grid.datetime) AS step,
         date_diff('hour', a.datetime, b.datetime) AS span
  FROM grid
  ASOF JOIN levels a ON grid.location_id = a.location_id AND grid.datetime >= a.datetime
  ASOF JOIN levels b ON grid.location_id = b.location_id AND grid.datetime <= b.datetime)
SELECT location_id, datetime,
       CASE WHEN span = 0 THEN earlier
            WHEN span <= 4 THEN earlier + (later - earlier) * step / span END AS pm25_hourly_avg,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 4 THEN 'filled' ELSE 'missing' END AS status,
       greatest(span - 1, 0) AS gap_hours
FROM framed
"""


def trim_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly impact of trimming and sensor balancing, since trimming can hide spikes."""
    return hourly.compute_trim_impact(read_table(spark, data_dir, "readings"))


TRIM_IMPACT_REPORT_SQL = f"""
WITH timed AS (
  SELECT * REPLACE (date_trunc('hour', datetime) AS datetime) FROM ({READINGS_WITH_CUTOFFS_SQL})
  WHERE parameter = 'pm25' AND datetime IS NOT NULL),
plain AS (
  SELECT datetime, count(*) AS n_readings, count(*) FILTER (value > cutoff) AS n_dropped,
         avg(value) AS raw_mean
  FROM timed GROUP BY datetime)
SELECT plain.*, level AS untrimmed_avg, pm25_hourly_avg AS trimmed_avg
FROM plain
JOIN ({balanced_series_sql("FROM timed", "parameter")}) USING (datetime)
LEFT JOIN ({COMBINE_SENSORS_SQL}) USING (datetime)
"""
