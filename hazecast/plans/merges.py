"""Upsert and backfill tables from the recorded feeds in batches."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.upserts import LatestForecasts, LatestReadings, SensorHours
from hazecast.plans.series import READINGS_SQL, USABLE_READINGS_SQL
from hazecast.plans.weather import FORECASTS_SQL, MEASURE_LIST
from hazecast.session import new_scratch_path
from hazecast.sources.tables import read_table
from hazecast.streaming.replay import split_into_time_slices

IS_LATE = "received_at > date_trunc('hour', datetime) + INTERVAL 3 HOUR"


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings, including duplicates and corrections, keeping the latest version of each."""
    target = LatestReadings(spark, new_scratch_path(spark, "latest-readings"))
    for batch in split_into_time_slices(
        read_table(spark, data_dir, "readings"), "received_at"
    ):
        target.merge(batch)
    return target.table.read()


UPSERT_READINGS_SQL = f"""
SELECT sensors_id, parameter, datetime, location_id, units, value, received_at
FROM ({READINGS_SQL})
WHERE sensors_id IS NOT NULL AND parameter IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY sensors_id, parameter, datetime
  ORDER BY received_at DESC, value DESC NULLS LAST, location_id DESC NULLS LAST,
           units DESC NULLS LAST) = 1
"""


def upsert_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping forecasts, keeping the most recently issued for each site and hour."""
    target = LatestForecasts(spark, new_scratch_path(spark, "latest-forecasts"))
    for batch in split_into_time_slices(
        read_table(spark, data_dir, "weather_forecasts"), "issued_at"
    ):
        target.merge(batch)
    return target.table.read()


UPSERT_WEATHER_FORECASTS_SQL = f"""
SELECT location_id, datetime, issued_at, {MEASURE_LIST} FROM ({FORECASTS_SQL})
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY issued_at DESC) = 1
"""


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sensor-hour means with late readings, flagging the inserted and updated rows."""
    readings = read_table(spark, data_dir, "readings")
    target = SensorHours(spark, new_scratch_path(spark, "sensor-hours"))
    target.load(readings, batch=0)
    target.backfill(readings, batch=1)
    return target.changes()


BACKFILL_LATE_READINGS_SQL = f"""
SELECT sensors_id, hour_start AS datetime, count(*) AS n_readings, count(*) FILTER (late) AS n_late,
       avg(value) FILTER (NOT late) AS mean_before, avg(value) AS pm25_hourly,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT sensors_id, date_trunc('hour', datetime) AS hour_start, value, {IS_LATE} AS late
      FROM ({USABLE_READINGS_SQL}) WHERE parameter = 'pm25' AND datetime IS NOT NULL)
GROUP BY sensors_id, hour_start
"""
