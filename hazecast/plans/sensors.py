"""Sensor tables: screened readings and sensor location history."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.register import store_sensor_register
from hazecast.jobs.screening import screen_feed
from hazecast.operators.sensor_health import VERDICTS
from hazecast.plans.reports import SENSOR_DRIFT_REPORT_SQL, STUCK_SENSOR_PERIODS_SQL
from hazecast.plans.series import READINGS_SQL, balanced_series_sql, with_cutoffs_sql
from hazecast.session import new_scratch_path
from hazecast.sources.tables import read_table

_CLEAN_WITH_CUTOFFS = with_cutoffs_sql("FROM judged WHERE verdict = 'clean'")
_CLEAN_TRIMMED = f"FROM ({_CLEAN_WITH_CUTOFFS}) WHERE value <= cutoff"
_COUNTS = ", ".join(
    f"count(*) FILTER (verdict = '{name}') AS n_{name}" for name in VERDICTS
)


def screen_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined PM2.5 readings by reason and average the clean ones for each hour."""
    readings = read_table(spark, data_dir, "readings")
    return screen_feed(readings, new_scratch_path(spark, "screened")).summary()


SCREEN_FAULTY_READINGS_SQL = f"""
WITH periods AS MATERIALIZED (FROM ({STUCK_SENSOR_PERIODS_SQL}) WHERE parameter = 'pm25'),
drifters AS MATERIALIZED (SELECT sensors_id FROM ({SENSOR_DRIFT_REPORT_SQL}) WHERE drifting),
judged AS MATERIALIZED (
  SELECT *, CASE
    WHEN sensors_id IS NULL OR datetime IS NULL OR value IS NULL THEN 'incomplete'
    WHEN value < 0 THEN 'negative'
    WHEN EXISTS (FROM periods p WHERE p.sensors_id = r.sensors_id
                 AND date_trunc('hour', r.datetime) BETWEEN first_hour AND last_hour) THEN 'stuck'
    WHEN sensors_id IN (FROM drifters) THEN 'drifting' ELSE 'clean' END AS verdict
  FROM ({READINGS_SQL}) r WHERE parameter = 'pm25'),
counted AS (SELECT date_trunc('hour', datetime) AS datetime, {_COUNTS} FROM judged GROUP BY ALL)
SELECT counted.*, level AS pm25_hourly_avg
FROM counted LEFT JOIN ({balanced_series_sql(_CLEAN_TRIMMED, "parameter")}) USING (datetime)
"""


def sensor_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's location history from the readings, then store and return it."""
    readings = read_table(spark, data_dir, "readings")
    return store_sensor_register(readings, new_scratch_path(spark, "sensor-register"))


SENSOR_SITE_HISTORY_SQL = f"""
WITH sightings AS (
  SELECT DISTINCT ON (sensors_id, datetime) sensors_id, datetime, location_id
  FROM ({READINGS_SQL})
  WHERE sensors_id IS NOT NULL AND location_id IS NOT NULL AND datetime IS NOT NULL
  ORDER BY sensors_id, datetime, received_at DESC, location_id DESC),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensors_id ORDER BY datetime)
          - row_number() OVER (PARTITION BY sensors_id, location_id ORDER BY datetime) AS run
  FROM sightings),
stays AS (
  SELECT sensors_id, location_id, min(datetime) AS valid_from, max(datetime) AS last_seen,
         count(*) AS n_times
  FROM numbered GROUP BY sensors_id, location_id, run)
SELECT sensors_id, row_number() OVER w AS stay, location_id, valid_from,
       lead(valid_from) OVER w AS valid_to, last_seen, n_times
FROM stays WINDOW w AS (PARTITION BY sensors_id ORDER BY valid_from)
"""
