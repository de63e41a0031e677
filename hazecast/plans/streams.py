"""Replay the recorded feeds through the streaming jobs, restarting them between batches."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast import schemas
from hazecast.jobs.cutoffs import FixedCutoffs
from hazecast.models.pooled import Examples
from hazecast.plans.files import SCAN_READINGS_CSV_SQL
from hazecast.plans.merges import IS_LATE
from hazecast.plans.series import (
    SITE_LEVELS_SQL,
    TRIMMED_READINGS_SQL,
    USABLE_READINGS_SQL,
    balanced_series_sql,
    site_levels,
)
from hazecast.plans.weather import MEASURE_LIST, SITE_WEATHER_SQL
from hazecast.session import new_scratch_path, stage
from hazecast.sources.objects import restore_objects
from hazecast.sources.tables import read_table
from hazecast.streaming.dedup import DeduplicationStream
from hazecast.streaming.replay import RecordedFeed, replay, split_into_time_slices
from hazecast.streaming.retraining import RetrainingStream
from hazecast.streaming.scoring import LiveScoring
from hazecast.streaming.sensor_hours import SensorHourStream
from hazecast.streaming.series import LiveLagFeatures, LiveSeries
from hazecast.streaming.spikes import SpikeAlerts
from hazecast.streaming.uploads import UploadStream
from hazecast.streaming.weather_join import WeatherJoin

_TIMED_READINGS_SQL = (
    f"SELECT * FROM ({USABLE_READINGS_SQL}) WHERE datetime IS NOT NULL"
)


def _readings(spark: SparkSession, data_dir: str) -> RecordedFeed:
    return RecordedFeed(
        read_table(spark, data_dir, "readings"), "received_at", schemas.READINGS
    )


def _load_weather_feed(spark: SparkSession, data_dir: str) -> RecordedFeed:
    return RecordedFeed(
        read_table(spark, data_dir, "site_weather"), "datetime", schemas.SITE_WEATHER
    )


def _fit_and_save_cutoffs(spark: SparkSession, data_dir: str) -> FixedCutoffs:
    readings = read_table(spark, data_dir, "readings")
    return FixedCutoffs.fit(readings, new_scratch_path(spark, "cutoffs"))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload in a watched directory exactly once and return a daily summary."""
    upload_dir = new_scratch_path(spark, "uploads")
    job = UploadStream(spark, new_scratch_path(spark, "upload-stream"), upload_dir)
    for batch in split_into_time_slices(
        read_table(spark, data_dir, "reading_files"), "modified_at"
    ):
        restore_objects(batch, job.folder)
        job.catch_up()
    return job.daily_summary()


STREAM_FILE_INGEST_SQL = f"""
SELECT sensors_id, parameter, datetime::DATE AS day, count(*) AS n_rows,
       count(DISTINCT path) AS n_files, avg(value) AS mean_value
FROM ({SCAN_READINGS_CSV_SQL})
WHERE sensors_id IS NOT NULL AND parameter IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
"""


def stream_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the regional hourly series, using cutoffs fitted in batch."""
    job = LiveSeries(
        spark,
        new_scratch_path(spark, "live-series"),
        _fit_and_save_cutoffs(spark, data_dir),
    )
    replay(job.start, _readings(spark, data_dir))
    return job.series.read()


STREAM_HOURLY_SERIES_SQL = f"""
SELECT datetime, n_readings, n_sensors, level AS pm25_hourly_avg
FROM ({balanced_series_sql(TRIMMED_READINGS_SQL, "parameter")}) WHERE parameter = 'pm25'
"""


def stream_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sensor's hourly summary after a two-hour delay, excluding late readings."""
    job = SensorHourStream(spark, new_scratch_path(spark, "sensor-hours"))
    replay(job.start, _readings(spark, data_dir))
    job.close()
    return job.hours.read()


STREAM_SENSOR_HOURLY_SQL = f"""
SELECT sensors_id, parameter, date_trunc('hour', datetime) AS datetime, count(*) AS n_readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({_TIMED_READINGS_SQL}) WHERE NOT {IS_LATE} GROUP BY ALL
"""


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, dropping copies and resends but keeping corrected values."""
    job = DeduplicationStream(spark, new_scratch_path(spark, "distinct-readings"))
    replay(job.start, _readings(spark, data_dir))
    return job.readings.read()


STREAM_DEDUP_READINGS_SQL = f"""
SELECT sensors_id, parameter, datetime, value, min(received_at) AS first_received
FROM ({_TIMED_READINGS_SQL}) GROUP BY ALL
"""


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the PM2.5 readings stream with the weather stream on site and hour."""
    job = WeatherJoin(spark, new_scratch_path(spark, "weather-join"))
    replay(job.join, _readings(spark, data_dir), _load_weather_feed(spark, data_dir))
    return job.pairs.read()


STREAM_WEATHER_JOIN_SQL = f"""
SELECT sensors_id, r.location_id, r.datetime, value, {MEASURE_LIST}
FROM ({_TIMED_READINGS_SQL}) r
JOIN ({SITE_WEATHER_SQL}) w
  ON r.location_id = w.location_id AND date_trunc('hour', r.datetime) = w.datetime
WHERE parameter = 'pm25'
"""


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lag features for each site's next forecast, handling out-of-order readings."""
    cutoffs = _fit_and_save_cutoffs(spark, data_dir)
    job = LiveLagFeatures(spark, new_scratch_path(spark, "live-lags"), cutoffs)
    replay(job.start, _readings(spark, data_dir))
    return job.features.read()


STREAM_LAG_FEATURES_SQL = f"""
SELECT location_id, last_hour,
       recent[1] AS pm25_hourly_avg_lag1, recent[24] AS pm25_hourly_avg_lag24,
       list_avg(recent[:6]) AS pm25_hourly_avg_roll6,
       list_avg(recent[:24]) AS pm25_hourly_avg_roll24
FROM (SELECT location_id, max(datetime) AS last_hour,
             list(pm25_hourly_avg ORDER BY datetime DESC) AS recent
      FROM ({SITE_LEVELS_SQL}) GROUP BY location_id)
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sustained PM2.5 spike at a sensor, ignoring isolated outliers."""
    job = SpikeAlerts(spark, new_scratch_path(spark, "spike-alerts"))
    replay(job.start, _readings(spark, data_dir))
    return job.alerts.read()


STREAM_SPIKE_ALERTS_SQL = f"""
WITH high AS (
  SELECT sensors_id, datetime, max(value) AS value,
         lag(datetime) OVER (PARTITION BY sensors_id ORDER BY datetime) AS previous
  FROM ({_TIMED_READINGS_SQL}) WHERE parameter = 'pm25' AND value > 35
  GROUP BY sensors_id, datetime),
grouped AS (
  SELECT *, count(*) FILTER (datetime > previous + INTERVAL 2 HOUR)
              OVER (PARTITION BY sensors_id ORDER BY datetime) AS spike
  FROM high)
SELECT sensors_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_times,
       max(value) AS peak
FROM grouped GROUP BY sensors_id, spike HAVING count(*) >= 3
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site and hour with the saved pooled model as its weather data arrives."""
    levels = stage(site_levels(spark, data_dir))
    weather = _load_weather_feed(spark, data_dir)
    examples = Examples.of_series(levels, weather.rows)
    model_uri = examples.fit().save(spark, new_scratch_path(spark, "model"))

    job = LiveScoring(spark, new_scratch_path(spark, "live-scoring"), model_uri)
    job.store_history(levels)
    replay(job.start, weather)
    return job.predictions.read()


def stream_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live forecast error per batch and whether it triggered retraining.

    Each batch is trimmed with cutoffs fitted on the readings received so far.
    """
    feed = _readings(spark, data_dir)
    job_dir = new_scratch_path(spark, "retraining")
    batches = split_into_time_slices(feed.rows, feed.arrival, steps=4)
    cumulative_readings = accumulate(batches, DataFrame.union)
    weather = read_table(spark, data_dir, "site_weather")
    jobs = []

    def start_job(stream: DataFrame) -> list[StreamingQuery]:
        cutoffs = FixedCutoffs.fit(
            next(cumulative_readings), new_scratch_path(spark, "cutoffs")
        )
        jobs.append(RetrainingStream(spark, job_dir, cutoffs, lambda: weather))
        return jobs[-1].start(stream)

    replay(start_job, feed, steps=len(batches))
    jobs[-1].close()
    return jobs[-1].log.read()
