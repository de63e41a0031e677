"""Air quality, sensor health and feature diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.scoring import build_pooled_features
from hazecast.operators import (
    air_quality,
    calibration,
    diagnostics,
    sensor_health,
    surroundings,
)
from hazecast.operators.features import FeatureSpec
from hazecast.operators.gaps import find_outages
from hazecast.operators.training_table import TRAIN, in_split
from hazecast.operators.trimming import filter_valid_readings
from hazecast.operators.validation import summarize_feed_quality
from hazecast.plans.features import (
    CHRONOLOGICAL_SPLIT_SQL,
    POOLED_FEATURE_MATRIX_SQL,
    chronological_split,
    pooled_examples,
)
from hazecast.plans.merges import IS_LATE
from hazecast.plans.series import (
    READINGS_SQL,
    SENSOR_HOURLY_MEAN_SQL,
    SITE_LEVELS_SQL,
    USABLE_READINGS_SQL,
    sensor_hourly_mean,
    site_levels,
)
from hazecast.plans.weather import WEATHER_TO_HOURLY_SQL, unpivot_sql
from hazecast.schemas import LINEAR_MEASURES
from hazecast.sources.tables import read_table

_CORRELATED = ("label", *FeatureSpec().names)
_DRIFTING = ("label", *LINEAR_MEASURES)

_CORRELATION = "CASE WHEN least(var_pop(x), var_pop(y)) >= 1e-12 THEN corr(x, y) END AS correlation"


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's incomplete, negative, late, duplicate and conflicting readings."""
    return summarize_feed_quality(read_table(spark, data_dir, "readings"))


FEED_QUALITY_REPORT_SQL = f"""
SELECT sensors_id, count(*) AS n_rows, count(*) FILTER (datetime IS NULL) AS no_time,
       count(*) FILTER (location_id IS NULL) AS no_site,
       count(*) FILTER (value IS NULL) AS no_value,
       count(*) FILTER (value < 0) AS negative, count(*) FILTER ({IS_LATE}) AS late,
       count(*) FILTER (identified AND delivery > 1) AS repeats,
       count(*) FILTER (identified AND delivery = 1 AND versions > 1) AS conflicts
FROM (SELECT *, datetime IS NOT NULL AND parameter IS NOT NULL AS identified,
             row_number() OVER w AS delivery, count(DISTINCT value) OVER w AS versions
      FROM ({READINGS_SQL}) WINDOW w AS (PARTITION BY sensors_id, parameter, datetime))
GROUP BY sensors_id
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages as reporting gaps relative to each sensor's median sampling interval."""
    return find_outages(read_table(spark, data_dir, "readings"))


SENSOR_OUTAGES_SQL = f"""
WITH neighbours AS (
  SELECT sensors_id, lag(datetime) OVER (PARTITION BY sensors_id ORDER BY datetime) AS last_seen,
         datetime AS next_seen
  FROM (SELECT DISTINCT sensors_id, datetime FROM ({READINGS_SQL})
        WHERE sensors_id IS NOT NULL AND datetime IS NOT NULL AND value IS NOT NULL))
SELECT *, median(gap_seconds) OVER (PARTITION BY sensors_id) AS usual_seconds
FROM (SELECT *, (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 AS gap_seconds FROM neighbours)
QUALIFY gap_seconds > 7200 AND gap_seconds > 3 * usual_seconds
"""


def stuck_sensor_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor reported a constant value, which outlier trimming misses."""
    return sensor_health.find_stuck_periods(read_table(spark, data_dir, "readings"))


STUCK_SENSOR_PERIODS_SQL = f"""
WITH hours AS (
  SELECT sensors_id, parameter, date_trunc('hour', datetime) AS hour_start, count(*) AS n,
         CASE WHEN count(DISTINCT value) = 1 THEN any_value(value) END AS flat
  FROM ({USABLE_READINGS_SQL}) WHERE datetime IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensors_id, parameter ORDER BY hour_start)
          - row_number() OVER (PARTITION BY sensors_id, parameter, flat ORDER BY hour_start) AS run
  FROM hours)
SELECT sensors_id, parameter, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS n_hours, sum(n)::BIGINT AS n_readings, flat AS value
FROM numbered WHERE flat IS NOT NULL GROUP BY sensors_id, parameter, flat, run HAVING count(*) >= 6
"""


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag PM2.5 sensors that drift from the rest of the network and report their drift rates."""
    return sensor_health.measure_drift(sensor_hourly_mean(spark, data_dir))


SENSOR_DRIFT_REPORT_SQL = f"""
WITH compared AS (
  SELECT sensors_id, epoch(datetime) / 86400 AS x,
         pm25_hourly - avg(pm25_hourly) OVER (
           PARTITION BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS y
  FROM ({SENSOR_HOURLY_MEAN_SQL})),
trends AS (
  SELECT sensors_id, count(y) AS n_hours, avg(y) AS mean_excess,
         covar_pop(y, x) / nullif(var_pop(x), 0) AS drift_per_day,
         drift_per_day * (max(x) - min(x)) AS total_drift, {_CORRELATION}
  FROM (SELECT * REPLACE (if(y IS NULL, NULL, x) AS x) FROM compared) GROUP BY sensors_id)
SELECT *, if(n_hours < 72, NULL,
             coalesce(round(abs(total_drift), 6) >= 5 AND round(abs(correlation), 6) >= 0.6, FALSE))
            AS drifting
FROM trends
"""


def sensor_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's offset from the network, allowing for changes in active sensors."""
    return calibration.estimate_offsets(sensor_hourly_mean(spark, data_dir))


SENSOR_OFFSET_CALIBRATION_SQL = f"""
WITH RECURSIVE fitted AS (
  SELECT 0 AS pass, sensors_id, datetime, pm25_hourly AS y, 0::DOUBLE AS level, 0::DOUBLE AS shift
  FROM ({SENSOR_HOURLY_MEAN_SQL})
  UNION ALL
  SELECT *, avg(y - level) OVER (PARTITION BY sensors_id)
  FROM (SELECT pass + 1, sensors_id, datetime, y,
               avg(y - shift) OVER (PARTITION BY datetime) AS level
        FROM fitted WHERE pass < 10))
SELECT sensors_id, count(*) AS n_hours, any_value(shift) AS sensor_offset,
       sqrt(avg(pow(y - level - shift, 2))) AS residual_rmse
FROM fitted WHERE pass = 10 GROUP BY sensors_id
"""


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's values after sigma clipping removes false spikes and fault codes."""
    readings = read_table(spark, data_dir, "readings")
    return calibration.sigma_clip(
        filter_valid_readings(readings, parameter=None, needs=["parameter"])
    )


ITERATIVE_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE kept AS (
  SELECT 0 AS pass, sensors_id, parameter, value FROM ({USABLE_READINGS_SQL})
  UNION ALL
  SELECT pass + 1, sensors_id, parameter, value FROM kept WHERE pass < 20
  WINDOW w AS (PARTITION BY sensors_id, parameter)
  QUALIFY abs(value - avg(value) OVER w) <= 4 * stddev_pop(value) OVER w + 1e-6),
passes AS (
  SELECT pass, sensors_id, parameter, count(*) AS n, min(value) AS low, max(value) AS high,
         avg(value) AS mean
  FROM kept GROUP BY ALL)
SELECT sensors_id, parameter, max(n) AS n_values, min(n) AS n_kept,
       (count(DISTINCT n) - 1)::INT AS n_rounds, max(low) AS kept_min, min(high) AS kept_max,
       arg_max(mean, pass) AS kept_mean
FROM passes GROUP BY ALL
"""


def poor_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by site and day, flagging days with poor air quality."""
    return air_quality.summarize_days(site_levels(spark, data_dir))


POOR_AIR_DAYS_SQL = f"""
SELECT location_id, datetime::DATE AS day, count(*) AS n_hours, avg(pm25_hourly_avg) AS daily_mean,
       max(pm25_hourly_avg) AS daily_max, round(avg(pm25_hourly_avg), 6) > 15 AS poor
FROM ({SITE_LEVELS_SQL}) GROUP BY ALL
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's runs of consecutive high-PM2.5 hours, with their duration and peak."""
    return air_quality.find_episodes(site_levels(spark, data_dir))


POLLUTION_EPISODES_SQL = f"""
WITH high AS (
  SELECT *, lag(datetime) OVER (PARTITION BY location_id ORDER BY datetime) AS previous
  FROM ({SITE_LEVELS_SQL}) WHERE round(pm25_hourly_avg, 6) > 35),
grouped AS (
  SELECT *, max(datetime) FILTER (previous IS DISTINCT FROM datetime - INTERVAL 1 HOUR)
              OVER (PARTITION BY location_id ORDER BY datetime) AS first_hour
  FROM high)
SELECT location_id, first_hour, max(datetime) AS last_hour, count(*) AS n_hours,
       max(pm25_hourly_avg) AS peak, avg(pm25_hourly_avg) AS mean_level
FROM grouped GROUP BY ALL
"""


def cleanest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three hours with the lowest mean PM2.5 per site and day of week."""
    return air_quality.rank_cleanest_hours(site_levels(spark, data_dir))


CLEANEST_HOURS_SQL = f"""
SELECT location_id, day_of_week,
       row_number() OVER (
         PARTITION BY location_id, day_of_week ORDER BY round(mean_level, 6), hour)::INT AS place,
       hour, n_days, mean_level
FROM (SELECT location_id, (isodow(datetime) - 1)::INT AS day_of_week, hour(datetime)::INT AS hour,
             count(*) AS n_days, avg(pm25_hourly_avg) AS mean_level
      FROM ({SITE_LEVELS_SQL}) GROUP BY ALL)
QUALIFY place <= 3
"""


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's PM2.5 by wind direction to help locate pollution sources."""
    weather = read_table(spark, data_dir, "site_weather")
    return surroundings.aggregate_pollution_by_wind(
        site_levels(spark, data_dir), weather
    )


POLLUTION_ROSE_SQL = f"""
WITH hours AS (
  SELECT location_id, pm25_hourly_avg AS level,
         CASE WHEN round(windspeed, 6) < 2 THEN 'calm'
              ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N']
                   [floor((winddir + 22.5) / 45)::INT + 1] END AS sector
  FROM ({SITE_LEVELS_SQL}) JOIN ({WEATHER_TO_HOURLY_SQL}) USING (location_id, datetime))
SELECT location_id, sector, count(*) AS n_hours, avg(level) AS mean_level,
       avg((round(level, 6) > 35)::INT) AS high_share, avg(level - site_mean) AS excess
FROM (SELECT *, avg(level) OVER (PARTITION BY location_id) AS site_mean
      FROM hours WHERE sector IS NOT NULL)
GROUP BY location_id, sector
"""


def neighbourhood_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site-hour to the mean of nearby sites to separate local and regional spikes."""
    locations = read_table(spark, data_dir, "locations")
    return surroundings.compare_with_neighbours(site_levels(spark, data_dir), locations)


NEIGHBOURHOOD_LEVELS_SQL = f"""
WITH levels AS MATERIALIZED ({SITE_LEVELS_SQL}),
cells AS (
  SELECT location_id, floor(lat * 10) AS north, floor(lon * 10) + 7200 AS east
  FROM locations WHERE abs(lat) <= 90 AND abs(lon) <= 180),
reach AS (
  SELECT location_id, north + step // 3 - 1 AS north, east + step % 3 - 1 AS east
  FROM (SELECT *, unnest(range(9)) AS step FROM cells))
SELECT a.location_id, a.datetime, a.pm25_hourly_avg, count(b.location_id) AS n_neighbours,
       avg(b.pm25_hourly_avg) AS neighbour_mean, a.pm25_hourly_avg - neighbour_mean AS local_excess
FROM (FROM levels LEFT JOIN cells USING (location_id)) a
LEFT JOIN (FROM levels JOIN reach USING (location_id)) b
  ON a.datetime = b.datetime AND a.north = b.north AND a.east % 3600 = b.east % 3600
 AND a.location_id <> b.location_id
GROUP BY a.location_id, a.datetime, a.pm25_hourly_avg
"""


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's autocorrelation at lags of 1 to 48 hours to guide lag selection."""
    return diagnostics.compute_autocorrelations(site_levels(spark, data_dir))


LAG_AUTOCORRELATION_SQL = f"""
WITH levels AS ({SITE_LEVELS_SQL}),
shifted AS (
  SELECT location_id, datetime + to_hours(lag_hours) AS datetime, lag_hours, pm25_hourly_avg AS x
  FROM (SELECT *, unnest(range(1, 49))::INT AS lag_hours FROM levels))
SELECT location_id, lag_hours, count(*) AS n_pairs, {_CORRELATION}
FROM shifted JOIN (SELECT *, pm25_hourly_avg AS y FROM levels) USING (location_id, datetime)
GROUP BY location_id, lag_hours
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 16 features and PM2.5 on the pooled training rows."""
    features, _ = build_pooled_features(pooled_examples(spark, data_dir))
    return diagnostics.compute_correlations(
        features.where(in_split(TRAIN)), _CORRELATED
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH train AS MATERIALIZED (FROM ({POOLED_FEATURE_MATRIX_SQL}) WHERE split = 'train'),
cells AS ({unpivot_sql("train", "position", _CORRELATED)})
SELECT column_a, column_b, count(x) AS n_rows, {_CORRELATION}
FROM (SELECT a.measure AS column_a, b.measure AS column_b,
             CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
             CASE WHEN a.value IS NOT NULL THEN b.value END AS y
      FROM cells a JOIN cells b ON a.position = b.position AND a.measure < b.measure)
GROUP BY column_a, column_b
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in PM2.5 and weather between the training and holdout splits."""
    return diagnostics.compute_split_drift(
        chronological_split(spark, data_dir), _DRIFTING
    )


FEATURE_DRIFT_REPORT_SQL = f"""
WITH pooled AS MATERIALIZED ({CHRONOLOGICAL_SPLIT_SQL}),
cells AS (
  SELECT measure, round(value + 1e-9, 6) AS x, CASE WHEN split = 'train' THEN value END AS train,
         CASE WHEN split = 'holdout' THEN value END AS holdout
  FROM ({unpivot_sql("pooled", "split", _DRIFTING)})),
shares AS (
  SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0)
            - count(holdout) OVER up_to / nullif(count(holdout) OVER whole, 0) AS difference
  FROM cells WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY x))
SELECT measure, count(train) AS n_train, count(holdout) AS n_holdout, avg(train) AS train_mean,
       avg(holdout) AS holdout_mean, max(abs(difference)) AS distance
FROM shares GROUP BY measure
"""
