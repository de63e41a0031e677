"""Regional, per-site and pooled training tables and features."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import calendar_fields
from hazecast.functions.numbers import finite
from hazecast.jobs.scoring import FeatureTable
from hazecast.models.pooled import Examples
from hazecast.operators.features import (
    CYCLICAL_COLUMNS,
    PERIODS,
    FeatureSpec,
    add_cyclical_features,
    add_label,
    build_features_by_series,
    split_and_build_features,
)
from hazecast.operators.hourly import pivot_pollutants
from hazecast.operators.lags import (
    add_clock_lag_features,
    add_hourly_lag_features,
    add_lag_features,
    lag_feature_names,
)
from hazecast.operators.ordering import number_rows
from hazecast.operators.training_table import (
    join_weather,
    build_pooled_training_table,
    build_training_table,
)
from hazecast.operators.trimming import filter_parameter, filter_not_null
from hazecast.plans.series import (
    COMBINE_SENSORS_SQL,
    READINGS_SQL,
    SITE_LEVELS_SQL,
    TRIMMED_READINGS_SQL,
    balanced_series_sql,
    combine_sensors,
    site_levels,
)
from hazecast.plans.weather import MEASURE_LIST, REGION_WEATHER_SQL, SITE_WEATHER_SQL
from hazecast.schemas import (
    BY_SENSOR,
    BY_SITE,
    CALENDAR_FIELDS,
    LINEAR_MEASURES,
    MEASURES,
    TARGET,
)
from hazecast.session import compute_with_bounded_tasks, new_scratch_path
from hazecast.sources.tables import read_table

SIDE_BY_SIDE = ("pm25", "pm10", "no2")

_TABLE_COLUMNS = ("position", "datetime", TARGET, *MEASURES, *CALENDAR_FIELDS, "split")
_MATRIX_COLUMNS = ("position", "datetime", "split", "label", *FeatureSpec().names)

_CALENDAR = """hour(datetime)::INT AS hour, (isodow(datetime) - 1)::INT AS day_of_week,
               month(datetime)::INT AS month"""
_WAVES = ", ".join(
    f"{trig_fn}(2 * pi() * {column} / {period}) AS {column}_{trig_fn}"
    for column, period in zip(CYCLICAL_COLUMNS, PERIODS)
    for trig_fn in ("sin", "cos")
)


def lags_sql(column: str) -> str:
    """Return SQL for the four lag and rolling features of ``column`` over the window ``w``."""
    return f"""
    lag({column}, 1) OVER w AS {column}_lag1, lag({column}, 24) OVER w AS {column}_lag24,
    avg({column}) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS {column}_roll6,
    avg({column}) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS {column}_roll24
    """


def split_sql(joined_sql: str, series: str = "TRUE", order: str = "datetime") -> str:
    """Return SQL that adds calendar fields, ``position`` and ``split`` to the joined rows."""
    tiebreakers = ", ".join(f"{measure} NULLS FIRST" for measure in MEASURES)
    return f"""
    SELECT *, {_CALENDAR},
           CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'holdout' END AS split
    FROM (SELECT *, count(*) OVER (PARTITION BY {series}) AS n,
                 row_number() OVER (PARTITION BY {series} ORDER BY {order}, {tiebreakers}) AS position
          FROM ({joined_sql}))
    """


def _feature_matrix_sql(table_sql: str, keys: str, lag_by: str, fit_by: str) -> str:
    over_train = f"FILTER (split = 'train') OVER (PARTITION BY {fit_by})"
    imputed = ", ".join(
        f"coalesce({name}, median({name}) {over_train}) AS {name}"
        for name in LINEAR_MEASURES
    )
    scaled = ", ".join(
        f"""coalesce(({name} - avg({name}) {over_train})
                     / CASE WHEN min({name}) {over_train} = max({name}) {over_train} THEN 1
                            ELSE stddev_pop({name}) {over_train} END, 0) AS {name}"""
        for name in LINEAR_MEASURES
    )
    return f"""
    SELECT {keys}, datetime, split, {TARGET} AS label, {lags_sql(TARGET)}, {_WAVES}, {scaled}
    FROM (SELECT * REPLACE ({imputed}) FROM ({table_sql}))
    WINDOW w AS (PARTITION BY {lag_by} ORDER BY position)
    """


_SITE_JOIN_SQL = (
    f"FROM ({SITE_LEVELS_SQL}) JOIN ({SITE_WEATHER_SQL}) USING (location_id, datetime)"
)
_POOLED_TABLE_SQL = split_sql(_SITE_JOIN_SQL, order="datetime, location_id")


def build_pooled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    weather = read_table(spark, data_dir, "site_weather")
    return build_pooled_training_table(site_levels(spark, data_dir), weather, BY_SITE)


def pooled_examples(spark: SparkSession, data_dir: str) -> Examples:
    weather = read_table(spark, data_dir, "site_weather")
    return Examples.of_series(site_levels(spark, data_dir), weather)


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the regional series to weather, add calendar fields and split it chronologically."""
    table = build_training_table(
        combine_sensors(spark, data_dir), read_table(spark, data_dir, "weather")
    )
    return table.select(*_TABLE_COLUMNS)


PREPARE_TRAINING_TABLE_SQL = f"""
SELECT {", ".join(_TABLE_COLUMNS)}
FROM ({split_sql(f"FROM ({COMBINE_SENSORS_SQL}) JOIN ({REGION_WEATHER_SQL}) USING (datetime)")})
"""


def site_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site's series to its weather, then number and split the rows per site."""
    weather = read_table(spark, data_dir, "site_weather")
    table = build_training_table(site_levels(spark, data_dir), weather, BY_SITE)
    return table.select("location_id", *_TABLE_COLUMNS)


SITE_TRAINING_TABLE_SQL = f"""
SELECT location_id, {", ".join(_TABLE_COLUMNS)} FROM ({split_sql(_SITE_JOIN_SQL, "location_id")})
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all sites' joined rows by time and split them 80/20 by row count."""
    table = add_label(build_pooled_table(spark, data_dir))
    return table.select(
        "position", "location_id", "datetime", "label", *MEASURES, "split"
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT position, location_id, datetime, {TARGET} AS label, {MEASURE_LIST}, split
FROM ({_POOLED_TABLE_SQL})
"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 regional features for both splits, scaled with training set statistics."""
    return build_features_by_series(prepare_training_table(spark, data_dir)).select(
        *_MATRIX_COLUMNS
    )


FEATURE_MATRIX_SQL = _feature_matrix_sql(
    PREPARE_TRAINING_TABLE_SQL, "position", "split", "TRUE"
)


def site_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 features with a separate split and fitted statistics for each site."""
    weather = read_table(spark, data_dir, "site_weather")
    joined = join_weather(site_levels(spark, data_dir), weather, BY_SITE)
    return split_and_build_features(joined, BY_SITE).select(
        "location_id", *_MATRIX_COLUMNS
    )


SITE_FEATURE_MATRIX_SQL = _feature_matrix_sql(
    SITE_TRAINING_TABLE_SQL,
    "location_id, position",
    "location_id, split",
    "location_id",
)


def pooled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the pooled model's features, with lags spanning the split boundary."""
    examples = pooled_examples(spark, data_dir)
    return FeatureTable.build(examples, new_scratch_path(spark, "features")).read()


POOLED_FEATURE_MATRIX_SQL = _feature_matrix_sql(
    _POOLED_TABLE_SQL, "position, location_id", "location_id", "TRUE"
)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row-based lags and rolling means to each site's hourly series."""
    return add_hourly_lag_features(site_levels(spark, data_dir), [TARGET], BY_SITE)


LAG_ROLLING_FEATURES_SQL = f"""
SELECT *, {lags_sql(TARGET)} FROM ({SITE_LEVELS_SQL})
WINDOW w AS (PARTITION BY location_id ORDER BY datetime)
"""


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time-based lags and rolling means, so that gaps don't introduce stale values."""
    levels = site_levels(spark, data_dir)
    return add_clock_lag_features(levels, TARGET, series=BY_SITE).drop("hours_6h")


CLOCK_LAG_FEATURES_SQL = f"""
WITH levels AS ({SITE_LEVELS_SQL}),
pairs AS (
  SELECT a.*, b.pm25_hourly_avg AS earlier, date_diff('hour', b.datetime, a.datetime) AS age
  FROM levels a LEFT JOIN levels b
    ON a.location_id = b.location_id
   AND b.datetime BETWEEN a.datetime - INTERVAL 24 HOUR AND a.datetime - INTERVAL 1 HOUR)
SELECT location_id, datetime, pm25_hourly_avg,
       max(earlier) FILTER (age = 1) AS lag_1h, max(earlier) FILTER (age = 24) AS lag_24h,
       avg(earlier) FILTER (age <= 6) AS roll_6h, avg(earlier) AS roll_24h,
       count(earlier) AS hours_24h
FROM pairs GROUP BY location_id, datetime, pm25_hourly_avg
"""


def reading_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags, a lead and rolling means to raw PM2.5 readings at each sensor's sampling rate."""
    readings = filter_parameter(read_table(spark, data_dir, "readings"))
    readings = filter_not_null(readings, "sensors_id", "datetime")
    readings = readings.select("sensors_id", "datetime", finite("value").alias("value"))
    numbered = number_rows(readings, ["datetime", "value"], BY_SENSOR)
    numbered = numbered.select("sensors_id", "position", "datetime", "value")
    return add_lag_features(
        numbered, ["value"], (1, 24, -1), series=BY_SENSOR, position="position"
    )


READING_LAG_FEATURES_SQL = f"""
WITH numbered AS (
  SELECT sensors_id, datetime, value,
         row_number() OVER (
           PARTITION BY sensors_id ORDER BY datetime, value NULLS FIRST) AS position
  FROM ({READINGS_SQL})
  WHERE parameter = 'pm25' AND sensors_id IS NOT NULL AND datetime IS NOT NULL)
SELECT sensors_id, position, datetime, value, value_lag1, value_lag24, value_lead1, value_roll6,
       value_roll24
FROM (SELECT *, {lags_sql("value")}, lead(value) OVER w AS value_lead1 FROM numbered
      WINDOW w AS (PARTITION BY sensors_id ORDER BY position))
"""


def multi_pollutant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot PM2.5, PM10 and NO2 into columns per site and add lag and rolling features for each."""
    readings = read_table(spark, data_dir, "readings")
    levels = pivot_pollutants(readings, SIDE_BY_SIDE)
    lagged = add_hourly_lag_features(levels, SIDE_BY_SIDE, BY_SITE)
    columns = [
        column for name in SIDE_BY_SIDE for column in (name, *lag_feature_names([name]))
    ]
    return compute_with_bounded_tasks(
        lagged.select("location_id", "datetime", *columns), readings
    )


MULTI_POLLUTANT_FEATURES_SQL = f"""
SELECT location_id, datetime, {", ".join(f"{name}, {lags_sql(name)}" for name in SIDE_BY_SIDE)}
FROM (SELECT location_id, datetime,
             {", ".join(f"max(level) FILTER (parameter = '{p}') AS {p}" for p in SIDE_BY_SIDE)}
      FROM ({balanced_series_sql(TRIMMED_READINGS_SQL, "parameter, location_id")})
      WHERE parameter IN {SIDE_BY_SIDE} AND location_id IS NOT NULL GROUP BY location_id, datetime)
WINDOW w AS (PARTITION BY location_id ORDER BY datetime)
"""


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the site weather's UTC calendar fields and wind direction as sine/cosine pairs."""
    weather = read_table(spark, data_dir, "site_weather")
    weather = weather.select(
        "location_id", "datetime", finite("winddir").alias("winddir")
    )
    return add_cyclical_features(weather.withColumns(calendar_fields()))


CYCLICAL_FEATURES_SQL = f"""
SELECT *, {_WAVES}
FROM (SELECT location_id, datetime, winddir, {_CALENDAR} FROM ({SITE_WEATHER_SQL}))
"""
