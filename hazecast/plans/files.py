"""CSV file jobs. Each restores the archived objects to a directory and reads them from there."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from hazecast.functions.clock import utc_month
from hazecast.jobs.archive import Archive
from hazecast.jobs.incremental import IncrementalSeries
from hazecast.jobs.ingest import ingest_uploads
from hazecast.jobs.training import (
    evaluate_stored_model,
    train_for_evaluation,
    train_from_files,
)
from hazecast.models.forecaster import Forecaster
from hazecast.plans.features import split_sql
from hazecast.plans.series import finite_list_sql
from hazecast.plans.weather import MEASURE_LIST
from hazecast.schemas import MEASURES
from hazecast.session import new_scratch_path
from hazecast.sources import storage
from hazecast.sources.hourly_csv import read_hourly_csv, read_weather_csv
from hazecast.sources.objects import restore_objects
from hazecast.sources.reading_files import audit_uploads, open_uploads, parse_readings
from hazecast.sources.tables import read_table


def _records_sql(table: str) -> str:
    """Return SQL parsing non-blank lines into ``fields`` and ``header`` (no multiline fields)."""
    return rf"""
    WITH split AS (
      SELECT path, string_split(ltrim(content, chr(65279)), chr(10)) AS lines FROM {table}),
    lines AS (
      SELECT path, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS number
      FROM split),
    parsed AS (
      SELECT path, number, len(regexp_extract_all(line, '"')) % 2 = 1 AS unclosed,
             [nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
              FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
      FROM lines WHERE trim(line, ' ') <> '')
    SELECT *, first(fields) OVER w AS header, row_number() OVER w > 1 AS is_data
    FROM parsed WINDOW w AS (PARTITION BY path ORDER BY number)
    """


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_WITH_SECONDS = (
    rf"regexp_replace({_field('datetime')}, '^(.{{16}})([^:]|$)', '\1:00\2')"
)
_UTC_TEXT = rf"regexp_replace({_WITH_SECONDS}, '^(.{{19}})$', '\1Z')"
_INSTANT = rf"""CASE WHEN regexp_matches({_field("datetime")}, '^\d+-\d\d-\d\d[T ]\d\d:\d\d')
                     THEN make_timestamp(epoch_us(try_cast({_UTC_TEXT} AS TIMESTAMPTZ))) END"""


def restore_uploads(spark: SparkSession, data_dir: str) -> str:
    objects = read_table(spark, data_dir, "reading_files")
    return restore_objects(objects, new_scratch_path(spark, "uploads"))


def restore_weather(spark: SparkSession, data_dir: str) -> str:
    objects = read_table(spark, data_dir, "weather_files")
    return storage.join_path(
        restore_objects(objects, new_scratch_path(spark, "weather")), "weather"
    )


def audit_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's ingestion status: accepted, or the reason for rejection."""
    return audit_uploads(spark, restore_uploads(spark, data_dir))


AUDIT_READING_FILES_SQL = f"""
WITH judged AS (
  SELECT path, bool_or(unclosed OR len(fields) > len(header)) AS malformed,
         bool_or(list_contains(header, 'parameter')) AS has_parameter, count(*) - 1 AS n,
         count(*) FILTER (is_data AND {_field("parameter")} = 'pm25') AS n_pm25
  FROM ({_records_sql("reading_files")}) GROUP BY path)
SELECT path,
       CASE WHEN NOT ends_with(path, '.csv') THEN 'ignored' WHEN n IS NULL THEN 'empty'
            WHEN malformed THEN 'malformed' WHEN has_parameter THEN 'accepted'
            ELSE 'no_parameter' END AS status,
       CASE WHEN status = 'accepted' THEN n END AS data_rows,
       CASE WHEN status = 'accepted' THEN n_pm25 END AS pm25_rows
FROM reading_files LEFT JOIN judged USING (path) WHERE NOT ends_with(path, '/')
"""


def scan_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all accepted uploads into one typed DataFrame, using each file's own header."""
    return parse_readings(open_uploads(spark, restore_uploads(spark, data_dir)))


SCAN_READINGS_CSV_SQL = f"""
SELECT * REPLACE ({finite_list_sql(["value"])})
FROM (SELECT path, try_cast({_field("sensors_id")} AS BIGINT) AS sensors_id,
             try_cast({_field("location_id")} AS BIGINT) AS location_id,
             {_field("location")} AS location, {_field("datetime")} AS datetime_text,
             {_INSTANT} AS datetime, {_field("parameter")} AS parameter,
             try_cast({_field("value")} AS DOUBLE) AS value
      FROM ({_records_sql("reading_files")}) JOIN ({AUDIT_READING_FILES_SQL}) USING (path)
      WHERE is_data AND status = 'accepted')
"""


def _series_by_run_sql(run_files_sql: str) -> str:
    """Return SQL for each ``run_month``'s hourly series, from its files in ``run_files_sql``."""
    return f"""
    WITH kept AS (
      SELECT run_month, sensors_id, date_trunc('hour', datetime) AS datetime, value
      FROM ({SCAN_READINGS_CSV_SQL}) JOIN ({run_files_sql}) USING (path)
      WHERE parameter = 'pm25' AND sensors_id IS NOT NULL AND value IS NOT NULL
      WINDOW sensor AS (PARTITION BY run_month, sensors_id)
      QUALIFY rank() OVER (sensor ORDER BY value) - 1 <= 0.99 * (count(*) OVER sensor - 1))
    SELECT run_month, datetime, avg(mean) AS pm25_hourly_avg
    FROM (SELECT run_month, sensors_id, datetime, avg(value) AS mean FROM kept GROUP BY ALL)
    WHERE datetime IS NOT NULL GROUP BY ALL
    """


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into a trimmed hourly PM2.5 series, save it as CSV and read it back."""
    uploads_dir = restore_uploads(spark, data_dir)
    output_dir = new_scratch_path(spark, "series")
    return ingest_uploads(spark, uploads_dir, save=True, output_dir=output_dir).series


INGEST_READINGS_SQL = f"""
SELECT datetime, pm25_hourly_avg
FROM ({_series_by_run_sql("SELECT 'all' AS run_month, path FROM reading_files")})
"""


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads in monthly batches and return a snapshot of the hourly series after each."""
    objects = read_table(spark, data_dir, "reading_files")
    objects = objects.withColumn("month", utc_month("modified_at"))
    uploads_dir = new_scratch_path(spark, "uploads")
    job = IncrementalSeries(spark, new_scratch_path(spark, "incremental"))

    def read_snapshot(month: str) -> DataFrame:
        return job.series.read().select(lit(month).alias("run_month"), "*")

    snapshots = [read_snapshot("")]
    for month in sorted(objects.agg(collect_set("month")).first()[0]):
        job.refresh(restore_objects(objects.where(col("month") == month), uploads_dir))
        snapshots.append(read_snapshot(month))
    return reduce(DataFrame.unionByName, snapshots)


INCREMENTAL_INGEST_SQL = _series_by_run_sql("""
    SELECT run_month, path
    FROM (SELECT DISTINCT strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m') AS run_month
          FROM reading_files)
    JOIN reading_files ON strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m') <= run_month
""")


def archive_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive and summarize loaded and quarantined rows by month and ``verdict``."""
    uploads_dir = restore_uploads(spark, data_dir)
    return Archive.build(
        spark, uploads_dir, new_scratch_path(spark, "archive")
    ).summary()


ARCHIVE_TO_TABLE_SQL = f"""
SELECT coalesce(strftime(datetime, '%Y-%m'), 'unknown') AS month,
       CASE WHEN datetime_text IS NULL THEN 'no_time' WHEN datetime IS NULL THEN 'bad_time'
            WHEN sensors_id IS NULL THEN 'no_sensor' WHEN parameter IS NULL THEN 'no_parameter'
            WHEN value IS NULL THEN 'no_value' ELSE 'loaded' END AS verdict,
       count(*) AS n_rows, count(DISTINCT path) AS n_files, sum(value) AS value_sum
FROM ({SCAN_READINGS_CSV_SQL}) GROUP BY ALL
"""


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regional hourly weather CSV as a typed DataFrame with UTC timestamps."""
    return read_weather_csv(spark, restore_weather(spark, data_dir))


LOAD_WEATHER_SQL = f"""
SELECT datetime, {finite_list_sql(MEASURES)}
FROM (SELECT {_INSTANT} AS datetime,
             {", ".join(f"try_cast({_field(name)} AS DOUBLE) AS {name}" for name in MEASURES)}
      FROM ({_records_sql("weather_files")}) WHERE is_data AND path = 'weather/hourly.csv')
"""


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from the files, save and reload it, then score all joined rows."""
    inputs = restore_uploads(spark, data_dir), restore_weather(spark, data_dir)
    run = train_from_files(spark, *inputs, new_scratch_path(spark, "model"))
    forecaster = Forecaster.load(spark, run.model_location)
    predictions = forecaster.predict(run.table, ["split"], "position")
    return predictions.select("position", "datetime", "split", "label", "prediction")


def _train_and_save_experiment(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    inputs = restore_uploads(spark, data_dir), restore_weather(spark, data_dir)
    return train_for_evaluation(spark, *inputs, new_scratch_path(spark, "experiment"))


def train_and_export_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the files, save a timestamped model, and read back the exported raw holdout."""
    _, holdout_uri = _train_and_save_experiment(spark, data_dir)
    return read_hourly_csv(spark, holdout_uri)


TRAIN_AND_EXPORT_HOLDOUT_SQL = f"""
SELECT datetime, pm25_hourly_avg, {MEASURE_LIST}, hour, day_of_week, month
FROM ({split_sql(f"FROM ({INGEST_READINGS_SQL}) JOIN ({LOAD_WEATHER_SQL}) USING (datetime)")})
WHERE split = 'holdout'
"""


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for the saved model on its exported holdout."""
    return evaluate_stored_model(spark, *_train_and_save_experiment(spark, data_dir))
