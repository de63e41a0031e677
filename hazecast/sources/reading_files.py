"""Sensor uploads: a folder tree of CSV files with differing headers and timestamp formats."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when, zeroifnull

from hazecast.functions.clock import require_parsed, try_parse_utc
from hazecast.functions.numbers import parse_number
from hazecast.operators.trimming import filter_parameter
from hazecast.schemas import PM25
from hazecast.session import materialize_with
from hazecast.sources import storage
from hazecast.sources.csv_tree import (
    ACCEPTED,
    EMPTY,
    IGNORED,
    MALFORMED,
    SUFFIX,
    UNREADABLE,
    CsvFiles,
)
from hazecast.sources.listing import list_files
from hazecast.sources.stored_table import StoredTable, layout_by_key

logger = logging.getLogger(__name__)

UPLOAD_COLUMNS = (
    "sensors_id",
    "location_id",
    "location",
    "datetime",
    "parameter",
    "value",
)
REJECTION_REASONS = (EMPTY, MALFORMED, UNREADABLE, "no_parameter", "no_columns")
UPLOAD_SCHEMA = (
    "path string, sensors_id bigint, location_id bigint, location string, datetime_text string, "
    "datetime timestamp, parameter string, value double"
)


def open_uploads(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    need_parameter: bool = True,
) -> CsvFiles:
    """Parse and validate the files under ``folder``, recursively, or only the listed ``files``."""
    folder = storage.qualify(spark, folder, "readings folder")
    if not storage.is_folder(spark, folder):
        raise FileNotFoundError(f"the readings folder {folder} doesn't exist")
    files = list_files(spark, folder) if files is None else files
    return CsvFiles(
        files, folder, UPLOAD_COLUMNS, "parameter" if need_parameter else None
    )


class UploadLedger:
    """Tracks the validation status of every ingested CSV file and the ``run`` that ingested it.

    Each file is read in only one run, except that unreadable files are retried in the next.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = "path string, status string, data_rows bigint, size bigint, run bigint"
        self.table = StoredTable(spark, location, schema, layout_by_key("run"))

    def files_for(self, folder: str, run_id: int) -> DataFrame | None:
        """Return the files an interrupted run recorded, or else the pending files, if any."""
        recorded = self.table.read()
        if self.table.has_batch(run_id):
            return recorded.where(col("run") == run_id).select("path", "size")
        csv_files = list_files(self.table.spark, folder).where(
            col("path").endswith(SUFFIX)
        )
        pending = csv_files.join(
            recorded.where(col("status") != UNREADABLE), "path", "left_anti"
        )
        files, metrics = materialize_with(pending, files=F.count("*"))
        return files if metrics["files"] else None

    def record(self, files: DataFrame, uploads: CsvFiles, run_id: int) -> None:
        statuses = uploads.verdicts().join(files, "path")
        self.table.append(
            statuses.withColumn("run", lit(run_id).cast("bigint")), run_id
        )

    def read(self) -> DataFrame:
        """Return each file's latest ``status`` and ``data_rows``."""
        latest_cols = [
            max_by(name, "run").alias(name) for name in ("status", "data_rows")
        ]
        return self.table.read().groupBy("path").agg(*latest_cols)


def parse_readings(uploads: CsvFiles) -> DataFrame:
    """Parse all rows of accepted uploads into ``UPLOAD_SCHEMA``. Unparseable values become null."""
    return uploads.rows().select(
        "path",
        col("sensors_id").try_cast("bigint"),
        col("location_id").try_cast("bigint"),
        "location",
        col("datetime").alias("datetime_text"),
        try_parse_utc(col("datetime")).alias("datetime"),
        "parameter",
        parse_number(col("value")).alias("value"),
    )


def parse_readings_strict(uploads: CsvFiles, parameter: str | None = PM25) -> DataFrame:
    """Parse a pollutant's ``sensors_id``, ``datetime`` and ``value``; fail on bad timestamps."""
    datetime_text = col("datetime")
    raw_df = uploads.rows(["sensors_id", "datetime", "parameter", "value"])
    return filter_parameter(raw_df, parameter).select(
        col("sensors_id").try_cast("bigint"),
        require_parsed(try_parse_utc(datetime_text), datetime_text, col("path")).alias(
            "datetime"
        ),
        parse_number(col("value")).alias("value"),
    )


def rejected_files(statuses: DataFrame) -> DataFrame:
    return statuses.where(~col("status").isin(ACCEPTED, IGNORED)).select(
        "path", "status"
    )


def report_rejections(statuses: DataFrame) -> DataFrame:
    """Materialize :func:`rejected_files` and log one warning per rejection reason.

    There may be millions of files, so the full list is returned as a DataFrame rather than logged.
    """
    summaries = {
        reason: expr(
            f"struct(count_if(status = '{reason}'), min(if(status = '{reason}', path, NULL)))"
        )
        for reason in REJECTION_REASONS
    }
    rejected, metrics = materialize_with(rejected_files(statuses), **summaries)
    for reason, (count, example) in sorted(metrics.items()):
        if count:
            logger.warning(
                "Skipped %d file(s) as %s, such as %s", count, reason, example
            )
    return rejected


def audit_uploads(spark: SparkSession, folder: str, parameter: str = PM25) -> DataFrame:
    """Return the status of every file under ``folder``, with row counts for accepted files."""
    uploads = open_uploads(spark, folder)
    match_counts = (
        filter_parameter(uploads.rows(["parameter"]), parameter).groupBy("path").count()
    )
    count = when(col("status") == ACCEPTED, zeroifnull("count"))
    return (
        uploads.verdicts()
        .join(match_counts, "path", "left")
        .select("path", "status", "data_rows", count.alias(f"{parameter}_rows"))
    )
