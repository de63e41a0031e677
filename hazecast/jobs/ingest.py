"""Ingest a directory tree of sensor uploads into the network-wide hourly series."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hazecast.operators.hourly import hourly_series
from hazecast.schemas import PM25, TARGET
from hazecast.session import stage_with
from hazecast.sources import storage, versions
from hazecast.sources.hourly_csv import read_hourly_csv, write_hourly_csv
from hazecast.sources.reading_files import (
    open_uploads,
    report_rejections,
    parse_readings_strict,
)

logger = logging.getLogger(__name__)

SERIES_OUTPUT = "hourly_series"
REJECTED_OUTPUT = "rejected_files"


@dataclass(frozen=True)
class IngestionResult:
    """The hourly series, its input row and file counts, and the rejected files with their reasons."""

    series: DataFrame
    n_rows: int
    n_files: int
    rejected: DataFrame
    saved_in: str | None = None


def ingest_uploads(
    spark: SparkSession,
    input_dir: str,
    parameter: str | None = PM25,
    save: bool = False,
    output_dir: str | None = None,
) -> IngestionResult:
    """Aggregate the CSV files under ``input_dir`` into one trimmed, sensor-balanced hourly series.

    Invalid files are skipped entirely. Without a ``parameter``, all pollutants are kept. With ``save``,
    the series overwrites the CSV output in ``output_dir`` and is read back from there.
    """
    if save:
        output_dir = storage.qualify(spark, output_dir, "output folder")
    uploads = open_uploads(spark, input_dir, need_parameter=bool(parameter))
    rejected = report_rejections(uploads.verdicts())
    if uploads.n_accepted == 0:
        raise ValueError(f"no usable CSV file under {input_dir}")
    missing_columns = sorted(
        {"sensors_id", "datetime", "value"} - uploads.columns_found
    )
    if missing_columns:
        raise ValueError(
            f"no file under {input_dir} has the column(s) {', '.join(missing_columns)}"
        )

    # Trimming makes several passes, so parse the fields once and stage only the typed values.
    readings, metrics = stage_with(
        parse_readings_strict(uploads, parameter), rows=count("*")
    )
    logger.info(
        "Kept %d rows of %d accepted files", metrics["rows"], uploads.n_accepted
    )
    series = hourly_series(readings, parameter=None).select("datetime", TARGET)
    series_path = None
    if save:
        series_path = write_hourly_csv(
            series, storage.join_path(output_dir, SERIES_OUTPUT)
        )
        save_rejections(rejected, output_dir)
        series = read_hourly_csv(spark, series_path)
    return IngestionResult(
        series, metrics["rows"], uploads.n_accepted, rejected, series_path
    )


def save_rejections(rejected: DataFrame, output_dir: str) -> None:
    """Overwrite the CSV report of rejected files and rejection reasons in ``output_dir``."""
    writer = rejected.hint("rebalance").write.options(header=True, escape='"')
    versions.export(
        rejected.sparkSession,
        storage.join_path(output_dir, REJECTED_OUTPUT),
        writer.csv,
    )
