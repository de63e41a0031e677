"""Exclude readings from faulty sensors from the series used for model training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from hazecast.functions.clock import floor_hour
from hazecast.operators.hourly import hourly_series
from hazecast.operators.sensor_health import CLEAN, VERDICTS, classify_readings
from hazecast.schemas import PM25, TARGET
from hazecast.sources.hourly_csv import read_hourly_csv, write_hourly_csv
from hazecast.sources.storage import join_path
from hazecast.sources.tables import export_table


@dataclass(frozen=True)
class ScreenedFeed:
    """The stored ``clean`` readings, their hourly ``series``, and the rest in ``quarantine``."""

    clean: DataFrame
    quarantine: DataFrame
    series: DataFrame

    def summary(self) -> DataFrame:
        """Count readings per hour and verdict, joined to the series. Null timestamps form one group."""
        counts = [
            count_if(col("verdict") == name).alias(f"n_{name}") for name in VERDICTS
        ]
        return (
            self.quarantine.unionByName(self.clean.withColumn("verdict", lit(CLEAN)))
            .groupBy(floor_hour("datetime").alias("datetime"))
            .agg(*counts)
            .join(self.series, "datetime", "left")
        )


def screen_feed(
    readings: DataFrame, location: str, parameter: str = PM25
) -> ScreenedFeed:
    """Write the Parquet tables ``clean`` and ``quarantine`` and the CSV ``series`` to ``location``.

    The series is trimmed using cutoffs fitted only on clean readings. Each output replaces its
    previous version only once fully written, so an interrupted run is safe to retry.
    """
    classified = classify_readings(readings, parameter)
    is_clean = col("verdict") == CLEAN
    clean = export_table(
        classified.where(is_clean).drop("verdict"), join_path(location, "clean")
    )
    quarantine = export_table(
        classified.where(~is_clean), join_path(location, "quarantine")
    )
    series = hourly_series(clean, parameter).select("datetime", TARGET)
    series_path = write_hourly_csv(series, join_path(location, "series"))
    return ScreenedFeed(
        clean, quarantine, read_hourly_csv(readings.sparkSession, series_path)
    )
