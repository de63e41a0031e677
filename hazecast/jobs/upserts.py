"""Stored tables that support upserts of duplicate, corrected and late-arriving rows.

Each merge aggregates and appends the incoming rows without reading existing data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, struct, try_divide, when

from hazecast import schemas
from hazecast.functions.clock import floor_hour, is_late
from hazecast.functions.numbers import finite, finite_columns
from hazecast.operators.trimming import filter_not_null, filter_valid_readings
from hazecast.sources import storage
from hazecast.sources.stored_table import MergedTable, layout_by_period

# Spark sorts on a prefix of the first key, so lead with the timestamp, by far the most selective.
_MEASUREMENT_KEYS = ("datetime", "sensors_id", "parameter")


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by the ``order_by`` columns with nulls lowest.

    ``max`` supports map-side aggregation and is unaffected by row order or duplicates, so merges
    that use it are commutative and idempotent.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


class LatestReadings:
    """The latest version of each measurement, with a quarantine table for rows with null keys."""

    def __init__(self, spark: SparkSession, location: str):
        order_by = ("received_at", "value", "location_id", "units")
        self.table = MergedTable(
            spark,
            storage.join_path(location, "latest"),
            "sensors_id bigint, parameter string, datetime timestamp, location_id bigint, "
            "units string, value double, received_at timestamp",
            layout_by_period(),
            lambda rows: deduplicate_by_max(rows, _MEASUREMENT_KEYS, order_by),
        )
        self.quarantine = MergedTable(
            spark,
            storage.join_path(location, "quarantine"),
            schemas.READINGS,
            layout_by_period("received_at"),
            lambda rows: rows.distinct(),
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings, keeping the entire last-received row even if its value is null."""
        readings = readings.withColumn("value", finite("value"))
        has_null_key = array_max(
            array(*[col(name).isNull() for name in _MEASUREMENT_KEYS])
        )
        self.quarantine.merge(readings.where(has_null_key))
        self.table.merge(filter_not_null(readings, *_MEASUREMENT_KEYS))


class LatestForecasts:
    """The latest weather forecast for each site and hour."""

    def __init__(self, spark: SparkSession, location: str):
        measures_ddl = ", ".join(f"{measure} double" for measure in schemas.MEASURES)
        order_by = ("issued_at", *schemas.MEASURES)
        self.table = MergedTable(
            spark,
            location,
            f"location_id bigint, datetime timestamp, issued_at timestamp, {measures_ddl}",
            layout_by_period(),
            lambda rows: deduplicate_by_max(
                rows, ["datetime", "location_id"], order_by
            ),
        )

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert forecasts, keeping the entire last-issued row regardless of arrival order."""
        self.table.merge(forecasts.withColumns(finite_columns(schemas.MEASURES)))


class SensorHours:
    """Untrimmed hourly means per sensor, tracked both with and without late-arriving readings.

    Counts are additive, so each load and backfill needs a strictly increasing ``batch`` number.
    Retrying with the same number is a no-op.
    """

    def __init__(
        self, spark: SparkSession, location: str, parameter: str = schemas.PM25
    ):
        self.parameter = parameter
        self.table = MergedTable(
            spark,
            location,
            "sensors_id bigint, datetime timestamp, n_readings bigint, n_late bigint, "
            "mean_before double, pm25_hourly double",
            layout_by_period(),
            _merge_means,
        )

    def load(self, readings: DataFrame, batch: int) -> None:
        """Merge the ``readings`` that arrived on time."""
        self._add(readings.where(~is_late()), False, batch)

    def backfill(self, readings: DataFrame, batch: int) -> None:
        """Merge the ``readings`` that arrived late."""
        self._add(readings.where(is_late()), True, batch)

    def changes(self) -> DataFrame:
        """Return the table with each row's backfill ``action``: inserted, updated or unchanged."""
        action = (
            when(col("n_late") == 0, "unchanged")
            .when(col("n_late") == col("n_readings"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().withColumn("action", action)

    def _add(self, readings: DataFrame, late: bool, batch: int) -> None:
        updates = filter_valid_readings(readings, self.parameter).select(
            "sensors_id",
            floor_hour("datetime").alias("datetime"),
            lit(1).alias("n_readings"),
            lit(int(late)).alias("n_late"),
            when(lit(not late), col("value")).alias("mean_before"),
            col("value").alias("pm25_hourly"),
        )
        self.table.merge(updates, batch)


def _merge_means(rows: DataFrame) -> DataFrame:
    count = col("n_readings")
    n_on_time = count - col("n_late")
    return rows.groupBy("sensors_id", "datetime").agg(
        F.sum(count).alias("n_readings"),
        F.sum("n_late").alias("n_late"),
        try_divide(F.sum(n_on_time * col("mean_before")), F.sum(n_on_time)).alias(
            "mean_before"
        ),
        (F.sum(count * col("pm25_hourly")) / F.sum(count)).alias("pm25_hourly"),
    )
