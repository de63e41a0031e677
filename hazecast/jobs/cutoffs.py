"""Stored outlier cutoffs, fitted in batch for streaming jobs or refreshed from monthly sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from hazecast.operators.lookup import Lookup
from hazecast.operators.sketches import (
    SKETCH_SCHEMA,
    build_monthly_sketches,
    estimate_running_cutoffs,
)
from hazecast.operators.trimming import (
    CUTOFF_QUANTILE,
    compute_sensor_cutoffs,
    filter_valid_readings,
)
from hazecast.schemas import BY_SENSOR, PM25
from hazecast.sources import storage, versions
from hazecast.sources.stored_table import StoredTable


class FixedCutoffs:
    """Stored exact cutoffs for one pollutant, used to trim outliers from unseen readings."""

    def __init__(self, spark: SparkSession, location: str, parameter: str = PM25):
        version_dir = storage.escape_glob(versions.current(spark, location))
        cutoffs = spark.read.schema("sensors_id bigint, cutoff double").parquet(
            version_dir
        )
        self.parameter = parameter
        self._cutoffs = Lookup.of(cutoffs, BY_SENSOR)

    @classmethod
    def fit(
        cls, readings: DataFrame, location: str, parameter: str = PM25
    ) -> "FixedCutoffs":
        """Fit on ``readings`` and replace the cutoffs stored at ``location``."""
        cutoffs = compute_sensor_cutoffs(filter_valid_readings(readings, parameter))
        versions.publish(readings.sparkSession, location, cutoffs.write.parquet)
        return cls(readings.sparkSession, location, parameter)

    def trim(self, readings: DataFrame) -> DataFrame:
        """Return valid readings at or below their cutoff. Sensors without a cutoff are not trimmed."""
        valid_readings = filter_valid_readings(readings, self.parameter)
        within_cutoff = col("cutoff").isNull() | (col("value") <= col("cutoff"))
        return (
            self._cutoffs.attach(valid_readings, "left")
            .where(within_cutoff)
            .drop("cutoff")
        )


class MonthlySketches:
    """A small quantile sketch per sensor and month, from which all-time cutoffs are derived."""

    def __init__(self, spark: SparkSession, location: str, parameter: str = PM25):
        self.parameter = parameter
        month_partition = replace("month", lit("-")).cast("int")
        self.table = StoredTable(spark, location, SKETCH_SCHEMA, month_partition)

    def store_months(self, readings: DataFrame) -> None:
        """Write or overwrite the sketches for each month in ``readings``. Months must be complete."""
        valid_readings = filter_valid_readings(readings, self.parameter)
        sketches, month_filter = self.table.locate(
            build_monthly_sketches(valid_readings)
        )
        self.table.overwrite(sketches, month_filter)

    def cutoffs(self, quantile: float = CUTOFF_QUANTILE) -> DataFrame:
        return estimate_running_cutoffs(self.table.read(), quantile)
