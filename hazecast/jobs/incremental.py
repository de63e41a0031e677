"""Update the hourly series incrementally, reading only newly uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from hazecast.functions.clock import floor_hour
from hazecast.operators.lookup import Lookup
from hazecast.operators.trimming import (
    filter_not_null,
    filter_valid_readings,
    with_cutoffs,
)
from hazecast.schemas import BY_SENSOR, PM25, TARGET
from hazecast.sources import storage
from hazecast.sources.reading_files import (
    UploadLedger,
    open_uploads,
    parse_readings_strict,
)
from hazecast.sources.stored_table import (
    PartitionLayout,
    PruningFilter,
    StoredTable,
    layout_by_key,
    layout_by_period,
)

_READINGS_SCHEMA = "sensors_id bigint, datetime timestamp, value double"
_SENSOR_HOURS_SCHEMA = "sensors_id bigint, datetime timestamp, kept_mean double"
_SERIES_SCHEMA = f"datetime timestamp, {TARGET} double"


class IncrementalSeries:
    """The stored hourly ``series``, with a ``ledger`` of processed files and their parsed readings.

    A new file changes its sensors' all-time cutoffs, so it can insert, update or delete hours anywhere
    in their history. Only the affected sensors and hours are recomputed.
    """

    def __init__(self, spark: SparkSession, location: str, parameter: str = PM25):
        def open_table(name: str, schema: str, layout: PartitionLayout) -> StoredTable:
            return StoredTable(spark, storage.join_path(location, name), schema, layout)

        self.spark = spark
        self.parameter = parameter
        self.ledger = UploadLedger(spark, storage.join_path(location, "ledger"))
        self.series = open_table("series", _SERIES_SCHEMA, layout_by_period(days=365))
        self._readings = open_table(
            "readings", _READINGS_SCHEMA, layout_by_key("sensors_id")
        )
        self._sensor_hours = open_table(
            "sensor_hours", _SENSOR_HOURS_SCHEMA, layout_by_period(days=28)
        )

    def refresh(self, input_dir: str) -> None:
        """Ingest the files under ``input_dir`` that are not yet in the ledger.

        Each batch writes to the ledger first and the series last, using the same batch ID. If the
        series lags behind the ledger, the previous batch was interrupted and is completed first.
        """
        last_batch_id = self.ledger.table.last_batch()
        if not self.series.has_batch(last_batch_id):
            self._take_in(input_dir, last_batch_id)
        self._take_in(input_dir, last_batch_id + 1)

    def _take_in(self, input_dir: str, batch_id: int) -> None:
        files = self.ledger.files_for(input_dir, batch_id)
        if files is None:
            return
        uploads = open_uploads(self.spark, input_dir, files)
        # An unparseable timestamp fails the batch here, before anything has been recorded.
        parsed, pruning_filter = self._readings.locate(
            parse_readings_strict(uploads, self.parameter)
        )
        new_readings = filter_valid_readings(parsed, parameter=None)
        self.ledger.record(files, uploads, batch_id)
        self._readings.append(new_readings, batch_id)
        self._revise(
            Lookup.of(new_readings.select("sensors_id").distinct(), BY_SENSOR),
            pruning_filter,
            batch_id,
        )

    def _revise(
        self, sensors: Lookup, pruning_filter: PruningFilter, batch_id: int
    ) -> None:
        """Recompute trimmed means over the history of ``sensors`` and update the affected periods."""
        histories = sensors.attach(self._readings.read_near(pruning_filter))
        updated, period_filter = self._sensor_hours.locate(_trimmed_means(histories))
        unchanged = sensors.attach(self._sensor_hours.read(period_filter), "left_anti")
        self._sensor_hours.overwrite(
            unchanged.unionByName(updated), period_filter, batch_id
        )

        by_hour = self._sensor_hours.read_near(period_filter).groupBy("datetime")
        hourly_means = by_hour.agg(avg("kept_mean").alias(TARGET))
        self.series.upsert(
            hourly_means, ["datetime"], batch_id, delete=col(TARGET).isNull()
        )


def _trimmed_means(histories: DataFrame) -> DataFrame:
    """Compute the trimmed mean per sensor-hour; null (a tombstone) if every reading is trimmed."""
    trimmed_value = when(col("value") <= col("cutoff"), col("value"))
    return (
        filter_not_null(with_cutoffs(histories), "datetime")
        .groupBy("sensors_id", floor_hour("datetime").alias("datetime"))
        .agg(avg(trimmed_value).alias("kept_mean"))
    )
