"""Deduplicate readings from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.trimming import filter_valid_readings
from hazecast.sources.stored_table import layout_by_period
from hazecast.streaming.base import StreamJob

_DEDUP_KEYS = ["sensors_id", "parameter", "datetime", "value"]


class DeduplicationStream(StreamJob):
    """Appends each reading to ``readings`` on first arrival. A corrected value is a new reading.

    The table doubles as the deduplication state, so duplicates are detected however late they are.
    If batches are out of arrival order, a duplicate received earlier lowers ``first_received``.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.readings = self._merged_table(
            "readings",
            "sensors_id bigint, parameter string, datetime timestamp, value double, "
            "first_received timestamp",
            layout_by_period(),
            _deduplicate_readings,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_readings(
            batch_df, parameter=None, needs=["parameter", "datetime"]
        )
        incoming, pruning = self.readings.locate(
            _deduplicate_readings(
                valid_df.withColumnRenamed("received_at", "first_received")
            )
        )
        stored = self.readings.read_near(pruning).withColumnRenamed(
            "first_received", "known_since"
        )
        joined = incoming.join(stored, _DEDUP_KEYS, "left")
        changes = joined.where("known_since IS NULL OR first_received < known_since")
        self.readings.append(changes, batch_id)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_DEDUP_KEYS).agg(
        F.min("first_received").alias("first_received")
    )
