"""Hourly aggregates per sensor, emitted when each hour's grace period expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hazecast import schemas
from hazecast.functions.clock import GRACE_HOURS, arrival_deadline, floor_hour, is_late
from hazecast.operators.trimming import filter_valid_readings
from hazecast.session import materialize
from hazecast.sources.stored_table import layout_by_period
from hazecast.streaming.base import END_OF_FEED, StreamJob, latest_arrival

_SUMMARY_SCHEMA = (
    "sensors_id bigint, parameter string, datetime timestamp, n_readings bigint, "
    "mean_value double, min_value double, max_value double"
)


class SensorHourStream(StreamJob):
    """Appends each closed sensor-hour to ``hours`` and routes late readings to ``late``.

    Lateness depends only on a reading's own event and arrival times, so every valid reading lands
    in exactly one table regardless of batch boundaries. An hour closes when a batch contains an
    arrival time past its deadline. Using ``received_at`` prevents a sensor whose clock runs ahead
    from closing other sensors' hours. If the feed is in arrival order, each hour is appended once;
    an on-time reading delivered out of order is still merged in.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace_hours: int = GRACE_HOURS
    ):
        super().__init__(spark, location)
        self.grace_hours = grace_hours
        self.hours = self._merged_table(
            "hours", _SUMMARY_SCHEMA, layout_by_period(), _merge_summaries
        )
        self.late = self._table(
            "late", schemas.READINGS, layout_by_period("received_at")
        )
        self._open = self._table("open_hours", _SUMMARY_SCHEMA)

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        if self.hours.has_batch(END_OF_FEED):
            raise ValueError(f"the feed of {self.location} has been closed")
        return super().start(stream, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._open.has_batch(batch_id):
            return
        valid_df = filter_valid_readings(
            batch_df, parameter=None, needs=["parameter", "datetime"]
        )
        on_time_df = valid_df.where(~is_late(self.grace_hours)).select(
            "sensors_id",
            "parameter",
            floor_hour("datetime").alias("datetime"),
            lit(1).alias("n_readings"),
            *[col("value").alias(f"{stat}_value") for stat in ("mean", "min", "max")],
        )
        summaries = materialize(
            _merge_summaries(self._open.read().unionByName(on_time_df))
        )
        is_closed = arrival_deadline("datetime", self.grace_hours) < latest_arrival(
            batch_df
        )
        self.late.append(valid_df.where(is_late(self.grace_hours)), batch_id)
        self.hours.append(summaries.where(is_closed), batch_id)
        # Write the open hours last, so a retried batch starts from the same state.
        self._open.overwrite(
            summaries.where(~is_closed.eqNullSafe(True)), batch=batch_id
        )

    def close(self) -> None:
        """Flush the remaining open hours once the feed has permanently ended."""
        self.hours.append(self._open.read(), END_OF_FEED)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("sensors_id", "parameter", "datetime").agg(
        F.sum("n_readings").alias("n_readings"),
        expr("sum(n_readings * mean_value) / sum(n_readings)").alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
