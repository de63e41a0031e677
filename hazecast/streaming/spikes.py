"""Alerts for sustained spikes at individual sensors."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from hazecast.functions.clock import add_hours, epoch_hour
from hazecast.operators.air_quality import HIGH_LEVEL
from hazecast.operators.trimming import filter_valid_readings
from hazecast.session import materialize
from hazecast.sources.stored_table import PERIOD_DAYS, layout_by_period
from hazecast.streaming.base import StreamJob

_EXCEEDANCE_SCHEMA = "sensors_id bigint, datetime timestamp"
_SPIKE_SCHEMA = "sensors_id bigint, started_at timestamp, ended_at timestamp, n_times bigint, peak double"


class SpikeAlerts(StreamJob):
    """Maintains one row in ``alerts`` per spike with at least ``fewest_times`` distinct timestamps.

    A spike is a session of a sensor's PM2.5 readings above ``level``, each at most ``gap_hours``
    after the previous one. A late reading can extend or merge spikes, which replaces their
    alerts. Spikes are partitioned by end time, so a batch can skip those that closed before its
    earliest reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        level: float = HIGH_LEVEL,
        gap_hours: int = 2,
        fewest_times: int = 3,
    ):
        if not 1 <= gap_hours <= 24 * PERIOD_DAYS:
            raise ValueError(
                f"the gap within a spike must be an hour to a week, got {gap_hours}"
            )
        super().__init__(spark, location)
        self.level = level
        self.gap_hours = gap_hours
        self.fewest_times = fewest_times
        self.alerts = self._table("alerts", _SPIKE_SCHEMA, layout_by_period("ended_at"))
        self._spikes = self._table(
            "spikes", _SPIKE_SCHEMA, layout_by_period("ended_at")
        )
        self._high_times = self._table(
            "high_times", _EXCEEDANCE_SCHEMA, layout_by_period()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        exceedances_df, partitions = self._high_times.locate(
            filter_valid_readings(batch_df, needs=["datetime"])
            .where(col("value") > self.level)
            .groupBy("sensors_id", "datetime")
            .agg(F.max("value").alias("peak"))
        )
        if not partitions:
            return
        seen_df = self._high_times.read_near(partitions).withColumn("n_times", lit(0))
        exceedances_df = exceedances_df.join(
            seen_df, ["sensors_id", "datetime"], "left"
        )
        exceedances_df = materialize(exceedances_df.fillna({"n_times": 1}))
        # Readings in the same hour share a spike, so each sensor adds at most one segment per hour.
        intervals_df = exceedances_df.withColumns(
            dict.fromkeys(["started_at", "ended_at"], col("datetime"))
        )
        segments_df = _merge_spike_segments(
            intervals_df.withColumn("spike", epoch_hour("datetime"))
        )

        affected_partitions = range(min(partitions) - 1, sys.maxsize)
        spikes_df = self._chain(
            self._spikes.read(affected_partitions).unionByName(segments_df)
        )
        self._spikes.overwrite(spikes_df, affected_partitions, batch_id)
        sustained_df = self._spikes.read(affected_partitions).where(
            col("n_times") >= self.fewest_times
        )
        self.alerts.overwrite(sustained_df, affected_partitions, batch_id)
        # Write the timestamps last, so a retried batch still treats them as new.
        self._high_times.append(exceedances_df.where(col("n_times") == 1), batch_id)

    def _chain(self, segments_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("sensors_id").orderBy("started_at")
        prev_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return _merge_spike_segments(
            segments_df.withColumn(
                "apart", col("started_at") > add_hours(prev_end, self.gap_hours)
            ).withColumn("spike", count_if("apart").over(window))
        )


def _merge_spike_segments(segments_df: DataFrame) -> DataFrame:
    return (
        segments_df.groupBy("sensors_id", "spike")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_times").alias("n_times"),
            F.max("peak").alias("peak"),
        )
        .drop("spike")
    )
