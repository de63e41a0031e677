"""Score hourly weather reports with a saved model as they arrive."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from hazecast.functions.clock import (
    add_hours,
    calendar_fields,
    hours_between,
    is_on_the_hour,
)
from hazecast.models.forecaster import Forecaster
from hazecast.operators.features import FeatureSpec
from hazecast.operators.lookup import Lookup
from hazecast.operators.site_rows import SiteRows, get_site_task_count
from hazecast.operators.weather import SITE_HOUR_KEYS
from hazecast.schemas import BY_SITE
from hazecast.session import materialize
from hazecast.sources.stored_table import layout_by_period
from hazecast.streaming.base import StreamJob

_MAX_ENUMERATED_GAP_HOURS = 168
_IN_GAP_CONDITION = (
    "datetime > silent_after AND (datetime <= silent_until OR silent_until IS NULL)"
)


class LiveScoring(StreamJob):
    """Appends one row to ``predictions`` per on-the-hour weather report. Runs inference only."""

    def __init__(self, spark: SparkSession, location: str, model_uri: str):
        super().__init__(spark, location)
        self.forecaster = Forecaster.load(spark, model_uri)
        self._names = self.forecaster.spec.history_names
        lag_schema = ", ".join(f"{name} double" for name in self._names)
        hour_schema = f"location_id bigint, datetime timestamp, {lag_schema}"
        gap_schema = f"location_id bigint, silent_after timestamp, silent_until timestamp, {lag_schema}"
        self.predictions = self._table(
            "predictions", f"{hour_schema}, prediction double", layout_by_period()
        )
        self._hours = self._table("history", hour_schema, layout_by_period())
        self._silences = self._table("silences", gap_schema)

    def store_history(self, hourly_df: DataFrame) -> None:
        """Overwrite the hourly site history used for lags. Safe to call while the stream runs.

        Lag features are precomputed for every hour of the series, so a batch needs only joins and
        no window over the history. A long gap, such as after the end of a series or after a reading
        from an unset clock, has constant features and is stored as a single interval row.
        """
        spec = self.forecaster.spec
        num_partitions = get_site_task_count(self.spark, hourly_df.count())
        partitioned_df = hourly_df.select(*SITE_HOUR_KEYS, *spec.history).repartition(
            num_partitions, *BY_SITE
        )
        intervals_df = materialize(
            partitioned_df.mapInArrow(
                partial(_compute_lag_intervals, spec), self._silences.read().schema
            )
        )
        gap_hours = hours_between("silent_after", "silent_until")
        is_short = (gap_hours <= _MAX_ENUMERATED_GAP_HOURS).eqNullSafe(True)
        self._hours.overwrite(
            intervals_df.where(is_short)
            .withColumn("step", explode(sequence(lit(1).cast("long"), gap_hours)))
            .withColumn("datetime", add_hours("silent_after", col("step")))
        )
        self._silences.overwrite(intervals_df.where(~is_short))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        weather_df, partitions = self._hours.locate(
            batch_df.where(is_on_the_hour("datetime"))
        )
        gap_aliases = {name: f"silent_{name}" for name in self._names}
        gap_lookup = Lookup.of(
            self._silences.read().withColumnsRenamed(gap_aliases), BY_SITE
        )
        joined_df = Lookup.of_stored(
            self._hours.read_near(partitions), SITE_HOUR_KEYS
        ).attach(weather_df, "left")
        joined_df = gap_lookup.attach(joined_df, "left", _IN_GAP_CONDITION)
        lag_columns = {
            name: coalesce(name, alias) for name, alias in gap_aliases.items()
        }
        features_df = joined_df.withColumns(lag_columns | calendar_fields())
        self.predictions.append(
            self.forecaster.predict_from_history(features_df), batch_id
        )


def _compute_lag_intervals(
    spec: FeatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the interval from each observation to the site's next one, with its lag features.

    All rows for a site must be in the same partition.
    """
    if site_rows := SiteRows.of(batches):
        timestamps = site_rows.table["datetime"]
        next_indices = pa.array(
            np.arange(len(timestamps)) + 1, mask=site_rows.ahead == 0
        )
        interval_columns = {
            "location_id": site_rows.table["location_id"],
            "silent_after": timestamps,
            "silent_until": timestamps.take(next_indices),
        }
        yield from pa.table(
            interval_columns | site_rows.next_history(spec)
        ).to_batches()
