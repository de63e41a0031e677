"""Incrementally update hourly series and lag features, accepting arbitrarily late readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from hazecast.jobs.cutoffs import FixedCutoffs
from hazecast.operators.features import FeatureSpec
from hazecast.operators.hourly import (
    add_up_totals,
    average_sensor_means,
    aggregate_sensor_hour_totals,
)
from hazecast.operators.lags import next_row_features
from hazecast.operators.lookup import Lookup
from hazecast.schemas import BY_SITE, TARGET
from hazecast.sources.stored_table import (
    BATCH,
    layout_by_key,
    layout_by_period,
    make_latest_batch_reducer,
)
from hazecast.streaming.base import StreamJob

_TOTALS_SCHEMA = (
    "sensors_id bigint, datetime timestamp, n_readings bigint, value_sum double"
)


class LiveSeries(StreamJob):
    """Maintains the network's trimmed hourly ``series``, upserting hours that get new readings.

    Each batch appends partial totals per sensor and hour, so a few late readings never force a
    rewrite of the large table. Only the hours affected by a batch are read and re-aggregated.
    """

    def __init__(self, spark: SparkSession, location: str, cutoffs: FixedCutoffs):
        super().__init__(spark, location)
        self.cutoffs = cutoffs
        hour_schema = (
            f"datetime timestamp, n_readings bigint, n_sensors bigint, {TARGET} double"
        )
        self.series = self._merged_table(
            "series",
            f"{hour_schema}, {BATCH} bigint",
            layout_by_period(days=365),
            make_latest_batch_reducer("datetime"),
        )
        self._totals = self._merged_table(
            "totals", _TOTALS_SCHEMA, layout_by_period(), add_up_totals
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_totals, partitions = self._totals.locate(
            aggregate_sensor_hour_totals(self.cutoffs.trim(batch_df))
        )
        self._totals.append(new_totals, batch_id)
        self.series.merge(
            average_sensor_means(self._totals.read_near(partitions)), batch_id
        )


class LiveLagFeatures(StreamJob):
    """Maintains the lag features for each site's next forecast in ``features``.

    Hours are never deleted, so one that falls outside a site's latest 24 is never needed again.
    Only those hours are retained, which keeps the state bounded. A batch reads and writes only
    the sites for which it has readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        cutoffs: FixedCutoffs,
        spec: FeatureSpec = FeatureSpec(),
    ):
        super().__init__(spark, location)
        self.cutoffs = cutoffs
        self.spec = spec
        lag_schema = ", ".join(f"{name} double" for name in spec.history_names)
        feature_schema = f"last_hour timestamp, {lag_schema}"
        self.features, self._totals = (
            self._merged_table(
                name,
                f"location_id bigint, {schema}, {BATCH} bigint",
                layout_by_key("location_id"),
                make_latest_batch_reducer("location_id"),
            )
            for name, schema in {
                "features": feature_schema,
                "totals": _TOTALS_SCHEMA,
            }.items()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has_batch(batch_id):
            return
        spec = self.spec
        new_totals, partitions = self._totals.locate(
            aggregate_sensor_hour_totals(self.cutoffs.trim(batch_df), BY_SITE)
        )
        affected_sites = new_totals.select("location_id").distinct()
        stored_totals = self._totals.read_near(partitions).join(
            affected_sites, "location_id", "left_semi"
        )
        totals = add_up_totals(stored_totals.unionByName(new_totals))
        recency_rank = row_number().over(
            Window.partitionBy("location_id").orderBy(desc("datetime"))
        )
        site_features = Lookup.of(
            average_sensor_means(totals, BY_SITE)
            .withColumn("age", recency_rank)
            .where(col("age") <= spec.memory)
            .groupBy("location_id")
            .agg(
                F.min("datetime").alias("first_hour"),
                F.max("datetime").alias("last_hour"),
                sort_array(collect_list(struct("age", TARGET)))[TARGET].alias("recent"),
            )
            .withColumns(
                next_row_features(col("recent"), TARGET, spec.lags, spec.windows)
            )
            .drop("recent"),
            BY_SITE,
        )
        self.features.merge(site_features.table, batch_id)
        self._totals.merge(
            site_features.attach(totals).where("datetime >= first_hour"), batch_id
        )
