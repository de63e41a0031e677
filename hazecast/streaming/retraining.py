"""Monitor live forecast error, and retrain and promote models without stopping the stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from hazecast.functions import errors
from hazecast.functions.clock import arrival_deadline
from hazecast.jobs.cutoffs import FixedCutoffs
from hazecast.models.forecaster import ForestSettings
from hazecast.models.pooled import Examples
from hazecast.models.registry import ModelRegistry
from hazecast.operators.features import FeatureSpec
from hazecast.operators.hourly import (
    add_up_totals,
    average_sensor_means,
    aggregate_sensor_hour_totals,
)
from hazecast.operators.lags import add_hourly_lag_features
from hazecast.operators.lookup import Lookup
from hazecast.operators.site_rows import add_lags_and_recency_rank
from hazecast.operators.training_table import join_weather, split_chronologically
from hazecast.operators.weather import SITE_HOUR_KEYS, aggregate_hourly_weather
from hazecast.schemas import BY_SITE, CALENDAR_FIELDS, SITE_WEATHER, TARGET
from hazecast.session import materialize, materialize_with
from hazecast.sources import storage
from hazecast.sources.stored_table import (
    BATCH,
    layout_by_period,
    make_latest_batch_reducer,
)
from hazecast.streaming.base import END_OF_FEED, StreamJob, latest_arrival

WAITING = "waiting"

_SPEC = FeatureSpec()
_CALENDAR_SCHEMA = ", ".join(f"{name} int" for name in CALENDAR_FIELDS)
_JOINED_SCHEMA = f"{SITE_WEATHER}, {TARGET} double, {_CALENDAR_SCHEMA}"
_SITE_HOUR_SCHEMA = "location_id bigint, datetime timestamp"
_TOTALS_SCHEMA = (
    f"{_SITE_HOUR_SCHEMA}, sensors_id bigint, n_readings bigint, value_sum double"
)
_LOG_SCHEMA = (
    "batch bigint, first_hour timestamp, last_hour timestamp, n_rows bigint, model_version int, "
    "expected_rmse double, rmse double, persistence_rmse double, action string"
)


@dataclass(frozen=True)
class RetrainPolicy:
    """Retraining thresholds and training settings.

    The model is evaluated once ``fewest_rows`` site-hours have accumulated since the last
    evaluation, across any number of batches. It is retrained if their RMSE exceeds ``tolerance``
    times its RMSE at promotion. Training uses the full history unless ``training_days`` limits
    it to a lookback window.
    """

    tolerance: float = 1.1
    fewest_rows: int = 100
    training_days: int | None = None
    forest: ForestSettings = ForestSettings()


class RetrainingStream(StreamJob):
    """Scores newly closed site-hours with the current model and logs the error metrics.

    An hour closes when a batch contains an arrival time past its grace period. Late readings are
    still upserted into ``examples``, which feeds all later training and lag features, but the hour
    is not rescored. ``log`` gets one row per batch that closes or updates an hour. Its ``action``
    is ``waiting`` (too few rows), ``kept``, ``promoted`` or ``rejected`` (the retrained model was
    no better). The first evaluation trains the initial model. ``read_weather`` returns the current
    site weather table, and ``cutoffs`` may be replaced at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        cutoffs: FixedCutoffs,
        read_weather: Callable[[], DataFrame],
        policy: RetrainPolicy = RetrainPolicy(),
    ):
        super().__init__(spark, location)
        self.cutoffs = cutoffs
        self.read_weather = read_weather
        self.policy = policy
        self.registry = ModelRegistry(spark, storage.join_path(location, "models"))
        self.log = self._table("log", _LOG_SCHEMA)
        self.examples = self._merged_table(
            "examples",
            f"{_JOINED_SCHEMA}, {BATCH} bigint",
            layout_by_period(),
            make_latest_batch_reducer(*SITE_HOUR_KEYS),
        )
        self._totals = self._merged_table(
            "totals", _TOTALS_SCHEMA, layout_by_period(), add_up_totals
        )
        self._recent = self._table("recent", _JOINED_SCHEMA)
        self._open = self._table("open_hours", _SITE_HOUR_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._open.has_batch(END_OF_FEED):
            raise ValueError(f"the feed of {self.location} has been closed")
        if self._open.has_batch(batch_id):
            return
        new_totals = materialize(
            aggregate_sensor_hour_totals(self.cutoffs.trim(batch_df), BY_SITE)
        )
        self._totals.append(new_totals, batch_id)
        pending_hours = (
            self._open.read().unionByName(new_totals.select(*SITE_HOUR_KEYS)).distinct()
        )
        is_closed = (arrival_deadline() < latest_arrival(batch_df)).eqNullSafe(True)
        # Update the two state tables this batch reads last, so it is safe to retry at any point.
        self._learn_from(pending_hours.where(is_closed), batch_id)
        self._open.overwrite(pending_hours.where(~is_closed), batch=batch_id)

    def close(self) -> None:
        """Score the remaining open hours and add them to the training data when the feed ends."""
        if not self._open.has_batch(END_OF_FEED):
            self._learn_from(self._open.read(), self._open.last_batch() + 1)
            self._open.overwrite(self._open.read().where("false"), batch=END_OF_FEED)

    def _learn_from(self, site_hours: DataFrame, batch_id: int) -> None:
        """Build training examples for ``site_hours``, score the new ones and evaluate the model."""
        site_hours, partitions = self._totals.locate(site_hours)
        if not partitions:
            return
        affected_keys = Lookup.of_stored(site_hours, SITE_HOUR_KEYS)
        hourly_df = average_sensor_means(
            self._totals.read_keys(affected_keys, partitions), BY_SITE
        )
        weather_df = aggregate_hourly_weather(
            self.read_weather().where(partitions.condition), affected_keys
        )
        recent_df = self._recent.read()
        joined_df = join_weather(hourly_df, weather_df, BY_SITE, repeats=False)
        upserts_df, metrics = materialize_with(
            joined_df.select(*recent_df.columns), rows=count("*")
        )
        # Site-hours are already unique here, so a merge would have nothing to deduplicate.
        self.examples.append(
            upserts_df.withColumn(BATCH, lit(batch_id).cast("bigint")), batch_id
        )

        latest_hours = recent_df.groupBy(*BY_SITE).agg(
            F.max("datetime").alias("known_until")
        )
        high_watermarks = Lookup.of(latest_hours, BY_SITE)
        revised_df = high_watermarks.attach(
            upserts_df, "left_semi", "datetime <= known_until"
        )
        history_df = recent_df.join(
            revised_df, list(SITE_HOUR_KEYS), "left_anti"
        ).unionByName(upserts_df)
        lagged_df = add_lags_and_recency_rank(
            history_df, metrics["rows"] + recent_df.count(), _SPEC
        )
        metrics_df, latest_df = self._measure(
            high_watermarks.attach(lagged_df, "left"), batch_id
        )
        if not self.log.has_batch(batch_id):
            self.log.append(
                metrics_df.withColumn("action", self._act(metrics_df, batch_id)),
                batch_id,
            )
        self._recent.overwrite(latest_df, batch=batch_id)

    def _measure(
        self, lagged_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return one row of the serving model's error metrics on the new hours.

        The same pass also returns each site's latest hours for the next batch's lag features.
        """
        serving_entry = {}
        for entry in self.registry.entries():
            if entry["promoted"] and entry.get("batch") != batch_id:
                serving_entry = entry
        # Keep the raw values, because the model scales the weather columns in place.
        features_df = lagged_df.withColumn("raw", struct(*self._recent.read().columns))
        if serving_entry:
            scored_df = self.registry.load(
                serving_entry["version"]
            ).predict_from_history(features_df)
        else:
            scored_df = features_df.withColumn("prediction", lit(None).cast("double"))
        is_new = expr("known_until IS NULL OR datetime > known_until")
        actual = when(is_new, col(TARGET))
        latest_df, metrics = materialize_with(
            scored_df.select(
                when(col("age") <= _SPEC.memory, col("raw")).alias("raw"),
                when(is_new, unix_micros("datetime")).alias("micros"),
                (col("prediction") - actual).alias("miss"),
                (col(f"{TARGET}_lag1") - actual).alias("persistence_miss"),
            ),
            col("raw").isNotNull(),
            first_hour=F.min("micros"),
            last_hour=F.max("micros"),
            n_rows=count("micros"),
            rmse=errors.rmse(col("miss")),
            persistence_rmse=errors.rmse(col("persistence_miss")),
        )
        metrics_df = self.spark.range(1, numPartitions=1).select(
            lit(batch_id).cast("bigint").alias("batch"),
            timestamp_micros(lit(metrics["first_hour"]).cast("bigint")).alias(
                "first_hour"
            ),
            timestamp_micros(lit(metrics["last_hour"]).cast("bigint")).alias(
                "last_hour"
            ),
            lit(metrics["n_rows"]).cast("bigint").alias("n_rows"),
            lit(serving_entry.get("version")).cast("int").alias("model_version"),
            lit(serving_entry.get("rmse")).cast("double").alias("expected_rmse"),
            lit(metrics["rmse"]).cast("double").alias("rmse"),
            lit(metrics["persistence_rmse"]).cast("double").alias("persistence_rmse"),
        )
        return metrics_df, latest_df.select("raw.*")

    def _act(self, metrics_df: DataFrame, batch_id: int) -> Column:
        """Retrain if the policy requires it, and return the action to log.

        If an earlier attempt at this batch already retrained, its outcome is reused.
        """
        attempts = [
            entry for entry in self.registry.entries() if entry.get("batch") == batch_id
        ]
        if attempts:
            return lit("promoted" if attempts[0]["promoted"] else "rejected")
        log_df = self.log.read()
        last_eval_batch = (
            log_df.where(col("action") != WAITING).agg(F.max("batch")).first()[0]
        )
        pending_df = (
            log_df
            if last_eval_batch is None
            else log_df.where(col("batch") > last_eval_batch)
        )
        n_rows, sse, expected_rmse, max_epoch_seconds = (
            pending_df.drop("action")
            .unionByName(metrics_df)
            .agg(
                F.sum("n_rows"),
                expr("sum(n_rows * rmse * rmse)"),
                F.max("expected_rmse"),
                F.max(unix_seconds("last_hour")),
            )
            .first()
        )
        if n_rows < self.policy.fewest_rows:
            return lit(WAITING)
        if (
            expected_rmse is not None
            and math.sqrt(sse / n_rows) <= self.policy.tolerance * expected_rmse
        ):
            return lit("kept")
        return lit(
            "promoted" if self._retrain(max_epoch_seconds, batch_id) else "rejected"
        )

    def _retrain(self, max_epoch_seconds: int, batch_id: int) -> bool:
        df = self.examples.read()
        if self.policy.training_days is None:
            examples = Examples.of_sites(
                df, _SPEC, sized_by=self.examples.read_unfolded()
            )
        else:
            df = add_hourly_lag_features(df, _SPEC.history, BY_SITE)
            window_start = timestamp_seconds(
                lit(max_epoch_seconds - 86_400 * self.policy.training_days)
            )
            df = df.where(col("datetime") > window_start)
            examples = Examples.of(split_chronologically(df, tie_breaks=BY_SITE), _SPEC)
        return self.registry.retrain(
            examples, settings=self.policy.forest, batch=batch_id
        )
