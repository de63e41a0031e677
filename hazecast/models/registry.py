"""Model registry that stores numbered versions and tracks the current one."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from hazecast.models.forecaster import Forecaster, ForestSettings
from hazecast.models.pooled import Examples
from hazecast.sources import storage
from hazecast.sources.versions import Version

logger = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "version int, train_rows bigint, train_end bigint, holdout_rows bigint, baseline_rmse double, "
    "rmse double"
)


class ModelRegistry:
    """Stores every model version with its evaluation metrics.

    A model is fully saved before the single commit that registers and optionally promotes it, so
    a job that fails at any point leaves the current model intact.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._loaded: dict[int, Forecaster] = {}

    def entries(self) -> list[dict[str, Any]]:
        """Return the metadata of each version, oldest first."""
        return Version.latest(self.spark, self.location).record.get("models", [])

    def current_version(self) -> int | None:
        return Version.latest(self.spark, self.location).record.get("current")

    def load(self, version: int) -> Forecaster:
        """Load a registered version. Versions are immutable, so the last one loaded is cached."""
        if version not in self._loaded:
            self._loaded = {version: Forecaster.load(self.spark, self._folder(version))}
        return self._loaded[version]

    def history(self) -> DataFrame:
        """Return one row per version with its training range, error metrics and ``is_current``."""
        return self.spark.createDataFrame(self.entries(), _ENTRY_SCHEMA).withColumns(
            {
                "train_end": timestamp_micros("train_end"),
                "is_current": col("version") == lit(self.current_version()),
            }
        )

    def retrain(
        self,
        examples: Examples,
        up_to: int | None = None,
        settings: ForestSettings = ForestSettings(),
        **metadata: Any,
    ) -> bool:
        """Register a version fitted on the first ``up_to`` examples (default: the training set).

        The version is promoted if there is no current model, or if its holdout RMSE is strictly
        lower than the stored current model's on the same rows. Returns whether it was promoted.
        """
        state = Version.latest(self.spark, self.location)
        entries = state.record.get("models", [])
        current = state.record.get("current")
        up_to = examples.n_train if up_to is None else up_to
        version = len(entries) + 1

        challenger = examples.fit(up_to, settings)
        challenger.save(self.spark, self._folder(version))
        score = _evaluate_holdout(challenger, examples)
        promoted = (
            current is None
            or score["rmse"] < _evaluate_holdout(self.load(current), examples)["rmse"]
        )

        entry = {
            **metadata,
            "version": version,
            "promoted": promoted,
            "train_rows": up_to,
            "train_end": _max_timestamp_micros(examples.between(0, up_to)),
            "holdout_rows": score["n_rows"],
            "baseline_rmse": score["baseline_rmse"],
            "rmse": score["rmse"],
        }
        current = version if promoted else current
        state.commit_next({"models": [*entries, entry], "current": current})
        logger.info(
            "Version %d has RMSE %.3f; promoted: %s", version, score["rmse"], promoted
        )
        return promoted

    def _folder(self, version: int) -> str:
        return storage.join_path(self.location, f"version_{version}")


def _max_timestamp_micros(df: DataFrame) -> int:
    return df.agg(F.max(unix_micros("datetime"))).first()[0]


def _evaluate_holdout(forecaster: Forecaster, examples: Examples) -> dict[str, Any]:
    return (
        forecaster.evaluate(forecaster.predict_from_history(examples.holdout))
        .first()
        .asDict()
    )
