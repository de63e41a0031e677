"""Store feature tables and run batch inference with stored models."""

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hazecast.models.forecaster import Forecaster
from hazecast.models.pooled import Examples
from hazecast.models.stages import MedianScaler, SelectColumns
from hazecast.operators.scaling import (
    fit_statistics,
    standardize,
    collect_statistics_by_measure,
)
from hazecast.operators.training_table import in_split
from hazecast.schemas import BY_SITE, LINEAR_MEASURES
from hazecast.sources import storage, versions
from hazecast.sources.tables import export_table

_ROW_FIELDS = "position bigint, location_id bigint, datetime timestamp, split string, label double"


def score_sites(table: DataFrame, model_uri: str, output_uri: str) -> DataFrame:
    """Score every row of a per-site training table with a stored model, without refitting.

    The predictions overwrite the table at ``output_uri``, which is then read back and returned.
    """
    predictions = (
        Forecaster.load(table.sparkSession, model_uri)
        .predict(table, BY_SITE, "position")
        .select("location_id", "position", "datetime", "label", "prediction")
    )
    return export_table(predictions, output_uri)


def store_weather_scaler(
    weather: DataFrame,
    location: str,
    keys: Sequence[str],
    measures: Sequence[str] = LINEAR_MEASURES,
) -> None:
    """Fit and store a pipeline that outputs ``keys`` and the scaled ``measures``."""
    stages = [
        MedianScaler(inputCols=measures),
        SelectColumns(inputCols=[*keys, *measures]),
    ]
    versions.publish(
        weather.sparkSession, location, Pipeline(stages=stages).fit(weather).save
    )


def apply_weather_scaler(weather: DataFrame, location: str) -> DataFrame:
    """Impute and standardize new weather data with the statistics from :func:`store_weather_scaler`."""
    return PipelineModel.load(
        versions.current(weather.sparkSession, location)
    ).transform(weather)


def build_pooled_features(examples: Examples) -> tuple[DataFrame, dict]:
    """Return the pooled features and the training statistics used to scale the weather columns."""
    spec = examples.spec
    statistics = collect_statistics_by_measure(
        fit_statistics(examples.train, spec.scaled)
    )
    features = standardize(spec.add_cyclical(examples.rows), statistics)
    output_columns = (
        "position",
        "location_id",
        "datetime",
        "split",
        "label",
        *spec.names,
    )
    return features.select(*output_columns), statistics


class FeatureTable:
    """Stored pooled features, partitioned by split, with their ordered names and statistics."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = versions.current(spark, location)
        metadata = json.loads(
            storage.read_text(spark, storage.join_path(self._folder, "features.json"))
        )
        self.names: list[str] = metadata["names"]
        self.statistics: dict[str, dict[str, float]] = metadata["statistics"]

    @classmethod
    def build(cls, examples: Examples, location: str) -> "FeatureTable":
        spark = examples.rows.sparkSession
        features, statistics = build_pooled_features(examples)

        def write_outputs(output_dir: str) -> None:
            features.write.partitionBy("split").parquet(
                storage.join_path(output_dir, "rows")
            )
            metadata = {"names": examples.spec.names, "statistics": statistics}
            storage.create_text(
                spark,
                storage.join_path(output_dir, "features.json"),
                json.dumps(metadata),
            )

        versions.publish(spark, location, write_outputs)
        return cls(spark, location)

    def read(self, split: str | None = None) -> DataFrame:
        """Read all rows, or a single split using partition pruning."""
        fields = [*_ROW_FIELDS.split(", "), *[f"{name} double" for name in self.names]]
        data_dir = storage.escape_glob(storage.join_path(self._folder, "rows"))
        df = self._spark.read.schema(", ".join(fields)).parquet(data_dir)
        df = df.select(*[field.split()[0] for field in fields])
        return df.where(in_split(split)) if split else df
