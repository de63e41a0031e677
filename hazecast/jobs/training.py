"""Train the regional model from files in storage, and evaluate stored models."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.ingest import IngestionResult, ingest_uploads, save_rejections
from hazecast.models.forecaster import Forecaster, ForestSettings, train_on_table
from hazecast.operators.training_table import HOLDOUT, in_split, build_training_table
from hazecast.schemas import CALENDAR_FIELDS, MEASURES, TARGET
from hazecast.session import materialize
from hazecast.sources import storage
from hazecast.sources.hourly_csv import (
    read_hourly_csv,
    read_weather_csv,
    write_hourly_csv,
)

logger = logging.getLogger(__name__)

MODEL_NAME = "rf_model_%Y-%m-%d_%H-%M-%S"
HOLDOUT_OUTPUT = "holdout"


@dataclass(frozen=True)
class TrainingRun:
    """A training job's ingestion result, train/holdout table, fitted model and model location."""

    ingestion: IngestionResult
    table: DataFrame
    forecaster: Forecaster
    model_location: str


def train_from_files(
    spark: SparkSession,
    readings_uri: str,
    weather_uri: str,
    output_uri: str,
    target: str = TARGET,
    settings: ForestSettings = ForestSettings(),
) -> TrainingRun:
    """Fit on sensor uploads and a weather CSV, and replace the model stored at ``output_uri``.

    ``target`` may be any column of the series or the weather file, and changes only the label.
    """
    readings_uri = storage.qualify(spark, readings_uri, "readings folder")
    weather_uri = storage.qualify(spark, weather_uri, "weather location")
    output_uri = storage.qualify(spark, output_uri, "output location")

    measures = (
        MEASURES
        if target in (TARGET, *MEASURES, *CALENDAR_FIELDS)
        else (*MEASURES, target)
    )
    weather = read_weather_csv(spark, weather_uri, measures, required=measures)
    ingestion = ingest_uploads(spark, readings_uri)
    table = build_training_table(ingestion.series, weather)
    forecaster, _ = train_on_table(table, target, settings=settings)
    forecaster.save(spark, output_uri)
    save_rejections(ingestion.rejected, output_uri)
    logger.info("Stored the model at %s", output_uri)
    return TrainingRun(ingestion, table, forecaster, output_uri)


def train_for_evaluation(
    spark: SparkSession,
    readings_uri: str,
    weather_uri: str,
    output_dir: str,
    target: str = TARGET,
    settings: ForestSettings = ForestSettings(),
    run_time: datetime | None = None,
) -> tuple[str, str]:
    """Train a model, save it under a timestamped name and export the raw holdout rows as CSV.

    Previous models are kept and the previous holdout is replaced. Returns the model and holdout URIs.
    """
    output_dir = storage.qualify(spark, output_dir, "output folder")
    model_uri = storage.join_path(
        output_dir, (run_time or datetime.now(UTC)).strftime(MODEL_NAME)
    )
    holdout_uri = storage.join_path(output_dir, HOLDOUT_OUTPUT)
    run = train_from_files(
        spark, readings_uri, weather_uri, model_uri, target, settings
    )
    write_hourly_csv(
        run.table.where(in_split(HOLDOUT)).drop("position", "split"), holdout_uri
    )
    logger.info("Exported the holdout to %s", holdout_uri)
    return model_uri, holdout_uri


def evaluate_stored_model(
    spark: SparkSession, model_uri: str, holdout_uri: str
) -> DataFrame:
    """Evaluate a stored model on a holdout CSV, log its metrics and return them as one row."""
    forecaster = Forecaster.load(spark, model_uri)
    predictions = forecaster.predict(read_hourly_csv(spark, holdout_uri))
    metrics = materialize(forecaster.evaluate(predictions))
    logger.info("%s", format_metrics(metrics))
    return metrics


def format_metrics(metrics: DataFrame) -> str:
    """Format MSE, RMSE, MAE and R2 to three decimal places."""
    values = metrics.select("mse", "rmse", "mae", "r2").first().asDict()
    return ", ".join(
        f"{name.upper()} {'undefined' if value is None else format(value, '.3f')}"
        for name, value in values.items()
    )
