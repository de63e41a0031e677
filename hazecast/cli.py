"""Command-line interface. Cluster settings come from ``spark-submit`` or Spark's defaults file."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hazecast import plans, schemas
from hazecast.jobs.archive import Archive
from hazecast.jobs.incremental import IncrementalSeries
from hazecast.jobs.ingest import ingest_uploads
from hazecast.jobs.register import store_sensor_register
from hazecast.jobs.screening import screen_feed
from hazecast.jobs.training import (
    evaluate_stored_model,
    format_metrics,
    train_for_evaluation,
    train_from_files,
)
from hazecast.models.forecaster import ForestSettings
from hazecast.schemas import PM25, TARGET
from hazecast.session import build_session
from hazecast.sources import versions
from hazecast.sources.reading_files import audit_uploads

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}

_READINGS = "folder or URI with the sensor CSV files, at any depth"
_FEED = "the Parquet table of readings"
_MODEL = "where to store the model"
_WEATHER = "the hourly weather CSV, or the folder that holds it as hourly.csv"


def _audit(spark: SparkSession, args: argparse.Namespace) -> str:
    """List every upload with its status, as a Parquet table."""
    audit = audit_uploads(spark, args.readings)
    return (
        f"Wrote the audit to {versions.export(spark, args.output, audit.write.parquet)}"
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> str:
    """Turn the uploads into one hourly series, as CSV."""
    result = ingest_uploads(
        spark, args.readings, args.parameter, save=True, output_dir=args.output
    )
    return f"Wrote the series of {result.n_rows} rows in {result.n_files} files to {result.saved_in}"


def _refresh(spark: SparkSession, args: argparse.Namespace) -> str:
    """Bring a stored hourly series up to date with the uploads that are new."""
    job = IncrementalSeries(spark, args.output, args.parameter)
    job.refresh(args.readings)
    return f"The series at {job.series.location} is up to date"


def _archive(spark: SparkSession, args: argparse.Namespace) -> str:
    """Compact the uploads into a monthly table and a quarantine."""
    Archive.build(spark, args.readings, args.output)
    return f"Wrote the archive to {versions.current(spark, args.output)}"


def _screen(spark: SparkSession, args: argparse.Namespace) -> str:
    """Split the feed into clean readings and a quarantine, and publish the clean series as CSV."""
    screen_feed(spark.read.schema(schemas.READINGS).parquet(args.feed), args.output)
    return f"Wrote the folders clean, quarantine and series in {args.output}"


def _register(spark: SparkSession, args: argparse.Namespace) -> str:
    """List where each sensor stood and when it moved, as a Parquet table."""
    store_sensor_register(
        spark.read.schema(schemas.READINGS).parquet(args.feed), args.output
    )
    return f"Wrote the register to {args.output}"


def _train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train the regional model from the uploads and the weather, and store it."""
    settings = ForestSettings(trees=args.trees, max_depth=args.max_depth)
    train_args = (
        spark,
        args.readings,
        args.weather,
        args.output,
        args.target,
        settings,
    )
    if args.export_holdout:
        model_uri, holdout_uri = train_for_evaluation(*train_args)
        return f"Stored the model at {model_uri} and the holdout at {holdout_uri}"
    return f"Stored the model at {train_from_files(*train_args).model_location}"


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> str:
    """Report the errors of a stored model on an exported holdout."""
    return format_metrics(evaluate_stored_model(spark, args.model, args.holdout))


def _query(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a ready-made query on a folder of tables, and store its result as Parquet."""
    result = _discover_queries()[args.name](spark, args.data)
    return f"Wrote {args.name} to {versions.export(spark, args.output, result.write.parquet)}"


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if function.__annotations__ == _QUERY_SIGNATURE:
                queries[name] = function
    return queries


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    add_command("audit", _audit, readings=_READINGS, output="where to put the table")
    add_command(
        "archive", _archive, readings=_READINGS, output="where to put the archive"
    )
    add_command("screen", _screen, feed=_FEED, output="where to put the three outputs")
    add_command("register", _register, feed=_FEED, output="where to put the table")
    for name, handler in (("ingest", _ingest), ("refresh", _refresh)):
        series = add_command(
            name, handler, readings=_READINGS, output="where to keep the series"
        )
        series.add_argument(
            "--parameter", default=PM25, help="the pollutant; empty for all"
        )

    train = add_command(
        "train", _train, readings=_READINGS, weather=_WEATHER, output=_MODEL
    )
    train.add_argument("--target", default=TARGET, help="the column to predict")
    train.add_argument("--trees", type=int, default=ForestSettings.trees)
    train.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    train.add_argument(
        "--export-holdout",
        action="store_true",
        help="keep the model under a time-stamped name in the output, beside its holdout rows",
    )
    add_command(
        "evaluate", _evaluate, model="a stored model", holdout="an exported holdout"
    )

    query = add_command(
        "query", _query, data="the folder of tables", output="where to put the result"
    )
    query.add_argument("name", choices=sorted(_discover_queries()), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        print(args.run(build_session(), args))
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"hazecast: {error}") from error
