"""End-to-end tests for training, saving and evaluating a model from files, including via the CLI."""

import re

import pytest

from hazecast import cli
from hazecast.jobs.training import (
    evaluate_stored_model,
    train_for_evaluation,
    train_from_files,
)
from hazecast.models.forecaster import Forecaster
from hazecast.schemas import MEASURES
from hazecast.sources.hourly_csv import read_hourly_csv
from tests.helpers import (
    SMALL_FOREST,
    at,
    make_seasonal_data,
    collect_tuples,
    make_upload_csv,
    write_files,
)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    levels, reports = make_seasonal_data(300)
    lines = [",".join(["datetime", *MEASURES])]
    lines += [
        ",".join([f"{at(hour):%Y-%m-%dT%H:%M}", *map(str, values)])
        for _, hour, *values in reports
    ]
    uploads = {"1/a.csv": make_upload_csv(*levels), "b.csv": "<html>"}
    return (
        write_files(tmp_path_factory.mktemp("uploads"), uploads),
        write_files(
            tmp_path_factory.mktemp("weather"), {"hourly.csv": "\n".join(lines)}
        ),
    )


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_retraining_overwrites_model_and_preserves_unrelated_files(
    spark, files, tmp_path
):
    output_dir = write_files(tmp_path, {"keep.txt": "unrelated"})
    train_from_files(spark, *files, output_dir, "windspeed", SMALL_FOREST)
    run = train_from_files(spark, *files, output_dir, settings=SMALL_FOREST)
    expected_df = run.forecaster.predict(run.table)
    actual_df = Forecaster.load(spark, output_dir).predict(run.table)
    assert collect_tuples(actual_df, "position", "prediction") == collect_tuples(
        expected_df, "position", "prediction"
    )
    assert collect_tuples(run.ingestion.rejected) == [("b.csv", "no_parameter")]
    assert (tmp_path / "keep.txt").read_text() == "unrelated"


def test_timestamped_models_are_retained_and_have_identical_metrics(
    spark, files, tmp_path
):
    runs = [
        train_for_evaluation(
            spark, *files, str(tmp_path), settings=SMALL_FOREST, run_time=at(hour)
        )
        for hour in (13.5, 14)
    ]
    assert runs[0][0].endswith("/rf_model_2024-01-01_13-30-00")
    assert read_hourly_csv(spark, runs[1][1]).count() == 60
    first_metrics_df, second_metrics_df = (
        evaluate_stored_model(spark, *run) for run in runs
    )
    assert collect_tuples(first_metrics_df) == collect_tuples(second_metrics_df)
    metrics = first_metrics_df.first()
    assert metrics["mae"] <= metrics["rmse"] < metrics["baseline_rmse"]
    assert metrics["r2"] == pytest.approx(
        1 - metrics["mse"] / metrics["label_variance"]
    )


@pytest.mark.parametrize(
    ("header", "target", "message"),
    [
        ("datetime,temperature", "pm25_hourly_avg", "humidity"),
        (",".join(["datetime", *MEASURES]), "pollen", "pollen"),
        (",".join(["datetime", *MEASURES]), "pm25_hourly_avg", "training set is empty"),
    ],
)
def test_training_raises_descriptive_error_on_invalid_input(
    spark, files, tmp_path, header, target, message
):
    weather_dir = write_files(tmp_path / "weather", {"hourly.csv": header})
    with pytest.raises(ValueError, match=message):
        train_from_files(spark, files[0], weather_dir, str(tmp_path / "model"), target)


def test_output_location_is_validated_before_reading_inputs(spark):
    with pytest.raises(ValueError, match="output location"):
        train_from_files(spark, "/no/such/folder", "/no/such/file", "bucket:models")


def test_cli_trains_and_evaluates_model(command, files, tmp_path):
    path_args = ["--readings", files[0], "--weather", files[1], "--output", tmp_path]
    stdout = command("train", *path_args, "--trees", 3, "--export-holdout")
    model_path, holdout_path = re.findall(r"file:\S+", stdout)
    report = command("evaluate", "--model", model_path, "--holdout", holdout_path)
    assert re.fullmatch(
        r"MSE \d+\.\d{3}, RMSE \d+\.\d{3}, MAE \d+\.\d{3}, R2 -?\d\.\d{3}\n", report
    )


@pytest.mark.parametrize("name", ["audit", "ingest", "refresh", "archive"])
def test_cli_file_commands_print_output_location(command, files, tmp_path, name):
    assert str(tmp_path) in command(name, "--readings", files[0], "--output", tmp_path)
    assert list(tmp_path.rglob("part-*"))


def test_cli_runs_predefined_query(spark, command, data_dir, tmp_path):
    stdout = command(
        "query", "weather_fit_statistics", "--data", data_dir, "--output", tmp_path
    )
    assert spark.read.parquet(stdout.split()[-1]).count() == 4
    with pytest.raises(SystemExit):
        command("query", "no_such_query", "--data", data_dir, "--output", tmp_path)


def test_cli_exits_with_error_message_on_missing_input(command, tmp_path):
    with pytest.raises(SystemExit, match="readings folder .*absent doesn't exist"):
        command("ingest", "--readings", tmp_path / "absent", "--output", tmp_path)
