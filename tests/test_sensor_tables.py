"""Tests for feed screening and the sensor register, using synthetic readings."""

from itertools import groupby

from hazecast import cli
from hazecast.jobs.register import store_sensor_register
from hazecast.jobs.screening import screen_feed
from hazecast.operators.sensor_health import classify_readings
from hazecast.operators.stays import find_sensor_deployments
from tests.helpers import (
    NAN,
    reading,
    readings,
    stopped_at_commit,
    collect_tuples,
    write_files,
)


def test_classify_readings_assigns_first_matching_verdict(spark, any_limits):
    stable = [
        reading(s, hour, 10 + hour % 2) for s in range(10, 20) for hour in range(100)
    ]
    drifting = [
        reading(1, hour, 12 if 10 <= hour < 16 else 10 + hour / 7)
        for hour in range(100)
    ]
    negative = [reading(2, hour, -1) for hour in range(200, 206)]
    short_flatline = [reading(3, hour, 7) for hour in range(200, 205)]
    incomplete = [reading(1, 12.5, NAN), reading(1, None, 5), reading(None, 1, -1)]
    rows = [
        *stable,
        *drifting,
        *negative,
        *short_flatline,
        *incomplete,
        drifting[15],
        reading(1, 15.99, 12),
    ]
    classified_df = classify_readings(
        readings(spark, *rows, reading(1, 12, 99, parameter="PM25"))
    )
    assert collect_tuples(
        classified_df.where("sensors_id >= 10").select("verdict").distinct()
    ) == [("clean",)]
    other_sensors_df = classified_df.where("sensors_id < 10 OR sensors_id IS NULL")
    assert collect_tuples(
        other_sensors_df.groupBy("sensors_id", "verdict").count()
    ) == [
        (None, "incomplete", 1),
        (1, "drifting", 94),
        (1, "incomplete", 2),
        (1, "stuck", 8),
        (2, "negative", 6),
        (3, "clean", 5),
    ]


def test_screening_rerun_after_interruption_overwrites_only_its_own_files(
    spark, tmp_path
):
    unrelated_files = {
        f"{output}/notes.txt": "unrelated" for output in (".", "clean", "quarantine")
    }
    location = write_files(tmp_path, unrelated_files)
    with stopped_at_commit(2):
        screen_feed(readings(spark, reading(1, 5, 50), reading(1, 6, -2)), location)
    feed_df = readings(
        spark, reading(1, 0.5, 4), reading(1, 1, -1), reading(1, None, 3)
    )
    assert collect_tuples(screen_feed(feed_df, location).summary()) == [
        (None, 0, 1, 0, 0, 0, None),
        (0, 1, 0, 0, 0, 0, 4),
        (1, 0, 0, 1, 0, 0, None),
    ]
    published_df = spark.read.csv(f"{location}/series", header=True)
    assert collect_tuples(published_df) == [("2024-01-01 00:00:00+00:00", "4.0")]

    write_files(tmp_path, {"series/notes.txt": "unrelated\n" * 50})
    assert collect_tuples(screen_feed(readings(spark), location).summary()) == []
    assert all(
        (tmp_path / name).exists() for name in [*unrelated_files, "series/notes.txt"]
    )


def test_return_to_site_starts_new_deployment_and_latest_arrival_wins(spark, tmp_path):
    rows = [
        reading(1, 0, 1, site=7),
        reading(1, 500, None, site=7, parameter=None),
        reading(1, 501, 1, site=9),
        reading(1, 501, 1, site=8, received=600),
        *[reading(1, 502, 1, site=site) for site in (3, 7, 7)],
        reading(1, 503, 1, site=None),
        reading(2, 1, 1, site=7),
        reading(None, 1, 1),
        reading(3, None, 1),
    ]
    location = write_files(tmp_path, {"notes.txt": "unrelated"})
    assert collect_tuples(store_sensor_register(readings(spark, *rows), location)) == [
        (1, 1, 7, 0, 501, 500, 2),
        (1, 2, 8, 501, 502, 501, 1),
        (1, 3, 7, 502, None, 502, 1),
        (2, 1, 7, 1, None, 1, 1),
    ]
    assert collect_tuples(store_sensor_register(readings(spark), location)) == []


def test_deployments_of_frequently_moved_sensor_span_multiple_tasks(spark, cramped):
    sites = (
        [5] * 700
        + [hour % 2 for hour in range(300)]
        + [hour // 40 for hour in range(400)]
    )
    runs = [list(run) for _, run in groupby(range(len(sites)), sites.__getitem__)]
    next_starts = [run[0] for run in runs[1:]] + [None]
    expected = [
        (1, deployment_number, sites[run[0]], run[0], next_start, run[-1], len(run))
        for deployment_number, (run, next_start) in enumerate(zip(runs, next_starts), 1)
    ]
    feed_df = readings(
        spark, *[reading(1, hour, 1, site) for hour, site in enumerate(sites)]
    )
    assert collect_tuples(find_sensor_deployments(feed_df)) == expected


def test_cli_runs_screen_and_register_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    readings(spark, reading(1, 0, 4), reading(1, 1, -1)).write.parquet(
        f"{tmp_path}/feed"
    )
    for command in ("screen", "register"):
        cli.main(
            [command, "--feed", f"{tmp_path}/feed", "--output", f"{tmp_path}/{command}"]
        )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/screen/quarantine"), "verdict"
    ) == [("negative",)]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/register"), "n_times") == [
        (2,)
    ]
