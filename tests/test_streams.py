"""Tests for streams, restarted from their checkpoint for each new input and sometimes interrupted."""

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from hazecast import schemas
from hazecast.jobs.cutoffs import FixedCutoffs
from hazecast.operators.features import FeatureSpec
from hazecast.operators.lookup import Lookup
from hazecast.session import BATCH_BYTES, TASK_ROWS, configured
from hazecast.streaming.base import await_all, read_feed
from hazecast.streaming.dedup import DeduplicationStream
from hazecast.streaming.replay import split_into_time_slices
from hazecast.streaming.retraining import RetrainingStream, RetrainPolicy
from hazecast.streaming.sensor_hours import SensorHourStream
from hazecast.streaming.series import LiveLagFeatures, LiveSeries
from hazecast.streaming.spikes import SpikeAlerts
from hazecast.streaming.uploads import UploadStream
from hazecast.streaming.weather_join import WeatherJoin
from tests.helpers import (
    NAN,
    SMALL_FOREST,
    make_df,
    reading,
    readings,
    report,
    make_seasonal_data,
    site_weather,
    stopped_at_commit,
    collect_tuples,
    make_upload_csv,
    write_files,
)


class LandingFolder:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, folder, schema=schemas.READINGS):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_feed(spark, self.folder, schema)

    def land(self, *rows):
        make_df(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )

    def run(self, job, *rows, stop_at=None):
        self.land(*rows)
        if stop_at:
            with stopped_at_commit(stop_at):
                await_all(job.start(self.stream))
        await_all(job.start(self.stream))


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "feed")


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def cutoffs(spark, tmp_path_factory):
    """A fixed cutoff of 100 for sensor 1, with no cutoff for other sensors."""
    location = str(tmp_path_factory.mktemp("cut"))
    return FixedCutoffs.fit(readings(spark, reading(1, 0, 100)), location)


@pytest.mark.parametrize("hours", [[0, 1, 1, 5, 9, None], [4, 4], [None], []])
def test_time_slices_contain_every_row_once_in_order(spark, hours):
    df = make_df(spark, "datetime timestamp", zip(hours))
    assert [
        row
        for slice_df in split_into_time_slices(df, "datetime")
        for row in collect_tuples(slice_df)
    ] == collect_tuples(df)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_late_reading_updates_hourly_aggregate(spark, feed, place, cutoffs, stop_at):
    job = LiveSeries(spark, place, cutoffs)
    feed.run(
        job,
        reading(1, 0, 10),
        reading(1, 0, 101),
        reading(1, 1, 5),
        reading(1, 2000, 7),
    )
    feed.run(
        job, reading(1, 0.5, 20, received=3000), reading(2, 0, 105), stop_at=stop_at
    )
    feed.run(job, reading(1, None, 1), reading(1, 0, NAN))
    assert collect_tuples(job.series.read()) == [
        (0, 3, 2, 60),
        (1, 1, 1, 5),
        (2000, 1, 1, 7),
    ]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_lag_features_use_event_time(spark, feed, place, cutoffs, stop_at):
    job = LiveLagFeatures(spark, place, cutoffs, FeatureSpec(lags=[1, 3], windows=[2]))
    feed.run(
        job,
        *[reading(1, hour, hour) for hour in (1, 2, 4, 8)],
        reading(2, 0, 9, site=2),
    )
    late_rows = [
        reading(1, 6, 6),
        reading(1, 8, 10),
        reading(1, 1, 99),
        reading(1, 50, 1, site=None),
    ]
    feed.run(job, *late_rows, stop_at=stop_at)
    assert collect_tuples(job.features.read()) == [
        (1, 8, 9, 4, 7.5),
        (2, 0, 9, None, 9),
    ]


def test_hour_is_published_once_after_grace_period(spark, feed, place):
    job = SensorHourStream(spark, place)
    future_dated = reading(2, 500, 1, received=1)
    feed.run(job, reading(1, 0, 2), future_dated, reading(1, 0.5, 4, received=3))
    assert collect_tuples(job.hours.read()) == []

    at_deadline = reading(1, 0, 9, received=3)
    after_deadline = reading(1, 0, 77, received=3.001)
    feed.run(job, at_deadline, after_deadline, reading(1, 3.5, 6), stop_at=2)
    assert collect_tuples(job.hours.read()) == [(1, "pm25", 0, 3, 5, 2, 9)]
    assert collect_tuples(job.late.read(), "value") == [(77,)]

    for _ in range(2):
        job.close()
    assert collect_tuples(job.hours.read())[1:] == [
        (1, "pm25", 3, 1, 6, 6, 6),
        (2, "pm25", 500, 1, 1, 1, 1),
    ]
    with pytest.raises(ValueError, match="closed"):
        job.start(feed.stream)


def test_deduplication_drops_duplicates_and_keeps_corrections(spark, feed, place):
    job = DeduplicationStream(spark, place)
    feed.run(
        job,
        reading(1, 0, 5, received=2),
        reading(1, 0, 5, received=1),
        reading(1, 0, NAN),
    )
    duplicate = reading(1, 0, 5, site=2, received=9000)
    correction = reading(1, 0, 6, received=9000)
    feed.run(job, duplicate, correction, stop_at=1)
    assert collect_tuples(job.readings.read(), "value", "first_received") == [
        (5, 1),
        (6, 9000),
    ]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_join_matches_regardless_of_arrival_order(
    spark, feed, place, tmp_path, stop_at
):
    weather_feed = LandingFolder(spark, tmp_path / "weather", schemas.SITE_WEATHER)
    job = WeatherJoin(spark, place)
    feed.land(reading(1, 0.5, 1), reading(1, 5, 2))
    weather_feed.land(report(1, 2000, NAN), report(1, 5.5))
    await_all(job.join(feed.stream, weather_feed.stream))

    feed.land(reading(1, 2000, 3), reading(1, 0.75, 4))
    weather_feed.land(report(1, 0, 8), report(1, 0, 8))
    with stopped_at_commit(stop_at):
        await_all(job.join(feed.stream, weather_feed.stream))
    await_all(job.join(feed.stream, weather_feed.stream))
    pairs = collect_tuples(job.pairs.read(), "value", "temperature")
    assert pairs == [(1, 8), (1, 8), (3, None), (4, 8), (4, 8)]


def test_large_batch_is_joined_without_building_key_lookup(spark, place, monkeypatch):
    monkeypatch.setattr(
        Lookup, "of", lambda *_: pytest.fail("the batch's hours were listed")
    )
    schema = (
        f"is_reading boolean, sensors_id bigint, value double, {schemas.SITE_WEATHER}"
    )
    job = WeatherJoin(spark, place)
    for batch_id in (0, 1):
        rows = [
            (True, 1, hour, *report(1, hour + 0.5)) for hour in range(batch_id, 40, 2)
        ]
        rows += [
            (False, None, None, *report(1, hour, hour))
            for hour in range(40)
            if hour // 20 == batch_id
        ]
        with configured(spark, {TASK_ROWS: "1"}):
            job.process(make_df(spark, schema, rows), batch_id)
    assert collect_tuples(job.pairs.read(), "value", "temperature") == [
        (hour, hour) for hour in range(40)
    ]


def test_join_with_skew_on_both_sides_emits_each_pair_once(
    spark, cramped, feed, place, tmp_path
):
    weather_feed = LandingFolder(spark, tmp_path / "weather", schemas.SITE_WEATHER)
    job = WeatherJoin(spark, place)
    for chunks in ([range(15), range(15, 30)], [range(30, 45)]):
        for chunk in chunks:
            feed.land(*[reading(1, 0.5, value) for value in chunk])
            weather_feed.land(*[report(1, 0, value) for value in chunk], report(2, 0))
        await_all(job.join(feed.stream, weather_feed.stream))
    assert collect_tuples(job.pairs.read(), "value", "temperature") == list(
        product(range(45), repeat=2)
    )


@pytest.mark.parametrize("stop_at", [2, 3])
def test_late_reading_merges_two_spikes(spark, feed, place, stop_at):
    job = SpikeAlerts(spark, place)
    high_readings = [reading(1, hour, 40) for hour in (0, 1, 3, 7, 7, 8, 20)]
    feed.run(job, *high_readings, reading(1, 2, 1), reading(1, 9, 35))
    assert collect_tuples(job.alerts.read()) == [(1, 0, 3, 3, 40)]
    feed.run(
        job,
        reading(1, 5, 36),
        reading(1, 1, 90),
        reading(1, 10.01, 99),
        stop_at=stop_at,
    )
    assert collect_tuples(job.alerts.read()) == [(1, 0, 8, 6, 90)]


def test_spikes_extend_across_partitions_without_rewriting_old_alerts(
    spark, feed, place
):
    job = SpikeAlerts(spark, place)
    boundary = 72 + 3 * 168
    feed.run(
        job,
        *[
            reading(1, hour, 40)
            for hour in (0, 1, 2, boundary - 3, boundary - 2, boundary - 1)
        ],
    )
    files_before = set(job.alerts.read().inputFiles())
    feed.run(job, reading(1, boundary + 1, 50), stop_at=2)
    assert collect_tuples(job.alerts.read()) == [
        (1, 0, 2, 3, 40),
        (1, boundary - 3, boundary + 1, 4, 50),
    ]
    assert len(files_before & set(job.alerts.read().inputFiles())) == 1


@pytest.mark.parametrize(
    ("kind", "tables"),
    [
        (SensorHourStream, ["hours", "late"]),
        (DeduplicationStream, ["readings"]),
        (SpikeAlerts, ["alerts"]),
        (LiveSeries, ["series"]),
        (LiveLagFeatures, ["features"]),
    ],
)
def test_out_of_order_batches_match_single_batch(
    spark, feed, tmp_path, cutoffs, kind, tables
):
    job_args = [cutoffs] if kind in (LiveSeries, LiveLagFeatures) else []
    pre_epoch_hour = -60 * 365 * 24
    feed.land(
        reading(1, 1, 50, received=2), reading(1, 0, 40, received=90), reading(2, 99, 1)
    )
    feed.land(
        reading(1, 1.5, 60),
        reading(1, 1, 50),
        reading(3, pre_epoch_hour, 5),
        reading(1, 0, 40),
    )
    results = []
    for name, batch_bytes, expected_batches in [("whole", 2**30, 1), ("cut", 1, 2)]:
        job = kind(spark, str(tmp_path / name), *job_args)
        with configured(spark, {BATCH_BYTES: str(batch_bytes)}):
            await_all(job.start(read_feed(spark, feed.folder, feed.schema)))
        assert getattr(job, tables[0]).last_batch() + 1 == expected_batches
        if isinstance(job, SensorHourStream):
            job.close()
            assert job.hours.read().agg(F.sum("n_readings")).first()[0] == 6
        results.append([collect_tuples(getattr(job, table).read()) for table in tables])
    assert results[0] == results[1] and all(results[0])


def test_each_upload_is_appended_once(spark, place, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": make_upload_csv((1, 0, 2)), "zero.csv": ""}
    )
    job = UploadStream(spark, place, input_dir)
    await_all(job.watch())
    # The second upload simulates a file truncated inside a quoted field.
    later_uploads = {
        "x/y/a (copy).csv": make_upload_csv((1, 0, 2)),
        "cut.csv": 'parameter\n"pm',
    }
    write_files(tmp_path / "in", later_uploads)
    with stopped_at_commit(2):
        await_all(job.watch())
    await_all(job.watch())
    assert collect_tuples(job.daily_summary(), "n_rows", "n_files", "mean_value") == [
        (2, 2, 2)
    ]
    assert collect_tuples(job.rejected()) == [
        ("cut.csv", "malformed"),
        ("zero.csv", "empty"),
    ]


def test_running_stream_promotes_new_model_on_data_drift(spark, feed, place, cutoffs):
    levels, reports = make_seasonal_data(800)
    weather_df = site_weather(spark, *reports)
    policy = replace(RetrainPolicy(), tolerance=2, training_days=8, forest=SMALL_FOREST)
    job = RetrainingStream(spark, place, cutoffs, lambda: weather_df, policy)

    (query,) = job.start(feed.stream, every="100 milliseconds")
    try:
        for start, level_shift in [(0, 0), (200, 0), (400, 40), (600, 40)]:
            batch_rows = levels[start : start + 200]
            feed.land(
                *[
                    reading(2, hour, level + level_shift)
                    for _, hour, level in batch_rows
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_tuples(job.log.read(), "batch", "model_version", "action") == [
        (0, None, "promoted"),
        (1, 1, "kept"),
        (2, 1, "promoted"),
        (3, 2, "kept"),
    ]
    rmse_by_batch = dict(collect_tuples(job.log.read(), "batch", "rmse"))
    assert rmse_by_batch[3] < rmse_by_batch[2] / 5
    assert job.log.read().agg(F.sum("n_rows")).first()[0] == 796
    assert job.registry.current_version() == 2


def test_retraining_accumulates_batches_applies_late_data_and_flushes_on_close(
    spark, feed, place, cutoffs
):
    levels, reports = make_seasonal_data(180)
    weather_df = site_weather(spark, *reports)
    policy = RetrainPolicy(forest=SMALL_FOREST)
    job = RetrainingStream(spark, place, cutoffs, lambda: weather_df, policy)
    feed.run(job, *[reading(2, hour, level) for _, hour, level in levels[:90]])
    late_reading = reading(2, 5, levels[5][2] + 10, received=150)
    feed.run(
        job, late_reading, *[reading(2, hour, level) for _, hour, level in levels[90:]]
    )
    for _ in range(2):
        job.close()
    assert collect_tuples(
        job.log.read(), "batch", "n_rows", "model_version", "action"
    ) == [
        (0, 86, None, "waiting"),
        (1, 90, None, "promoted"),
        (2, 4, 1, "waiting"),
    ]
    target_by_hour = dict(
        collect_tuples(job.examples.read(), "datetime", schemas.TARGET)
    )
    assert len(target_by_hour) == 180 and target_by_hour[5] == pytest.approx(
        levels[5][2] + 5
    )


@pytest.mark.parametrize("commit", [4, 5, 7])
def test_replayed_batch_trains_only_one_model(spark, feed, place, cutoffs, commit):
    levels, reports = make_seasonal_data(120)
    weather_df = site_weather(spark, *reports)
    policy = RetrainPolicy(forest=SMALL_FOREST)
    job = RetrainingStream(spark, place, cutoffs, lambda: weather_df, policy)
    feed.run(
        job, *[reading(2, hour, level) for _, hour, level in levels], stop_at=commit
    )
    assert collect_tuples(job.log.read(), "n_rows", "model_version", "action") == [
        (116, None, "promoted")
    ]
    assert len(job.registry.entries()) == 1
