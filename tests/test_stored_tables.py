"""Tests for stored tables and the batch jobs that merge into them, including interrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hazecast.jobs.incremental import IncrementalSeries
from hazecast.jobs.ingest import ingest_uploads
from hazecast.jobs.upserts import LatestForecasts, LatestReadings, SensorHours
from hazecast.sources import stored_table
from hazecast.sources.stored_table import StoredTable, layout_by_period
from hazecast.sources.versions import Version
from tests.helpers import (
    NAN,
    forecast,
    make_forecasts,
    make_df,
    max_generated_method_size,
    get_query_plan,
    reading,
    readings,
    stopped_at_commit,
    collect_tuples,
    make_upload_csv,
    write_files,
)

POINTS_SCHEMA = "datetime timestamp, value double"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), POINTS_SCHEMA, layout_by_period(days=1)
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("datetime", "timestamp"), ("value", "double")]
    assert collect_tuples(table.read()) == []


def test_replayed_batch_is_skipped(spark, table):
    for batch_id in (0, 0, 1, 0):
        table.append(
            make_df(spark, POINTS_SCHEMA, [(batch_id, 1), (None, 2)]), batch_id
        )
    assert collect_tuples(table.read()) == [(None, 2), (None, 2), (0, 1), (1, 1)]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(make_df(spark, POINTS_SCHEMA, [(0, 1), (24, 1), (25, 1), (26, 1)]))
    snapshot_df = table.read()
    changes_df = make_df(spark, POINTS_SCHEMA, [(24, 2), (25, None), (48, 3)])
    table.upsert(changes_df, ["datetime"], delete=col("value").isNull())
    assert collect_tuples(table.read()) == [(0, 1), (24, 2), (26, 1), (48, 3)]
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert len(table.unused_folders()) == 1
    assert snapshot_df.count() == 4


def test_interrupted_overwrite_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, POINTS_SCHEMA, [(0, 1)]), 0)
    with stopped_at_commit(1):
        table.overwrite(make_df(spark, POINTS_SCHEMA, [(0, 2)]), batch=1)
    assert (collect_tuples(table.read()), table.last_batch()) == ([(0, 1)], 0)


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    for batch_id in range(3):
        table.append(make_df(spark, POINTS_SCHEMA, [(0, 1)]), batch_id)
    table.compact()
    assert (collect_tuples(table.read()), table.last_batch()) == ([(0, 1)] * 3, 2)
    assert len(table.read().inputFiles()) == 1


def test_append_compacts_only_fragmented_partitions(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "_MOST_FOLDERS_PER_TIER", 2)
    for batch_id, hours in enumerate([(0, 24), (0, 24), (0,)]):
        table.append(
            make_df(spark, POINTS_SCHEMA, [(hour, 1) for hour in hours]), batch_id
        )
    assert (collect_tuples(table.read()), table.last_batch()) == (
        [(0, 1)] * 3 + [(24, 1)] * 2,
        2,
    )
    assert len(table.read().inputFiles()) == 3


def test_existing_reader_sees_new_commits(spark, table):
    reader = StoredTable(spark, table.location, POINTS_SCHEMA)
    for batch_id in range(2):
        table.append(make_df(spark, POINTS_SCHEMA, [(batch_id, 1)]), batch_id)
    assert collect_tuples(reader.read()) == [(0, 1), (1, 1)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    first, second = (Version.latest(spark, str(tmp_path)) for _ in range(2))
    first.commit_next({"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit_next({"by": "second"})
    assert Version.latest(spark, str(tmp_path)).record == {"by": "first"}


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_merge_keeps_latest_received_reading_in_any_batch_order(spark, tmp_path, order):
    batches = [
        [
            reading(1, 0, 5),
            reading(1, 1, 5),
            reading(1, 2, 5, units="µg"),
            reading(None, 0, 1),
        ],
        [
            reading(1, 0, NAN, received=900),
            reading(1, 1, 6, site=None),
            reading(1, 2, 5, units="ug"),
        ],
    ]
    job = LatestReadings(spark, str(tmp_path))
    with stopped_at_commit(2):
        job.merge(readings(spark, *batches[0]))
    for index in order:
        job.merge(readings(spark, *batches[index]))
    assert collect_tuples(
        job.table.read(), "datetime", "value", "location_id", "units"
    ) == [
        (0, None, 1, "ug/m3"),
        (1, 6, None, "ug/m3"),
        (2, 5, 1, "µg"),
    ]
    assert collect_tuples(job.quarantine.read(), "sensors_id", "value") == [(None, 1)]


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_single_hour_merges_have_low_write_amplification(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_MOST_FOLDERS_PER_TIER", 2)
    job = LatestForecasts(spark, str(tmp_path))
    job.merge(make_forecasts(spark, *[forecast(1, 0, hour) for hour in range(1000)]))
    rows_written = [count_parquet_rows(tmp_path)]
    for issued_at in range(1, 7):
        job.merge(make_forecasts(spark, forecast(1, issued_at, 500 + issued_at)))
        rows_written.append(count_parquet_rows(tmp_path) - sum(rows_written))
    assert rows_written == [1000, 1, 1 + 168, 1, 1, 1 + 3, 1]
    issue_times = dict(collect_tuples(job.table.read(), "datetime", "issued_at"))
    assert issue_times == dict.fromkeys(range(1000), 0) | {
        500 + issued_at: issued_at for issued_at in range(7)
    }


def test_read_near_scans_only_affected_hours(spark, table, capsys):
    table.append(make_df(spark, POINTS_SCHEMA, [(hour / 2, 1) for hour in range(400)]))
    _, scan_scope = table.locate(
        make_df(spark, POINTS_SCHEMA, [(30.2, 1), (31, 1), (150, 1)])
    )
    pruned_df = table.read_near(scan_scope)
    assert collect_tuples(pruned_df, "datetime") == list(
        zip([30, 30.5, 31, 31.5, 150, 150.5])
    )
    assert len(pruned_df.inputFiles()) == 2
    assert "GreaterThanOrEqual(datetime" in get_query_plan(pruned_df, capsys)


def test_sparse_hour_filter_stays_below_jit_method_size_limit(spark, table, capsys):
    table.append(make_df(spark, POINTS_SCHEMA, [(hour, 1) for hour in range(400)]))
    requested_hours = range(0, 300, 3)
    _, scan_scope = table.locate(
        make_df(spark, POINTS_SCHEMA, [(hour, 1) for hour in requested_hours])
    )
    pruned_df = table.read_near(scan_scope)
    assert (
        set(requested_hours)
        <= {hour for (hour,) in collect_tuples(pruned_df, "datetime")}
        <= set(range(298))
    )
    # Downstream operators share the filter's generated method, so leave headroom for them.
    assert max_generated_method_size(pruned_df, capsys) < 8000 / 2


def test_newer_forecast_replaces_entire_row(spark, tmp_path):
    job = LatestForecasts(spark, str(tmp_path))
    job.merge(make_forecasts(spark, *[forecast(1, 6, 10, temperature=NAN)] * 2))
    job.merge(
        make_forecasts(
            spark, forecast(1, 0, 10, temperature=3), forecast(1, 0, 11, temperature=4)
        )
    )
    actual = collect_tuples(job.table.read(), "datetime", "issued_at", "temperature")
    assert actual == [(10, 6, None), (11, 0, 4)]


def test_backfill_is_idempotent(spark, tmp_path):
    on_time_rows = [reading(1, 0, 2), reading(1, 0.5, 4, received=3), reading(1, 1, 7)]
    feed_df = readings(
        spark,
        *on_time_rows,
        reading(1, 0, 9, received=3.1),
        reading(1, 2, 1, received=99)
    )
    job = SensorHours(spark, str(tmp_path))
    job.load(feed_df, 0)
    with stopped_at_commit(1):
        job.backfill(feed_df, 1)
    for _ in range(2):
        job.backfill(feed_df, 1)
    assert collect_tuples(job.changes().drop("sensors_id")) == [
        (0, 3, 1, 3, 5, "updated"),
        (1, 1, 0, 7, 7, "unchanged"),
        (2, 1, 1, None, 1, "inserted"),
    ]


FIRST_UPLOADS = {
    "a.csv": make_upload_csv((1, 0, 50), (2, 1, 4), (2, 2, 8), (3, 1, 6)),
    "zero.csv": "",
}
LATER_UPLOADS = {
    "b.csv": make_upload_csv((1, 900, 1), (2, 1, 99)),
    "b [copy].csv": make_upload_csv((1, 900, 1)),
}


def test_refresh_inserts_updates_and_deletes_hours_without_rereading_files(
    spark, tmp_path
):
    job = IncrementalSeries(spark, str(tmp_path / "state"))
    job.refresh(write_files(tmp_path / "in", {"page.csv": "<html>"}))
    assert collect_tuples(job.series.read()) == []
    input_dir = write_files(tmp_path / "in", FIRST_UPLOADS)
    job.refresh(input_dir)
    assert collect_tuples(job.series.read()) == [(0, 50), (1, 5)]

    write_files(tmp_path / "in", LATER_UPLOADS)
    full_refresh_rows = collect_tuples(ingest_uploads(spark, input_dir).series)
    Path(input_dir, "a.csv").write_text(make_upload_csv((1, 5, 0)))
    for _ in range(2):
        job.refresh(input_dir)
        assert (
            collect_tuples(job.series.read())
            == full_refresh_rows
            == [(1, 5), (2, 8), (900, 1)]
        )
    rejected_df = job.ledger.read().where("status <> 'accepted'")
    assert collect_tuples(rejected_df, "path", "status") == [
        ("page.csv", "no_parameter"),
        ("zero.csv", "empty"),
    ]


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_interrupted_refresh_recovers_even_if_new_files_arrive(spark, tmp_path, commit):
    job = IncrementalSeries(spark, str(tmp_path / "state"))
    with stopped_at_commit(commit):
        job.refresh(write_files(tmp_path / "in", FIRST_UPLOADS))
    job.refresh(write_files(tmp_path / "in", LATER_UPLOADS))
    assert collect_tuples(job.series.read()) == [(1, 5), (2, 8), (900, 1)]
    assert collect_tuples(job.ledger.read(), "path") == sorted(
        zip(FIRST_UPLOADS | LATER_UPLOADS)
    )
