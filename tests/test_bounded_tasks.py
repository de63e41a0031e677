"""Test that operators that sort or hash every row scale task count, not task size, with input."""

from pyspark.sql.functions import input_file_name

from hazecast.jobs.archive import Archive
from hazecast.operators.sensor_health import find_stuck_periods
from hazecast.operators.validation import summarize_feed_quality
from hazecast.operators.weather import join_latest_weather
from hazecast.plans.features import multi_pollutant_features
from hazecast.schemas import MEASURES
from hazecast.session import TASK_ROWS, configured
from tests.helpers import collect_tuples, make_upload_csv, write_files

N_ROWS = 4000


def feed(spark):
    """Generate readings for 100 sensors, one per site, with values that change every 8 hours."""
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id % 100 AS sensors_id",
        "id % 100 AS location_id",
        "timestamp_seconds(3600 * (id DIV 100)) AS datetime",
        "timestamp_seconds(3600 * (id DIV 100)) AS received_at",
        "'pm25' AS parameter",
        "double(id DIV 800) AS value",
    )


def assert_bounded_task_size(spark, build_df):
    """Assert that a limit of 100 rows per task gives the same result using nearly 40 tasks."""
    expected = collect_tuples(build_df())
    with configured(spark, {TASK_ROWS: "5"}):
        bounded_df = build_df()
    assert len(bounded_df.inputFiles()) >= 30
    assert collect_tuples(bounded_df) == expected != []


def test_latest_weather_join_uses_bounded_tasks(spark):
    hours_df = feed(spark).select("location_id", "datetime")
    every_fifth_hour = "timestamp_seconds(5 * unix_seconds(datetime)) AS datetime"
    measure_exprs = [f"value AS {measure}" for measure in MEASURES]
    weather_df = feed(spark).selectExpr("location_id", every_fifth_hour, *measure_exprs)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_bounded_task_size(
            spark, lambda: join_latest_weather(hours_df, weather_df)
        )
    assert (
        join_latest_weather(hours_df, weather_df).where("weather_time IS NULL").count()
        == N_ROWS / 5
    )


def test_stuck_period_detection_uses_bounded_tasks(spark):
    assert_bounded_task_size(spark, lambda: find_stuck_periods(feed(spark)))


def test_feed_quality_summary_uses_bounded_tasks(spark):
    assert_bounded_task_size(spark, lambda: summarize_feed_quality(feed(spark)))


def test_pollutant_lag_features_use_bounded_tasks(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "readings.parquet"))
    assert_bounded_task_size(
        spark, lambda: multi_pollutant_features(spark, str(tmp_path))
    )


def test_archive_month_sort_uses_bounded_tasks(spark, tmp_path):
    rows = [(sensor, hour, 1) for sensor in range(10) for hour in range(50)] + [
        (3, 7, 2)
    ] * 500
    input_dir = write_files(tmp_path / "uploads", {"a.csv": make_upload_csv(*rows)})
    with configured(spark, {TASK_ROWS: "5"}):
        archived_df = Archive.build(
            spark, input_dir, str(tmp_path / "archive")
        ).readings
    assert collect_tuples(archived_df, "sensors_id", "datetime", "value") == sorted(
        rows
    )
    assert max(
        collect_tuples(archived_df.groupBy(input_file_name()).count(), "count")
    ) <= (150,)
