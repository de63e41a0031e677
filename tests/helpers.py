"""Builders for small test inputs. All readings, files and faults in the tests are synthetic."""

import math
import random
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast import schemas
from hazecast.models.forecaster import ForestSettings
from hazecast.sources.versions import Version

NAN, INF = math.nan, math.inf
MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
SITE_SERIES_SCHEMA = "location_id bigint, datetime timestamp, pm25_hourly_avg double"
SMALL_FOREST = ForestSettings(trees=8, max_depth=5)


def at(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` hours after midnight UTC on Monday, 1 January 2024."""
    return None if hours is None else MONDAY + timedelta(hours=hours)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples whose timestamps are hour offsets (see :func:`at`)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: at(value) if pa.types.is_timestamp(field.type) else value
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def reading(
    sensor, hour, value, site=1, parameter="pm25", received=None, units="ug/m3"
) -> tuple:
    received = (hour or 0) if received is None else received
    return sensor, site, hour, parameter, units, value, received


def readings(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.READINGS, rows)


def report(
    site, hour, temperature=1.0, humidity=50.0, windspeed=5.0, precip=0.0, winddir=90.0
):
    return site, hour, temperature, humidity, windspeed, precip, winddir


def site_weather(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.SITE_WEATHER, rows)


def forecast(site, issued, hour, **measures) -> tuple:
    return site, issued, *report(site, hour, **measures)[1:]


def make_forecasts(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.WEATHER_FORECASTS, rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples.

    Timestamps become hour offsets (see :func:`at`), and floats are rounded to six decimals.
    """

    def normalize_value(value):
        if isinstance(value, datetime):
            value = (value - MONDAY) / timedelta(hours=1)
        return round(value, 6) if isinstance(value, float) else value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_seasonal_data(
    hours: int, sites=(1,), seed: int = 7
) -> tuple[list[tuple], list[tuple]]:
    """Generate site series and weather rows where PM2.5 depends on time of day and wind speed."""
    rng = random.Random(seed)
    series, weather = [], []
    for site in sites:
        for hour in range(hours):
            wind = rng.uniform(0, 10)
            pm25 = (
                20
                + 10 * math.sin(2 * math.pi * hour / 24)
                - 0.5 * wind
                + rng.gauss(0, 1)
            )
            series.append((site, hour, pm25))
            temperature = None if hour % 17 == 0 else rng.uniform(-5, 15)
            direction = NAN if hour % 29 == 0 else rng.uniform(0, 360)
            weather.append(
                report(site, hour, temperature, windspeed=wind, winddir=direction)
            )
    return series, weather


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_upload_csv(*rows: tuple) -> str:
    """Build the text of a valid CSV upload from ``(sensor, hour, value)`` PM2.5 readings."""
    lines = [
        f"{sensor},{at(hour).isoformat()},pm25,{value}\n"
        for sensor, hour, value in rows
    ]
    return "sensors_id,datetime,parameter,value\n" + "".join(lines)


def make_skewed_df(spark, num_partitions: int = 32) -> DataFrame:
    """Build 640 rows with ``id`` 0, using an expression the optimizer can't constant-fold."""
    return spark.range(0, 640, numPartitions=num_partitions).selectExpr(
        "id DIV 1000 AS id"
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def max_generated_method_size(df: DataFrame, capsys) -> int:
    """Return the bytecode size of the plan's largest generated method.

    The JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    capsys.readouterr()
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextmanager
def stopped_at_commit(number: int):
    """Inject a failure just before the job's ``number``-th commit, after its data is written."""
    original_commit = Version.commit_next
    attempts = []

    def commit_or_fail(version, record):
        attempts.append(record)
        if len(attempts) == number:
            raise InterruptedError("the job was stopped")
        original_commit(version, record)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Version, "commit_next", commit_or_fail)
        with pytest.raises(Exception, match="the job was stopped"):
            yield
