"""CSV files with one header and a ``datetime`` column: weather, hourly series and holdouts."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from hazecast.functions.clock import require_parsed, try_parse_utc
from hazecast.functions.numbers import parse_number
from hazecast.schemas import CALENDAR_FIELDS, MEASURES
from hazecast.sources import storage, versions

WEATHER_FILE = "hourly.csv"

_INTEGER_COLUMNS = {"location_id": "bigint", **dict.fromkeys(CALENDAR_FIELDS, "int")}


def read_weather_csv(
    spark: SparkSession,
    location: str,
    measures: Sequence[str] = MEASURES,
    required: Sequence[str] = (),
    file_name: str = WEATHER_FILE,
) -> DataFrame:
    """Read hourly weather from a file, or from ``file_name`` in a folder, keeping every row.

    Columns are matched by name. A missing measure is null, or raises if it is ``required``.
    """
    location = storage.qualify(spark, location, "weather location")
    if storage.is_folder(spark, location):
        location = storage.join_path(location, file_name)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"the weather file {location} doesn't exist")
    raw_df, fields = _read_fields(spark, location, required)
    null_string = lit(None).cast("string")
    measure_cols = [
        parse_number(fields.get(name, null_string)).alias(name) for name in measures
    ]
    return raw_df.select(_parse_timestamp(fields["datetime"], location), *measure_cols)


def write_hourly_csv(df: DataFrame, location: str) -> str:
    """Replace the CSV output in the folder ``location``, and return that folder.

    Every file has a header, and sorting the files by name puts them in chronological order.
    """
    writer = df.orderBy("datetime").write.options(
        header=True,
        escape='"',
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd HH:mm:ssxxx",
    )
    return versions.export(df.sparkSession, location, writer.csv)


def read_hourly_csv(
    spark: SparkSession, location: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a typed series or holdout from a :func:`write_hourly_csv` export or a plain file.

    Unrelated files in an export folder are ignored.
    """
    location = versions.current(spark, storage.qualify(spark, location, "CSV location"))
    is_export = versions.Version.latest(spark, location).number > 0
    raw_df, fields = _read_fields(
        spark, location, required, "part-*.csv" if is_export else None
    )

    def parse_column(name: str) -> Column:
        if name == "datetime":
            return _parse_timestamp(fields[name], location)
        if name in _INTEGER_COLUMNS:
            return fields[name].try_cast(_INTEGER_COLUMNS[name]).alias(name)
        return parse_number(fields[name]).alias(name)

    return raw_df.select(*map(parse_column, fields))


def _read_fields(
    spark: SparkSession,
    location: str,
    required: Sequence[str],
    file_glob: str | None = None,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows as strings, and a mapping from each exact header name to its first column.

    Columns are selected by position, since Spark renames columns that differ only in case.
    """
    path = storage.escape_glob(location)
    first_line = (
        spark.read.text(path, pathGlobFilter=file_glob)
        .where("trim(value) <> ''")
        .take(1)
    )
    header = next(csv.reader(line for (line,) in first_line), [])
    missing = [name for name in ("datetime", *required) if name not in header]
    if missing:
        raise ValueError(f"{location} lacks the column(s) {', '.join(missing)}")
    schema = ", ".join(f"field_{index} string" for index in range(len(header)))
    raw_df = spark.read.csv(
        path, schema, header=True, escape='"', pathGlobFilter=file_glob
    )
    return raw_df, {name: col(f"field_{header.index(name)}") for name in header}


def _parse_timestamp(field: Column, location: str) -> Column:
    text = nullif(field, lit(""))
    return require_parsed(try_parse_utc(text), text, lit(location)).alias("datetime")
