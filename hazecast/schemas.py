"""Column names, schema definitions and input validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

PM25 = "pm25"
TARGET = "pm25_hourly_avg"

BY_SITE = ("location_id",)
BY_SENSOR = ("sensors_id",)

# Wind direction is an angle, so it is neither averaged nor scaled like the other measures.
LINEAR_MEASURES = ("temperature", "humidity", "windspeed", "precip")
MEASURES = (*LINEAR_MEASURES, "winddir")
CALENDAR_FIELDS = ("hour", "day_of_week", "month")

_MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)

READINGS = (
    "sensors_id bigint, location_id bigint, datetime timestamp, parameter string, units string, "
    "value double, received_at timestamp"
)
WEATHER = f"datetime timestamp, {_MEASURE_FIELDS}"
SITE_WEATHER = f"location_id bigint, {WEATHER}"
WEATHER_FORECASTS = f"location_id bigint, issued_at timestamp, {WEATHER}"
LOCATIONS = (
    "location_id bigint, location_name string, district string, lat double, lon double, "
    "notes string"
)
STORED_OBJECTS = "path string, modified_at timestamp, content string"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    if not isinstance(df, DataFrame):
        raise ValueError(f"expected a Spark DataFrame, got {type(df).__name__}")
    existing_columns = df.columns
    missing = [name for name in dict.fromkeys(columns) if name not in existing_columns]
    if missing:
        raise ValueError(f"input lacks the column(s) {', '.join(missing)}")


def require_time_column(df: DataFrame, column: str) -> None:
    """Raise ``ValueError`` unless ``column`` is a timestamp or date column."""
    require_columns(df, [column])
    data_type = df.schema[column].dataType
    if not isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        raise ValueError(
            f"column {column} must hold times, not {data_type.simpleString()}"
        )
