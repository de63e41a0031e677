"""Filter to valid readings and trim each sensor's high outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.functions.numbers import is_finite
from hazecast.operators.quantiles import exact_quantile, build_quantile_lookup
from hazecast.schemas import BY_SENSOR, PM25, require_columns

CUTOFF_QUANTILE = 0.99


def filter_parameter(readings: DataFrame, parameter: str | None = PM25) -> DataFrame:
    """Filter to one pollutant by exact match. ``None`` or an empty name disables the filter."""
    return readings.where(col("parameter") == parameter) if parameter else readings


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    require_columns(df, columns)
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_valid_readings(
    readings: DataFrame, parameter: str | None = PM25, needs: Sequence[str] = ()
) -> DataFrame:
    """Keep a pollutant's readings with a sensor, a finite value and non-null ``needs`` columns."""
    non_null = filter_not_null(
        filter_parameter(readings, parameter), "sensors_id", "value", *needs
    )
    return non_null.where(is_finite("value"))


def compute_sensor_cutoffs(
    valid_readings: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    keys: Sequence[str] = BY_SENSOR,
) -> DataFrame:
    """Compute each sensor's exact all-time quantile (``cutoff``), ``n_values`` and ``n_above``."""
    return exact_quantile(valid_readings, keys, "value", quantile, "cutoff")


def with_cutoffs(
    valid_readings: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    keys: Sequence[str] = BY_SENSOR,
) -> DataFrame:
    """Join each reading to its sensor's ``cutoff``."""
    cutoffs = build_quantile_lookup(valid_readings, keys, "value", quantile, "cutoff")
    return cutoffs.select("cutoff").attach(valid_readings)


def trim_outliers(
    valid_readings: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    keys: Sequence[str] = BY_SENSOR,
) -> DataFrame:
    """Drop readings above their sensor's cutoff. Values are not clipped, and low ones are kept.

    Readings without a timestamp or site count towards the cutoff, so filter them out afterwards.
    """
    return with_cutoffs(valid_readings, quantile, keys).where(
        col("value") <= col("cutoff")
    )
