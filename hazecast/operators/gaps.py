"""Gap filling for hourly series and sensor outage detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from hazecast.functions.clock import (
    HOUR_MICROS,
    add_hours,
    hours_between,
    micros_between,
)
from hazecast.operators.lags import add_window_features_by_block
from hazecast.operators.ordering import number_rows
from hazecast.operators.quantiles import build_quantile_lookup
from hazecast.operators.trimming import filter_valid_readings
from hazecast.schemas import BY_SENSOR, BY_SITE, TARGET
from hazecast.session import materialize


def fill_gaps(
    hourly_df: DataFrame,
    column: str = TARGET,
    series: Sequence[str] = BY_SITE,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Expand each hourly series to one row per hour between its first and last timestamps.

    Gaps of up to ``max_gap_hours`` hours are interpolated linearly and longer ones are left null.
    ``status`` is ``observed``, ``filled`` or ``missing``, and ``gap_hours`` is the gap's length.
    """
    window = Window.partitionBy(*series).orderBy("datetime")
    hours_to_next = hours_between("datetime", lead("datetime").over(window))
    step = col("step")
    span = col("span")
    value = col(column)
    is_observed = step == 0
    is_fillable = span - 1 <= max_gap_hours
    interpolated = value + (col("next_value") - value) * step / span
    return (
        hourly_df.withColumns(
            {
                "span": coalesce(hours_to_next, lit(1)),
                "next_value": lead(column).over(window),
            }
        )
        .withColumn("step", explode(sequence(lit(0).cast("long"), span - 1)))
        .select(
            *series,
            add_hours("datetime", step).alias("datetime"),
            when(is_observed, value).when(is_fillable, interpolated).alias(column),
            when(is_observed, "observed")
            .when(is_fillable, "filled")
            .otherwise("missing")
            .alias("status"),
            when(is_observed, 0).otherwise(span - 1).alias("gap_hours"),
        )
    )


def find_outages(
    readings_df: DataFrame, min_hours: int = 2, median_factor: int = 3
) -> DataFrame:
    """Find gaps longer than both ``min_hours`` and ``median_factor`` times the sensor's median gap."""
    valid_df = filter_valid_readings(readings_df, parameter=None, needs=["datetime"])
    intervals_df = add_window_features_by_block(
        number_rows(valid_df.select("sensors_id", "datetime"), ["datetime"], BY_SENSOR),
        BY_SENSOR,
        "position",
        lambda window: {
            "gap": micros_between(lag("datetime").over(window), "datetime")
        },
        behind=1,
    )
    # Short gaps only contribute to the median, so aggregate those of equal length into one row.
    gap = col("gap")
    is_long = gap > min_hours * HOUR_MICROS
    gaps_df = materialize(
        intervals_df.where(gap > 0)
        .groupBy("sensors_id", "gap", when(is_long, col("datetime")).alias("next_seen"))
        .agg(count("*").alias("n_gaps"))
    )
    median_lookup = build_quantile_lookup(
        gaps_df, BY_SENSOR, "gap", 0.5, "usual", weight="n_gaps"
    )
    return (
        median_lookup.attach(gaps_df.where(is_long))
        .where(gap > median_factor * col("usual"))
        .select(
            "sensors_id",
            timestamp_micros(unix_micros("next_seen") - gap).alias("last_seen"),
            "next_seen",
            (gap / 1e6).alias("gap_seconds"),
            (col("usual") / 1e6).alias("usual_seconds"),
        )
    )
