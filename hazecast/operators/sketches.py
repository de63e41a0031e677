"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    struct,
)

from hazecast.functions.clock import utc_date, utc_month
from hazecast.functions.numbers import finite
from hazecast.operators.lookup import Lookup
from hazecast.operators.trimming import (
    CUTOFF_QUANTILE,
    filter_not_null,
    filter_valid_readings,
)
from hazecast.schemas import BY_SENSOR

SKETCH_SCHEMA = "sensors_id bigint, month string, month_values bigint, sketch binary"

# A KLL sketch of this size retains about 12,000 values. Its rank error is below 0.0008 with 99%
# confidence, and merging doesn't increase it.
_KLL_SIZE = 4096
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def estimate_cutoffs(
    valid_readings: DataFrame,
    quantile: float = CUTOFF_QUANTILE,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each sensor's ``cutoff`` within ``rank_error``; the value counts are exact."""
    estimates = valid_readings.groupBy("sensors_id").agg(
        _approx_quantiles(col("value"), quantile, rank_error).alias("cutoff")
    )
    return (
        Lookup.of(estimates, BY_SENSOR)
        .attach(valid_readings)
        .groupBy("sensors_id")
        .agg(
            count("*").alias("n_values"),
            F.max("cutoff").alias("cutoff"),
            count_if(col("value") > col("cutoff")).alias("n_above"),
        )
    )


def estimate_medians(
    df: DataFrame, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each measure's ``median`` within ``rank_error``; the value counts are exact."""

    def summarize(measure: str) -> Column:
        value = finite(measure)
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            _approx_quantiles(value, 0.5, rank_error).alias("median"),
        )

    return df.agg(array(*map(summarize, measures)).alias("all")).select(inline("all"))


def summarize_feed_by_day(readings: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Count values and estimate distinct sensors, median and p95 per pollutant and UTC day."""
    sensor_sketch = hll_sketch_agg("sensors_id", _HLL_REGISTER_BITS)
    return (
        filter_valid_readings(readings, parameter=None, needs=["parameter", "datetime"])
        .groupBy("parameter", utc_date("datetime").alias("day"))
        .agg(
            count("*").alias("n_values"),
            hll_sketch_estimate(sensor_sketch).alias("n_sensors"),
            _approx_quantiles(col("value"), [0.5, 0.95], rank_error).alias("levels"),
        )
        .withColumns({"p50": col("levels")[0], "p95": col("levels")[1]})
        .drop("levels")
    )


def build_monthly_sketches(valid_readings: DataFrame) -> DataFrame:
    """Build a quantile sketch of each sensor's values per UTC month, in ``SKETCH_SCHEMA``."""
    return (
        filter_not_null(valid_readings, "datetime")
        .groupBy("sensors_id", utc_month("datetime").alias("month"))
        .agg(
            count("*").alias("month_values"),
            kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_running_cutoffs(
    sketches: DataFrame, quantile: float = CUTOFF_QUANTILE
) -> DataFrame:
    """Estimate each sensor's cumulative cutoff by month from :func:`build_monthly_sketches`."""
    month_window = Window.partitionBy("sensors_id").orderBy("month")
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE).over(cumulative_window)
    return sketches.select(
        "sensors_id",
        "month",
        "month_values",
        F.sum("month_values").over(cumulative_window).alias("n_values"),
        kll_sketch_get_quantile_double(merged_sketch, lit(quantile)).alias("cutoff"),
    )


def _approx_quantiles(
    value: Column, quantiles: float | list[float], rank_error: float
) -> Column:
    # Request half the allowed error, because merging per-partition summaries can increase it.
    return percentile_approx(value, quantiles, math.ceil(2 / rank_error))
