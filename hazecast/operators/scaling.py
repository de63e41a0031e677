"""Impute missing measures with their median and standardize them.

MLlib's ``Imputer`` uses an approximate median and ``StandardScaler`` the sample standard deviation.
These statistics are exact, use the population standard deviation and can be fitted per series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    inline,
    lit,
    percentile,
    stddev_pop,
    struct,
    when,
)

from hazecast.functions.numbers import double_sql, finite, finite_sql
from hazecast.operators.lookup import Lookup
from hazecast.operators.quantiles import COARSE_BINS, FINE_BINS, exact_quantile
from hazecast.schemas import require_columns

_SCALING_STATISTICS = ("n_values", "median", "mean", "scale")


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_cols``, ``measure`` and ``value``."""
    values = [expr(f"double({finite_sql(name)}) AS `{name}`") for name in measures]
    unpivoted = df.select(*id_cols, *values).unpivot(
        list(id_cols), list(measures), "measure", "value"
    )
    return unpivoted.where("value IS NOT NULL")


def fit_statistics(
    df: DataFrame, measures: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Compute the median and the post-imputation mean and scale for each series and measure.

    A constant measure has scale 1. A measure with no values has median 0, mean 0 and scale 1.
    """
    require_columns(df, [*series, *measures])
    keys = [*series, "measure"]
    moments = (
        df.groupBy(*series)
        .agg(array(*map(_observed_moments, measures)).alias("moments"))
        .select(*series, inline("moments"))
    )
    values = unpivot_measures(df, measures, series)
    first_bins = COARSE_BINS if series else FINE_BINS
    medians = exact_quantile(
        values, keys, "value", 0.5, "median", first_bins=first_bins
    )

    # Treat the imputed column as a mixture of the observed values and a constant to avoid a scan.
    missing_ratio = "try_divide(n_missing, n_values + n_missing)"
    shift = "(median - known_mean)"
    variance = f"(1 - {missing_ratio}) * (known_variance + {missing_ratio} * {shift} * {shift})"
    return moments.join(medians.select(*keys, "median"), keys, "left").select(
        *keys,
        "n_values",
        "n_missing",
        expr("coalesce(median, 0) AS median"),
        expr(f"coalesce(known_mean + {missing_ratio} * {shift}, 0) AS mean"),
        expr(f"if(varies AND {variance} > 0, sqrt({variance}), 1) AS scale"),
    )


def collect_statistics_by_measure(statistics: DataFrame) -> dict[str, dict[str, float]]:
    """Collect statistics fitted without series keys (one row per measure) into a dict."""
    return {row["measure"]: row.asDict() for row in statistics.collect()}


def standardize(
    df: DataFrame, statistics: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Impute and standardize, in place, every measure in :func:`collect_statistics_by_measure`."""
    require_columns(df, statistics)
    return df.withColumns(
        {
            measure: _standardize_column(
                measure, *[double_sql(fitted[name]) for name in _SCALING_STATISTICS]
            )
            for measure, fitted in statistics.items()
        }
    )


def standardize_by_series(
    df: DataFrame, statistics: DataFrame, measures: Sequence[str], series: Sequence[str]
) -> DataFrame:
    """Impute and standardize ``measures`` in place, using per-series statistics."""
    if not series:
        return standardize(df, collect_statistics_by_measure(statistics))
    require_columns(df, [*series, *measures])
    series_stats = (
        statistics.groupBy(*series)
        .pivot("measure", list(measures))
        .agg(*[F.max(name).alias(name) for name in _SCALING_STATISTICS])
    )
    stat_cols = {
        measure: [f"{measure}_{name}" for name in _SCALING_STATISTICS]
        for measure in measures
    }
    scaled = {
        measure: _standardize_column(measure, *[f"`{name}`" for name in names])
        for measure, names in stat_cols.items()
    }
    joined = Lookup.of(series_stats, series).attach(df, "left")
    return joined.withColumns(scaled).select(*df.columns)


def standardize_short_series(
    df: DataFrame, measures: Sequence[str], series: Sequence[str], fit_condition: Column
) -> DataFrame:
    """Fit per-series statistics on rows matching ``fit_condition`` and apply them to all rows.

    Single-pass equivalent of :func:`fit_statistics` and :func:`standardize_by_series`, for
    series that are known to fit in one task.
    """
    series_window = Window.partitionBy(*series)

    def impute_measure(measure: str) -> Column:
        value = finite(measure).cast("double")
        return coalesce(
            value, percentile(when(fit_condition, value), 0.5).over(series_window)
        )

    def scale_measure(measure: str) -> Column:
        fit_values = when(fit_condition, col(measure))
        mean, stddev, min_value, max_value = (
            agg_fn(fit_values).over(series_window)
            for agg_fn in (avg, stddev_pop, F.min, F.max)
        )
        scale = when((min_value < max_value) & (stddev > 0), stddev).otherwise(1.0)
        return coalesce((col(measure) - mean) / scale, lit(0.0))

    imputed = df.withColumns({measure: impute_measure(measure) for measure in measures})
    return imputed.withColumns(
        {measure: scale_measure(measure) for measure in measures}
    )


def _observed_moments(measure: str) -> Column:
    value = f"double({finite_sql(measure)})"
    return struct(
        lit(measure).alias("measure"),
        expr(f"count({value}) AS n_values"),
        expr(f"count(*) - count({value}) AS n_missing"),
        expr(f"avg({value}) AS known_mean"),
        expr(f"var_pop({value}) AS known_variance"),
        expr(f"min({value}) < max({value}) AS varies"),
    )


def _standardize_column(
    measure: str, n_values: str, median: str, mean: str, scale: str
) -> Column:
    """Impute and scale a measure. One unseen in fitting becomes 0, preserving the feature count."""
    imputed = f"coalesce({finite_sql(measure)}, {median})"
    return expr(f"if({n_values} > 0, ({imputed} - {mean}) / {scale}, 0D)")
