"""Exact quantiles per group, for groups of any size.

Spark's ``percentile`` holds each group's distinct values in one task's memory. This module builds
a histogram instead, which allows map-side aggregation, and refines only the bin that contains the
target rank. That usually takes two scans and never sorts a whole group.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from hazecast.functions.numbers import double_sql
from hazecast.operators.lookup import Lookup
from hazecast.session import get_task_rows

# The first pass uses logarithmic bins, so the value range need not be known. These are bin counts
# per factor of e. Coarse bins keep histograms small when there are many groups. With few groups,
# fine bins are affordable and isolate limited-precision values, so one scan is enough.
COARSE_BINS = 16
FINE_BINS = 2048

_LINEAR_BIN = "floor((_value - _low) / (_high - _low) * 4096)"


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantile: float,
    output_col: str = "quantile",
    weight: str | None = None,
    first_bins: int = COARSE_BINS,
) -> DataFrame:
    """Compute the exact ``quantile`` of a column of finite numbers for each group.

    Interpolates linearly at the zero-based rank ``quantile * (n - 1)``. ``weight`` optionally names
    a column of frequency weights. Returns the keys, ``n_values``, the quantile as ``output_col``,
    and ``n_above``, the count of values strictly above it.
    """
    return build_quantile_lookup(
        df, keys, column, quantile, output_col, weight, first_bins
    ).table


def build_quantile_lookup(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantile: float,
    output_col: str = "quantile",
    weight: str | None = None,
    first_bins: int = COARSE_BINS,
) -> Lookup:
    """Return :func:`exact_quantile` as a ``Lookup``, with size statistics from the first scan."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {quantile}")
    rank = f"((n_values - 1) * {double_sql(quantile)})"
    values = df.select(
        *keys,
        expr(f"double(`{column}`) AS _value"),
        expr(f"bigint({weight or 1}) AS _weight"),
    )
    log_bin = f"floor(signum(_value) * ln(1 + abs(_value)) * {first_bins})"
    bins = _build_histogram(values, keys, log_bin).withColumns(
        {"n_values": F.sum("_count").over(Window.partitionBy(*keys)), "_below": lit(0)}
    )

    group_cols = [*keys, "n_values", "_below"]
    pass_lookups, resolved_bins = [], []
    while True:
        rank_bins, totals = Lookup.with_totals(
            _find_rank_bin(bins, keys, rank),
            keys,
            widest=expr("max(if(_settled, 0, _count))"),
        )
        pass_lookups.append(rank_bins)
        resolved_bins.append(rank_bins.table.where("_settled"))
        if not totals["widest"]:
            break
        candidates = (
            rank_bins.where("NOT _settled")
            .select("n_values", "_below", "_low", "_high")
            .attach(values)
            .where("_value BETWEEN _low AND _high")
        )
        if totals["widest"] <= get_task_rows(df.sparkSession):
            distinct_values = _build_histogram(
                candidates.repartition(*keys), group_cols, "_value"
            )
            resolved_bins.append(_find_rank_bin(distinct_values, keys, rank))
            break
        bins = _build_histogram(candidates, group_cols, _LINEAR_BIN)

    # The first pass had a wider row for every group, so its size statistics bound the result.
    return replace(
        pass_lookups[0], table=reduce(DataFrame.unionByName, resolved_bins)
    ).select(
        "n_values",
        expr(f"_high + ({rank} - floor({rank})) * (_next - _high)").alias(output_col),
        expr("n_values - _below - _count AS n_above"),
    )


def overall_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return :func:`exact_quantile` of a whole column, or ``None`` if there are no rows."""
    single_group = df.select(column, lit(True).alias("_all"))
    result = exact_quantile(
        single_group, ["_all"], column, quantile, first_bins=FINE_BINS
    ).collect()
    return result[0]["quantile"] if result else None


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    return values.groupBy(*keys, expr(f"{bin_expr} AS _bin")).agg(
        expr("sum(_weight) AS _count"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )


def _find_rank_bin(bins: DataFrame, keys: Sequence[str], rank: str) -> DataFrame:
    """Select the bin in each group that contains the lower of the two interpolation ranks.

    ``_settled`` is true if the value at that rank must be the bin's maximum. ``_next`` is then
    the value at the next rank.
    """
    bin_window = Window.partitionBy(*keys).orderBy("_low")
    is_last_in_bin = f"floor({rank}) = _below + _so_far - 1"
    return (
        bins.withColumns(
            {
                "_so_far": F.sum("_count").over(bin_window),
                "_next": lead("_low").over(bin_window),
            }
        )
        .where(f"floor({rank}) - _below BETWEEN _so_far - _count AND _so_far - 1")
        .select(
            *keys,
            "n_values",
            "_count",
            "_low",
            "_high",
            expr("_below + _so_far - _count AS _below"),
            expr(f"{is_last_in_bin} OR _low = _high AS _settled"),
            expr(f"if({is_last_in_bin}, coalesce(_next, _high), _high) AS _next"),
        )
    )
