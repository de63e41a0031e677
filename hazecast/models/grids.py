"""Discretize features into a few bins (grid cells) whose edges are the candidate tree splits.

Edges are placed at quantiles of the training values, so an outlier shifts each by at most one
rank. A quarter of the edges are reserved for the upper tail, because evenly spaced quantiles
would put all pollution spikes in the same cell.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    sort_array,
    when,
)

from hazecast.functions.numbers import double_sql, finite_sql
from hazecast.operators.scaling import unpivot_measures

_BINS_PER_LOG_UNIT = 512
_BINS_SCHEMA = (
    "measure string, bin int, count bigint, sum double, low double, high double"
)
_BINNING_CHUNK_ROWS = 200_000
_TAIL_RATIO = 0.65
# Measures are quantized, so new values often fall exactly halfway between two training values.
# Edges sit just past the midpoint so that rounding in fitted statistics can't change their cell.
_EDGE_FRACTION = 0.5 + 2**-20


class Grid(NamedTuple):
    """Maps a value to a cell index, the number of ``edges`` below it. Imputes with ``median``."""

    edges: Sequence[float] = ()
    median: float = 0.0

    def cell(self, column: str) -> Column:
        def bisect_sql(low: int, high: int) -> str:
            if low == high:
                return f"{low}D"
            mid = (low + high) // 2
            branches = f"{bisect_sql(low, mid)}, {bisect_sql(mid + 1, high)}"
            return f"if(`{column}` <= {double_sql(self.edges[mid])}, {branches})"

        median_cell = np.searchsorted(self.edges, self.median)
        return expr(
            f"if({finite_sql(column)} IS NULL, {median_cell}D, {bisect_sql(0, len(self.edges))})"
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """NumPy equivalent of :meth:`cell`, for use inside a task."""
        values = np.where(np.isfinite(values), values, self.median)
        # With so few edges, a branchless linear scan is faster than a binary search.
        cells = np.zeros(values.shape, np.min_scalar_type(len(self.edges)))
        for edge in self.edges:
            cells += (values > edge).view(np.uint8)
        return cells.astype(np.intp)


def fit_grids(
    df: DataFrame, sizes: Mapping[str, int], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit a grid of at most ``sizes[measure]`` cells per series and ``measure`` that has values.

    Returns ``edges``, ``median``, ``n_values`` and ``mean``. Quantiles come from exact counts in a
    fine-grained logarithmic histogram, which allows map-side aggregation under any partitioning.
    """
    keys = [*series_cols, "measure"]
    histogram_df = (
        _partial_bins(df, list(sizes), series_cols)
        .groupBy(*keys, "bin")
        .agg(
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("bin")
    cum_count = F.sum("count").over(window)
    total = F.sum("count").over(Window.partitionBy(*keys))
    next_low = lead("low").over(window)
    cdf_df = histogram_df.withColumns(
        {
            "before": (cum_count - col("count")) / total,
            "after": cum_count / total,
            "upper_edge": col("high") * (1 - _EDGE_FRACTION)
            + next_low * _EDGE_FRACTION,
            "bins": count("*").over(Window.partitionBy(*keys)),
        }
    )
    when_clauses = [
        f"WHEN '{name}' THEN bins <= {size} "
        f"OR {_quantile_cell_sql('after', size)} > {_quantile_cell_sql('before', size)}"
        for name, size in sizes.items()
    ]
    is_cell_boundary = expr(f"CASE measure {' '.join(when_clauses)} END")
    return cdf_df.groupBy(*keys).agg(
        sort_array(collect_list(when(is_cell_boundary, col("upper_edge")))).alias(
            "edges"
        ),
        F.min(when(col("after") >= 0.5, col("low"))).alias("median"),
        F.sum("count").alias("n_values"),
        (F.sum("sum") / F.sum("count")).alias("mean"),
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``chunk_rows`` rows."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < chunk_rows
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        yield pa.Table.from_batches(buffer)


def _partial_bins(
    df: DataFrame, measures: Sequence[str], series_cols: Sequence[str]
) -> DataFrame:
    """Return partial histogram aggregates. A single series is binned by column, not unpivoted."""
    if not series_cols:
        measures_df = df.selectExpr(
            *[f"double(`{name}`) AS `{name}`" for name in measures]
        )
        return measures_df.mapInArrow(_count_bins, _BINS_SCHEMA)
    bin_index = expr(f"rint(asinh(value) * {_BINS_PER_LOG_UNIT})").cast("int")
    row_stats = dict.fromkeys(["sum", "low", "high"], col("value")) | {"count": lit(1)}
    return unpivot_measures(df, measures, series_cols).withColumns(
        {"bin": bin_index} | row_stats
    )


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _BINNING_CHUNK_ROWS):
        for measure in chunk.column_names:
            values = chunk[measure].to_numpy()
            if not len(values := values[np.isfinite(values)]):
                continue
            bins = np.rint(np.arcsinh(values) * _BINS_PER_LOG_UNIT).astype(np.intp)
            bins -= (min_bin := bins.min())
            counts = np.bincount(bins)
            low = np.full(len(counts), np.inf)
            high = np.full(len(counts), -np.inf)
            np.minimum.at(low, bins, values)
            np.maximum.at(high, bins, values)
            nonempty_bins = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "measure": pa.repeat(measure, len(nonempty_bins)),
                    "bin": (min_bin + nonempty_bins).astype(np.int32),
                    "count": counts[nonempty_bins],
                    "sum": np.bincount(bins, values)[nonempty_bins],
                    "low": low[nonempty_bins],
                    "high": high[nonempty_bins],
                }
            )


def _quantile_cell_sql(quantile_col: str, n_cells: int) -> str:
    """Build SQL that maps a quantile to its cell, using geometrically narrower upper-tail cells."""
    n_tail = n_cells // 4
    n_uniform = n_cells - n_tail
    tail_offset = f"floor(log({_TAIL_RATIO}D, greatest((1 - {quantile_col}) * {n_uniform}, 1e-300)))"
    uniform_cell = f"least(floor({quantile_col} * {n_uniform}), {n_uniform - 1})"
    return f"({uniform_cell} + least(greatest({tail_offset}, 0), {n_tail}))"
