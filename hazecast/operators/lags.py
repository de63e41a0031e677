"""Lag and rolling mean features over row-based or time-based windows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    count,
    expr,
    get,
    least,
    lit,
    try_divide,
)

from hazecast.functions.clock import epoch_hour
from hazecast.functions.numbers import finite
from hazecast.operators.ordering import max_series_length, number_rows
from hazecast.schemas import require_columns, require_time_column
from hazecast.session import get_task_rows

LAGS = (1, 24)
WINDOWS = (6, 24)

WindowFeatures = Callable[[WindowSpec], dict[str, Column]]

# At this ratio of block size to overlap, fewer than 1% of the rows are duplicated.
_BLOCK_TO_OVERLAP_RATIO = 128


def lag_feature_names(
    columns: Sequence[str], lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    """Return each column's ``_lag{k}`` (``_lead{k}`` if negative) and then ``_roll{w}`` names."""
    suffixes = [f"lag{lag}" if lag >= 0 else f"lead{-lag}" for lag in lags]
    suffixes += [f"roll{window}" for window in windows]
    return [f"{column}_{suffix}" for column in columns for suffix in suffixes]


def add_lag_features(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    series: Sequence[str] = (),
    time_col: str = "datetime",
    tie_breaks: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add row-based lags and rolling means for each of ``columns``.

    Offsets count rows in time order within each series, so time gaps are ignored. A mean excludes
    the current row, skips missing values and requires only one value.

    Series lengths are checked first. If any series is too long for one task, the rows are numbered
    and split into blocks. If a column already numbers each series' rows consecutively, pass it as
    ``position`` to skip both the length check and the numbering.
    """
    require_time_column(df, time_col)
    require_columns(
        df, [*columns, *series, *tie_breaks, *([position] if position else [])]
    )
    build_features = make_row_window_features(columns, lags, windows)
    if position is None:
        if series and max_series_length(df, series) <= get_task_rows(df.sparkSession):
            window = Window.partitionBy(*series).orderBy(time_col, *tie_breaks)
            return df.withColumns(build_features(window))
        position = "_step"
        df = number_rows(df, [time_col, *tie_breaks], series, position)
    behind = max([0, *lags, *windows])
    ahead = -min([0, *lags])
    return add_window_features_by_block(
        df, series, position, build_features, behind, ahead
    ).drop("_step")


def add_hourly_lag_features(
    hourly_df: DataFrame,
    columns: Sequence[str],
    series: Sequence[str],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add the same features as :func:`add_lag_features` to series with at most one row per hour.

    Such a series has at most 8,784 rows a year, so no length check is needed.
    """
    require_time_column(hourly_df, "datetime")
    require_columns(hourly_df, [*columns, *series])
    build_features = make_row_window_features(columns, lags, windows)
    return hourly_df.withColumns(
        build_features(Window.partitionBy(*series).orderBy("datetime"))
    )


def make_row_window_features(
    columns: Sequence[str], lags: Sequence[int], windows: Sequence[int]
) -> WindowFeatures:
    """Return a function that builds named lag and rolling mean columns over an ordered window."""
    if any(size < 1 for size in windows):
        raise ValueError(f"window lengths must be positive, got {list(windows)}")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        exprs = []
        for value in map(finite, columns):
            exprs += [F.lag(value, lag).over(window) for lag in lags]
            exprs += [
                avg(value).over(window.rowsBetween(-size, -1)) for size in windows
            ]
        return dict(zip(lag_feature_names(columns, lags, windows), exprs))

    return build_features


def add_clock_lag_features(
    hourly_df: DataFrame,
    column: str,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    series: Sequence[str] = (),
) -> DataFrame:
    """Add ``lag_{k}h``, ``roll_{w}h`` and its count ``hours_{w}h`` to an hourly series.

    Offsets are time-based: a missing hour gives a null lag rather than an older value.
    """
    require_time_column(hourly_df, "datetime")
    require_columns(hourly_df, [column, *series])

    def build_features(window: WindowSpec) -> dict[str, Column]:
        features = {
            f"lag_{k}h": F.max(column).over(window.rangeBetween(-k, -k)) for k in lags
        }
        for size in windows:
            features[f"roll_{size}h"] = avg(column).over(window.rangeBetween(-size, -1))
            features[f"hours_{size}h"] = count(column).over(
                window.rangeBetween(-size, -1)
            )
        return features

    indexed_df = hourly_df.withColumn("_hour", epoch_hour("datetime"))
    behind = max([0, *lags, *windows])
    ahead = -min([0, *lags])
    return add_window_features_by_block(
        indexed_df, series, "_hour", build_features, behind, ahead
    ).drop("_hour")


def add_window_features_by_block(
    df: DataFrame,
    series: Sequence[str],
    order_col: str,
    build_features: WindowFeatures,
    behind: int,
    ahead: int = 0,
) -> DataFrame:
    """Add window features with bounded frames, ordered by the integer column ``order_col``.

    Each series is split into blocks that are processed independently. Rows near a boundary are
    copied into the adjacent block as context and the copies are dropped afterwards, so the result
    matches that of a single window over the whole series.
    """
    overlap = behind + ahead
    block_size = max(
        1,
        overlap,
        min(overlap * _BLOCK_TO_OVERLAP_RATIO, get_task_rows(df.sparkSession)),
    )
    return (
        assign_overlapping_blocks(df, order_col, block_size, behind, ahead)
        .withColumns(
            build_features(Window.partitionBy(*series, "_block").orderBy(order_col))
        )
        .where("NOT _lent")
        .drop("_block", "_lent")
    )


def assign_overlapping_blocks(
    df: DataFrame, order_col: str, block_size: int, behind: int, ahead: int = 0
) -> DataFrame:
    """Assign each row a ``_block``, and copy it into overlapping blocks with ``_lent`` set to true.

    A block spans ``block_size`` steps of ``order_col``. Its overlap extends ``behind`` steps before
    its start and ``ahead`` steps after its end.
    """

    def block_id_sql(offset: int) -> str:
        return f"floor((`{order_col}` + {offset}) / {block_size})"

    block_ids = expr(
        f"explode(sequence({block_id_sql(-ahead)}, {block_id_sql(behind)}))"
    )
    return df.withColumn("_block", block_ids).withColumn(
        "_lent", expr(f"_block <> {block_id_sql(0)}")
    )


def next_row_features(
    history: Column,
    column: str,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> dict[str, Column]:
    """Build the next row's lag features from ``history``, an array of values, newest first."""
    exprs = [get(history, lag - 1) for lag in lags]
    exprs += [
        try_divide(
            aggregate(F.slice(history, 1, size), lit(0.0), lambda acc, x: acc + x),
            least(array_size(history), lit(size)),
        )
        for size in windows
    ]
    return dict(zip(lag_feature_names([column], lags, windows), exprs))
