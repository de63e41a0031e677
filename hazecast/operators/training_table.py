"""Join an hourly series to weather and split it chronologically into train and holdout sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, floor, lit, row_number, when

from hazecast.functions.clock import calendar_fields
from hazecast.functions.numbers import finite_columns
from hazecast.operators.lookup import Lookup
from hazecast.operators.ordering import number_rows
from hazecast.operators.trimming import filter_not_null
from hazecast.schemas import MEASURES, require_columns, require_time_column

TRAIN_SHARE = 0.8
TRAIN = "train"
HOLDOUT = "holdout"


def in_split(split: str) -> Column:
    return col("split") == split


def join_weather(
    hourly: DataFrame,
    weather: DataFrame,
    series: Sequence[str] = (),
    repeats: bool = True,
) -> DataFrame:
    """Inner-join on the series keys and the exact ``datetime``, and add the calendar fields.

    Off-hour and null timestamps never match. An hour reported k times yields k rows, spread over
    many tasks if k is large. Non-key columns present on both sides get the suffixes ``_x`` and
    ``_y``. If the weather has no duplicate keys, ``repeats=False`` skips collecting size statistics.
    """
    join_keys = [*series, "datetime"]
    for df in (hourly, weather):
        require_time_column(df, "datetime")
        require_columns(df, series)
    overlapping_cols = set(hourly.columns) & set(weather.columns) - set(join_keys)
    hourly = hourly.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    weather = (
        filter_not_null(weather, *join_keys)
        .withColumns(finite_columns(get_measure_columns(weather)))
        .withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols})
    )
    columns = dict.fromkeys([*join_keys, *hourly.columns, *weather.columns])
    joined = (
        Lookup.of(hourly, join_keys).attach(weather)
        if repeats
        else hourly.join(weather, join_keys)
    )
    return joined.select(*columns).withColumns(calendar_fields())


def split_chronologically(
    rows: DataFrame,
    series: Sequence[str] = (),
    tie_breaks: Sequence[str] = (),
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Add each row's chronological ``position`` within its series, and its ``split``.

    Of n rows, the first ``floor(train_share * n)`` are the training set and the rest the holdout.
    Ties are ordered by ``tie_breaks``, then the weather measures, so the split is deterministic.
    """
    order_cols = ["datetime", *tie_breaks, *get_measure_columns(rows)]
    numbered = number_rows(rows, order_cols, series, total="_length")
    return numbered.withColumn(
        "split", _split_column(col("_length"), train_share)
    ).drop("_length")


def split_short_series(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Split like :func:`split_chronologically`, keeping each series in one task. It must fit."""
    series_window = Window.partitionBy(*series)
    position = (
        row_number()
        .over(series_window.orderBy("datetime", *get_measure_columns(rows)))
        .cast("bigint")
    )
    split = _split_column(count("*").over(series_window), TRAIN_SHARE)
    return rows.withColumn("position", position).withColumn("split", split)


def add_split(numbered: DataFrame, n_rows: int) -> DataFrame:
    """Add ``split`` to ``n_rows`` rows that already have a global chronological ``position``."""
    return numbered.withColumn("split", _split_column(lit(n_rows), TRAIN_SHARE))


def _split_column(length: Column, train_share: float) -> Column:
    return when(col("position") <= floor(length * train_share), TRAIN).otherwise(
        HOLDOUT
    )


def build_training_table(
    hourly: DataFrame, weather: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Join to weather, then number and split each series independently."""
    return split_chronologically(join_weather(hourly, weather, series), series)


def build_pooled_training_table(
    hourly: DataFrame, weather: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Join to weather, then number and split all series together for a pooled model."""
    return split_chronologically(
        join_weather(hourly, weather, series), tie_breaks=series
    )


def get_measure_columns(rows: DataFrame) -> list[str]:
    """Return the weather measures present in ``rows``, in tie-breaking order."""
    return [measure for measure in MEASURES if measure in rows.columns]
