"""Distributed row numbers and running totals that don't require a series to fit in one task.

A window partitioned by series sends each series to a single task. Here the rows are instead
range-partitioned by series and sort order, so a long series spans many tasks. Each segment (the
part of a series in one partition) is then offset by the total of the preceding segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from hazecast.operators.lookup import Lookup
from hazecast.session import stage


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    series: Sequence[str] = (),
    position: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Number each series' rows from 1, sorted by ``order_by`` ascending with nulls first.

    Tied rows get consecutive numbers. ``total`` names an optional column for the row count of the
    series. The numbering is materialized once, so it is stable across later actions.
    """
    # Within a partition, the generated IDs are consecutive.
    sorted_df = stage(
        _repartition_by_range(df, order_by, series)
        .sortWithinPartitions(*series, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    segments_df = sorted_df.groupBy(*series, "_range").agg(
        count("*").alias("_amount"), F.min("_id").alias("_first_id")
    )
    with_offsets_df = (
        _add_series_offsets(sorted_df, segments_df, series)
        if series
        else _shift(sorted_df, segments_df)
    )
    return with_offsets_df.select(
        *[name for name in df.columns if name not in (position, total)],
        expr("_id + _shift").alias(position),
        *([col("_total").alias(total)] if total else []),
    )


def _add_series_offsets(
    sorted_df: DataFrame, segments_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Add ``_shift``, the offset from row ID to row number, and ``_total``, the series length."""
    offsets_df = segments_df.select(
        *series,
        "_range",
        (_preceding_partitions_sum(series) - col("_first_id") + 1).alias("_shift"),
        F.sum("_amount").over(Window.partitionBy(*series)).alias("_total"),
    )
    return Lookup.of(offsets_df, [*series, "_range"]).attach(sorted_df)


def _shift(sorted_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Like :func:`_add_series_offsets`, for a single series with one segment per partition."""
    offsets, total = {}, 0
    for partition_id, n_rows, first_id in sorted(segments_df.collect()):
        offsets[partition_id] = total - first_id + 1
        total += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        "*", f"array({offsets_sql})[_range] AS _shift", f"{total}L AS _total"
    )


def max_series_length(df: DataFrame, series: Sequence[str]) -> int:
    """Return the number of rows in the longest series."""
    return df.groupBy(*series).count().agg(F.max("count")).first()[0] or 0


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    series: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of the non-null column ``value_col``."""
    partitioned_df = stage(
        _repartition_by_range(df, order_by, series).withColumn(
            "_range", spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*series, "_range")
        .agg(F.sum(value_col).alias("_amount"))
        .select(*series, "_range", _preceding_partitions_sum(series).alias("_shift"))
    )
    segment_window = (
        Window.partitionBy(*series, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Lookup.of(offsets_df, [*series, "_range"])
        .attach(partitioned_df)
        .withColumn(output_col, col("_shift") + F.sum(value_col).over(segment_window))
        .drop("_range", "_shift")
    )


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], series: Sequence[str]
) -> DataFrame:
    # Use the input partition ID as the last key so that large runs of identical rows can be split.
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*series, *order_by, "_origin")
        .drop("_origin")
    )


def _preceding_partitions_sum(series: Sequence[str]) -> Column:
    """Sum ``_amount`` over a series' preceding segments, given one row per range partition."""
    window = (
        Window.partitionBy(*series)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - col("_amount")
