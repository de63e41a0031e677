"""Statistics for feature selection and drift detection."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    covar_pop,
    expr,
    get,
    inline,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from hazecast.functions.clock import epoch_hour
from hazecast.functions.numbers import round_mean, finite, pearson
from hazecast.operators.lags import add_window_features_by_block
from hazecast.operators.ordering import add_running_total
from hazecast.operators.scaling import unpivot_measures
from hazecast.operators.training_table import HOLDOUT, TRAIN, in_split
from hazecast.schemas import BY_SITE, TARGET, require_columns
from hazecast.session import materialize


def compute_covariances(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute population moments for each pair of ``columns``, using pairwise-complete rows.

    Returns ``column_a`` <= ``column_b``, ``n_rows``, ``mean_a``, ``mean_b``, ``variance_a``,
    ``variance_b`` and ``covariance``. Each task reduces its rows with four matrix products, where
    SQL would evaluate hundreds of aggregates per row.
    """
    require_columns(df, columns)
    names = sorted(columns)
    values_df = df.select(*[finite(name).cast("double").alias(name) for name in names])
    # Center on the column means before summing products to avoid catastrophic cancellation.
    means = np.array(
        values_df.agg(*[zeroifnull(avg(name)) for name in names]).first(), float
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(names), len(names)))
        for batch in batches:
            x = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            valid_mask = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x - means[:, None])
            sums += [
                valid_mask @ valid_mask.T,
                x @ valid_mask.T,
                (x * x) @ valid_mask.T,
                x @ x.T,
            ]
        count, total, squares, products = sums
        a, b = np.triu_indices(len(names))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": count[a, b],
                "x": total[a, b],
                "y": total[b, a],
                "xx": squares[a, b],
                "yy": squares[b, a],
                "xy": products[a, b],
            }
        )

    def mean(name: str) -> Column:
        return try_divide(F.sum(name), F.sum("n"))

    def get_by_index(values: Sequence, index_col: str) -> Column:
        return get(lit(list(values)), col(index_col).cast("int"))

    schema = (
        "a long, b long, n double, x double, y double, xx double, yy double, xy double"
    )
    return (
        values_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("a", "b")
        .agg(
            get_by_index(names, "a").alias("column_a"),
            get_by_index(names, "b").alias("column_b"),
            F.sum("n").cast("long").alias("n_rows"),
            (get_by_index(means.tolist(), "a") + mean("x")).alias("mean_a"),
            (get_by_index(means.tolist(), "b") + mean("y")).alias("mean_b"),
            (mean("xx") - mean("x") * mean("x")).alias("variance_a"),
            (mean("yy") - mean("y") * mean("y")).alias("variance_b"),
            (mean("xy") - mean("x") * mean("y")).alias("covariance"),
        )
        .drop("a", "b")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per pair of distinct ``columns``; null if one is constant."""
    correlation = pearson(col("covariance"), col("variance_a"), col("variance_b"))
    return (
        compute_covariances(df, columns)
        .where(col("column_a") != col("column_b"))
        .select("column_a", "column_b", "n_rows", correlation.alias("correlation"))
    )


def compute_autocorrelations(
    hourly_df: DataFrame,
    column: str = TARGET,
    series: Sequence[str] = BY_SITE,
    max_lag: int = 48,
) -> DataFrame:
    """Compute each hourly series' autocorrelation at lags of 1 to ``max_lag`` clock hours."""
    point = struct(col("hour").alias("earlier_hour"), col("later").alias("earlier"))
    history_df = add_window_features_by_block(
        hourly_df.select(
            *series, epoch_hour("datetime").alias("hour"), col(column).alias("later")
        ),
        series,
        "hour",
        lambda window: {
            "past": collect_list(point).over(window.rangeBetween(-max_lag, -1))
        },
        behind=max_lag,
    )
    correlation = pearson(
        covar_pop("later", "earlier"), var_pop("later"), var_pop("earlier")
    )
    return (
        history_df.select(*series, "hour", "later", inline("past"))
        .groupBy(
            *series, (col("hour") - col("earlier_hour")).cast("int").alias("lag_hours")
        )
        .agg(F.count("*").alias("n_pairs"), correlation.alias("correlation"))
    )


def compute_split_drift(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compare each measure's training and holdout distributions.

    Returns their counts and means, and the exact two-sample Kolmogorov-Smirnov statistic as
    ``distance``: the maximum absolute difference of the empirical CDFs, found with a running total.
    """

    def summarize_measure(measure: str) -> Column:
        train, holdout = (
            when(in_split(split), finite(measure)) for split in (TRAIN, HOLDOUT)
        )
        return struct(
            lit(measure).alias("measure"),
            F.count(train).alias("n_train"),
            F.count(holdout).alias("n_holdout"),
            avg(train).alias("train_mean"),
            avg(holdout).alias("holdout_mean"),
        )

    # One row per measure, regardless of input size.
    summary_df = materialize(
        df.agg(array(*map(summarize_measure, measures)).alias("all")).select(
            inline("all")
        )
    )
    # The epsilon breaks rounding ties for means exactly halfway between two six-decimal values.
    cdf_steps_df = (
        unpivot_measures(df, measures, ["split"])
        .groupBy("measure", round_mean(col("value") + 1e-9).alias("value"))
        .agg(*[count_if(in_split(split)).alias(split) for split in (TRAIN, HOLDOUT)])
        .join(broadcast(summary_df.where("n_train > 0 and n_holdout > 0")), "measure")
        .select(
            "measure",
            "value",
            expr("train / n_train - holdout / n_holdout").alias("step"),
        )
    )
    distances_df = (
        add_running_total(cdf_steps_df, "step", ["value"], ["measure"], "lead")
        .groupBy("measure")
        .agg(least(F.max(F.abs("lead")), lit(1.0)).alias("distance"))
    )
    return summary_df.join(distances_df, "measure", "left")
