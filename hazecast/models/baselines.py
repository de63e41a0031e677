"""Baseline forecasts for benchmarking the forest model."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, max_by, sqrt, when

from hazecast.functions.errors import error_metrics
from hazecast.functions.numbers import NEGLIGIBLE_VARIANCE
from hazecast.operators.diagnostics import compute_covariances
from hazecast.operators.lags import assign_overlapping_blocks, lag_feature_names
from hazecast.operators.ordering import number_rows
from hazecast.operators.training_table import HOLDOUT, TRAIN, TRAIN_SHARE
from hazecast.operators.trimming import filter_not_null
from hazecast.schemas import BY_SITE, TARGET
from hazecast.session import get_task_rows

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))

# A weight this small is near double-precision underflow, so it can't change a sum.
_MIN_DECAY = 1e-300
# Errors within this tolerance are tied, so that rounding error doesn't affect weight selection.
_TIE_TOLERANCE = 1e-9
_COEFFICIENTS_SCHEMA = "term string, coefficient double, n_rows bigint"


def naive_errors(
    lagged_df: DataFrame, column: str = TARGET, series_keys: Sequence[str] = BY_SITE
) -> DataFrame:
    """Compute per-series error metrics using each lag feature of ``column`` as a naive forecast."""
    lag_columns = lag_feature_names([column])
    forecasts = [
        col(name).alias(name.removeprefix(f"{column}_")) for name in lag_columns
    ]
    unpivoted_df = lagged_df.unpivot(
        [*series_keys, column], forecasts, "baseline", "prediction"
    )
    return (
        filter_not_null(unpivoted_df, "prediction")
        .groupBy(*series_keys, "baseline")
        .agg(count("*").alias("n_rows"), *error_metrics(label=column))
    )


def fit_smoothing(
    df: DataFrame,
    column: str = TARGET,
    series_keys: Sequence[str] = BY_SITE,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    min_rows: int = 5,
) -> DataFrame:
    """Select each series' exponential smoothing weight by training RMSE.

    Returns ``n_rows``, ``alpha``, ``train_rmse``, ``holdout_rmse`` and ``next_forecast``. Ties
    are broken by the smallest weight.

    The influence of the initial value decays geometrically. A long series is therefore split into
    overlapping blocks, each with enough warm-up rows that initialization has no numerical effect.
    """
    if not all(0 < weight <= 1 for weight in weights):
        raise ValueError(
            f"smoothing weights must be above 0 and at most 1, got {list(weights)}"
        )
    decay = max(1 - min(weights), _MIN_DECAY)
    warmup_rows = math.ceil(math.log(_MIN_DECAY, decay))
    block_size = max(warmup_rows, get_task_rows(df.sparkSession))

    values_df = df.select(*series_keys, "datetime", col(column).alias("value"))
    numbered_df = number_rows(values_df, ["datetime"], series_keys, total="n_rows")
    n_rows = col("n_rows")
    n_train = floor(col("n_rows") * TRAIN_SHARE)
    is_scored = ~col("_lent")
    is_train = col("position") <= n_train
    keys = [*series_keys, "n_rows", "_block"]
    blocks_df = assign_overlapping_blocks(
        numbered_df.where(n_rows >= min_rows), "position", block_size, warmup_rows
    ).select(
        *keys,
        "position",
        "value",
        (is_scored & is_train).alias(TRAIN),
        (is_scored & ~is_train).alias(HOLDOUT),
    )
    metrics_df = (
        _smooth_blocks(blocks_df, keys, [float(weight) for weight in weights])
        .groupBy(*series_keys, "n_rows", "alpha")
        .agg(
            sqrt(F.sum(TRAIN) / (n_train - 1)).alias("train_rmse"),
            sqrt(F.sum(HOLDOUT) / (n_rows - n_train)).alias("holdout_rmse"),
            max_by("forecast", "_block").alias("next_forecast"),
        )
    )
    series_window = Window.partitionBy(*series_keys)
    is_best = (
        col("train_rmse") <= F.min("train_rmse").over(series_window) + _TIE_TOLERANCE
    )
    return (
        metrics_df.withColumn("candidate", when(is_best, col("alpha")))
        .withColumn("chosen", F.min("candidate").over(series_window))
        .where("alpha = chosen")
        .drop("candidate", "chosen")
    )


def _smooth_blocks(
    blocks_df: DataFrame, keys: list[str], weights: list[float]
) -> DataFrame:
    """Return the next ``forecast`` and each split's squared error sum per block and ``alpha``."""

    def compute_levels(values: np.ndarray) -> np.ndarray:
        """Smooth the series for each weight with a prefix scan that doubles the lag each step."""
        alphas = np.array(weights)[:, None]
        smoothed = alphas * (values - values[0])
        for lag in 2 ** np.arange(len(values).bit_length()):
            smoothed[:, lag:] += (1 - alphas) ** lag * smoothed[:, :-lag]
        return smoothed + values[0]

    def smooth_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        values = block["value"].to_numpy()
        forecasts = compute_levels(values)
        squared_errors = (values[1:] - forecasts[:, :-1]) ** 2
        sse = {
            split: squared_errors @ block[split].to_numpy()[1:]
            for split in (TRAIN, HOLDOUT)
        }
        key_columns = {key: pa.repeat(block[key][0], len(weights)) for key in keys}
        return pa.table(
            {**key_columns, "alpha": weights, "forecast": forecasts[:, -1], **sse}
        )

    result_fields = f"alpha double, forecast double, {TRAIN} double, {HOLDOUT} double"
    schema = f"{blocks_df.select(*keys).schema.toNullable().toDDL()}, {result_fields}"
    return blocks_df.groupBy(*keys).applyInArrow(smooth_block, schema)


def fit_ridge(
    df: DataFrame, features: Sequence[str], penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``features``, skipping rows where any is null.

    It minimizes the mean squared error plus ``penalty`` times the sum of the squared weights, and
    returns a ``coefficient`` for each feature and the unpenalized ``intercept``. The executors
    aggregate the rows into a covariance matrix, whose size depends only on the number of features.
    """
    columns = [*features, "label"]
    moments = compute_covariances(filter_not_null(df, *columns), columns).collect()
    n_rows = moments[0]["n_rows"] if moments else 0
    if n_rows == 0:
        return df.sparkSession.createDataFrame([], _COEFFICIENTS_SCHEMA)

    means = np.zeros(len(columns))
    cov = np.zeros((len(columns), len(columns)))
    for moment in moments:
        a = columns.index(moment["column_a"])
        b = columns.index(moment["column_b"])
        means[a] = moment["mean_a"]
        cov[a, b] = cov[b, a] = moment["covariance"]
    weights = np.linalg.solve(
        cov[:-1, :-1] + penalty * np.eye(len(features)), cov[:-1, -1]
    )
    weights[cov.diagonal()[:-1] < NEGLIGIBLE_VARIANCE] = 0.0
    terms = [*zip(features, weights), ("intercept", means[-1] - weights @ means[:-1])]
    return df.sparkSession.createDataFrame(
        [(term, float(value), n_rows) for term, value in terms], _COEFFICIENTS_SCHEMA
    )
