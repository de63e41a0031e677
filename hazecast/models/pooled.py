"""Pooled model for all sites: examples, time-ordered backtests, tuning and prediction intervals."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from hazecast.functions import errors
from hazecast.models.forecaster import Forecaster, ForestSettings, fit_forecaster
from hazecast.models.inspection import predict_by_depth
from hazecast.operators.features import FeatureSpec, add_label
from hazecast.operators.pooling import build_pooled_table_with_lags
from hazecast.operators.quantiles import overall_quantile
from hazecast.operators.training_table import TRAIN, TRAIN_SHARE, in_split, join_weather
from hazecast.schemas import BY_SITE
from hazecast.session import NARROW_ROWS_CONF, configured, materialize, stage_with

_BACKTEST = (
    "fold int, train_rows bigint, test_rows bigint, test_start timestamp, baseline_rmse double, "
    "rmse double, mae double"
)
_TUNING = (
    "max_depth int, min_leaf_rows int, fit_rows bigint, validation_rows bigint, "
    "baseline_rmse double, rmse double, chosen boolean"
)


@dataclass(frozen=True)
class Examples:
    """A pooled training table with labels and lag features, materialized for reuse across fits.

    Lags are computed over each site's full history. They only look backwards, so any prefix of
    the rows by position can be used for training without leakage from later rows.
    """

    rows: DataFrame
    n_rows: int
    n_train: int
    spec: FeatureSpec

    @classmethod
    def of(cls, table: DataFrame, spec: FeatureSpec = FeatureSpec()) -> "Examples":
        """Build examples from a table with ``position`` and ``split``, reusing its lag features."""
        if not set(spec.history_names) <= set(table.columns):
            table = spec.add_history(table, BY_SITE)
        rows, counts = stage_with(
            add_label(table), all=count("*"), train=count_if(in_split(TRAIN))
        )
        return cls(rows, counts["all"], counts["train"], spec)

    @classmethod
    def of_sites(
        cls,
        rows: DataFrame,
        spec: FeatureSpec = FeatureSpec(),
        sized_by: DataFrame | None = None,
    ) -> "Examples":
        """Build examples from unnumbered joined rows; see :func:`build_pooled_table_with_lags`."""
        table = add_label(build_pooled_table_with_lags(rows, spec, sized_by))
        n_rows, n_train = table.agg(count("*"), count_if(in_split(TRAIN))).first()
        return cls(table, n_rows, n_train, spec)

    @classmethod
    def of_series(cls, hourly: DataFrame, weather: DataFrame) -> "Examples":
        """Build examples by joining each site's hourly series with its weather."""
        return cls.of_sites(join_weather(hourly, weather, BY_SITE), sized_by=weather)

    @property
    def train(self) -> DataFrame:
        return self.between(0, self.n_train)

    @property
    def holdout(self) -> DataFrame:
        return self.between(self.n_train, self.n_rows)

    def between(self, after: int, up_to: int) -> DataFrame:
        return self.rows.where(col("position").between(after + 1, up_to))

    def fit(
        self, up_to: int | None = None, settings: ForestSettings = ForestSettings()
    ) -> Forecaster:
        """Fit statistics and a forest on the first ``up_to`` rows (default: the training set)."""
        train_df = self.train if up_to is None else self.between(0, up_to)
        return fit_forecaster(train_df, BY_SITE, spec=self.spec, settings=settings)


def backtest(
    examples: Examples, folds: int = 4, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run an expanding-window backtest over ``folds + 1`` consecutive periods."""
    spark = examples.rows.sparkSession
    ends = [period * examples.n_rows // (folds + 1) for period in range(folds + 2)]

    def evaluate_fold(fold: int) -> DataFrame:
        forecaster = examples.fit(ends[fold], settings)
        error = col("prediction") - col("label")
        return forecaster.predict_from_history(
            examples.between(ends[fold], ends[fold + 1])
        ).agg(
            lit(fold),
            lit(ends[fold]),
            count("*"),
            F.min("datetime"),
            errors.rmse(col("label") - forecaster.mean_label),
            errors.rmse(error),
            errors.mae(error),
        )

    valid_folds = [
        fold for fold in range(1, folds + 1) if 0 < ends[fold] < ends[fold + 1]
    ]
    empty_df = spark.createDataFrame([], _BACKTEST)
    return reduce(
        DataFrame.union, run_in_parallel(spark, evaluate_fold, valid_folds), empty_df
    )


def tune(
    examples: Examples,
    depths: Sequence[int] = (4, 7, 10),
    leaf_sizes: Sequence[int] = (1, 20),
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, Forecaster]:
    """Grid search over depth and leaf size, validating on the last 20% of the training rows.

    Returns the scores and the best model, refitted on all training rows. Ties go to the simpler
    forest. Only the deepest forest is fitted per leaf size, since truncating it gives the others.
    """
    spark = examples.rows.sparkSession
    n_fit = math.floor(TRAIN_SHARE * examples.n_train)
    search_settings = replace(
        settings, max_depth=max(depths), parallel_fits=len(leaf_sizes)
    )

    def evaluate(leaf_size: int) -> list[tuple]:
        forecaster = examples.fit(
            n_fit, replace(search_settings, min_leaf_rows=leaf_size)
        )
        return (
            predict_by_depth(
                forecaster, examples.between(n_fit, examples.n_train), depths
            )
            .groupBy("max_depth")
            .agg(
                lit(leaf_size).alias("min_leaf_rows"),
                lit(n_fit),
                count("*"),
                errors.rmse(col("label") - forecaster.mean_label),
                errors.rmse(col("label") - col("prediction")).alias("rmse"),
            )
            .collect()
        )

    scores = sorted(
        row for rows in run_in_parallel(spark, evaluate, leaf_sizes) for row in rows
    )
    best = min(
        scores, key=lambda row: (row["rmse"], row["max_depth"], -row["min_leaf_rows"])
    )
    tuned = replace(
        settings, max_depth=best["max_depth"], min_leaf_rows=best["min_leaf_rows"]
    )
    scores_df = spark.createDataFrame([(*row, row is best) for row in scores], _TUNING)
    return scores_df, examples.fit(settings=tuned)


def predict_with_bounds(
    examples: Examples,
    coverage: float = 0.9,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict the holdout with split conformal intervals (``lower_bound``, ``upper_bound``).

    The last 20% of the training rows is reserved as the calibration set. Errors grow with the
    pollution level, so residuals are normalized by the magnitude of the prediction.
    """
    n_fit = math.floor(TRAIN_SHARE * examples.n_train)
    forecaster = examples.fit(n_fit, settings)
    prediction = col("prediction")
    # The added constant stops the interval from collapsing for predictions near zero.
    scale = F.abs(prediction) + (abs(forecaster.mean_label) or 1.0) / 2

    calibration_df = forecaster.predict_from_history(
        examples.between(n_fit, examples.n_train)
    )
    residuals = calibration_df.select(
        (F.abs(col("label") - prediction) / scale).alias("miss")
    )
    margin = scale * overall_quantile(materialize(residuals), "miss", coverage)
    return forecaster.predict_from_history(examples.holdout).withColumns(
        {"lower_bound": prediction - margin, "upper_bound": prediction + margin}
    )


def run_in_parallel(
    spark: SparkSession, work: Callable, items: Iterable, threads: int = 4
) -> list:
    """Submit the Spark jobs of independent fits concurrently, as MLlib's tuners do."""
    # Set the config around the whole pool, or concurrent fits would race to set and restore it.
    with configured(spark, NARROW_ROWS_CONF), ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
