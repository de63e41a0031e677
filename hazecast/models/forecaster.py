"""Random forest forecaster: feature stages and an MLlib forest as one persistable model."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, var_pop

from hazecast.functions import errors
from hazecast.functions.numbers import is_finite
from hazecast.models.grids import Grid
from hazecast.models.large_forest import MAX_DEPTH, grow_forest
from hazecast.models.leaf_masks import add_prediction
from hazecast.models.stages import (
    CopyLabel,
    CyclicalFeatures,
    FeatureGrid,
    FeatureGridModel,
    LagFeatures,
    MedianScaler,
    MedianScalerModel,
)
from hazecast.operators.features import FeatureSpec, get_tie_break_columns
from hazecast.operators.training_table import HOLDOUT, TRAIN, in_split
from hazecast.schemas import TARGET, require_columns
from hazecast.session import get_cached_fit_rows, materialize
from hazecast.sources import storage, versions

_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 250_000
_DEFAULT_TASKS = 8
# Enough for a full level of the default forest. Deeper levels take more passes, not more memory.
_HISTOGRAM_MEGABYTES = 40


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped squared-error trees that try every feature at every split.

    Pollution history carries most of the signal, so those features get ``history_bins`` bins and
    all others get ``other_bins``. Every training task shuffles a histogram of all bins per tree
    node, so on small tables the default task count is divided by ``parallel_fits``, the number of
    concurrent fits.
    """

    trees: int = 100
    seed: int = 42
    max_depth: int = 6
    min_leaf_rows: int = 1
    history_bins: int = 48
    other_bins: int = 14
    parallel_fits: int = 1

    def grid_sizes(
        self, features: Sequence[str], history_cols: Collection[str]
    ) -> dict[str, int]:
        sizes = [
            self.history_bins if col in history_cols else self.other_bins
            for col in features
        ]
        return dict(zip(features, sizes))

    def grid(
        self, features: Sequence[str], history_cols: Collection[str]
    ) -> FeatureGrid:
        """Build the stage that bins ``features`` into the forest's input vector."""
        sizes = list(self.grid_sizes(features, history_cols).values())
        return FeatureGrid(inputCols=features, points=sizes)

    def fit(
        self,
        df: DataFrame,
        n_rows: int,
        key_cols: Sequence[str],
        grids: Mapping[str, Grid] | None = None,
    ) -> RandomForestRegressionModel:
        """Fit a forest on the ``features`` and ``label`` columns of all ``n_rows`` rows.

        MLlib draws bootstrap samples per partition. Partitioning and sort order therefore depend
        only on the row count and ``key_cols``, which makes a seeded fit reproducible on any
        cluster.

        MLlib also caches a weight and a node ID per row and tree, and slows down sharply once they
        exceed memory. Larger tables use :func:`grow_forest`, which evaluates the same candidate
        splits on all rows without a cache and draws its own bootstrap samples. Passing the
        ``grids`` of the source columns of ``features`` lets it read the input faster.
        """
        if (
            n_rows > get_cached_fit_rows(df.sparkSession)
            and 0 < self.max_depth <= MAX_DEPTH
        ):
            return grow_forest(df, n_rows, key_cols, self._regressor(), grids)
        min_partitions = min(
            _DEFAULT_TASKS / self.parallel_fits, n_rows / _MIN_ROWS_PER_TASK
        )
        n_partitions = math.ceil(max(min_partitions, n_rows / _MAX_ROWS_PER_TASK))
        partitioned_df = (
            df.select(*key_cols, "label", "features")
            .repartition(n_partitions, *key_cols)
            .sortWithinPartitions(*key_cols)
        )
        return self._regressor().fit(
            materialize(partitioned_df.select("label", "features"))
        )

    def _regressor(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees,
            seed=self.seed,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=max(self.history_bins, self.other_bins),
            bootstrap=True,
            subsamplingRate=1.0,
            impurity="variance",
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            maxMemoryInMB=_HISTOGRAM_MEGABYTES,
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted model that predicts one step ahead from the raw rows of a training table."""

    history: LagFeatures
    label: CopyLabel
    cyclical: CyclicalFeatures
    scaler: MedianScalerModel
    grid: FeatureGridModel
    forest: RandomForestRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        version_dir = versions.current(
            spark, storage.qualify(spark, path, "model location")
        )
        return cls(*PipelineModel.load(version_dir).stages)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save a ``PipelineModel`` to ``path``, replacing any existing one, and return the path."""
        return versions.export(spark, path, self.pipeline.save)

    @property
    def pipeline(self) -> PipelineModel:
        stages = [
            self.history,
            self.label,
            self.cyclical,
            self.scaler,
            self.grid,
            self.forest,
        ]
        return PipelineModel(stages)

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(
            history=self.history.getInputCols(),
            lags=self.history.getOrDefault("lags"),
            windows=self.history.getOrDefault("windows"),
            cyclical=self.cyclical.getInputCols(),
            periods=self.cyclical.getOrDefault("periods"),
            scaled=self.scaler.getInputCols(),
        )

    @property
    def target(self) -> str:
        return self.label.getInputCols()[0]

    @property
    def mean_label(self) -> float:
        return self.grid.mean_label

    def predict(
        self,
        df: DataFrame,
        series_cols: Sequence[str] | None = None,
        position: str | None = None,
    ) -> DataFrame:
        """Add features, ``label`` and ``prediction`` to raw rows, computing lags from ``df`` only.

        ``series_cols`` identifies each series and defaults to the columns used in training.
        ``position`` optionally names an existing column of consecutive row numbers per series.
        """
        spec = self.spec
        require_columns(df, ["datetime", self.target, *spec.inputs])
        series_cols = (
            self.history.getOrDefault("seriesCols")
            if series_cols is None
            else series_cols
        )
        lagged_df = spec.add_history(df, series_cols, position)
        return self.predict_from_history(self.label.transform(lagged_df))

    def predict_from_history(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame that already has lag features."""
        scaled_df = self.scaler.transform(self.cyclical.transform(df))
        return add_prediction(scaled_df, self.grid, self.forest)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the forest's ``features`` vector to a DataFrame that already has lag features."""
        return PipelineModel([self.cyclical, self.scaler, self.grid]).transform(df)

    def evaluate(self, predictions_df: DataFrame) -> DataFrame:
        """Return one row of error metrics, including the RMSE of a mean training label baseline."""
        return predictions_df.where(is_finite("label")).agg(
            count("*").alias("n_rows"),
            var_pop("label").alias("label_variance"),
            errors.rmse(F.col("label") - self.mean_label).alias("baseline_rmse"),
            *errors.error_metrics(),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance: its share of the total squared-error reduction."""
        importances = self.forest.featureImportances.toArray().tolist()
        rows = [
            (i, *entry) for i, entry in enumerate(zip(self.spec.names, importances))
        ]
        return spark.createDataFrame(
            rows, "position int, feature string, importance double"
        )


def fit_forecaster(
    train_df: DataFrame,
    series_cols: Sequence[str] = (),
    target_col: str = TARGET,
    spec: FeatureSpec = FeatureSpec(),
    settings: ForestSettings = ForestSettings(),
) -> Forecaster:
    """Fit a forecaster on training rows that already have lag features from ``spec.add_history``.

    Lag features use only past rows and have no fitted state, so they can be reused across fits.
    """
    require_columns(
        train_df, [target_col, *spec.history_names, *spec.cyclical, *spec.scaled]
    )
    labeled_df = train_df.where(is_finite(target_col))
    stages = [
        CopyLabel(inputCols=[target_col]),
        CyclicalFeatures(inputCols=spec.cyclical, periods=spec.periods),
        MedianScaler(inputCols=spec.scaled),
        settings.grid(spec.names, spec.history_names),
    ]
    featurizer = Pipeline(stages=stages).fit(labeled_df)
    key_cols = [*series_cols, "datetime", *get_tie_break_columns(labeled_df)]
    grid = featurizer.stages[-1]
    forest = settings.fit(
        featurizer.transform(labeled_df), grid.n_rows, key_cols, grid.by_column()
    )
    lag_stage = LagFeatures(
        inputCols=spec.history,
        lags=spec.lags,
        windows=spec.windows,
        seriesCols=series_cols,
    )
    return Forecaster(lag_stage, *featurizer.stages, forest)


def train_on_table(
    df: DataFrame,
    target_col: str = TARGET,
    spec: FeatureSpec = FeatureSpec(),
    settings: ForestSettings = ForestSettings(),
) -> tuple[Forecaster, DataFrame]:
    """Fit on a single series' training table, and return the model and the raw holdout rows."""
    train_df = spec.add_history(df.where(in_split(TRAIN)), position="position")
    return fit_forecaster(train_df, (), target_col, spec, settings), df.where(
        in_split(HOLDOUT)
    )
