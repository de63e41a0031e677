"""``pyspark.ml`` stages wrapping the feature operators, so saved models build their features."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, transform

from hazecast.models.grids import Grid, fit_grids
from hazecast.operators.features import (
    add_cyclical_features,
    add_label,
    get_tie_break_columns,
)
from hazecast.operators.lags import LAGS, WINDOWS, add_lag_features
from hazecast.operators.scaling import (
    fit_statistics,
    standardize,
    collect_statistics_by_measure,
)
from hazecast.schemas import require_columns
from hazecast.session import NARROW_ROWS_CONF, configured


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that store all state in params, passed as keyword arguments."""

    _defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**params)


class SelectColumns(_Stage, Transformer):
    """Select ``inputCols`` in order, raising an error if any is missing."""

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        return df.select(*self.getInputCols())


class CopyLabel(_Stage, Transformer):
    """Copy the single input column to ``label``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return add_label(df, *self.getInputCols())


class LagFeatures(_Stage, Transformer):
    """See :func:`~hazecast.operators.lags.add_lag_features`."""

    lags = _param(
        "lags", "distances in rows; negative ones look ahead", TypeConverters.toListInt
    )
    windows = _param(
        "windows", "lengths in rows of the trailing means", TypeConverters.toListInt
    )
    seriesCols = _param(
        "seriesCols", "columns that tell series apart", TypeConverters.toListString
    )
    _defaults = {"lags": list(LAGS), "windows": list(WINDOWS), "seriesCols": []}

    def _transform(self, df: DataFrame) -> DataFrame:
        params = (self.inputCols, self.lags, self.windows, self.seriesCols)
        param_values = [self.getOrDefault(param) for param in params]
        return add_lag_features(df, *param_values, tie_breaks=get_tie_break_columns(df))


class CyclicalFeatures(_Stage, Transformer):
    """See :func:`~hazecast.operators.features.add_cyclical_features`."""

    periods = _param(
        "periods", "the full turn of each input column", TypeConverters.toListFloat
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return add_cyclical_features(
            df, self.getInputCols(), self.getOrDefault(self.periods)
        )


class MedianScaler(_Stage, Estimator):
    """Fit a model that imputes ``inputCols`` with exact medians and standardizes them in place."""

    def _fit(self, df: DataFrame) -> "MedianScalerModel":
        statistics = collect_statistics_by_measure(
            fit_statistics(df, self.getInputCols())
        )
        return MedianScalerModel(inputCols=self.getInputCols(), statistics=statistics)


class MedianScalerModel(_Stage, Model):
    statistics = _param(
        "statistics", "counts, median, mean and scale of each input column"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return standardize(df, self.getOrDefault(self.statistics))


class FeatureGrid(_Stage, Estimator):
    """Fit a model that bins ``inputCols`` into the ``features`` vector of a tree model.

    MLlib trees don't support missing values and split only at quantiles, which puts the top few
    percent of a feature (the pollution spikes) into one bin. Each feature is therefore replaced
    by its bin in a :class:`Grid`, so the trees can split between any two bins.
    """

    points = _param(
        "points", "the size of each input column's grid", TypeConverters.toListInt
    )

    def _fit(self, df: DataFrame) -> "FeatureGridModel":
        columns = self.getInputCols()
        require_columns(df, [*columns, "label"])
        grid_sizes = dict(zip(columns, self.getOrDefault(self.points), strict=True))
        with configured(df.sparkSession, NARROW_ROWS_CONF):
            summary_rows = fit_grids(df, grid_sizes | {"label": 1}).collect()
        summaries = {row["measure"]: row for row in summary_rows}
        if "label" not in summaries:
            raise ValueError("the training set is empty")
        grids = {
            name: Grid(row["edges"], row["median"]) for name, row in summaries.items()
        }
        return FeatureGridModel(
            inputCols=columns,
            grids=[grids.get(name, Grid()) for name in columns],
            meanLabel=summaries["label"]["mean"],
            trainRows=summaries["label"]["n_values"],
        )


class FeatureGridModel(_Stage, Model):
    grids = _param("grids", "the edges and the median of each input column's grid")
    meanLabel = _param("meanLabel", "the mean label of the training rows")
    trainRows = _param("trainRows", "the number of training rows")

    @property
    def mean_label(self) -> float:
        return self.getOrDefault(self.meanLabel)

    @property
    def n_rows(self) -> int:
        return self.getOrDefault(self.trainRows)

    def by_column(self) -> dict[str, Grid]:
        grids = self.getOrDefault(self.grids)
        return {name: Grid(*grid) for name, grid in zip(self.getInputCols(), grids)}

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        binned_features = [grid.cell(name) for name, grid in self.by_column().items()]
        # Whole-stage codegen would fuse the comparisons into a method too large to JIT-compile.
        # Next to a ``transform``, each feature gets its own method; inside one, it is interpreted.
        binned_features[-1] = transform(array(binned_features[-1]), lambda x: x)[0]
        return df.withColumn("features", array_to_vector(array(*binned_features)))
