"""Model features: recent pollution, cyclical time and wind encodings, and standardized weather."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, cos, count, sin

from hazecast.functions.numbers import circle_angle
from hazecast.operators.lags import (
    LAGS,
    WINDOWS,
    add_lag_features,
    lag_feature_names,
    make_row_window_features,
)
from hazecast.operators.lookup import Lookup
from hazecast.operators.scaling import (
    fit_statistics,
    standardize_by_series,
    standardize_short_series,
)
from hazecast.operators.training_table import (
    TRAIN,
    in_split,
    get_measure_columns,
    split_chronologically,
    split_short_series,
)
from hazecast.schemas import CALENDAR_FIELDS, LINEAR_MEASURES, TARGET, require_columns
from hazecast.session import get_task_rows

CYCLICAL_COLUMNS = (*CALENDAR_FIELDS, "winddir")
PERIODS = (24, 7, 12, 360)


def cyclical_feature_names(columns: Sequence[str]) -> list[str]:
    return [f"{column}_{suffix}" for column in columns for suffix in ("sin", "cos")]


def add_cyclical_features(
    df: DataFrame,
    columns: Sequence[str] = CYCLICAL_COLUMNS,
    periods: Sequence[float] = PERIODS,
) -> DataFrame:
    """Add ``{column}_sin`` and ``{column}_cos`` encodings, so that 23:00 is adjacent to 00:00."""
    if len(columns) != len(periods):
        raise ValueError(
            f"got {len(columns)} cyclical column(s) but {len(periods)} period(s)"
        )
    require_columns(df, columns)
    angles = map(circle_angle, columns, periods)
    encoded = [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]
    return df.withColumns(dict(zip(cyclical_feature_names(columns), encoded)))


def add_label(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Copy the target to ``label`` so it is unaffected by later scaling of the target column."""
    require_columns(df, [target])
    return df.withColumn("label", col(target).cast("double"))


def get_tie_break_columns(df: DataFrame) -> list[str]:
    """Return tie-breakers within a series and hour: ``position`` if present, else the measures."""
    return ["position"] if "position" in df.columns else get_measure_columns(df)


@dataclass(frozen=True)
class FeatureSpec:
    """Maps input columns to features. The defaults produce the forecaster's 16 features."""

    history: Sequence[str] = (TARGET,)
    lags: Sequence[int] = LAGS
    windows: Sequence[int] = WINDOWS
    cyclical: Sequence[str] = CYCLICAL_COLUMNS
    periods: Sequence[float] = PERIODS
    scaled: Sequence[str] = LINEAR_MEASURES

    @property
    def inputs(self) -> list[str]:
        """The columns that the features are built from."""
        return [*self.history, *self.cyclical, *self.scaled]

    @property
    def history_names(self) -> list[str]:
        return lag_feature_names(self.history, self.lags, self.windows)

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [
            *self.history_names,
            *cyclical_feature_names(self.cyclical),
            *self.scaled,
        ]

    @property
    def memory(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max([0, *self.lags, *self.windows])

    def add_history(
        self, df: DataFrame, series: Sequence[str] = (), position: str | None = None
    ) -> DataFrame:
        """Add the lag and rolling features using :func:`add_lag_features`."""
        return add_lag_features(
            df,
            self.history,
            self.lags,
            self.windows,
            series,
            tie_breaks=get_tie_break_columns(df),
            position=position,
        )

    def add_cyclical(self, df: DataFrame) -> DataFrame:
        return add_cyclical_features(df, self.cyclical, self.periods)


def build_features_by_series(
    df: DataFrame, series: Sequence[str] = (), spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add the label and features to a training table, treating each series independently.

    Each series is scaled using its own training rows, and its holdout starts without history.
    """
    require_columns(df, ["position", "split", *series, *spec.inputs])
    statistics = fit_statistics(df.where(in_split(TRAIN)), spec.scaled, series)
    features_df = spec.add_cyclical(
        spec.add_history(add_label(df), [*series, "split"], "position")
    )
    return standardize_by_series(features_df, statistics, spec.scaled, series)


def split_and_build_features(
    df: DataFrame, series: Sequence[str], spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Number and split series already joined to weather, and apply :func:`build_features_by_series`.

    Rows are counted per series first. A series that fits in one task is numbered, lagged and scaled
    there, with a single shuffle and no materialization. Only longer series are split into range
    partitions and blocks.
    """
    require_columns(df, ["datetime", *series, *spec.inputs])
    oversized_df = (
        df.groupBy(*series).count().where(col("count") > get_task_rows(df.sparkSession))
    )
    long_series, metrics = Lookup.with_totals(
        oversized_df.select(*series), series, n_series=count("*")
    )
    if not metrics["n_series"]:
        return _build_short_series_features(df, series, spec)
    short_df = _build_short_series_features(
        long_series.attach(df, "left_anti"), series, spec
    )
    long_df = build_features_by_series(
        split_chronologically(long_series.attach(df), series), series, spec
    )
    return short_df.unionByName(long_df)


def _build_short_series_features(
    df: DataFrame, series: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    build_history = make_row_window_features(spec.history, spec.lags, spec.windows)
    split_window = Window.partitionBy(*series, "split").orderBy("position")
    lagged_df = add_label(split_short_series(df, series)).withColumns(
        build_history(split_window)
    )
    return standardize_short_series(
        spec.add_cyclical(lagged_df), spec.scaled, series, in_split(TRAIN)
    )
