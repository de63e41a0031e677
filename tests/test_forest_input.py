"""Test input preparation for random forest training."""

import numpy as np
from pyspark.sql.functions import lit, raise_error

from hazecast.models.forecaster import ForestSettings
from hazecast.models.inspection import build_tree_table
from hazecast.session import CACHED_FIT_ROWS, configured, materialize
from tests.helpers import INF, NAN, make_df, collect_tuples


def test_large_fit_produces_same_trees_without_building_feature_vectors(spark):
    rng = np.random.default_rng(5)
    levels = [None, NAN, INF, -INF, *rng.normal(size=196)]
    rows = [(i, rng.normal() + i % 7, level, i % 7) for i, level in enumerate(levels)]
    df = materialize(
        make_df(spark, "position bigint, label double, level double, day int", rows)
    )
    settings = ForestSettings(trees=3, max_depth=3)
    grid = settings.grid(["level", "day"], ["level"]).fit(df)
    failing_features_df = df.withColumn(
        "features", raise_error(lit("a vector was built"))
    )
    with configured(spark, {CACHED_FIT_ROWS: "0"}):
        expected = settings.fit(grid.transform(df), 200, ["position"])
        actual = settings.fit(failing_features_df, 200, ["position"], grid.by_column())
    assert actual.featureImportances.toArray().all()
    assert collect_tuples(build_tree_table(spark, actual)) == collect_tuples(
        build_tree_table(spark, expected)
    )
