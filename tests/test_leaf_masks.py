"""Tests that leaf mask predictions match MLlib's traversal of the same trees."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from hazecast.models.forecaster import ForestSettings
from hazecast.models.inspection import explain_predictions
from hazecast.models.leaf_masks import add_prediction
from hazecast.models.pooled import Examples
from hazecast.operators.training_table import build_pooled_training_table
from hazecast.schemas import BY_SITE, TARGET
from hazecast.session import CACHED_FIT_ROWS, configured, materialize
from tests.helpers import (
    INF,
    NAN,
    make_df,
    make_seasonal_data,
    site_weather,
    collect_tuples,
)


@pytest.mark.parametrize(("depth", "cached"), [(0, 600), (6, 600), (6, 0), (7, 600)])
def test_predictions_match_mllib_exactly(spark, depth, cached):
    rng = np.random.default_rng(8)
    levels = [None, NAN, INF, -INF, *rng.normal(size=596)]
    rows = [
        (i, (i % 64 - 30 + rng.normal() / 99) / 1e5, level, i % 64 // 8, i % 8)
        for i, level in enumerate(levels)
    ]
    df = materialize(
        make_df(spark, "id bigint, label double, level double, a int, b int", rows)
    )
    settings = ForestSettings(trees=12, max_depth=depth)
    grid = settings.grid(["level", "a", "b"], ["level"]).fit(df)
    with configured(spark, {CACHED_FIT_ROWS: str(cached)}):
        forest = settings.fit(grid.transform(df), len(rows), ["id"])
    actual, expected = add_prediction(df, grid, forest), forest.transform(
        grid.transform(df)
    )
    assert actual.columns == [*df.columns, "prediction"]
    actual, expected = (
        dict(scored_df.select("id", "prediction").collect())
        for scored_df in (actual, expected)
    )
    assert actual == expected


def test_finds_spikes_without_per_row_tree_traversal(spark, monkeypatch):
    levels, reports = make_seasonal_data(100)
    hourly_df = make_df(
        spark, f"location_id bigint, datetime timestamp, {TARGET} double", levels
    )
    examples = Examples.of(
        build_pooled_training_table(hourly_df, site_weather(spark, *reports), BY_SITE)
    )
    model = examples.fit(settings=ForestSettings(trees=3, max_depth=3))
    mllib_df = model.forest.transform(model.vectorize(examples.rows))
    expected = collect_tuples(
        mllib_df.where(mllib_df.prediction > model.mean_label), "position", "prediction"
    )
    monkeypatch.setattr(
        RandomForestRegressionModel, "transform", lambda *_: pytest.fail("walked")
    )
    actual = explain_predictions(model, examples.rows, ["position"], model.mean_label)
    assert expected and collect_tuples(actual, "position", "prediction") == expected
