"""Tests for the random forest on tables too large to cache, using a recursive reference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, lit, xxhash64

from hazecast.models import large_forest
from hazecast.models.forecaster import ForestSettings
from hazecast.models.inspection import build_tree_table
from hazecast.models.large_forest import bootstrap_weights
from hazecast.models.trees import Trees
from hazecast.session import CACHED_FIT_ROWS, TASK_ROWS, configured
from tests.helpers import make_df, collect_tuples
from tests.test_trees import compute_reference_predictions

NUM_ROWS = 300
SETTINGS = ForestSettings(trees=4, seed=9, max_depth=3)
RNG = np.random.default_rng(61)
X = np.column_stack([RNG.permutation(NUM_ROWS) % size for size in (12, 1, 5)])
Y = X[:, 0] * X[:, 2] + RNG.normal(size=NUM_ROWS)


@pytest.fixture(autouse=True)
def too_large_to_cache(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("rows were cached")
    )
    with configured(spark, {CACHED_FIT_ROWS: str(NUM_ROWS - 1)}):
        yield


def examples(spark, labels):
    schema = "position bigint, label double, a double, flat double, b double"
    df = make_df(spark, schema, [(i, labels[i], *X[i]) for i in range(NUM_ROWS)])
    return df.withColumn("features", array_to_vector(array("a", "flat", "b")))


def collect_trees(spark, forest):
    return Trees.from_table(build_tree_table(spark, forest).toArrow())


@pytest.mark.parametrize(
    ("depth", "leaf", "wild"), [(3, 1, 0), (7, 6, 0), (3, 1, 99_999)]
)
def test_each_tree_matches_exhaustive_search(spark, depth, leaf, wild):
    labels = Y + wild * (np.arange(NUM_ROWS) == 7)
    df = examples(spark, labels)
    forest = replace(SETTINGS, max_depth=depth, min_leaf_rows=leaf).fit(
        df, NUM_ROWS, ["position"]
    )
    trees = collect_trees(spark, forest)
    _, row_hashes = zip(
        *collect_tuples(df.select("position", xxhash64(lit(9), "position").alias("d")))
    )
    for tree in range(SETTINGS.trees):
        weights = bootstrap_weights(np.array(row_hashes).view(np.uint64), tree)
        sample = np.repeat(np.arange(NUM_ROWS), weights)
        predicted = trees._replace(roots=trees.roots[[tree]]).predict(X[sample])
        expected = compute_reference_predictions(X[sample], labels[sample], depth, leaf)
        np.testing.assert_allclose(predicted, expected, atol=1e-5)
    _, predictions = zip(
        *collect_tuples(forest.transform(df), "position", "prediction")
    )
    np.testing.assert_allclose(predictions, trees.predict(X), atol=1e-6)
    importances = forest.featureImportances.toArray()
    assert (forest.getMaxDepth(), importances[1], importances.sum()) == (
        depth,
        0,
        pytest.approx(1),
    )


def test_truncated_forest_matches_shallower_forest_regardless_of_partitioning(spark):
    df = examples(spark, Y)
    deep_trees = collect_trees(
        spark, SETTINGS.fit(df.coalesce(1), NUM_ROWS, ["position"])
    )
    shallow_forest = replace(SETTINGS, max_depth=2).fit(
        df.repartition(7), NUM_ROWS, ["position"]
    )
    assert (
        deep_trees.predict_by_depth(X)[:, 2]
        == collect_trees(spark, shallow_forest).predict(X)
    ).all()


def test_constant_label_produces_trees_without_splits(spark):
    forest = SETTINGS.fit(
        examples(spark, np.full(NUM_ROWS, 0.1)), NUM_ROWS, ["position"]
    )
    assert list(collect_trees(spark, forest).value) == [0.1] * SETTINGS.trees
    assert not forest.featureImportances.toArray().any()


def test_bootstrap_weights_are_poisson_and_independent_across_trees():
    row_hashes = np.random.default_rng(3).integers(2**64, size=50_000, dtype=np.uint64)
    weights = np.stack([bootstrap_weights(row_hashes, tree) for tree in range(100)])
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(weights), np.eye(100), atol=0.04)


@pytest.mark.parametrize(("most", "additions"), [(0, 5), (12, 3), (4096, 1)])
def test_feature_bundling_preserves_bin_counts_with_fewer_additions(most, additions):
    bins_per_feature = [12, 1, 5, 2, 30]
    bins = (
        np.random.default_rng(4)
        .integers(bins_per_feature, size=(500, 5), dtype=np.uint8)
        .T
    )
    bundles = large_forest._FeatureBundles(bins_per_feature, most)
    joint_bins = bundles.joint_cells(bins)
    assert len(joint_bins) == additions
    counts = bundles.by_feature(
        np.bincount(joint_bins.ravel(), minlength=bundles.borders[-1])[None]
    )
    assert counts[0].tolist() == [
        count for feature_bins in bins for count in np.bincount(feature_bins)
    ]


def test_trees_match_exhaustive_search_with_multiple_blocks_and_bundled_features(spark):
    n_rows = 70_000
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id",
        "xxhash64(9, id) AS draw",
        "array(double(id % 6), double(id % 5)) AS cells",
        "(id % 6) * sqrt(id % 5 + 1) + sin(id) AS label",
    )
    with configured(spark, {TASK_ROWS: str(n_rows)}):
        forest = SETTINGS.fit(
            df.withColumn("features", array_to_vector("cells")), n_rows, ["id"]
        )
    trees = collect_trees(spark, forest)
    table = df.toArrow()
    x = np.array(table["cells"].to_pylist())
    y = table["label"].to_numpy()
    for tree in range(SETTINGS.trees):
        weights = bootstrap_weights(table["draw"].to_numpy().view(np.uint64), tree)
        sample = np.repeat(np.arange(n_rows), weights)
        predicted = trees._replace(roots=trees.roots[[tree]]).predict(x[sample])
        np.testing.assert_allclose(
            predicted,
            compute_reference_predictions(x[sample], y[sample], 3, 1),
            atol=1e-5,
        )
    assert (trees.predict(x)[:30] == trees.predict(x[:30])).all()
