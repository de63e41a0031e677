"""Inspect a fitted MLlib forest: predictions by tree depth and feature contributions."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrow_udf,
    collect_list,
    explode,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hazecast.models.forecaster import Forecaster
from hazecast.models.trees import Trees, as_lists, as_matrix
from hazecast.operators.features import FeatureSpec, cyclical_feature_names
from hazecast.session import new_scratch_path

_NODE_BYTES = 40
_MAX_FOREST_BYTES = 2**28
_CYCLICAL_FEATURE_GROUPS = {
    "hour": "time_of_day",
    "day_of_week": "weekday",
    "month": "season",
}


def build_tree_table(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> DataFrame:
    """Build the input for :meth:`Trees.from_table` from the node table that MLlib saves.

    Its size depends on the number and depth of the trees, not on the size of the training data.
    """
    model_dir = new_scratch_path(spark, "forest")
    forest.save(model_dir)
    is_leaf = F.col("leftChild") < 0
    node = struct(
        "id",
        when(is_leaf, 0).otherwise(F.col("split.featureIndex")).alias("feature"),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
        when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
        F.col("prediction").alias("value"),
    )
    return (
        spark.read.parquet(f"{model_dir}/data")
        .select(F.col("treeID").alias("tree"), "nodeData.*")
        .groupBy("tree")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .select("tree", *[f"nodes.{name}" for name in Trees._fields[1:]])
    )


def broadcast_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> Broadcast:
    """Broadcast the fields of the forest's :class:`Trees` to the executors."""
    if _NODE_BYTES * forest.totalNumNodes > _MAX_FOREST_BYTES:
        raise ValueError(
            f"a forest of {forest.totalNumNodes} nodes is too large to inspect"
        )
    trees = Trees.from_table(build_tree_table(spark, forest).toArrow())
    return spark.sparkContext.broadcast(tuple(trees))


def predict_by_depth(
    forecaster: Forecaster, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return each row's ``prediction`` with the trees truncated at each ``max_depth`` in ``depths``.

    Trees grow greedily from the root, so these equal the predictions of forests fitted with the
    same seed to those depths.
    """
    depth_predictions = _apply_tree_udf(
        df.sparkSession, forecaster, Trees.predict_by_depth
    )
    forest_depth = array_size("by_depth") - 1
    return (
        forecaster.vectorize(df)
        .withColumn("by_depth", depth_predictions)
        .withColumn("max_depth", explode(lit(list(depths))))
        .withColumn("prediction", get("by_depth", least("max_depth", forest_depth)))
        .drop("features", "by_depth")
    )


def group_features_by_cause(spec: FeatureSpec) -> dict[str, list[str]]:
    """Map each human-readable cause to its feature names."""
    return {
        "recent_pollution": spec.history_names,
        **{
            _CYCLICAL_FEATURE_GROUPS.get(name, name): cyclical_feature_names([name])
            for name in spec.cyclical
        },
        **{measure: [measure] for measure in spec.scaled},
    }


def explain_predictions(
    forecaster: Forecaster,
    df: DataFrame,
    passthrough_cols: Sequence[str],
    above: float,
    features_by_cause: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Decompose predictions greater than ``above`` into contributions. Requires lag features.

    The change in the estimate at each split on a row's decision path is attributed to the split's
    feature. ``baseline`` and the ``from_{cause}`` columns sum to ``prediction``; ``main_cause``
    is the cause with the highest contribution.
    """
    feature_names = forecaster.spec.names
    features_by_cause = features_by_cause or group_features_by_cause(forecaster.spec)
    feature_contributions = _apply_tree_udf(
        df.sparkSession, forecaster, Trees.contributions
    )
    cause_contributions = {
        cause: sum(F.col("moves")[feature_names.index(feature)] for feature in features)
        for cause, features in features_by_cause.items()
    }
    cause_structs = [
        struct(contribution.alias("share"), lit(cause).alias("cause"))
        for cause, contribution in cause_contributions.items()
    ]
    spikes_df = forecaster.predict_from_history(df).where(F.col("prediction") > above)
    return (
        forecaster.grid.transform(spikes_df)
        .withColumn("moves", feature_contributions)
        .select(
            *passthrough_cols,
            "prediction",
            (F.col("prediction") - sum(cause_contributions.values())).alias("baseline"),
            *[col.alias(f"from_{cause}") for cause, col in cause_contributions.items()],
            array_max(array(*cause_structs))["cause"].alias("main_cause"),
        )
    )


def _apply_tree_udf(
    spark: SparkSession,
    forecaster: Forecaster,
    tree_fn: Callable[[Trees, np.ndarray], np.ndarray],
) -> Column:
    """Apply ``tree_fn`` to ``features`` in an Arrow UDF, returning an array of doubles per row."""
    trees_broadcast = broadcast_trees(spark, forecaster.forest)
    n_features = forecaster.forest.numFeatures

    @arrow_udf("array<double>")
    def evaluate_trees(vectors: pa.Array) -> pa.Array:
        return as_lists(
            tree_fn(Trees(*trees_broadcast.value), as_matrix(vectors, n_features))
        )

    return evaluate_trees(vector_to_array(F.col("features")))
