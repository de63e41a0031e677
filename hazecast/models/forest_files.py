"""Convert trained trees to MLlib's saved model format, so MLlib can score and persist them."""

import json
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from hazecast.models.trees import SPLIT_STAT_COLUMNS, Trees, split_gain
from hazecast.session import create_temporary_folder

_TREE_PARAMS = ("impurity", "maxDepth", "maxBins", "minInstancesPerNode", "seed")
_FOREST_PARAMS = (*_TREE_PARAMS, "numTrees", "featureSubsetStrategy")
_NODE_DATA_SQL = """struct(
  int(id) AS id, prediction, double('nan') AS impurity,
  array(weight, weight * prediction, double('nan')) AS impurityStats, bigint(weight) AS rawCount,
  gain, int(`left`) AS leftChild, int(`right`) AS rightChild,
  struct(int(feature) AS featureIndex,
         if(feature < 0, array(), array(double(threshold))) AS leftCategoriesOrThreshold,
         -1 AS numCategories) AS split) AS nodeData"""


def as_mllib_forest(
    spark: SparkSession,
    regressor: RandomForestRegressor,
    splits: pa.Table,
    n_features: int,
    label_range: tuple[float, float],
) -> RandomForestRegressionModel:
    """Build an MLlib forest from ``splits``, which holds the weight and label sum of each child.

    Node impurity is left as NaN because neither predictions nor feature importances use it.
    """

    def build_metadata(
        model_type: str, params: tuple[str, ...], **extra_fields: int
    ) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": regressor.uid,
            "paramMap": {name: regressor.getOrDefault(name) for name in params},
            "defaultParamMap": {},
        }
        return json.dumps(base_fields | extra_fields)

    model_dir = create_temporary_folder(spark, "forest")
    n_trees = regressor.getNumTrees()
    metadata = build_metadata(
        "RandomForest", _FOREST_PARAMS, numFeatures=n_features, numTrees=n_trees
    )
    spark.range(1, numPartitions=1).select(lit(metadata)).write.text(
        f"{model_dir}/metadata"
    )
    spark.range(n_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTree", _TREE_PARAMS)).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{model_dir}/treesMetadata")
    nodes_df = spark.createDataFrame(_build_node_table(splits, n_trees, label_range))
    nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA_SQL).write.parquet(
        f"{model_dir}/data"
    )
    return RandomForestRegressionModel.load(model_dir)


def _build_node_table(
    splits: pa.Table, n_trees: int, label_range: tuple[float, float]
) -> pa.Table:
    roots = splits.filter(pc.field("node") == 1)
    internal_splits = splits.filter(pc.field("right_weight") > 0)
    for side in ("left", "right"):
        mean = pc.divide(
            internal_splits[f"{side}_sum"], internal_splits[f"{side}_weight"]
        )
        internal_splits = internal_splits.append_column(f"{side}_mean", mean)
    trees, tree_ids, _ = Trees.from_splits(internal_splits, n_trees)
    node_indices = np.arange(len(tree_ids))
    tree_offsets = trees.roots[tree_ids]
    is_internal = trees.left != node_indices

    weight = np.zeros(len(node_indices))
    gain = np.full(len(node_indices), -1.0)
    root_indices = trees.roots[roots["tree"].to_numpy()]
    left_weight, left_sum, right_weight, right_sum = (
        roots[name].to_numpy() for name in SPLIT_STAT_COLUMNS
    )
    weight[root_indices] = left_weight + right_weight
    trees.value[root_indices] = (left_sum + right_sum) / np.maximum(
        weight[root_indices], 1
    )
    split_stats = [internal_splits[name].to_numpy() for name in SPLIT_STAT_COLUMNS]
    weight[trees.left[is_internal]], weight[trees.right[is_internal]] = split_stats[::2]
    gain[is_internal] = split_gain(*split_stats) / weight[is_internal] ** 2
    return pa.table(
        {
            "tree": tree_ids,
            "id": node_indices - tree_offsets,
            "prediction": trees.value.clip(*label_range),
            "weight": weight,
            "gain": gain,
            "left": np.where(is_internal, trees.left - tree_offsets, -1),
            "right": np.where(is_internal, trees.right - tree_offsets, -1),
            "feature": np.where(is_internal, trees.feature, -1),
            "threshold": trees.threshold + 0.5,
        }
    )
