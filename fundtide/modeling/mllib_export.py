"""Export trained trees in the ``GBTRegressionModel`` format so that MLlib can load them and score in the JVM."""

import json
import math
import uuid

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from fundtide.modeling.growing import BoostingParams, Node
from fundtide.sources import files
from fundtide.sources.scratch import scratch_path, scratch_scope
from fundtide.sources.tables import create_small_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def as_mllib_model(
    spark: SparkSession,
    trees: list[list[Node]],
    feature_count: int,
    params: BoostingParams,
) -> GBTRegressionModel:
    """Convert the trees to an equivalent MLlib model.

    In MLlib, every tree after the first predicts twice the residual, so the learning rate is halved.
    """

    def build_metadata(class_name: str, param_map: dict, **extra_metadata: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex}",
        }
        provenance = {"timestamp": 0, "sparkVersion": version}
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    version = spark.version
    step_size = params.learning_rate / 2
    param_map = {
        "impurity": "variance",
        "lossType": "squared",
        "maxIter": params.trees,
        "maxDepth": params.depth,
        "stepSize": step_size,
        "subsamplingRate": float(params.row_share),
        "featureSubsetStrategy": str(float(params.feature_share)),
        "maxBins": params.bins,
        "seed": params.seed,
    }
    weights = [
        (i, build_metadata("DecisionTreeRegressionModel", {}), step_size if i else 1.0)
        for i in range(len(trees))
    ]
    nodes = [
        (tree_id, _node_data(node_id, node, 2.0 if tree_id else 1.0))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    with scratch_scope(spark):
        path = scratch_path(spark, "trees")
        metadata = build_metadata(
            "GBTRegressionModel",
            param_map,
            numFeatures=feature_count,
            numTrees=len(trees),
        )
        files.write_text(spark, files.child(path, "metadata", "part-00000"), metadata)
        create_small_dataframe(spark, weights, _TREES_SCHEMA).coalesce(1).write.parquet(
            files.child(path, "treesMetadata")
        )
        create_small_dataframe(spark, nodes, _NODES_SCHEMA).coalesce(1).write.parquet(
            files.child(path, "data")
        )
        return GBTRegressionModel.load(path)


def _node_data(node_id: int, node: Node, scale: float) -> tuple:
    """Build an MLlib ``nodeData`` record. Impurity is NaN because squared residuals are never aggregated."""
    prediction = node.mean * scale
    node_stats = (
        node_id,
        prediction,
        math.nan,
        [float(node.rows), prediction * node.rows, math.nan],
        node.rows,
    )
    if node.left < 0:
        return *node_stats, -1.0, -1, -1, (-1, [], -1)
    return (
        *node_stats,
        node.gain * scale**2 / node.rows,
        node.left,
        node.left + 1,
        (node.feature, [node.threshold], -1),
    )
