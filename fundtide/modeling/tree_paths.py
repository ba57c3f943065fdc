"""Staged errors, feature attributions and what-if predictions, computed from each row's decision paths."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.functions.numeric import rmse, signed_log_inverse
from fundtide.modeling import tree_tasks
from fundtide.modeling.boosting import FlowModel
from fundtide.modeling.training import filled
from fundtide.operators.tasks import map_batches
from fundtide.schema import LABEL, line_key, schema_of

BASELINE_TERM = "baseline"


def staged_errors(model: FlowModel, df: DataFrame, step: int) -> DataFrame:
    """Compute the row count and RMSE after every ``step`` trees and after the final tree, in a single pass."""
    trees = _export_trees(df.sparkSession, model)
    stages = [*range(step, len(trees), step), len(trees)]
    scored_df = _run_tree_task(
        model, df, [LABEL], tree_tasks.add_staged_outputs, trees=trees, stages=stages
    )
    error = signed_log_inverse(F.col("output")) - F.col(LABEL)
    return (
        scored_df.select(LABEL, F.posexplode("outputs").alias("stage", "output"))
        .groupBy(F.get(F.lit(stages), "stage").alias("trees"))
        .agg(F.count("*").alias("rows"), rmse(error).alias("rmse"))
    )


def attributions(model: FlowModel, df: DataFrame) -> DataFrame:
    """Decompose each prediction into one ``contribution`` per ``term``: the baseline and each feature.

    At each split on the row's decision path, the change in expected output is attributed to the split feature.
    Contributions are rescaled proportionally to the original label scale, so they sum to ``predicted``.
    """
    trees = _export_trees(df.sparkSession, model)
    keys = [*line_key(df.columns), "fund_id", "report_date"]
    contributions = F.array_prepend(
        "outputs", float(sum(tree.value[0] for tree in trees))
    )
    output = F.col("output")
    predicted = signed_log_inverse(output)
    scale = F.coalesce(F.try_divide(predicted, output), F.lit(1.0))
    return (
        _run_tree_task(model, df, keys, tree_tasks.add_contributions, trees=trees)
        .withColumn(
            "output", F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumns({"predicted": predicted, "scale": scale})
        .select("*", F.posexplode(contributions).alias("place", "credit"))
        .select(
            *keys,
            "predicted",
            F.get(F.lit([BASELINE_TERM, *model.features]), "place").alias("term"),
            F.get("inputs", F.col("place") - 1).alias("feature_value"),
            (F.col("credit") * F.col("scale")).alias("contribution"),
        )
    )


def predict_scenarios(
    model: FlowModel, df: DataFrame, overrides: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Return the label and ``forecasts``: the original prediction, followed by one per single-feature override.

    Splits on the unchanged features are evaluated once per row, regardless of the number of overrides.
    """
    leaf_sets = tree_tasks.LeafSets.of(
        _export_trees(df.sparkSession, model), len(model.features)
    )
    values = [
        F.coalesce(value.cast("double"), F.lit(model.medians[name]))
        for name, value in overrides
    ]
    feature_indices = [model.features.index(name) for name, _ in overrides]
    scored_df = _run_tree_task(
        model,
        df,
        [LABEL],
        tree_tasks.add_changed_outputs,
        *values,
        leaves=leaf_sets,
        changed=feature_indices,
    )
    return scored_df.select(
        LABEL, F.transform("outputs", signed_log_inverse).alias("forecasts")
    )


def _run_tree_task(
    model: FlowModel,
    df: DataFrame,
    keep_cols: Sequence[str],
    task,
    *extra_inputs: Column,
    **task_kwargs,
) -> DataFrame:
    """Run ``task`` and return ``keep_cols``, ``inputs`` (imputed features plus ``extra_inputs``) and ``outputs``."""
    inputs = F.array(
        *(filled(name, model.medians) for name in model.features), *extra_inputs
    ).alias("inputs")
    ddl = f"{schema_of(keep_cols)}, inputs array<double>, outputs array<double>"
    return map_batches(df.select(*keep_cols, inputs), task, ddl, **task_kwargs)


def _export_trees(spark: SparkSession, model: FlowModel) -> list[tree_tasks.Tree]:
    is_leaf = F.col("leftChild") < 0
    nodes = (
        model.nodes(spark)
        .select(
            "tree",
            "id",
            F.when(is_leaf, 0).otherwise(F.col("split.featureIndex")).alias("feature"),
            F.when(is_leaf, 0.0)
            .otherwise(F.col("split.leftCategoriesOrThreshold")[0])
            .alias("threshold"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
            "prediction",
        )
        .toArrow()
        .to_pandas()
        .sort_values(["tree", "id"])
    )
    weights = model.trees.treeWeights
    depth = model.trees.getMaxDepth()
    return [
        tree_tasks.Tree(
            feature=tree["feature"].to_numpy(np.intp),
            threshold=tree["threshold"].to_numpy(),
            left=tree["left"].to_numpy(np.intp),
            right=tree["right"].to_numpy(np.intp),
            value=tree["prediction"].to_numpy() * weights[tree_id],
            depth=depth,
        )
        for tree_id, tree in nodes.groupby("tree")
    ]
