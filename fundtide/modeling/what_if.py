"""Permutation importance and partial dependence, computed by rescoring the test set with one feature changed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtide.modeling.boosting import FlowModel
from fundtide.modeling.training import Holdout, filled
from fundtide.modeling.tree_paths import predict_scenarios
from fundtide.operators.quantiles import exact_quantiles
from fundtide.schema import LABEL, line_key
from fundtide.settings import compute_chunk_size
from fundtide.sources.tables import create_small_dataframe

_DECILES = range(1, 10)
_PERMUTATION_CYCLE_ROWS = 500


def permutation_errors(
    model: FlowModel, test_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Return the test RMSE before and after permuting each feature across all test rows."""
    permuted_df = with_permuted_columns(test_df, model.features, seed)
    overrides = [(name, F.col("donor")[name]) for name in model.features]
    row_count, mses = _mean_per_scenario(
        model, permuted_df, overrides, lambda pred: F.pow(pred - F.col(LABEL), 2)
    )
    base_rmse, *rmses = map(math.sqrt, mses)
    return create_small_dataframe(
        test_df.sparkSession,
        [
            (name, row_count, base_rmse, rmse, rmse - base_rmse)
            for name, rmse in zip(model.features, rmses, strict=True)
        ],
        "feature string, test_rows bigint, base_rmse double, shuffled_rmse double, rmse_increase double",
    )


def partial_dependence(
    model: FlowModel, holdout: Holdout, features: Sequence[str] = ("ret_63d", "vol_63d")
) -> DataFrame:
    """Return the mean test prediction with a feature fixed at each decile of its imputed training values."""
    features = [name for name in features if name in model.features]
    train_df = holdout.train.select(*(filled(name, model.medians) for name in features))
    deciles = exact_quantiles(train_df, features, [decile / 10 for decile in _DECILES])
    grid = [
        (name, decile, value)
        for name in features
        for decile, value in zip(_DECILES, deciles[name], strict=True)
    ]
    overrides = [(name, F.lit(value)) for name, _, value in grid]
    num_partitions = _task_count(holdout.test.sparkSession, holdout.test.count())
    test_df = holdout.test.repartition(num_partitions, *line_key(holdout.test.columns))
    row_count, (_, *means) = _mean_per_scenario(
        model, test_df, overrides, lambda pred: pred
    )
    return create_small_dataframe(
        holdout.test.sparkSession,
        [(*point, row_count, mean) for point, mean in zip(grid, means, strict=True)],
        "feature string, decile int, feature_value double, test_rows bigint, mean_predicted double",
    )


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int = 42
) -> DataFrame:
    """Add a ``donor`` struct holding another row's columns, using each row as a donor exactly once.

    A seeded hash assigns rows to buckets, regardless of fund or date, and orders each bucket. Every row
    takes the next row's values, wrapping around. This gives a random permutation without a global sort.
    The buckets do not depend on partitioning, so the result is the same on any cluster.
    """
    row_id = line_key(df.columns)
    row_count = df.count()
    row_hash = F.xxhash64(F.lit(seed), *row_id)
    cycle_window = Window.partitionBy("_circle").orderBy(row_hash, *row_id)
    values = F.struct(*columns)
    bucketed_df = df.withColumn(
        "_circle", F.pmod(row_hash, F.lit(max(1, row_count // _PERMUTATION_CYCLE_ROWS)))
    )
    bucketed_df = bucketed_df.repartition(
        _task_count(df.sparkSession, row_count), "_circle"
    )
    next_values = F.coalesce(
        F.lead(values).over(cycle_window), F.first(values).over(cycle_window)
    )
    return bucketed_df.withColumn("donor", next_values).drop("_circle")


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Derive the task count from the row count, since scenario scoring costs far more per byte than Spark expects."""
    parallel_tasks = min(
        2 * spark.sparkContext.defaultParallelism, row_count // _PERMUTATION_CYCLE_ROWS
    )
    return max(
        1, parallel_tasks, math.ceil(row_count / compute_chunk_size(spark, row_count))
    )


def _mean_per_scenario(
    model: FlowModel,
    df: DataFrame,
    overrides: Sequence[tuple[str, Column]],
    metric_fn: Callable[[Column], Column],
) -> tuple[int, list[float]]:
    """Return the row count and the mean metric for the baseline and each feature override, in one pass.

    All means come from the same aggregation, so scenarios with equal predictions get exactly equal means.
    """
    mean_exprs = (
        F.avg(metric_fn(F.col("forecasts")[i])) for i in range(len(overrides) + 1)
    )
    row_count, *means = (
        predict_scenarios(model, df, overrides).agg(F.count("*"), *mean_exprs).first()
    )
    return row_count, means
