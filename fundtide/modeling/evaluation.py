"""Out-of-time model evaluation: baselines, learning curves, walk-forward validation and hyperparameter search."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.functions.numeric import mae, rmse
from fundtide.modeling.boosting import STUDY_PARAMS, BoostingParams, FlowModel
from fundtide.modeling.training import Holdout, TrainingTable, is_train
from fundtide.modeling.tree_paths import staged_errors
from fundtide.operators.series import Series
from fundtide.plans.labels import HORIZON
from fundtide.plans.panel import fund_order
from fundtide.schema import LABEL, line_key
from fundtide.sources.tables import create_small_dataframe

# Walk-forward validation fits one model per month, so it uses fewer trees than the study model.
VALIDATION_PARAMS = replace(STUDY_PARAMS, trees=60)

# A fit spends most of its time waiting on short Spark jobs, so several can run concurrently on one cluster.
_CONCURRENT_FITS = 4


class Scores(NamedTuple):
    """Error metrics on the original label scale. The baseline always predicts the training mean."""

    train_rows: int
    test_rows: int
    rmse: float | None
    mae: float | None
    baseline_rmse: float | None

    @classmethod
    def of(cls, train_df: DataFrame, predictions_df: DataFrame) -> "Scores":
        """Compute metrics from the label and ``predicted`` columns of ``predictions_df``."""
        train_count, metric_exprs = cls.measures(train_df)
        return cls(train_count, *predictions_df.agg(*metric_exprs).first())

    @classmethod
    def measures(cls, train_df: DataFrame) -> tuple[int, list[Column]]:
        """Return the training row count and the aggregates that compute the other fields from predictions."""
        train_count, train_mean = train_df.agg(F.count("*"), F.avg(LABEL)).first()
        error = F.col("predicted") - F.col(LABEL)
        aggregates = (
            F.count("*"),
            rmse(error),
            mae(error),
            rmse(F.col(LABEL) - train_mean),
        )
        return train_count, [
            expr.alias(name)
            for expr, name in zip(aggregates, cls._fields[1:], strict=True)
        ]


def prediction_table(model: FlowModel, test_df: DataFrame) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``abs_error`` columns to the test set."""
    scored_df = model.predict(test_df.withColumn("actual", F.col(LABEL)))
    return scored_df.withColumn(
        "abs_error", F.abs(F.col("actual") - F.col("predicted"))
    )


def naive_errors(df: DataFrame) -> DataFrame:
    """Compute holdout errors for three baselines: zero, the training mean and the fund's label lagged one horizon."""
    df = df.select(*line_key(df.columns), "fund_id", "report_date", LABEL)
    in_train = is_train(df)
    train_mean = F.lit(df.where(in_train).agg(F.avg(LABEL)).first()[0]).cast("double")
    series = Series.of(df, fund_order(df), behind=HORIZON)
    test_df = (
        series.add([{"earlier": series.lag(LABEL, HORIZON)}]).result().where(~in_train)
    )

    forecasts = {
        "zero": F.lit(0.0),
        "train_mean": train_mean,
        "persistence": F.coalesce("earlier", train_mean),
    }
    errors = (
        F.struct(
            F.lit(name).alias("baseline"),
            F.count("*").alias("test_rows"),
            rmse(forecast - F.col(LABEL)).alias("rmse"),
            mae(forecast - F.col(LABEL)).alias("mae"),
        )
        for name, forecast in forecasts.items()
    )
    return test_df.agg(F.array(*errors).alias("errors")).select(F.inline("errors"))


def learning_curve(model: FlowModel, holdout: Holdout, step: int = 10) -> DataFrame:
    """Compute train and test RMSE after every ``step`` boosting iterations."""

    def staged_rmse(df: DataFrame, split_name: str) -> DataFrame:
        return staged_errors(model, df, step).toDF(
            "trees", f"{split_name}_rows", f"{split_name}_rmse"
        )

    joined_df = staged_rmse(holdout.train, "train").join(
        staged_rmse(holdout.test, "test"), "trees"
    )
    return joined_df.select(
        "trees", "train_rows", "test_rows", "train_rmse", "test_rmse"
    )


def walk_forward(
    table: TrainingTable, months: int = 3, params: BoostingParams = VALIDATION_PARAMS
) -> DataFrame:
    """Run expanding-window validation over the last ``months`` months with data, refitting for each month."""
    spark = table.rows.sparkSession
    month = F.trunc("report_date", "month")
    latest_months = (
        table.rows.select(month.alias("month"))
        .distinct()
        .orderBy(F.desc("month"))
        .take(months + 1)
    )

    def evaluate_fold(test_month: date) -> tuple:
        train_df = table.rows.where(month < test_month)
        test_df = table.rows.where(month == test_month)
        return test_month, *Scores.of(
            train_df, FlowModel.fit(train_df, table.medians, params).predict(test_df)
        )

    # Skip the oldest month fetched: it is either the extra one or the dataset's first, which has no training data.
    folds = _run_concurrently(
        spark, evaluate_fold, sorted(row.month for row in latest_months)[1:]
    )
    schema = "test_month date, train_rows bigint, test_rows bigint, rmse double, mae double, baseline_rmse double"
    return create_small_dataframe(spark, folds, schema)


def search_parameters(
    dataset: DataFrame,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.2),
    params: BoostingParams = STUDY_PARAMS,
    step: int = 10,
) -> DataFrame:
    """Grid search over depth, learning rate and tree count, ranked by validation RMSE (rank 1 is best).

    The test set is never used: the training set is split chronologically again, and trim bounds and medians are
    fitted on the earlier part. One fit per depth and learning rate covers all tree counts up to ``params.trees``.
    """
    spark = dataset.sparkSession
    inner_holdout = Holdout.split(Holdout.split(dataset).train)
    table = TrainingTable.fit(inner_holdout.train)
    validation_df = inner_holdout.test.where(table.bounds.contain(LABEL))
    param_grid = [
        replace(params, depth=depth, learning_rate=rate)
        for depth, rate in product(depths, learning_rates)
    ]
    models = (
        FlowModel.fit_each(table.rows, table.medians, param_grid) if param_grid else []
    )

    def evaluate_candidate(candidate: tuple[BoostingParams, FlowModel]) -> list[tuple]:
        config, model = candidate
        stages = staged_errors(model, validation_df, step).collect()
        return [
            (stage.rmse, stage.trees, config.depth, config.learning_rate, stage.rows)
            for stage in stages
        ]

    trials = _run_concurrently(
        spark, evaluate_candidate, zip(param_grid, models, strict=True)
    )
    ranked = enumerate(
        sorted(result for results in trials for result in results), start=1
    )
    return create_small_dataframe(
        spark,
        [
            (rank, depth, rate, trees, row_count, error)
            for rank, (error, trees, depth, rate, row_count) in ranked
        ],
        "search_rank int, depth int, learning_rate double, trees int, validation_rows bigint, validation_rmse double",
    )


def _run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
