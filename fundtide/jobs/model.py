"""Jobs that train a model on the stored dataset and score new reports with the saved model."""

import json

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundtide.jobs.folder import StudyFolder
from fundtide.modeling.boosting import (
    MODEL_NAME,
    STUDY_PARAMS,
    BoostingParams,
    FlowModel,
)
from fundtide.modeling.evaluation import Scores, prediction_table
from fundtide.modeling.training import Holdout, TrainingTable
from fundtide.operators.joins import fits_broadcast
from fundtide.operators.picking import last_per_key
from fundtide.operators.quantiles import LOWER_QUANTILE, UPPER_QUANTILE
from fundtide.plans.features import build_feature_table, fund_series
from fundtide.plans.registry import Registry
from fundtide.plans.universe import select_equity_panel
from fundtide.schema import line_key
from fundtide.sources import files
from fundtide.sources.csv_files import write_csv
from fundtide.sources.scratch import materialize, scratch_scope

_METRICS_SCHEMA = (
    "model_name string, rmse double, mae double, baseline_rmse double, lower_quantile double, upper_quantile double, "
    "lower_bound double, upper_bound double, train_rows bigint, test_rows bigint, n_features bigint"
)


def train_model(study: StudyFolder, params: BoostingParams = STUDY_PARAMS) -> DataFrame:
    """Train and evaluate a model on a chronological train/test split of the stored dataset.

    Saves the model, predictions, feature importances and metrics, and returns the saved metrics.
    """
    spark = study.spark
    with scratch_scope(spark):
        training_table = TrainingTable.fit(study.read_dataset())
        holdout = Holdout.split(training_table.rows)
        model = FlowModel.fit(holdout.train, training_table.medians, params).save(
            spark, study.model
        )
        # Collect the error metrics while writing the predictions to avoid a second scan.
        train_row_count, metric_exprs = Scores.measures(holdout.train)
        observation = Observation()
        write_csv(
            prediction_table(model, holdout.test).observe(observation, *metric_exprs),
            study.predictions,
        )
    write_importances(model.importances(spark), study)
    metrics = {
        "model_name": MODEL_NAME,
        **Scores(train_row_count, **observation.get)._asdict(),
        "lower_quantile": LOWER_QUANTILE,
        "upper_quantile": UPPER_QUANTILE,
        "lower_bound": training_table.bounds.lower,
        "upper_bound": training_table.bounds.upper,
        "n_features": len(training_table.features),
    }
    files.write_text(spark, study.metrics, json.dumps(metrics, indent=2) + "\n")
    return spark.read.json(study.metrics, _METRICS_SCHEMA, multiLine=True)


def write_importances(importances: DataFrame, study: StudyFolder) -> None:
    """Write feature importances to a single CSV file, one row per feature, in descending order."""
    write_csv(
        importances.coalesce(1).sortWithinPartitions("importance_rank"),
        study.importances,
    )


def score_latest(
    reports: DataFrame, registry: Registry | None, study: StudyFolder
) -> DataFrame:
    """Forecast each equity fund's flow from its latest report, using the study's saved model."""
    model = FlowModel.load(study.spark, study.model)
    order_cols = ["report_date", *line_key(reports.columns)]
    required_cols = dict.fromkeys(["fund_id", *order_cols, "ret_63d", *model.features])
    panel = select_equity_panel(reports, registry).rows
    features_df = build_feature_table(fund_series(panel))
    latest_dates_df = materialize(
        panel.groupBy("fund_id").agg(F.max("report_date").alias("report_date")),
        "last-dates",
    )
    if fits_broadcast(latest_dates_df):
        # Deduplication sorts by date and line key, so filter to each fund's latest date first to shrink the sort.
        features_df = features_df.join(
            F.broadcast(latest_dates_df), latest_dates_df.columns, "left_semi"
        )
    latest_df = last_per_key(
        features_df.select(*required_cols), ["fund_id"], order_cols
    )
    null_count = sum(F.isnull(name).cast("int") for name in model.features)
    return model.predict(latest_df).select(
        "fund_id",
        *line_key(reports.columns),
        "report_date",
        "ret_63d",
        null_count.alias("filled_features"),
        "predicted"
    )
