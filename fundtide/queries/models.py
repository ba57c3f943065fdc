"""Queries that fit, validate and explain models of future flow.

Model jobs and validation queries always train their own models. Queries that analyze the study's model
share a cached copy: within a Spark application, the first query to need it for a given dataset fits and
saves it, and later queries load it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.errors import InputError
from fundtide.jobs.model import score_latest, train_model, write_importances
from fundtide.jobs.prepare import prepare
from fundtide.jobs.report import write_charts
from fundtide.jobs.study import run_study
from fundtide.modeling import evaluation, linear, tree_paths, what_if
from fundtide.modeling.boosting import (
    IMPORTANCES_SCHEMA,
    STUDY_PARAMS,
    BoostingParams,
    FlowModel,
)
from fundtide.modeling.training import Holdout, TrainingTable
from fundtide.operators.quantiles import trim_outliers
from fundtide.plans.charts import get_top_features
from fundtide.plans.labels import AS_CODED, FORWARD, FlowLabel
from fundtide.plans.registry import Registry
from fundtide.queries import inputs
from fundtide.schema import LABEL, MODEL_FEATURES
from fundtide.sources import files
from fundtide.sources.csv_files import write_csv
from fundtide.sources.scratch import application_folder
from fundtide.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

_KEY_AND_LABEL_COLUMNS = ("line_id", "fund_id", "report_date", LABEL)


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for three naive forecasts as baselines for the model."""
    return evaluation.naive_errors(
        trim_outliers(
            inputs.load_dataset(spark, data_dir, _KEY_AND_LABEL_COLUMNS), LABEL
        )
    )


def linear_flow_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a pooled ridge regression of future flow."""
    return linear.ridge_coefficients(_build_linear_training_table(spark, data_dir))


def robust_flow_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a Huber regression of future flow, which is robust to large flows."""
    return linear.huber_coefficients(_build_linear_training_table(spark, data_dir))


def model_run(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Run the preparation and model jobs, and return the model's holdout metrics."""
    return _prepare_and_train(spark, data_dir, FORWARD, params)


def model_run_as_coded(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Run the preparation and model jobs with the mostly backward-looking label used in earlier results."""
    return _prepare_and_train(spark, data_dir, AS_CODED, params)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = STUDY_PARAMS,
    as_of: date = inputs.AS_OF,
) -> DataFrame:
    """Run the landing, preparation, model and audit stages from the archives, and return output counts per stage."""
    downloads = inputs.read_report_downloads(
        spark, data_dir
    ), inputs.read_registry_downloads(spark, data_dir)
    return run_study(
        *downloads, inputs.create_study_folder(spark), as_of, params=params
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = evaluation.VALIDATION_PARAMS,
) -> DataFrame:
    """Compute errors for each of the last three months, using trees fitted only to earlier rows."""
    return evaluation.walk_forward(
        TrainingTable.fit(_load_model_dataset(spark, data_dir)), params=params
    )


def boosting_parameter_search(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Rank combinations of tree depth, learning rate and tree count using time-series validation."""
    return evaluation.search_parameters(
        inputs.load_dataset(spark, data_dir), params=params
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Return the holdout rows with predictions and errors on the original label scale."""
    model, holdout = _fit_or_load_model(inputs.load_dataset(spark, data_dir), params)
    return evaluation.prediction_table(model, holdout.test)


def feature_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Return each feature's share of the model's split gain."""
    model, _ = _fit_or_load_model(_load_model_dataset(spark, data_dir), params)
    return model.importances(spark)


def top_features(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Return the model's ten most important features."""
    return get_top_features(feature_importance(spark, data_dir, params))


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Compute training and holdout error by number of trees."""
    return evaluation.learning_curve(
        *_fit_or_load_model(inputs.load_dataset(spark, data_dir), params)
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Measure the increase in holdout error when each feature's values are permuted."""
    model, holdout = _fit_or_load_model(_load_model_dataset(spark, data_dir), params)
    return what_if.permutation_errors(model, holdout.test)


def driver_response_curves(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Compute the partial dependence of the prediction on past return and on volatility."""
    return what_if.partial_dependence(
        *_fit_or_load_model(inputs.load_dataset(spark, data_dir), params)
    )


def prediction_attributions(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Decompose each holdout prediction into a baseline plus one contribution per feature."""
    model, holdout = _fit_or_load_model(inputs.load_dataset(spark, data_dir), params)
    return tree_paths.attributions(model, holdout.test)


def score_latest_reports(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Save the model and use the saved copy to predict future flow for each equity fund's latest report."""
    study = inputs.create_study_folder(spark)
    model, _ = _fit_or_load_model(inputs.load_dataset(spark, data_dir), params)
    model.save(spark, study.model)
    return score_latest(
        inputs.read_raw_reports(spark, data_dir), Registry.read(spark, data_dir), study
    )


def report_run(
    spark: SparkSession, data_dir: str, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Run the report job on the dataset, the past predictions and the model's feature importances."""
    study = inputs.create_study_folder(spark)
    dataset = study.write_dataset_table(inputs.dataset(spark, data_dir))
    try:
        importances = _fit_or_load_model(dataset, params)[0].importances(spark)
    except InputError as error:
        logger.warning("The chart of importances stays empty: %s", error)
        importances = create_small_dataframe(spark, [], IMPORTANCES_SCHEMA)
    write_csv(inputs.predictions(spark, data_dir), study.predictions)
    write_importances(importances, study)
    return write_charts(study)


def _prepare_and_train(
    spark: SparkSession, data_dir: str, label: FlowLabel, params: BoostingParams
) -> DataFrame:
    study = inputs.create_study_folder(spark)
    prepare(
        inputs.read_raw_reports(spark, data_dir),
        Registry.read(spark, data_dir),
        study,
        label,
    )
    return train_model(study, params)


def _build_linear_training_table(spark: SparkSession, data_dir: str) -> TrainingTable:
    return TrainingTable.fit(
        inputs.load_dataset(
            spark, data_dir, [*_KEY_AND_LABEL_COLUMNS, *linear.EXPLANATORY_FEATURES]
        )
    )


def _load_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dataset rows, pruned to the model's columns to avoid shuffling or materializing the rest."""
    return inputs.load_dataset(
        spark, data_dir, [*_KEY_AND_LABEL_COLUMNS, *MODEL_FEATURES]
    )


def _fit_or_load_model(
    dataset: DataFrame, params: BoostingParams
) -> tuple[FlowModel, Holdout]:
    table = TrainingTable.fit(dataset)
    holdout = Holdout.split(table.rows)
    cache_dir = files.child(application_folder(dataset.sparkSession), "models")
    return (
        FlowModel.fit_or_load(holdout.train, table.medians, cache_dir, params),
        holdout,
    )
