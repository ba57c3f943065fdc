"""Queries that build, preprocess and profile the equity dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.jobs.prepare import prepare, prepare_archives
from fundtide.jobs.refresh import RefreshedDataset
from fundtide.modeling.training import (
    Holdout,
    TrainingTable,
    preprocess_with_train_stats,
    assign_chronological_split,
    purge_label_overlap,
)
from fundtide.operators.quantiles import trim_outliers
from fundtide.plans import profiles
from fundtide.plans.labels import AS_CODED, FORWARD, FlowLabel, compute_label_variants
from fundtide.plans.panel import FLOW_FIELDS
from fundtide.plans.registry import Registry
from fundtide.queries import inputs
from fundtide.schema import LABEL
from fundtide.sources.scratch import materialize, scratch_path
from fundtide.sources.tables import read_table

_KEY_COLUMNS = ("line_id", "fund_id", "report_date")


def prepared_dataset(
    spark: SparkSession, data_dir: str, label: FlowLabel = FORWARD
) -> DataFrame:
    """Run the preparation job and return the saved equity dataset with 16 features and the forward label."""
    return prepare(
        inputs.read_raw_reports(spark, data_dir),
        Registry.read(spark, data_dir),
        inputs.create_study_folder(spark),
        label,
    )


def prepared_dataset_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job with the mostly backward-looking label used in earlier results."""
    return prepared_dataset(spark, data_dir, AS_CODED)


def prepare_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the report and registry files in the downloaded archives."""
    downloads = inputs.read_report_downloads(
        spark, data_dir
    ), inputs.read_registry_downloads(spark, data_dir)
    return prepare_archives(*downloads, inputs.create_study_folder(spark))


def prepare_with_legacy_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job with only the legacy registry, so equity funds are selected by reported fund type."""
    registry = Registry.from_legacy(read_table(spark, data_dir, "legacy_registry"))
    return prepare(
        inputs.read_raw_reports(spark, data_dir),
        registry,
        inputs.create_study_folder(spark),
    )


def incremental_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset without the latest report file, load that file incrementally, and flag the new rows."""
    reports = inputs.read_raw_reports(spark, data_dir)
    registry = Registry.read(spark, data_dir)
    latest_file = reports.agg(F.max("source_file")).first()[0] or ""
    dataset = RefreshedDataset(spark, scratch_path(spark, "dataset"))
    dataset.rebuild(
        reports.where(F.col("source_file") != latest_file),
        registry,
        f"before {latest_file}",
    )
    dataset.append(
        reports.where(F.col("source_file") == latest_file), registry, latest_file
    )
    return (
        dataset.read()
        .withColumn("is_new", F.col("added_by") == latest_file)
        .drop("added_by")
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: trim label outliers, compress the label, and impute missing features with medians."""
    return TrainingTable.fit(
        inputs.load_dataset(
            spark, data_dir, [*_KEY_COLUMNS, *profiles.PROFILED_COLUMNS]
        )
    ).model_input()


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the trimmed rows chronologically and assign the first 80% to train and the rest to test."""
    return assign_chronological_split(
        trim_outliers(
            inputs.load_dataset(spark, data_dir, [*_KEY_COLUMNS, LABEL]), LABEL
        ).select(*_KEY_COLUMNS)
    )


def purged_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chronologically, marking training rows whose label window overlaps the test period as purged."""
    trimmed_df = trim_outliers(
        inputs.load_dataset(spark, data_dir, [*_KEY_COLUMNS, "label_end_date", LABEL]),
        LABEL,
    ).drop(LABEL)
    return purge_label_overlap(assign_chronological_split(trimmed_df)).select(
        *_KEY_COLUMNS, "row_no", "label_end_date", "split"
    )


def train_fitted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input after splitting, so test rows do not leak into the trim bounds and medians."""
    return preprocess_with_train_stats(
        inputs.load_dataset(
            spark, data_dir, [*_KEY_COLUMNS, *profiles.PROFILED_COLUMNS]
        )
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians, trim quantiles and missing-value counts for each feature and the label."""
    return profiles.exact_profile(
        inputs.load_dataset(spark, data_dir, profiles.PROFILED_COLUMNS)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and trim quantiles for each feature and the label in one pass."""
    return profiles.approximate_profile(
        inputs.dataset(spark, data_dir, profiles.PROFILED_COLUMNS)
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's linear and rank correlation with future flow."""
    return profiles.label_correlations(
        inputs.load_dataset(spark, data_dir, ["line_id", *profiles.PROFILED_COLUMNS])
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the earliest 80% of rows and the rest."""
    holdout = Holdout.split(
        inputs.load_dataset(
            spark, data_dir, [*_KEY_COLUMNS, *profiles.PROFILED_COLUMNS]
        )
    )
    return profiles.distribution_shift(holdout.train, holdout.test)


def label_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how strongly the two label variants correlate with flow already known on the report date."""
    return profiles.compare_labels(
        materialize(
            compute_label_variants(
                inputs.load_equity_panel(spark, data_dir, FLOW_FIELDS)
            ),
            "labels",
        )
    )
