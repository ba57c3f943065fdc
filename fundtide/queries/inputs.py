"""Readers for the input tables in a data directory, and intermediate results shared by many queries."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.jobs.folder import StudyFolder
from fundtide.plans.dataset import build_dataset
from fundtide.plans.panel import build_panel, with_fund_identifiers, materialize_panel
from fundtide.plans.predictions import parse_predictions
from fundtide.plans.registry import Registry
from fundtide.plans.universe import select_equity_panel
from fundtide.schema import PANEL_COLUMNS
from fundtide.sources.scratch import scratch_path
from fundtide.sources.tables import read_table

# Default end date of the study period.
AS_OF = date(2025, 12, 31)


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily reports.

    Parsing costs far more than reading, so repartition first if there are multiple partitions but fewer than cores.
    """
    reports = read_table(spark, data_dir, "daily_reports")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        reports.repartition(parallelism, "line_id")
        if 1 < reports.rdd.getNumPartitions() < parallelism
        else reports
    )


def read_report_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_archives")


def read_registry_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_archives")


def read_class_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Read the registry's funds and classes, without subclasses."""
    return Registry.read(spark, data_dir, subclasses=False)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_predictions(read_table(spark, data_dir, "past_predictions"))


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw report lines with normalized IDs, including lines without a valid ID or date."""
    return with_fund_identifiers(read_raw_reports(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(read_raw_reports(spark, data_dir))


def load_panel(
    spark: SparkSession, data_dir: str, fields: Collection[str] = PANEL_COLUMNS
) -> DataFrame:
    """Materialize the selected panel fields for queries that scan them multiple times."""
    return materialize_panel(read_raw_reports(spark, data_dir), fields)


def load_equity_panel(
    spark: SparkSession, data_dir: str, fields: Collection[str]
) -> DataFrame:
    """Materialize the selected panel fields for equity funds only."""
    return select_equity_panel(
        read_raw_reports(spark, data_dir), Registry.read(spark, data_dir), fields
    ).rows


def dataset(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the selected dataset columns (all by default) as a lazy plan, for queries that scan them once."""
    return build_dataset(
        read_raw_reports(spark, data_dir),
        Registry.read(spark, data_dir),
        columns=columns,
    )


def load_dataset(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the selected dataset columns (all by default) for queries that scan them multiple times."""
    return build_dataset(
        read_raw_reports(spark, data_dir),
        Registry.read(spark, data_dir),
        columns=columns,
        stored=True,
    )


def create_study_folder(spark: SparkSession) -> StudyFolder:
    """Return an empty study folder in scratch space."""
    return StudyFolder(spark, scratch_path(spark, "study"))
