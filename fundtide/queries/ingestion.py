"""Queries over the downloaded archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.jobs.merge import ReportTable
from fundtide.jobs.unpack import unpack
from fundtide.plans import quality
from fundtide.plans.panel import build_panel
from fundtide.plans.registry import Registry
from fundtide.queries import inputs
from fundtide.sources.archives import Archives, read_report_archives
from fundtide.sources.raw_folders import read_report_folder
from fundtide.sources.scratch import scratch_path


def unpack_archives(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF, months: int = 12
) -> DataFrame:
    """Unpack the recent report archives and the registry archives, and list the extracted files."""
    downloads = inputs.read_report_downloads(
        spark, data_dir
    ), inputs.read_registry_downloads(spark, data_dir)
    return unpack(*downloads, inputs.create_study_folder(spark).raw, as_of, months)


def unpacked_report_rows(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF, months: int = 12
) -> DataFrame:
    """Unpack the recent archives and read the CSV files as one table, aligning columns by header name."""
    raw_folders = inputs.create_study_folder(spark).raw
    unpack(
        inputs.read_report_downloads(spark, data_dir),
        inputs.read_registry_downloads(spark, data_dir),
        raw_folders,
        as_of,
        months,
    )
    return read_report_folder(spark, raw_folders.reports)


def archive_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the latest readable copy of each report file as strings."""
    return read_report_archives(inputs.read_report_downloads(spark, data_dir))


def ingest_status(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF, months: int = 12
) -> DataFrame:
    """Check whether each recent month's report archives are present and readable."""
    return quality.monthly_status(
        Archives.check(inputs.read_report_downloads(spark, data_dir)), as_of, months
    )


def archives_to_download_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """List report archives whose latest download is corrupt, and whether an earlier one serves as a fallback."""
    return quality.find_corrupt_downloads(
        Archives.check(inputs.read_report_downloads(spark, data_dir))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each report file's header with the ten expected columns."""
    return quality.detect_header_drift(
        Archives.check(inputs.read_report_downloads(spark, data_dir))
    )


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten each archive's registry, falling back to its legacy file if the current one is incomplete."""
    return Registry.from_archives(
        inputs.read_registry_downloads(spark, data_dir)
    ).flatten()


def merge_republished_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily reports, merge in those republished in the archives, and return each report's merge outcome."""
    table = ReportTable(spark, scratch_path(spark, "reports"))
    table.merge(inputs.panel(spark, data_dir), "daily_reports")
    table.merge(build_panel(archive_report_rows(spark, data_dir)), "report_archives")
    return table.read()
