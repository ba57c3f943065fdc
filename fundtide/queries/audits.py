"""Queries that audit the prepared dataset against the published source data."""

from pyspark.sql import DataFrame, SparkSession

from fundtide.jobs.audit import export_raw_layout, write_audit_guide
from fundtide.plans.panel import build_panel
from fundtide.plans.reconciliation import reconcile
from fundtide.plans.sampling import DEFAULT_AUDIT_SAMPLE
from fundtide.queries import inputs
from fundtide.schema import PANEL_COLUMNS, REPORT_KEY, REPORT_NUMBERS
from fundtide.sources.archives import read_report_archives
from fundtide.sources.csv_files import write_csv
from fundtide.sources.scratch import scratch_path


def eligible_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds with enough distinct dates in the dataset to be audited."""
    return DEFAULT_AUDIT_SAMPLE.eligible_funds(
        inputs.dataset(spark, data_dir, ["fund_id", "report_date"])
    )


def audit_dates_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample three audit dates per eligible fund, from the reference month if possible."""
    return DEFAULT_AUDIT_SAMPLE.draw_dates(
        inputs.dataset(spark, data_dir, ["fund_id", "report_date", "line_id"])
    )


def audit_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job, sampling two funds on three dates each, in the layout of the published files."""
    study = inputs.create_study_folder(spark)
    write_csv(
        inputs.dataset(spark, data_dir, ["line_id", *PANEL_COLUMNS]), study.dataset
    )
    return write_audit_guide(study)


def raw_layout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full dataset in the layout of the published files, as spreadsheet-compatible text."""
    dataset = inputs.load_dataset(spark, data_dir, ["line_id", *PANEL_COLUMNS])
    return export_raw_layout(dataset, scratch_path(spark, "export"))


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dataset row against the rows with the same report key in the published archives."""
    dataset = inputs.load_dataset(
        spark, data_dir, ["line_id", *REPORT_KEY, *REPORT_NUMBERS]
    )
    return reconcile(
        dataset,
        build_panel(
            read_report_archives(inputs.read_report_downloads(spark, data_dir))
        ),
    )
