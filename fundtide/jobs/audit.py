"""Audit jobs that export dataset rows in the layout of the published files for manual reconciliation."""

from pyspark.sql import DataFrame

from fundtide.jobs.folder import StudyFolder
from fundtide.plans.raw_layout import to_raw_layout
from fundtide.plans.sampling import DEFAULT_AUDIT_SAMPLE, AuditDraw
from fundtide.schema import REPORT_FIELDS, line_key
from fundtide.sources.csv_files import read_spreadsheet_csv, write_spreadsheet_csv
from fundtide.sources.scratch import scratch_scope


def write_audit_guide(
    study: StudyFolder, sample_config: AuditDraw = DEFAULT_AUDIT_SAMPLE
) -> DataFrame:
    """Write a small sample of the stored dataset to a single file, sorted by fund and date, and read it back."""
    with scratch_scope(study.spark):
        sample_df = (
            sample_config.draw_rows(study.read_dataset())
            .repartition(1)
            .sortWithinPartitions("fund_id", "report_date")
        )
        write_spreadsheet_csv(to_raw_layout(sample_df), study.audit_guide)
    return read_spreadsheet_csv(study.spark, study.audit_guide)


def export_raw_layout(dataset: DataFrame, path: str) -> DataFrame:
    """Export a dataset as spreadsheet-compatible CSV and return the formatted rows with their line keys."""
    formatted_df = to_raw_layout(dataset, *line_key(dataset.columns))
    write_spreadsheet_csv(formatted_df.select(*REPORT_FIELDS), path)
    return formatted_df
