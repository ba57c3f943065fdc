"""Jobs that transform raw reports into the typed panel and write the labelled dataset."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.jobs.folder import StudyFolder
from fundtide.plans.dataset import label_panel, filter_labelled_rows
from fundtide.plans.labels import FORWARD, FlowLabel
from fundtide.plans.panel import build_panel, get_rejected_lines
from fundtide.plans.registry import Registry
from fundtide.plans.universe import select_equity_panel
from fundtide.settings import PLAIN_CSV_ROWS
from fundtide.sources import files
from fundtide.sources.archives import read_report_archives
from fundtide.sources.csv_files import read_csv
from fundtide.sources.raw_folders import read_report_folder
from fundtide.sources.scratch import scratch_scope
from fundtide.sources.tables import write_table

logger = logging.getLogger(__name__)


def parse_with_quarantine(
    reports: DataFrame, quarantine_path: str, *passthrough_cols: str
) -> DataFrame:
    """Return the typed panel and overwrite the Parquet table at ``quarantine_path`` with the rejected lines."""
    panel = build_panel(reports, *passthrough_cols)
    write_table(get_rejected_lines(reports), quarantine_path)
    return panel


def prepare(
    reports: DataFrame,
    registry: Registry | None,
    study: StudyFolder,
    label: FlowLabel = FORWARD,
) -> DataFrame:
    """Write the dataset and its source metadata (registry and fund matching rule), then read the dataset back."""
    with scratch_scope(study.spark):
        panel, rule = select_equity_panel(reports, registry)
        metadata = {"registry_source": registry and registry.source, "matched_by": rule}
        logger.info(
            "Equity funds are matched by %(matched_by)s; the registry is %(registry_source)s",
            metadata,
        )
        dataset = filter_labelled_rows(label_panel(panel, label))
        study.write_dataset(
            dataset, compressed=panel.count() > PLAIN_CSV_ROWS.of(study.spark)
        )
    files.write_text(study.spark, study.dataset_source, json.dumps(metadata) + "\n")
    return read_csv(study.spark, study.dataset, dataset.columns)


def prepare_archives(
    report_downloads: DataFrame,
    registry_downloads: DataFrame,
    study: StudyFolder,
    label: FlowLabel = FORWARD,
) -> DataFrame:
    """Run :func:`prepare` on the files inside downloaded archives, without extracting them first."""
    with scratch_scope(study.spark):
        registry = Registry.from_archives(registry_downloads)
        return prepare(read_report_archives(report_downloads), registry, study, label)


def prepare_folders(
    reports_dir: str, registry_dir: str, study: StudyFolder, label: FlowLabel = FORWARD
) -> DataFrame:
    """Run :func:`prepare` on folders of report and registry files, and add a ``matched_by`` column."""
    spark = study.spark
    with scratch_scope(spark):
        dataset = prepare(
            read_report_folder(spark, reports_dir),
            Registry.from_folder(spark, registry_dir),
            study,
            label,
        )
    metadata = json.loads(files.read_text(spark, study.dataset_source))
    return dataset.withColumn("matched_by", F.lit(metadata["matched_by"]))
