"""End-to-end study pipeline that processes downloaded archives in four resumable stages."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.jobs.audit import write_audit_guide
from fundtide.jobs.folder import StudyFolder
from fundtide.jobs.model import train_model
from fundtide.jobs.prepare import prepare_folders
from fundtide.jobs.unpack import unpack
from fundtide.modeling.boosting import STUDY_PARAMS, BoostingParams
from fundtide.operators.fingerprints import table_fingerprint
from fundtide.plans.labels import FORWARD, FlowLabel
from fundtide.plans.sampling import DEFAULT_AUDIT_SAMPLE, AuditDraw
from fundtide.sources import files
from fundtide.sources.csv_files import read_csv
from fundtide.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage. ``run`` writes the result to ``output`` and returns the written rows."""

    name: str
    settings: object
    output: str
    run: Callable[[], DataFrame]

    def finish(self, study: StudyFolder, upstream_run_id: str | None) -> dict:
        """Run the stage unless it is already up to date, and return its completion marker."""
        spark = study.spark
        path = files.child(study.progress, f"{self.name}.json")
        inputs = repr((upstream_run_id, self.settings))
        marker = _read_completion_marker(spark, path)
        if marker.get("inputs") == inputs and files.exists(spark, self.output):
            logger.info("Stage %s is already finished", self.name)
            return marker

        # Invalidate the old marker first so that partially overwritten output is never treated as complete.
        files.write_text(spark, path, "{}")
        logger.info("Running stage %s", self.name)
        marker = {
            "inputs": inputs,
            "run": uuid.uuid4().hex,
            "output_rows": self.run().count(),
        }
        files.write_text(spark, path, json.dumps(marker))
        return marker


def run_study(
    report_downloads: DataFrame,
    registry_downloads: DataFrame,
    study: StudyFolder,
    as_of: date,
    months: int = 12,
    label: FlowLabel = FORWARD,
    params: BoostingParams = STUDY_PARAMS,
    sample_config: AuditDraw = DEFAULT_AUDIT_SAMPLE,
) -> DataFrame:
    """Run the unpack, prepare, model and audit stages and return the output row count of each.

    A stage is skipped if it has completed with the same settings since its upstream stage last ran. New
    downloads count as a settings change for the first stage. A stage failure aborts the run.
    """

    def train_and_predict() -> DataFrame:
        train_model(study, params)
        return read_csv(study.spark, study.predictions)

    downloads = (report_downloads, registry_downloads)
    raw = study.raw
    unpack_settings = (
        [table_fingerprint(df.drop("content")) for df in downloads],
        as_of,
        months,
    )
    stages = (
        _Stage(
            "unpack",
            unpack_settings,
            raw.root,
            lambda: unpack(*downloads, raw, as_of, months),
        ),
        _Stage(
            "prepare",
            label,
            study.dataset,
            lambda: prepare_folders(raw.reports, raw.registry, study, label),
        ),
        _Stage("model", params, study.predictions, train_and_predict),
        _Stage(
            "audit",
            sample_config,
            study.audit_guide,
            lambda: write_audit_guide(study, sample_config),
        ),
    )
    summary, upstream_run_id = [], None
    for stage_no, stage in enumerate(stages, start=1):
        marker = stage.finish(study, upstream_run_id)
        summary.append((stage_no, stage.name, marker["output_rows"]))
        upstream_run_id = marker["run"]
    return create_small_dataframe(
        study.spark, summary, "stage_no int, stage string, output_rows bigint"
    )


def _read_completion_marker(spark: SparkSession, path: str) -> dict:
    """Return the completion marker, or an empty dict if it is missing or was truncated by an interrupted run."""
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}
