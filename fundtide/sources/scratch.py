"""Materialize intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

A result that is read multiple times is written there once as Parquet. It then survives executor
loss, each read benefits from column pruning, and the planner has accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fundtide.sources import files
from fundtide.sources.tables import parquet_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder on shared storage. It is deleted when the application exits."""
    folder = files.child(
        _shared_folder(spark), f"fundtide-{spark.sparkContext.applicationId}"
    )
    files.create_temp_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. DataFrames that read it must not outlive the context."""
    with files.temporary_folder(spark, application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active scratch scope, or in the application folder if there is none."""
    return files.child(
        _scope_folder.get() or application_folder(spark), f"{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the DataFrame to shared storage and read it back, truncating its lineage."""
    return _store(rows, scratch_path(rows.sparkSession, label))


def materialize_scoped(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``build`` as :func:`materialize` does, then delete its intermediate scratch data."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _store(build(), path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that MLlib can truncate lineage during long fits."""
    folder = _shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def _store(rows: DataFrame, path: str) -> DataFrame:
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundtide-"))
    return sc.getCheckpointDir()
