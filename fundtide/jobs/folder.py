"""Output directory layout for the stages of a study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundtide.operators.columns import conform_columns
from fundtide.plans.panel import with_fund_id
from fundtide.schema import line_key
from fundtide.sources import files
from fundtide.sources.csv_files import read_csv, write_csv
from fundtide.sources.files import child
from fundtide.sources.raw_folders import RawFolders
from fundtide.sources.scratch import materialize
from fundtide.sources.tables import write_table

# Manifest of the CSV part files written by the prepare job, stored with both the CSV and Parquet datasets.
_CSV_PARTS = "_csv_parts"


class StudyFolder:
    """The outputs of a study, under a single root directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.raw = RawFolders(spark, child(root, "raw"))
        self.panel = child(root, "panel")
        self.quarantine = child(root, "quarantine")
        self.dataset = child(root, "dataset")
        self.dataset_table = child(root, "dataset.parquet")
        self.dataset_source = child(root, "dataset_source.json")
        self.dataset_columns = child(root, "dataset_columns.txt")
        self.model = child(root, "model")
        self.predictions = child(root, "predictions")
        self.importances = child(root, "importances")
        self.metrics = child(root, "metrics.json")
        self.forecasts = child(root, "forecasts")
        self.charts = child(root, "charts")
        self.audit_guide = child(root, "audit_guide")
        self.export = child(root, "export")
        self.progress = child(root, "progress")

    def write_dataset(self, dataset: DataFrame, *, compressed: bool = False) -> None:
        """Write a dataset already sorted by fund and date as CSV, along with its column list."""
        write_csv(dataset, self.dataset, compressed=compressed)
        files.write_text(
            self.spark,
            self.dataset_columns,
            "".join(f"{name}\n" for name in dataset.columns),
        )
        self._mark(self.dataset)
        if files.exists(self.spark, self.dataset_table):
            write_table(dataset.limit(0), self.dataset_table)

    def write_dataset_table(self, dataset: DataFrame) -> DataFrame:
        """Write the dataset as Parquet and read it back. Downstream stages use it until the CSV files change."""
        table = write_table(dataset, self.dataset_table)
        self._mark(self.dataset_table)
        return table

    def read_dataset(self) -> DataFrame:
        """Read the dataset with its declared types, adding ``fund_id`` if it is missing.

        The CSV folder is the source of truth. If the prepare job wrote it, the first read caches it as Parquet.
        """
        if self._is_marked(self.dataset_table):
            return self.spark.read.parquet(self.dataset_table)
        df = with_fund_id(read_csv(self.spark, self.dataset))
        if not self._is_marked(self.dataset):
            return materialize(df, "dataset")
        return self.write_dataset_table(df)

    def read_dataset_columns(self, columns: Sequence[str]) -> DataFrame:
        """Read the given columns, filling missing ones with null. Falls back to CSV if Parquet is absent or stale."""
        if self._is_marked(self.dataset_table):
            return conform_columns(self.spark.read.parquet(self.dataset_table), columns)
        return materialize(
            conform_columns(read_csv(self.spark, self.dataset), columns), "dataset"
        )

    def _mark(self, folder: str) -> None:
        files.write_text(self.spark, child(folder, _CSV_PARTS), self._csv_parts())

    def _is_marked(self, folder: str) -> bool:
        manifest_path = child(folder, _CSV_PARTS)
        return (
            files.exists(self.spark, manifest_path)
            and files.read_text(self.spark, manifest_path) == self._csv_parts()
        )

    def _csv_parts(self) -> str:
        return "\n".join(files.list_names(self.spark, self.dataset))
