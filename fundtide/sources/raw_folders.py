"""Read folders of published CSV files, and extract archives into the following layout.

<root>/reports/<file>                 report files from all archives
<root>/registry/<archive_id>/<file>   one folder per registry archive
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.operators.picking import last_per_key
from fundtide.operators.tasks import map_batches
from fundtide.sources import files, zip_tasks
from fundtide.sources.archives import REPORT_LAYOUT
from fundtide.sources.listing import (
    decode_name,
    encode_name,
    list_files,
    repartition_listing,
)
from fundtide.sources.scratch import materialize

_FOLDERS = {"report": "reports", "registry": "registry"}
_EXTRACTED_SCHEMA = (
    "kind string, archive_id bigint, file_name string, landed_at timestamp, error string, "
    "members array<struct<member_name: string, draft: string, byte_count: bigint, sha256: string>>"
)
_FILE_SCHEMA = "kind string, archive_id bigint, member_name string, byte_count bigint, sha256 string, path string"


@dataclass(frozen=True)
class UnpackResult:
    """Extraction results: each archive's ``member_count`` or ``error``, and the ``files`` that were written."""

    archives: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class RawFolders:
    """Extracted report and registry files under a common root on shared storage."""

    spark: SparkSession
    root: str

    @property
    def reports(self) -> str:
        return files.child(self.root, _FOLDERS["report"])

    @property
    def registry(self) -> str:
        return files.child(self.root, _FOLDERS["registry"])

    def unpack(self, downloads_df: DataFrame) -> UnpackResult:
        """Extract the readable archives of each ``kind``, keeping the latest member for each target path.

        Each archive is decompressed once into staging files by the task that reads it, so only metadata is
        shuffled. The selected files are then renamed, so a failed or retried task leaves no partial output.
        """
        registry_folder = F.concat_ws("/", F.lit(_FOLDERS["registry"]), "archive_id")
        folder = F.when(F.col("kind") == "report", _FOLDERS["report"]).otherwise(
            registry_folder
        )
        path = F.concat_ws("/", folder, encode_name(F.col("member_name")))
        root = files.qualify_path(self.spark, self.root)
        with files.temporary_folder(
            self.spark, files.child(root, "_drafts")
        ) as staging_folder:
            extracted_df = map_batches(
                downloads_df,
                zip_tasks.extract_archives,
                _EXTRACTED_SCHEMA,
                folder=staging_folder,
            )
            archives_df = materialize(extracted_df, "drafts")
            members_df = archives_df.select(
                "kind", "archive_id", "landed_at", F.inline("members")
            ).withColumn("path", path)
            latest_df = repartition_listing(
                last_per_key(members_df, ["path"], ["landed_at", "archive_id"])
            )
            written_df = materialize(
                map_batches(
                    latest_df, zip_tasks.publish_drafts, _FILE_SCHEMA, folder=root
                ),
                "files",
            )
        return UnpackResult(
            archives_df.withColumn("member_count", F.array_size("members")).drop(
                "members"
            ),
            written_df,
        )

    def other_files(self, known_df: DataFrame) -> DataFrame:
        """List report and registry files whose ``path`` is not in ``known_df``, in the file schema of :meth:`unpack`."""
        reports_df, registry_df = (
            list_files(self.spark, files.child(self.root, folder)).select(
                F.lit(kind).alias("kind"),
                F.col("path").alias("member_name"),
                F.concat(F.lit(f"{folder}/"), "path").alias("path"),
            )
            for kind, folder in _FOLDERS.items()
        )
        untracked_df = repartition_listing(
            reports_df.union(registry_df).join(known_df, "path", "left_anti")
        )
        return map_batches(
            untracked_df,
            zip_tasks.describe_files,
            _FILE_SCHEMA,
            folder=files.qualify_path(self.spark, self.root),
        )


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, subfolder (``volume``) and ``member_name`` of each CSV file, including empty files.

    Raises ``InputError`` if there are no CSV files.
    """
    listing_df = list_files(spark, folder).where(
        F.col("path").endswith(".csv") & ~F.col("path").rlike(r"(^|/)\.")
    )
    if listing_df.isEmpty():
        raise InputError(f"There is no CSV file in {folder}")
    name = decode_name(F.substring_index("path", "/", -1))
    return listing_df.select(
        "path",
        F.regexp_extract("path", "(?s)(.*)/", 1).alias("volume"),
        name.alias("member_name"),
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all report lines as strings, matching columns by header name. Files are identified by relative path."""
    listing_df = list_csv_files(spark, folder).withColumn(
        "member_name", decode_name(F.col("path"))
    )
    return REPORT_LAYOUT.read_files(listing_df, folder).drop("volume")
