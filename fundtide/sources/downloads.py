"""Load folders of downloaded ZIP files as archive tables.

A transfer tool that retains every download can identify each one with partition-style folders such as
``archive_id=7/landed_at=1764547200000000/``, where the timestamp is in epoch microseconds. Otherwise,
``archive_id`` defaults to a hash of the file's path and ``landed_at`` to its modification time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.sources import files
from fundtide.sources.listing import decode_name, list_files

KINDS = ("report", "registry")


def scan_download_folder(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load all files in the ``report`` and ``registry`` subfolders as two archive tables."""
    return [
        scan_zip_folder(spark, files.child(folder, kind), suffix="") for kind in KINDS
    ]


def scan_zip_folder(
    spark: SparkSession, folder: str, suffix: str = ".zip"
) -> DataFrame:
    """Recursively load non-hidden files ending in ``suffix``. Zero-byte downloads are included with empty content."""
    is_visible_match = F.col("path").endswith(suffix) & ~F.col("path").rlike(
        "(^|/)[._]"
    )
    files_df = (
        list_files(spark, folder)
        .where(is_visible_match & (F.col("byte_count") == 0))
        .select("path", "modified", F.lit(b""))
    )
    if files.exists(spark, folder):
        non_empty_df = spark.read.load(
            folder,
            format="binaryFile",
            pathGlobFilter=f"*{suffix}",
            recursiveFileLookup=True,
        )
        files_df = files_df.union(
            non_empty_df.select("path", "modificationTime", "content")
        )

    def extract_partition_value(name: str) -> Column:
        return F.regexp_extract("path", f"(?:^|/){name}=(-?[0-9]+)/", 1).try_cast(
            "bigint"
        )

    return files_df.toDF("path", "modified", "content").select(
        F.coalesce(
            extract_partition_value("archive_id"),
            F.shiftrightunsigned(F.xxhash64("path"), 1),
        ).alias("archive_id"),
        decode_name(F.substring_index("path", "/", -1)).alias("file_name"),
        F.coalesce(
            F.timestamp_micros(extract_partition_value("landed_at")), "modified"
        ).alias("landed_at"),
        "content",
    )
