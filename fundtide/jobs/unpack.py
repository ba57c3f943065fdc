"""Landing jobs that extract downloaded archives into the raw folders.

Files with the same name are overwritten; other files are left in place. Unreadable report archives are skipped
and recorded in the ``unreadable`` table. An unreadable or missing registry fails the job before any write.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.functions.months import file_month, trailing_months
from fundtide.operators.columns import require_columns
from fundtide.sources import files
from fundtide.sources.archives import ARCHIVE_COLUMNS, Archives
from fundtide.sources.downloads import KINDS, scan_download_folder
from fundtide.sources.raw_folders import RawFolders, UnpackResult
from fundtide.sources.scratch import materialize_scoped
from fundtide.sources.tables import write_table


def unpack(
    report_downloads: DataFrame,
    registry_downloads: DataFrame,
    raw: RawFolders,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Unpack the recent report archives and all registry archives, and list every file in the raw folders.

    Files that did not come from these archives are listed by path, with a null ``archive_id``.
    """

    def unpack_and_list_files() -> DataFrame:
        written_files = _land_archives(
            report_downloads, registry_downloads, raw, as_of, months
        ).files
        return written_files.unionByName(raw.other_files(written_files)).drop("path")

    return materialize_scoped(raw.spark, "listing", unpack_and_list_files)


def land_downloads(
    folder: str, raw: RawFolders, as_of: date, months: int = 12
) -> DataFrame:
    """Unpack a download folder like :func:`unpack` and return a status row per download, including empty ones.

    ``status`` is ignored (not a recent month), unreadable, superseded (later downloads overwrite all its
    files) or unpacked. ``files_kept`` and ``bytes_kept`` count what the raw folders retain from the download.
    """
    downloads = scan_download_folder(raw.spark, folder)
    join_keys = ["kind", "archive_id"]

    def unpack_and_summarize() -> DataFrame:
        result = _land_archives(*downloads, raw, as_of, months)
        processed_df = result.archives.select(
            *join_keys, "error", "member_count", F.lit(True).alias("taken")
        )
        file_stats_df = result.files.groupBy(*join_keys).agg(
            F.count("*").alias("files_kept"), F.sum("byte_count").alias("bytes_kept")
        )
        status = (
            F.when(F.isnull("taken"), "ignored")
            .when(F.isnotnull("error"), "unreadable")
            .when((F.col("member_count") > 0) & F.isnull("files_kept"), "superseded")
            .otherwise("unpacked")
        )
        byte_count = F.length("content").cast("bigint").alias("byte_count")
        downloads_df = _classify_downloads(*downloads).select(
            *join_keys, "file_name", byte_count
        )
        joined_df = downloads_df.join(processed_df, join_keys, "left").join(
            file_stats_df, join_keys, "left"
        )
        return joined_df.select(
            *downloads_df.columns, status.alias("status"), "files_kept", "bytes_kept"
        ).fillna(0)

    return materialize_scoped(raw.spark, "downloads", unpack_and_summarize)


def _land_archives(
    reports: DataFrame, registry: DataFrame, raw: RawFolders, as_of: date, months: int
) -> UnpackResult:
    require_columns(reports, ARCHIVE_COLUMNS, "the archives")
    Archives.check(registry).require_readable("registry")
    recent_reports = reports.where(
        file_month(F.col("file_name")).isin(trailing_months(as_of, months))
    )
    result = raw.unpack(_classify_downloads(recent_reports, registry))
    unreadable_df = result.archives.where(F.isnotnull("error")).drop(
        "kind", "member_count"
    )
    write_table(unreadable_df, files.child(raw.root, "unreadable"))
    return result


def _classify_downloads(*downloads: DataFrame) -> DataFrame:
    reports, registry = (
        df.select(F.lit(kind).alias("kind"), *ARCHIVE_COLUMNS)
        for kind, df in zip(KINDS, downloads, strict=True)
    )
    return reports.union(registry)
