"""File listing and safe file name encoding."""

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.sources import files
from fundtide.sources.tables import create_small_dataframe
from fundtide.sources.zip_tasks import resolve_arrow_path

# Characters that are percent-encoded in file names, in addition to a leading dot or underscore.
_UNSAFE_CHARS = "%/\\:\0"
_HIDDEN_FILE_PREFIXES = "._"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative ``path``, ``byte_count`` and ``modified`` time.

    Includes zero-byte files, which Spark's readers silently skip. A missing folder gives an empty result.
    """
    fs, root = resolve_arrow_path(files.qualify_path(spark, folder))
    file_infos = fs.get_file_info(
        FileSelector(root, allow_not_found=True, recursive=True)
    )
    rows = (
        (info.path[len(root) :].lstrip("/"), info.size, info.mtime)
        for info in file_infos
        if info.type == FileType.File
    )
    return create_small_dataframe(
        spark, rows, "path string, byte_count bigint, modified timestamp"
    )


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Spread a file listing across all shuffle partitions. It is small, so Spark would otherwise use few tasks."""
    return listing_df.repartition(
        int(listing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def encode_name(name: Column) -> Column:
    """Percent-encode an untrusted name as one path segment, preventing path traversal, collisions and hidden files."""
    for character in _UNSAFE_CHARS:
        name = F.replace(name, F.lit(character), F.lit(_percent_encode(character)))
    for character in _HIDDEN_FILE_PREFIXES:
        name = F.regexp_replace(name, f"^[{character}]", _percent_encode(character))
    return name


def decode_name(name: Column) -> Column:
    """Decode a name produced by :func:`encode_name`."""
    for character in reversed(_UNSAFE_CHARS + _HIDDEN_FILE_PREFIXES):
        name = F.replace(name, F.lit(_percent_encode(character)), F.lit(character))
    return name


def _percent_encode(character: str) -> str:
    return f"%{ord(character):02X}"
