"""Utilities for small control files on any file system available through the cluster's Hadoop configuration."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches names that are not hidden and do not start with "part-".
_NON_PART_FILE_GLOB = "{[^p_.],p[^a],pa[^r],par[^t],part[^-]}*"


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def validate_overwrite_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it does not exist or contains only part files and hidden files.

    Raises ``FileExistsError`` otherwise, so that a wrong output path cannot overwrite unrelated data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.isFile(hadoop_path) or fs.globStatus(
        _resolve_hadoop_path(spark, child(folder, _NON_PART_FILE_GLOB))[1]
    ):
        raise FileExistsError(
            f"{folder} holds something other than earlier output, so it is not replaced"
        )
    return folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if the path exists."""
    temp_path = child(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Does nothing if the folder already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that this run named and created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    path = child(parent, uuid.uuid4().hex)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        remove(spark, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
