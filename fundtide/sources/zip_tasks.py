"""Per-file operations with no Spark built-in: reading ZIP archives and numbering CSV records.

The functions that take batches run as ``mapInArrow`` tasks. They are pickled by value and import
nothing else from this package, so executors do not need it installed.
"""

import csv
import hashlib
import io
import logging
import lzma
import posixpath
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_CHUNK_SIZE = 1 << 22
_MAX_FIELD_CHARS = 2**31 - 1

# Raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

# Matches complete records. Quoting begins only at the start of a field, and quoted fields may contain newlines.
_COMPLETE_RECORDS_PATTERN = re.compile(
    r"""(?:(?:[^"\n]++|(?<=[^;\n])"|"(?:[^"]++|"")*+")*+\n)*+"""
)
# CSV parsers treat a lone CR as a line ending, so it is escaped as ESC followed by "r" before parsing.
_ESCAPE = "\x1b"
_ESCAPE_SEQUENCES = {"\r": f"{_ESCAPE}r", _ESCAPE: f"{_ESCAPE}e"}
_LONE_CR = re.compile(r"\r(?!\n)")


class StorageError(Exception):
    """Raised when a file cannot be written because of a storage failure rather than a corrupt archive."""


def check_archives(batches: Batches, schema: pa.Schema) -> Batches:
    """Validate each archive, replacing its ``content`` with its ``member_names`` and, if corrupt, an ``error``."""
    for batch in batches:
        archives = batch.to_pylist()
        for archive in archives:
            with _capture_archive_errors(archive), zipfile.ZipFile(
                io.BytesIO(archive.pop("content"))
            ) as zip_file:
                archive["member_names"] = _file_names(zip_file)
                _verify_checksums(zip_file, zip_file.infolist())
        yield pa.RecordBatch.from_pylist(archives, schema)


def extract_archives(batches: Batches, schema: pa.Schema, folder: str) -> Batches:
    """Extract each archive into ``folder``, replacing its ``content`` with ``members`` metadata or an ``error``."""
    fs, root = resolve_arrow_path(folder)

    def extract_member(zip_file: zipfile.ZipFile, name: str) -> dict:
        staging_path = posixpath.join(root, uuid.uuid4().hex)
        try:
            with zip_file.open(name) as source, fs.open_output_stream(
                staging_path
            ) as target:
                return {
                    "member_name": name,
                    "draft": staging_path,
                    **_compute_size_and_hash(source, target.write),
                }
        except OSError as error:
            # Both codecs and file systems raise OSError. If the member is readable, the file system failed.
            _verify_checksums(zip_file, [zip_file.getinfo(name)])
            raise StorageError(f"Cannot write {staging_path}") from error

    for batch in batches:
        archives = batch.to_pylist()
        for archive in archives:
            with _capture_archive_errors(archive), zipfile.ZipFile(
                io.BytesIO(archive.pop("content"))
            ) as zip_file:
                names = _file_names(zip_file)
                _verify_checksums(
                    zip_file,
                    set(zip_file.infolist()) - set(map(zip_file.getinfo, names)),
                )
                archive["members"] = [extract_member(zip_file, name) for name in names]
        yield pa.RecordBatch.from_pylist(archives, schema)


def publish_drafts(batches: Batches, schema: pa.Schema, folder: str) -> Batches:
    """Move each staged file (``draft``) to its ``path`` under ``folder``, unless a previous task attempt moved it."""
    fs, root = resolve_arrow_path(folder)
    for batch in batches:
        for staging_path, path in zip(
            batch["draft"].to_pylist(), batch["path"].to_pylist(), strict=True
        ):
            target_path = posixpath.join(root, path)
            if [
                info.type for info in fs.get_file_info([staging_path, target_path])
            ] != [FileType.NotFound, FileType.File]:
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(staging_path, target_path)
        yield batch.select(schema.names)


def describe_files(batches: Batches, schema: pa.Schema, folder: str) -> Batches:
    """Add the ``byte_count`` and ``sha256`` of the file at each ``path`` under ``folder``."""
    for file, stream in _open_files(batches, folder):
        yield pa.RecordBatch.from_pylist(
            [file | _compute_size_and_hash(stream)], schema
        )


def read_member_records(
    batches: Batches, schema: pa.Schema, header: Sequence[str], encoding: str
) -> Batches:
    """Yield the numbered records of every CSV member. A corrupt archive yields the records read before the error."""
    return _read_csv_members(
        batches,
        lambda source_key, stream: _records(
            source_key, stream, schema, header, encoding
        ),
    )


def read_member_headers(batches: Batches, schema: pa.Schema, encoding: str) -> Batches:
    """Yield the header and record count of each member that :func:`read_member_records` reads."""

    def summarize_member(source_key: tuple, stream: IO[bytes]) -> Batches:
        chunk_stats = [
            (header, len(record_numbers))
            for header, record_numbers, _ in _parse_csv_stream(stream, encoding)
        ] or [([], 0)]
        row = *source_key, chunk_stats[-1][0], sum(count for _, count in chunk_stats)
        yield pa.record_batch([[value] for value in row], schema=schema)

    return _read_csv_members(batches, summarize_member)


def read_file_records(
    batches: Batches,
    schema: pa.Schema,
    header: Sequence[str],
    encoding: str,
    folder: str,
) -> Batches:
    """Stream the file at each ``path`` under ``folder`` and yield its numbered records."""
    for file, stream in _open_files(batches, folder):
        yield from _records(
            (file["volume"], file["member_name"]), stream, schema, header, encoding
        )


def resolve_arrow_path(folder: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


@contextmanager
def _capture_archive_errors(archive: dict) -> Iterator[None]:
    try:
        yield
    except pa.ArrowException:
        raise
    except _CORRUPT_ARCHIVE_ERRORS as error:
        archive["error"] = f"{type(error).__name__}: {error}"
        if "file_name" in archive:
            message = "Archive %(archive_id)s (%(file_name)s) is unreadable: %(error)s"
            logging.getLogger(__name__).warning(message, archive)


def _file_names(zip_file: zipfile.ZipFile) -> list[str]:
    return [
        name
        for name in dict.fromkeys(zip_file.namelist())
        if name and not name.endswith("/")
    ]


def _verify_checksums(
    zip_file: zipfile.ZipFile, entries: Iterable[zipfile.ZipInfo]
) -> None:
    """Read each entry to EOF, which makes zipfile verify its checksum."""
    for entry in entries:
        with zip_file.open(entry) as stream:
            while stream.read(_CHUNK_SIZE):
                pass


def _compute_size_and_hash(
    stream: IO[bytes], consume: Callable[[bytes], int] = len
) -> dict:
    byte_count, digest = 0, hashlib.sha256()
    while chunk := stream.read(_CHUNK_SIZE):
        byte_count += consume(chunk)
        digest.update(chunk)
    return {"byte_count": byte_count, "sha256": digest.hexdigest()}


def _open_files(batches: Batches, folder: str) -> Iterator[tuple[dict, IO[bytes]]]:
    fs, root = resolve_arrow_path(folder)
    for file in (file for batch in batches for file in batch.to_pylist()):
        with fs.open_input_stream(
            posixpath.join(root, file["path"]), compression=None
        ) as stream:
            yield file, stream


def _read_csv_members(
    batches: Batches, read_member: Callable[[tuple, IO[bytes]], Batches]
) -> Batches:
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        with _capture_archive_errors(archive), zipfile.ZipFile(
            io.BytesIO(archive["content"])
        ) as zip_file:
            for name in _file_names(zip_file):
                if name.endswith(".csv"):
                    with zip_file.open(name) as stream:
                        yield from read_member((archive["archive_id"], name), stream)


def _records(
    source_key: tuple,
    stream: IO[bytes],
    schema: pa.Schema,
    column_names: Sequence[str],
    encoding: str,
) -> Batches:
    for header, record_numbers, columns in _parse_csv_stream(stream, encoding):
        null_column = pa.nulls(len(record_numbers), pa.string())
        selected = (
            columns[header.index(name)] if name in header else null_column
            for name in column_names
        )
        yield pa.record_batch(
            [
                *(pa.repeat(value, len(record_numbers)) for value in source_key),
                record_numbers,
                *selected,
            ],
            schema=schema,
        )


def _parse_csv_stream(
    stream: IO[bytes], encoding: str
) -> Iterator[tuple[list[str], np.ndarray, list[pa.Array]]]:
    """Parse a CSV stream in chunks, yielding the header, record numbers and one array per column for each chunk."""
    header, next_record_number = None, 1
    for chunk in _iter_record_chunks(stream, encoding):
        escaped_chunk = _LONE_CR.sub(
            _ESCAPE_SEQUENCES["\r"], chunk.replace(_ESCAPE, _ESCAPE_SEQUENCES[_ESCAPE])
        )
        table = _parse_chunk(escaped_chunk, len(header or _first_record(escaped_chunk)))
        columns = [column.combine_chunks() for column in table.columns]
        for character, escape_sequence in (
            _ESCAPE_SEQUENCES.items() if escaped_chunk != chunk else ()
        ):
            columns = [
                pc.replace_substring(column, escape_sequence, character)
                for column in columns
            ]
        if header is None:
            header, columns = [column[0].as_py() for column in columns], [
                column[1:] for column in columns
            ]
        yield header, np.arange(
            next_record_number, next_record_number + len(columns[0])
        ), columns
        next_record_number += len(columns[0])


def _iter_record_chunks(stream: IO[bytes], encoding: str) -> Iterator[str]:
    """Yield decoded text in chunks that contain at least one record and end on a record boundary."""
    text = io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="")
    buffer = ""
    while (block := text.read(_CHUNK_SIZE)) or buffer:
        buffer += block
        if len(block) < _CHUNK_SIZE:
            # At EOF, terminate the last record and close any unterminated quote.
            buffer += (
                "\r\n" if _COMPLETE_RECORDS_PATTERN.fullmatch(f"{buffer}\n") else '"\n'
            )
            end = len(buffer)
        else:
            end = _COMPLETE_RECORDS_PATTERN.match(buffer).end()
        chunk, buffer = buffer[:end], buffer[end:]
        if not re.fullmatch(r"(?:\r?\n)*+", chunk):
            yield chunk


def _parse_chunk(chunk: str, width: int) -> pa.Table:
    """Parse a CSV chunk with Arrow, padding or truncating ragged rows to ``width`` fields and preserving row order."""
    schema = pa.schema((str(index), pa.string()) for index in range(width))
    ragged_rows = {}
    # The leading newline prevents Arrow from treating the chunk's first character as a byte-order mark.
    content = f"\n{chunk}".encode()

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = dict(
            zip(schema.names, _first_record(row.text), strict=False)
        )
        return "skip"

    table = arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=schema.names, use_threads=False, block_size=len(content) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=";",
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(column_types=schema),
    )
    if not ragged_rows:
        return table
    repaired_table = pa.Table.from_pylist(list(ragged_rows.values()), schema)
    row_indices = np.append(
        np.delete(np.arange(len(table) + len(ragged_rows)), list(ragged_rows)),
        list(ragged_rows),
    )
    return pa.concat_tables([table, repaired_table]).take(np.argsort(row_indices))


def _first_record(text: str) -> list[str]:
    csv.field_size_limit(_MAX_FIELD_CHARS)
    return next(filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";")))
