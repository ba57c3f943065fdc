"""Read downloaded ZIP archives as tables.

An archive table has one row per download: ``archive_id``, ``file_name``, ``landed_at`` and ``content``.
It is read in two passes. The first validates every checksum and materializes a small inventory, from which
Spark selects the copy of each file to use. The second parses the archives in the tasks that read them and
then filters out records from corrupt and superseded copies, so archive bytes are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.parsing import blank_to_null
from fundtide.operators.columns import require_columns
from fundtide.operators.joins import lookup_join
from fundtide.operators.picking import last_per_key
from fundtide.operators.tasks import map_batches
from fundtide.schema import REPORT_HEADER
from fundtide.sources import files, zip_tasks
from fundtide.sources.listing import repartition_listing
from fundtide.sources.scratch import materialize

ARCHIVE_COLUMNS = ("archive_id", "file_name", "landed_at", "content")
ARCHIVE_SCHEMA = (
    "archive_id bigint, file_name string, landed_at timestamp, content binary"
)

_INVENTORY_SCHEMA = "archive_id bigint, file_name string, landed_at timestamp, member_names array<string>, error string"
_HEADERS_SCHEMA = (
    "archive_id bigint, member_name string, header array<string>, records bigint"
)


@dataclass(frozen=True)
class CsvLayout:
    """The encoding of a ``;``-delimited file format and the columns to read, matched by exact header name.

    Lines end in LF or CRLF. A lone CR is treated as field content.
    """

    header: Sequence[str]
    encoding: str

    def read_members(self, archives: DataFrame) -> DataFrame:
        """Read the records from each archive's CSV members."""
        return self._read(archives, zip_tasks.read_member_records, "archive_id bigint")

    def read_files(self, listing: DataFrame, folder: str) -> DataFrame:
        """Read the records from files under ``folder``, listed by ``volume``, ``member_name`` and ``path``."""
        qualified_path = files.qualify_path(listing.sparkSession, folder)
        return self._read(
            repartition_listing(listing),
            zip_tasks.read_file_records,
            "volume string",
            folder=qualified_path,
        )

    def _read(
        self, sources: DataFrame, read_fn, source_ddl: str, **options
    ) -> DataFrame:
        """Return one row per record: its source, then the requested columns (names lowercased, null if missing or empty)."""
        column_names = [name.lower() for name in self.header]
        ddl = ", ".join(
            [
                source_ddl,
                "member_name string, record_no bigint",
                *(f"{name} string" for name in column_names),
            ]
        )
        records = map_batches(
            sources,
            read_fn,
            ddl,
            header=list(self.header),
            encoding=self.encoding,
            **options,
        )
        return records.withColumns(
            {name: blank_to_null(F.col(name)) for name in column_names}
        )


REPORT_LAYOUT = CsvLayout(REPORT_HEADER, "utf-8-sig")


@dataclass(frozen=True)
class Archives:
    """Downloaded archives with an inventory of each one's ``member_names`` and ``error``, if any."""

    downloads: DataFrame
    inventory: DataFrame

    @classmethod
    def check(cls, downloads: DataFrame) -> "Archives":
        """Validate every download. Each unreadable archive is logged by its task and recorded in the inventory."""
        require_columns(downloads, ARCHIVE_COLUMNS, "the archives")
        downloads = downloads.select(*ARCHIVE_COLUMNS)
        inventory = map_batches(downloads, zip_tasks.check_archives, _INVENTORY_SCHEMA)
        return cls(downloads, materialize(inventory, "inventory"))

    def unreadable(self) -> DataFrame:
        """Return the downloads that are not complete ZIP files or fail a checksum, with their errors."""
        return self.inventory.where(F.isnotnull("error")).drop("member_names")

    def require_readable(self, archive_type: str) -> None:
        """Raise ``InputError`` if there are no downloads or any download is unreadable."""
        if self.inventory.isEmpty():
            raise InputError(f"There is no {archive_type} archive")
        if corrupt_archive := self.unreadable().first():
            raise InputError(
                f"The {archive_type} archive {corrupt_archive.file_name} is unreadable: {corrupt_archive.error}"
            )

    def members(self) -> DataFrame:
        """Return one row per file in each readable download."""
        return _explode_members(self.inventory.where(F.isnull("error")))

    def report_members(self) -> DataFrame:
        """Return the latest readable copy of each CSV file."""
        return deduplicate_members(
            self.members().where(F.col("member_name").endswith(".csv"))
        )

    def records(self, members: DataFrame, layout: CsvLayout) -> DataFrame:
        """Read the records of the given members, numbered from 1 within each member."""
        return self._only(
            members,
            layout.read_members(self.downloads.select("archive_id", "content")),
            "record_no",
        )

    def headers(self, members: DataFrame, layout: CsvLayout) -> DataFrame:
        """Return the ``header`` and record count (``records``) of each given member."""
        archives = self.downloads.select("archive_id", "content")
        headers = map_batches(
            archives,
            zip_tasks.read_member_headers,
            _HEADERS_SCHEMA,
            encoding=layout.encoding,
        )
        return self._only(members, headers, "records")

    def _only(self, members: DataFrame, df: DataFrame, row_id_column: str) -> DataFrame:
        """Filter ``df`` to the given members by anti-joining against the excluded members, the smaller set."""
        join_keys = ["archive_id", "member_name"]
        csv_members = _explode_members(self.inventory).where(
            F.col("member_name").endswith(".csv")
        )
        return lookup_join(
            df,
            csv_members.select(*join_keys).join(members, join_keys, "left_anti"),
            join_keys,
            "left_anti",
            [row_id_column],
        )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate members by name, keeping the most recently downloaded copy."""
    return last_per_key(members, ["member_name"], ["landed_at", "archive_id"])


def read_report_archives(downloads: DataFrame) -> DataFrame:
    """Read all report lines from the downloads as strings, aligning columns across files by header name."""
    archives = Archives.check(downloads)
    members = archives.report_members()
    if members.isEmpty():
        raise InputError("No readable report archive holds a CSV file")
    return archives.records(members, REPORT_LAYOUT)


def _explode_members(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        F.explode("member_names").alias("member_name"), "archive_id", "landed_at"
    )
