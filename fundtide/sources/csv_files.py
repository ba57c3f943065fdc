"""CSV readers and writers for two dialects: lossless comma-separated for pipeline stages, and spreadsheet export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundtide.schema import schema_of
from fundtide.sources.files import validate_overwrite_path

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_RECORDS_PER_FILE = 500_000

# Spark's defaults would trim whitespace, escape quotes with a backslash and rewrite line endings inside fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Numeric data has little repetition, so higher compression levels take far longer for little gain.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(rows: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write a folder of UTF-8 CSV files with headers, optionally as ``.csv.gz``, overwriting previous output."""
    _overwrite_csv(rows, path, **(_GZIP if compressed else {}))


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`. Types are looked up by column name, never inferred.

    If ``columns`` is omitted, the column names come from the header. A mismatched header, or a value
    that cannot be parsed as its column's type, fails the job.
    """
    options = {**_DIALECT, "multiLine": True}
    columns = columns or spark.read.options(**options).csv(path).columns
    return spark.read.options(**options).csv(
        path, schema=schema_of(columns), enforceSchema=False, mode="FAILFAST"
    )


def write_spreadsheet_csv(rows: DataFrame, path: str) -> None:
    """Write ``;``-separated files that start with a byte-order mark and an uppercase header."""
    first_column, *other_columns = (name.upper() for name in rows.columns)
    _overwrite_csv(
        rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns),
        path,
        sep=";",
        emptyValue="",
    )


def read_spreadsheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_spreadsheet_csv` as string columns with lowercase names."""
    df = spark.read.options(**_DIALECT).csv(path, sep=";", multiLine=True)
    return df.toDF(
        *(name.removeprefix(BYTE_ORDER_MARK).lower() for name in df.columns)
    ).fillna("")


def _overwrite_csv(rows: DataFrame, path: str, **options: str) -> None:
    writer = rows.write.options(
        **_DIALECT, **options, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(validate_overwrite_path(rows.sparkSession, path), mode="overwrite")
