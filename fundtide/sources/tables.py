"""Read and write Parquet tables, and create small DataFrames from driver-side values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtide.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``<name>.parquet`` exists in ``data_dir``."""
    return files.exists(spark, files.child(data_dir, f"{name}.parquet"))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for double and bigint columns.

    Amounts and IDs have high cardinality, and building their dictionaries would take a third of the write time.
    """
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype in ("double", "bigint")
    }
    return df.write.options(**options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting previous output, and read it back."""
    parquet_writer(df).parquet(
        files.validate_overwrite_path(df.sparkSession, path), mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
