"""A Parquet table of report rows, partitioned by source file month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.functions.months import file_month, trailing_months
from fundtide.schema import PANEL_COLUMNS, TABLE_LINE_KEY, schema_of

_COLUMNS = (*TABLE_LINE_KEY, *PANEL_COLUMNS, "file_month")


def overwrite_month_partitions(panel_df: DataFrame, path: str) -> None:
    """Overwrite only the month partitions derived from the panel's ``source_file`` values."""
    output_df = panel_df.withColumn(
        "file_month", file_month(F.col("source_file"))
    ).select(*_COLUMNS)
    # Unlike a repartition, a rebalance splits a large month across multiple tasks.
    writer = output_df.hint("rebalance", "file_month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="file_month")


def read_trailing_months(
    spark: SparkSession, path: str, as_of: date, months: int = 12
) -> DataFrame:
    """Read the rows for the trailing ``months`` file months. All other partitions are pruned."""
    df = spark.read.schema(schema_of(_COLUMNS)).parquet(path)
    return df.where(F.col("file_month").isin(trailing_months(as_of, months)))
