"""Format typed values as strings for spreadsheet export. Nulls become empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_plain(value: Column) -> Column:
    """Cast to string, leaving strings unchanged and formatting dates as ``yyyy-MM-dd`` and integers as digits."""
    return F.coalesce(value.cast("string"), F.lit(""))


def format_decimal(value: Column, decimal_places: int) -> Column:
    """Format a number in fixed-point notation with exactly ``decimal_places`` decimals and no digit grouping."""
    return F.when(value.isNull(), "").otherwise(
        F.format_string(f"%.{decimal_places}f", value)
    )
