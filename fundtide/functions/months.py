"""Calendar month helpers: period-end flags and the ``yyyyMM`` labels used by published reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtide.functions.parsing import blank_to_null

# Report file and archive names start with this prefix, followed by the month.
REPORT_FILE_PREFIX = "inf_diario_fi_"


def is_month_end(date_col: Column) -> Column:
    """Return whether the date is the last calendar day of its month, which may not be a trading day."""
    return date_col == F.last_day(date_col)


def is_quarter_end(date_col: Column) -> Column:
    """Return whether the date is the last calendar day of March, June, September or December."""
    return is_month_end(date_col) & (F.month(date_col) % 3 == 0)


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def file_month(file_name: Column) -> Column:
    """Extract the ``yyyyMM`` month from a report file or archive name, or return null if there is none."""
    pattern = f"^{REPORT_FILE_PREFIX}([0-9]{{4}}(?:0[1-9]|1[0-2]))"
    return blank_to_null(F.regexp_extract(file_name, pattern, 1))


def trailing_months(as_of: date, months: int = 12) -> list[str]:
    """Return labels for the last ``months`` months up to and including the month of ``as_of``, oldest first."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    end_index = as_of.year * 12 + as_of.month
    return [
        f"{index // 12:04d}{index % 12 + 1:02d}"
        for index in range(end_index - months, end_index)
    ]
