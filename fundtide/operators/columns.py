"""Checks and projections that look only at a table's schema and start no job."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundtide.errors import InputError
from fundtide.schema import type_of


def require_columns(rows: DataFrame, names: Iterable[str], table: str) -> None:
    """Fail, naming every absent column, unless the table has all of them."""
    present = {name.lower() for name in rows.columns}
    absent = [name for name in names if name.lower() not in present]
    if absent:
        raise InputError(
            f"Required columns are missing from {table}: {', '.join(absent)}"
        )


def optional_column(rows: DataFrame, name: str) -> Column:
    """The column with its declared type, or nulls of that type if the table lacks it."""
    present = name.lower() in {column.lower() for column in rows.columns}
    return (F.col(name) if present else F.lit(None)).try_cast(type_of(name))


def conform_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Exactly these columns in this order, with nulls for those that are absent."""
    return rows.select(*(optional_column(rows, name).alias(name) for name in names))


def numeric_columns(rows: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """The names of the numeric columns, in table order."""
    numeric = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric if name not in excluding]
