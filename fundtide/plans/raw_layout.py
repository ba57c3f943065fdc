"""Convert typed rows back to the layout of the published files for manual comparison."""

from pyspark.sql import Column, DataFrame

from fundtide.functions.formatting import format_decimal, format_plain
from fundtide.operators.columns import optional_column
from fundtide.schema import REPORT_FIELDS

# Decimal places of the NAV per share and monetary amounts in the published files.
_DECIMAL_PLACES = {
    "total_assets": 2,
    "nav": 12,
    "net_assets": 2,
    "inflow": 2,
    "outflow": 2,
}


def to_raw_layout(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, then the ten report fields as strings, empty where null or missing."""

    def format_column(name: str) -> Column:
        value = optional_column(df, name)
        return (
            format_decimal(value, _DECIMAL_PLACES[name])
            if name in _DECIMAL_PLACES
            else format_plain(value)
        )

    return df.select(
        *passthrough_columns,
        *(format_column(name).alias(field) for field, name in REPORT_FIELDS.items())
    )
