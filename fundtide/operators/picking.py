"""Deduplication to one complete row per key.

These use aggregates rather than windows to benefit from map-side partial aggregation: a key with
millions of rows shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row. ``order_by`` must be unique within a key; ``aggregates`` cover all its rows."""
    return _select_per_key(F.min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row. ``order_by`` must be unique within a key; ``aggregates`` cover all its rows."""
    return _select_per_key(F.max_by, rows, keys, order_by, aggregates)


def _select_per_key(
    select_fn: Callable[[str, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Aggregating each column separately, with a scalar sort key where possible, allows hash aggregation.
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    row_cols = [name for name in rows.columns if name not in aggregates]
    row_exprs = [
        select_fn(name, sort_key).alias(name) for name in row_cols if name not in keys
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys).agg(*row_exprs, *agg_exprs).select(*row_cols, *aggregates)
    )
