"""Range partitioning that co-locates each key's rows and arranges them in storage order with a single shuffle."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.operators.joins import find_skewed_keys, with_skewed_key_counts

# Small enough for a task to sort and group in memory.
_ROWS_PER_PARTITION = 250_000


def range_partition(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Range-partition about ``row_count`` rows. Windows and aggregations on these keys need no further shuffle."""
    num_partitions = math.ceil(row_count / _ROWS_PER_PARTITION)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def reduce_by_date(
    df: DataFrame,
    date_col: str,
    series_keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce materialized data to one row per date and series with ``reduce_fn``. Each partition holds few dates.

    Skewed series are pre-aggregated so that the duplicates for one date never all land in a single task.
    ``reduce_fn`` must therefore accept its own output as input.
    """
    row_count = df.count()
    if skewed_keys := find_skewed_keys(df, series_keys):
        counted_df = with_skewed_key_counts(df, series_keys, skewed_keys, "_length")
        regular_df, skewed_df = (
            counted_df.where(predicate("_length")).drop("_length")
            for predicate in (F.isnull, F.isnotnull)
        )
        df = regular_df.unionByName(reduce_fn(skewed_df))
    return reduce_fn(range_partition(df, [date_col, *series_keys], row_count))
