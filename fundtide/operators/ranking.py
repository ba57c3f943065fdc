"""Global row numbers and ranks, computed without a single-partition sort."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundtide.operators import rank_tasks
from fundtide.operators.joins import lookup_join
from fundtide.operators.tasks import map_batches
from fundtide.settings import SKEWED_KEY_ROWS
from fundtide.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
_RANGES_PER_CORE = 8
_SAMPLE_ROWS_PER_RANGE = 100
_MAX_VALUE_RANGES = 100_000
# Packed values are far smaller than rows, so a task can handle this many values in place of one row.
_VALUES_PER_ROW = 10


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Number the rows 1 to N in a total order.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions.
    The intermediate result is materialized because recomputing it would change the range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )
    partitioned_df = materialized_df.withColumn(
        "_range", F.shiftright("_id", _ROW_BITS)
    )

    # One row per shuffle partition, so this window and broadcast do not grow with the data.
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_rows_before"))
    )
    row_number = F.col("_rows_before") + F.col("_id") % (1 << _ROW_BITS) + 1
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def is_in_earliest_fraction(
    df: DataFrame, date_col: str, tiebreakers: Sequence[str], fraction: float
) -> Column:
    """Return a predicate matching the first ``floor(fraction * N)`` rows, ordered by date and then ``tiebreakers``.

    The cutoff date is found from per-date counts, so only that date's rows need sorting.
    """
    # One row per date, so these windows are bounded by the number of distinct dates.
    daily_count = F.col("count")
    target_count = F.floor(F.sum(daily_count).over(Window.partitionBy()) * fraction)
    remaining_count = (
        target_count - F.sum(daily_count).over(Window.orderBy(date_col)) + daily_count
    )
    daily_counts_df = df.groupBy(date_col).count().withColumn("wanted", remaining_count)
    cutoff = daily_counts_df.where(F.col("wanted").between(1, daily_count)).first()
    if cutoff is None:
        return F.lit(False)

    on_cutoff_date = F.col(date_col) == cutoff[date_col]
    numbered_df = with_global_row_number(
        df.where(on_cutoff_date).select(*tiebreakers), tiebreakers
    )
    last_row = numbered_df.where(F.col("row_no") == cutoff["wanted"]).first()
    last_key = F.struct(
        *(
            F.lit(last_row[name]).cast(df.schema[name].dataType).alias(name)
            for name in tiebreakers
        )
    )
    return (F.col(date_col) < cutoff[date_col]) | (
        on_cutoff_date & (F.struct(*tiebreakers) <= last_key)
    )


def with_centred_ranks(
    df: DataFrame,
    value_col: str,
    rank_cols: Mapping[str, str],
    row_id: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add zero-centred ranks of a non-null double column within each key, giving ties their average rank.

    ``rank_cols`` maps each output column to an input column whose non-null rows are the ranking population.
    A centred rank is (rows below - rows above) / 2. That difference is additive across value ranges and
    is zero among ties, so a single-value range can be sharded arbitrarily.
    """
    bucketed_df = _with_value_range(df, value_col)
    range_keys = [*keys, "_range"]

    def count_diff(count_expr: Column, window: WindowSpec) -> Column:
        tie_count = count_expr.over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        total_count = count_expr.over(
            window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return 2 * count_expr.over(window) - tie_count - total_count

    counts_df = bucketed_df.groupBy(*range_keys).agg(
        F.count("*").alias("_rows"),
        *(F.count(input_col).alias(name) for name, input_col in rank_cols.items()),
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    is_single_value = F.col("_range") % 2 == 1
    num_shards = F.when(
        is_single_value, F.ceil(F.col("_rows") / SKEWED_KEY_ROWS.of(df.sparkSession))
    ).otherwise(1)
    offsets_df = counts_df.select(
        *range_keys,
        num_shards.alias("_shards"),
        *(count_diff(F.sum(n), range_window).alias(n) for n in rank_cols),
    )

    joined_df = lookup_join(
        bucketed_df, materialize(offsets_df, "ranges"), range_keys, "inner", row_id
    )
    shard_window = Window.partitionBy(*range_keys, "_shard").orderBy(value_col)
    ranks = (
        ((F.col(name) + count_diff(F.count(input_col), shard_window)) / 2).alias(name)
        for name, input_col in rank_cols.items()
    )
    return joined_df.withColumn(
        "_shard", F.pmod(F.xxhash64(*row_id), "_shards")
    ).select(*df.columns, *ranks)


def rank_correlations(
    df: DataFrame, columns: Sequence[str], target_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Return the ``spearman`` correlation of each double column with a non-null target, by ``column`` index.

    Each column has different nulls, so the target is ranked once per column, all in one sort. The columns are
    then ranked within value ranges and offset by the sizes of the other ranges. ``df`` should be materialized.
    """
    rank_cols = {f"_rank_{i}": name for i, name in enumerate(columns)}
    ranked_df = with_centred_ranks(df, target_col, rank_cols, row_id).select(
        *columns, *rank_cols
    )
    runs_df = map_batches(
        ranked_df,
        rank_tasks.pack_runs,
        rank_tasks.RUNS_SCHEMA,
        cuts=_estimate_range_boundaries(df, columns),
    )
    range_sums_df = runs_df.groupBy("column", "range").applyInArrow(
        rank_tasks.sum_range, rank_tasks.RANK_SUMS_SCHEMA
    )

    size = F.col("size")
    shift = F.col("shift")
    column_window = Window.partitionBy("column")
    rank_offset = (
        F.sum(size).over(column_window.orderBy("range"))
        - (size + F.sum(size).over(column_window)) / 2
    )
    sum_products = F.sum(F.col("products") + shift * F.col("rank_sum"))
    sum_squares = F.sum(F.col("squares") + size * shift * shift)
    spearman = F.try_divide(sum_products, F.sqrt(sum_squares * F.sum("other_squares")))
    return (
        range_sums_df.withColumn("shift", rank_offset)
        .groupBy("column")
        .agg(spearman.alias("spearman"))
    )


def _estimate_range_boundaries(
    df: DataFrame, columns: Sequence[str]
) -> list[list[float]]:
    """Return approximate quantiles to use as range boundaries. They only affect load balancing."""
    row_count = max(df.count(), 1)
    num_ranges = min(
        math.ceil(row_count / (_VALUES_PER_ROW * SKEWED_KEY_ROWS.of(df.sparkSession))),
        _MAX_VALUE_RANGES,
    )
    sample_df = df.select(*columns).sample(
        min(1.0, _SAMPLE_ROWS_PER_RANGE * num_ranges / row_count), seed=0
    )
    cuts = sample_df.approxQuantile(
        list(columns), [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    return [sorted(set(edges[1:])) for edges in cuts]


def _with_value_range(df: DataFrame, value_col: str) -> DataFrame:
    """Add a ``_range`` index by bucketing the values at approximate quantiles.

    A value equal to a cut point gets its own odd-numbered range, which isolates heavily tied values.
    The cut points only affect load balancing: ranks are exact regardless.
    """
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    target_ranges = max(
        row_count // SKEWED_KEY_ROWS.of(spark),
        _RANGES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    num_ranges = min(target_ranges, _MAX_VALUE_RANGES)
    sample_df = df.select(value_col).sample(
        min(1.0, _SAMPLE_ROWS_PER_RANGE * num_ranges / row_count), seed=0
    )
    cuts = sample_df.approxQuantile(
        value_col, [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    ) or [0.0]

    # Adding zero normalizes -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    edges = sorted(
        {edge + 0.0 for cut in cuts for edge in (cut, math.nextafter(cut, math.inf))}
    )
    bucketizer = Bucketizer(
        inputCol=value_col, outputCol="_range", splits=[-math.inf, *edges, math.inf]
    )
    bucketed_df = bucketizer.transform(df.withColumn(value_col, F.col(value_col) + 0.0))
    return bucketed_df.withColumn("_range", F.col("_range").cast("int"))
