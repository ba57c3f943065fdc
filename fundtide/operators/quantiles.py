"""Exact, linearly interpolated quantiles of tables of any size.

Spark's ``percentile`` holds every distinct value in one task. Here each pass only counts values per
bucket, using map-side aggregation. Only the few buckets that contain a target rank are collected, and
the next pass splits each into ten thousand sub-buckets, until one value is left. A million values
typically take two passes and a trillion take four; double precision limits this to five.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fundtide.operators.joins import lookup_join
from fundtide.operators.ranking import with_global_row_number
from fundtide.settings import QUANTILE_BUCKETS
from fundtide.sources.tables import create_small_dataframe

# Values in the bottom or top 1% are treated as outliers.
LOWER_QUANTILE = 0.01
UPPER_QUANTILE = 0.99

SKETCH_ACCURACY = 2_000

# The first pass splits each power of two into this many buckets, so it needs no prior statistics.
_BUCKETS_PER_POWER_OF_TWO = 64
_MIN_EXPONENT = -1_075

# A span is a range of a column's sorted values: its bounds and size, the preceding count, and the column's total count.
_BUCKET_RANGE_SCHEMA = {
    "column": "int",
    "lower": "double",
    "upper": "double",
    "size": "long",
    "before": "long",
    "total": "long",
}


class Bounds(NamedTuple):
    """A closed interval. Both bounds are None if it was fitted on empty data."""

    lower: float | None
    upper: float | None

    def contain(self, column: str) -> Column:
        return F.col(column).between(self.lower, self.upper)


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, ignoring null and NaN. Quantiles are None if a column has no values.

    The input is scanned several times, so it should be deterministic and cheap to read.
    """
    double_cols = [F.col(name).cast("double") for name in columns]
    spans = _collect_target_buckets(
        _build_log_buckets(_unpivot_values(rows, double_cols)), probabilities
    )
    while unresolved := [span for span in spans if span.lower < span.upper]:
        values = _unpivot_candidate_values(rows, double_cols, unresolved)
        spans = [
            span for span in spans if span not in unresolved
        ] + _collect_target_buckets(_split_spans(values, unresolved), probabilities)
    return {
        name: [
            _interpolate_quantile(
                [span for span in spans if span.column == col_index], p
            )
            for p in probabilities
        ]
        for col_index, name in enumerate(columns)
    }


def approximate_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Return a single-pass quantile aggregate with a relative rank error of at most ``1 / SKETCH_ACCURACY``."""
    return F.percentile_approx(
        value.cast("double"), list(probabilities), SKETCH_ACCURACY
    )


def compute_trim_bounds(
    rows: DataFrame,
    column: str,
    lower: float = LOWER_QUANTILE,
    upper: float = UPPER_QUANTILE,
) -> Bounds:
    """Return the interval between two exact quantiles of a column."""
    return Bounds(*exact_quantiles(rows, [column], [lower, upper])[column])


def trim_outliers(
    rows: DataFrame,
    column: str,
    lower: float = LOWER_QUANTILE,
    upper: float = UPPER_QUANTILE,
) -> DataFrame:
    """Keep the rows between two quantiles of a column, inclusive."""
    return rows.where(compute_trim_bounds(rows, column, lower, upper).contain(column))


def grouped_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    row_id: Sequence[str],
    **probabilities: float,
) -> DataFrame:
    """Return one row per non-null key with the named exact quantiles of a column.

    All groups share one range-partitioned sort, so this scales to any number of groups of any size.
    """
    order_by = [*keys, column, *row_id]
    numbered_df = with_global_row_number(
        rows.select(*order_by).dropna(subset=[column]), order_by
    )
    spans = numbered_df.groupBy(*keys).agg(
        F.min("row_no").alias("_first"), F.count("*").alias("_size")
    )
    index_in_group = F.col("row_no") - F.col("_first")

    def build_quantile(probability: float) -> Column:
        rank = (F.col("_size") - 1) * probability
        lower_value = F.max(F.when(index_in_group == F.floor(rank), F.col(column)))
        upper_value = F.max(F.when(index_in_group == F.ceil(rank), F.col(column)))
        return lower_value + (upper_value - lower_value) * F.max(rank - F.floor(rank))

    joined_df = lookup_join(numbered_df, spans, keys, "inner", row_id=["row_no"])
    return joined_df.groupBy(*keys).agg(
        *(build_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _unpivot_values(rows: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Unpivot to rows of ``column`` index and ``value``, dropping null and NaN."""
    value_array = F.array(*columns).cast("array<double>")
    return rows.select(F.posexplode(value_array).alias("column", "value")).where(
        F.col("value") <= math.inf
    )


def _unpivot_candidate_values(
    rows: DataFrame, columns: Sequence[Column], spans: Sequence[Row]
) -> DataFrame:
    """Unpivot only columns with spans, skipping rows whose values all fall outside their spans' overall bounds."""
    candidate_cols = [F.lit(None)] * len(columns)
    in_range = F.lit(False)
    for col_index, value in enumerate(columns):
        if bounds := [
            bound
            for span in spans
            if span.column == col_index
            for bound in (span.lower, span.upper)
        ]:
            candidate_cols[col_index], in_range = value, in_range | value.between(
                min(bounds), max(bounds)
            )
    return _unpivot_values(rows.where(in_range), candidate_cols)


def _build_log_buckets(values: DataFrame) -> DataFrame:
    """Bucket the values on a logarithmic scale for the first pass."""
    bucket = F.signum("value") * F.rint(
        (F.log2(F.abs("value")) - _MIN_EXPONENT) * _BUCKETS_PER_POWER_OF_TWO
    )
    total = F.sum("size").over(Window.partitionBy("column"))
    return _compute_bucket_stats(values, ["column"], bucket).withColumn("total", total)


def _split_spans(values: DataFrame, spans: Sequence[Row]) -> DataFrame:
    """Refine each span into equal-width buckets, or one bucket per distinct value if the span is small."""
    value = F.col("value")
    lower = F.col("lower")
    upper = F.col("upper")
    num_buckets = QUANTILE_BUCKETS.of(values.sparkSession)
    bucket = F.when(F.col("size") <= num_buckets, value).otherwise(
        F.rint((value - lower) / (upper - lower) * num_buckets)
    )
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in _BUCKET_RANGE_SCHEMA.items())
    spans_df = create_small_dataframe(
        values.sparkSession, spans, ddl
    ).withColumnRenamed("before", "before_span")
    in_span_df = values.join(F.broadcast(spans_df), "column").where(
        value.between(lower, upper)
    )
    buckets = _compute_bucket_stats(
        in_span_df, ["column", "before_span", "total"], bucket
    )
    return buckets.withColumn("before", F.col("before_span") + F.col("before"))


def _compute_bucket_stats(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each non-empty bucket's min, max and size, and the count of preceding values in its group."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("lower")
    ) - F.col("size")
    return (
        values.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            F.count("*").alias("size"),
        )
        .withColumn("before", preceding_count)
    )


def _collect_target_buckets(
    buckets: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect, as spans, the buckets containing the ranks adjacent to each quantile (at most two per quantile)."""

    def contains_target_rank(probability: Column) -> Column:
        position = probability * (F.col("total") - 1)
        return (position > F.col("before") - 1) & (
            position < F.col("before") + F.col("size")
        )

    return (
        buckets.where(
            F.exists(F.lit([float(p) for p in probabilities]), contains_target_rank)
        )
        .select(*_BUCKET_RANGE_SCHEMA)
        .collect()
    )


def _interpolate_quantile(spans: Sequence[Row], probability: float) -> float | None:
    """Interpolate a quantile from the single-value spans that contain its adjacent ranks."""
    if not spans:
        return None
    position = probability * (spans[0].total - 1)
    lower_value, upper_value = (
        next(span.lower for span in spans if 0 <= rank - span.before < span.size)
        for rank in (math.floor(position), math.ceil(position))
    )
    return (
        lower_value
        if lower_value == upper_value
        else lower_value + (upper_value - lower_value) * (position % 1)
    )
