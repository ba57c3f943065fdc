"""Histograms and means by quantile bucket. Empty bins and buckets are included in the output."""

from collections.abc import Mapping, Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.sources.tables import create_small_dataframe

HISTOGRAM_BINS = 40
QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)


def histogram(df: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins from min to max. The result is empty if there are no values.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column is
    given a range of width one.
    """
    values_df = df.select(column).dropna()
    edges = _equal_width_edges(
        *values_df.agg(F.min(column), F.max(column)).first(), num_bins
    )
    bins_df = create_small_dataframe(
        df.sparkSession,
        [
            (bin_number, *bounds)
            for bin_number, bounds in enumerate(pairwise(edges), start=1)
        ],
        "bin int, lower_edge double, upper_edge double",
    )
    counts_df = values_df.groupBy(_bin_number(F.col(column), edges).alias("bin")).agg(
        F.count("*").alias("row_count")
    )
    return bins_df.join(counts_df, "bin", "left").fillna({"row_count": 0})


def bucket_number(value: Column, edges: Sequence[Column | float | None]) -> Column:
    """Return one plus the number of edges strictly below the value, so ties share a bucket. Nulls propagate."""
    return sum(((value > edge).cast("int") for edge in edges), F.lit(1))


def bucket_means(
    df: DataFrame, edges: Mapping[str, Sequence[float | None]], column: str
) -> DataFrame:
    """Return the row count and mean of ``column`` for every combination of quantile buckets.

    Each column named in ``edges`` is replaced by its bucket label. Edges fitted on empty data are None
    and produce no buckets.
    """
    labels = [
        [] if None in cuts else [f"Q{n + 1}" for n in range(len(cuts) + 1)]
        for cuts in edges.values()
    ]
    grid_df = create_small_dataframe(
        df.sparkSession, product(*labels), ", ".join(f"{name} string" for name in edges)
    )
    bucket_cols = [
        F.concat(F.lit("Q"), bucket_number(F.col(name), cuts)).alias(name)
        for name, cuts in edges.items()
    ]
    means_df = (
        df.select(*bucket_cols, F.col(column).alias("_value"))
        .groupBy(*edges)
        .agg(F.count("*").alias("row_count"), F.avg("_value").alias(f"mean_{column}"))
    )
    return grid_df.join(means_df, list(edges), "left").fillna({"row_count": 0})


def _equal_width_edges(
    low: float | None, high: float | None, num_bins: int
) -> list[float]:
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    return [low + i * width for i in range(num_bins)] + [float(high)]


def _bin_number(value: Column, edges: list[float]) -> Column:
    """Compute the bin with ``width_bucket``, correcting off-by-one floating-point errors at bin edges."""
    if not edges or edges[0] == edges[-1]:
        return F.lit(len(edges) - 1)
    num_bins = len(edges) - 1
    estimate = F.least(
        F.width_bucket(value, F.lit(edges[0]), F.lit(edges[-1]), num_bins).cast("int"),
        F.lit(num_bins),
    )
    lower_edges = F.lit(edges[:-1])
    too_high = value < F.get(lower_edges, estimate - 1)
    too_low = value >= F.get(lower_edges, estimate)
    return (
        F.when(too_high, estimate - 1).when(too_low, estimate + 1).otherwise(estimate)
    )
