"""Distributions of the dataset's columns and how each relates to the label.

These functions scan their input several times, so pass them a materialized DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtide.functions.numeric import correlation
from fundtide.operators.binning import QUINTILE_EDGES, bucket_number
from fundtide.operators.quantiles import (
    LOWER_QUANTILE,
    UPPER_QUANTILE,
    Bounds,
    approximate_quantiles,
    exact_quantiles,
    trim_outliers,
)
from fundtide.operators.ranking import rank_correlations
from fundtide.plans.labels import VARIANTS
from fundtide.schema import LABEL, MODEL_FEATURES, line_key
from fundtide.sources.tables import create_small_dataframe

PROFILED_COLUMNS = (LABEL, *MODEL_FEATURES)
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Lower bound on a bucket's fraction of rows, to avoid log(0) for empty buckets.
_MIN_BUCKET_FRACTION = 1e-4


def exact_profile(
    dataset: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each column's non-null and null counts, min, max, and exact median and trim bounds."""
    quantiles = exact_quantiles(dataset, columns, list(_PERCENTILES.values()))

    def build_metrics(name: str) -> list[Column]:
        return [
            F.count(name).alias("value_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.min(name).cast("double").alias("min_value"),
            *(
                F.lit(value).cast("double").alias(alias)
                for alias, value in zip(_PERCENTILES, quantiles[name])
            ),
            F.max(name).cast("double").alias("max_value"),
        ]

    return _profile_columns(dataset, columns, build_metrics)


def approximate_profile(
    dataset: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each column's non-null count and approximate median and trim bounds in a single pass."""

    def build_metrics(name: str) -> list[Column]:
        estimates = approximate_quantiles(F.col(name), list(_PERCENTILES.values()))
        percentiles = (
            estimates[index].alias(alias) for index, alias in enumerate(_PERCENTILES)
        )
        return [F.count(name).alias("value_count"), *percentiles]

    return _profile_columns(dataset, columns, build_metrics)


def label_correlations(
    dataset: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with the trimmed label, ignoring nulls."""
    row_id = line_key(dataset.columns)
    trimmed_df = trim_outliers(dataset, LABEL).select(
        *row_id, *(F.col(name).cast("double") for name in (LABEL, *features))
    )
    unpivoted_df = trimmed_df.select(
        LABEL, F.posexplode(F.array(*features)).alias("column", "value")
    )
    pearson_df = (
        unpivoted_df.where(F.isnotnull("value"))
        .groupBy("column")
        .agg(
            F.count("*").alias("row_count"),
            correlation(F.col("value"), F.col(LABEL)).alias("pearson"),
        )
    )
    correlations = pearson_df.join(
        rank_correlations(trimmed_df, features, LABEL, row_id), "column"
    )
    feature_names = create_small_dataframe(
        dataset.sparkSession, enumerate(features), "column int, feature string"
    )
    return (
        feature_names.join(correlations, "column", "left")
        .drop("column")
        .fillna({"row_count": 0})
    )


def compare_labels(df: DataFrame, variants: Sequence[str] = VARIANTS) -> DataFrame:
    """Compute the correlation of each trimmed label variant with the sign of the same day's ``net_flow``."""
    quantiles = exact_quantiles(df, variants, [LOWER_QUANTILE, UPPER_QUANTILE])

    def build_metrics(variant: str) -> list[Column]:
        bounds = Bounds(*quantiles[variant])
        is_included = bounds.contain(variant) & F.isnotnull("net_flow")
        label = F.when(is_included, F.col(variant))
        direction = F.when(is_included, F.signum("net_flow"))
        return [
            F.count(variant).alias("labelled_rows"),
            F.count(label).alias("used_rows"),
            F.lit(bounds.lower).cast("double").alias("lower_bound"),
            F.lit(bounds.upper).cast("double").alias("upper_bound"),
            F.avg(label).alias("mean_label"),
            correlation(label, direction).alias("same_day_correlation"),
        ]

    return _profile_columns(df, variants, build_metrics).withColumnRenamed(
        "feature", "variant"
    )


def distribution_shift(
    train: DataFrame, test: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each column's null rates and population stability index (PSI) between the train and test sets.

    Values are bucketed by the train set's quintiles, with a separate bucket for nulls. A PSI above about 0.25
    is usually read as a shift large enough to distrust a model that relies on the column.
    """
    quintiles = exact_quantiles(train, columns, QUINTILE_EDGES).values()
    edges = [
        F.get(F.lit(list(edge)).cast("array<double>"), "column")
        for edge in zip(*quintiles, strict=True)
    ]
    bucket = F.when(F.isnull("value"), 0).otherwise(
        F.coalesce(bucket_number(F.col("value"), edges), F.lit(1))
    )
    values = F.array(*(F.col(name).cast("double") for name in columns))

    def bucket_fraction(split: str) -> Column:
        return F.try_divide(split, F.sum(split).over(Window.partitionBy("column")))

    combined_df = train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False))
    )
    train_frac, test_frac = (
        F.greatest(F.col(split), F.lit(_MIN_BUCKET_FRACTION))
        for split in ("train", "test")
    )
    return (
        combined_df.select("is_train", F.posexplode(values).alias("column", "value"))
        .groupBy("column", bucket.alias("bucket"))
        .agg(
            F.count_if("is_train").alias("train"),
            F.count_if(~F.col("is_train")).alias("test"),
        )
        .withColumns(
            {
                "train": bucket_fraction("train"),
                "test": bucket_fraction("test"),
                "is_null": (F.col("bucket") == 0).cast("int"),
            }
        )
        .groupBy(F.get(F.lit(list(columns)), "column").alias("feature"))
        .agg(
            *(
                F.sum(F.col(split) * F.col("is_null")).alias(f"{split}_null_share")
                for split in ("train", "test")
            ),
            F.sum((test_frac - train_frac) * F.log(test_frac / train_frac)).alias(
                "stability_index"
            ),
        )
    )


def _profile_columns(
    dataset: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute the metrics of all columns in a single aggregation, then unpivot to one row per column."""
    profiles = (
        F.struct(F.lit(name).alias("feature"), *build_metrics(name)) for name in columns
    )
    return dataset.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
