"""Data preparation for the study's seven charts.

Each function scans its input several times, so pass a materialized DataFrame. A missing input column
is treated as all null, which produces an empty chart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtide.operators.binning import QUINTILE_EDGES, bucket_means, histogram
from fundtide.operators.columns import conform_columns
from fundtide.operators.quantiles import exact_quantiles, trim_outliers
from fundtide.plans.predictions import error, filter_valid_predictions
from fundtide.schema import LABEL

_PAIR = ("actual", "predicted")


def build_label_histogram(dataset: DataFrame) -> DataFrame:
    """Build a histogram of the label, excluding the top and bottom 1%."""
    return histogram(trim_outliers(conform_columns(dataset, [LABEL]), LABEL), LABEL)


def build_prediction_scatter(predictions: DataFrame) -> DataFrame:
    """Return actual and predicted values with a shared axis range, trimming outliers on the actual value."""
    trimmed_df = trim_outliers(
        filter_valid_predictions(conform_columns(predictions, _PAIR)), "actual"
    )
    low, high = trimmed_df.agg(
        F.min(F.least(*_PAIR)), F.max(F.greatest(*_PAIR))
    ).first()
    return trimmed_df.withColumns(
        {"axis_min": F.lit(low).cast("double"), "axis_max": F.lit(high).cast("double")}
    )


def build_error_histogram(predictions: DataFrame) -> DataFrame:
    """Build a histogram of absolute errors, excluding the top 1%."""
    errors_df = conform_columns(predictions, _PAIR).select(
        F.abs(error()).alias("abs_error")
    )
    return histogram(trim_outliers(errors_df, "abs_error", lower=0.0), "abs_error")


def get_top_features(importances: DataFrame, count: int = 10) -> DataFrame:
    """Return the top features by importance, ranked from 1, breaking ties by name."""
    sort_cols = (F.desc("importance"), "feature")
    top_df = (
        conform_columns(importances, ["feature", "importance"])
        .dropna()
        .orderBy(*sort_cols)
        .limit(count)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("importance_rank"), "*"
    )


def mean_label_by_return_quintile(dataset: DataFrame) -> DataFrame:
    """Compute the mean label per quintile of the 63-row return. Label outliers are not trimmed."""
    return _mean_label_by_quintile(
        conform_columns(dataset, ["ret_63d", LABEL]).dropna(), "ret_63d"
    )


def mean_label_by_volatility_quintile(dataset: DataFrame) -> DataFrame:
    """Compute the mean label per quintile of 63-row volatility, trimming label outliers before computing bin edges."""
    return _mean_label_by_quintile(
        trim_outliers(conform_columns(dataset, ["vol_63d", LABEL]).dropna(), LABEL),
        "vol_63d",
    )


def build_prediction_timeline(
    predictions: DataFrame, window_size: int = 3
) -> DataFrame:
    """Compute mean actual and predicted values per date, and their moving averages over ``window_size`` dates."""
    daily_df = (
        filter_valid_predictions(conform_columns(predictions, ["report_date", *_PAIR]))
        .where(F.isnotnull("report_date"))
        .groupBy("report_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in _PAIR),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    frame = Window.orderBy("report_date").rowsBetween(
        1 - window_size, Window.currentRow
    )
    is_full = F.count("*").over(frame) == window_size
    return daily_df.withColumns(
        {
            f"smooth_{col}": F.when(is_full, F.avg(f"mean_{col}").over(frame))
            for col in _PAIR
        }
    )


def _mean_label_by_quintile(df: DataFrame, feature: str) -> DataFrame:
    edges = exact_quantiles(df, [feature], QUINTILE_EDGES)
    return bucket_means(df, edges, LABEL).withColumnRenamed(feature, "quintile")
