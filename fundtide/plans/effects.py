"""Model-free analysis of how future flows vary with past returns, risk and seasonality.

These functions scan their input several times, so pass a materialized DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.functions.numeric import correlation, has_multiple_values
from fundtide.operators.binning import QUINTILE_EDGES, bucket_means
from fundtide.operators.picking import first_per_key
from fundtide.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    grouped_quantiles,
    trim_outliers,
)
from fundtide.schema import LABEL, line_key
from fundtide.sources.scratch import materialize


def approx_mean_label_by_return_quintile(dataset: DataFrame) -> DataFrame:
    """Compute the mean label per quintile of the 63-row return, with bin edges from a single quantile sketch."""
    df = dataset.select("ret_63d", LABEL).dropna()
    approx_edges = df.agg(
        approximate_quantiles(F.col("ret_63d"), QUINTILE_EDGES)
    ).first()[0]
    edges = approx_edges or [None] * len(QUINTILE_EDGES)
    upper_edge = F.get(F.lit(edges), F.substring("ret_63d", 2, 1).cast("int") - 1).cast(
        "double"
    )
    return bucket_means(df, {"ret_63d": edges}, LABEL).select(
        F.col("ret_63d").alias("quintile"),
        upper_edge.alias("upper_edge"),
        "row_count",
        f"mean_{LABEL}",
    )


def return_volatility_grid(dataset: DataFrame) -> DataFrame:
    """Compute the mean trimmed label per pair of return and volatility quintiles, to separate the two effects."""
    aliases = {"ret_63d": "return_quintile", "vol_63d": "volatility_quintile"}
    df = trim_outliers(dataset.select(*aliases, LABEL).dropna(), LABEL)
    return bucket_means(
        df, exact_quantiles(df, list(aliases), QUINTILE_EDGES), LABEL
    ).withColumnsRenamed(aliases)


def daily_return_spread(dataset: DataFrame) -> DataFrame:
    """Compute the daily spread in mean label: funds in the top return quintile minus those in the bottom one."""
    id_cols = line_key(dataset.columns)
    df = dataset.select(*id_cols, "fund_id", "report_date", "ret_63d", LABEL).where(
        F.isnotnull("ret_63d")
    )
    funds = materialize(
        first_per_key(df, ["fund_id", "report_date"], id_cols).drop("fund_id"),
        "fund-days",
    )
    edges = grouped_quantiles(
        funds,
        ["report_date"],
        "ret_63d",
        id_cols,
        low=QUINTILE_EDGES[0],
        high=QUINTILE_EDGES[-1],
    )
    is_bottom = F.col("ret_63d") <= F.col("low")
    is_top = F.col("ret_63d") > F.col("high")
    # The edges have one row per date, so they are small enough to broadcast.
    return (
        funds.join(F.broadcast(edges), "report_date")
        .groupBy("report_date")
        .agg(
            F.count("*").alias("fund_count"),
            F.count_if(is_bottom).alias("bottom_count"),
            F.count_if(is_top).alias("top_count"),
            F.avg(F.when(is_bottom, F.col(LABEL))).alias("bottom_mean"),
            F.avg(F.when(is_top, F.col(LABEL))).alias("top_mean"),
        )
        .withColumn("spread", F.col("top_mean") - F.col("bottom_mean"))
    )


def compute_seasonality(dataset: DataFrame) -> DataFrame:
    """Aggregate same-day and future flows by month of year and day type (quarter end, other month end or other)."""
    day_kind = (
        F.when(F.col("is_quarter_end") == 1, "quarter_end")
        .when(F.col("is_month_end") == 1, "month_end")
        .otherwise("other")
    )
    assets_with_flow = F.when(F.isnotnull("net_flow"), F.col("net_assets_lag"))
    return (
        trim_outliers(dataset, LABEL)
        .groupBy(
            F.month("report_date").alias("month_of_year"), day_kind.alias("day_kind")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(LABEL).alias(f"mean_{LABEL}"),
            F.try_divide(F.sum("net_flow"), F.sum(assets_with_flow)).alias(
                "same_day_flow_rate"
            ),
        )
    )


def compute_return_sensitivity(
    dataset: DataFrame, feature: str = "ret_63d"
) -> DataFrame:
    """Fit a per-fund OLS regression of the trimmed label on a past return, and compute their correlation."""
    x, y = F.col(feature), F.col(LABEL)
    ols_slope = F.when(
        has_multiple_values(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    slope = F.when(has_multiple_values(x), ols_slope)
    return (
        trim_outliers(dataset, LABEL)
        .where(x.isNotNull())
        .groupBy("fund_id")
        .agg(
            F.count("*").alias("row_count"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            correlation(x, y).alias("correlation"),
        )
    )
