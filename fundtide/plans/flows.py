"""Monthly flow aggregates by category and by fund."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtide.plans.panel import daily_totals, get_latest_filings, net_flow
from fundtide.plans.registry import Registry

_FLOW_COLUMNS = ("inflow", "outflow", "net_flow")


def monthly_totals(panel: DataFrame) -> DataFrame:
    """Compute total flows and the last non-null net assets per fund and month."""
    closing_net_assets = F.max_by(
        "net_assets", F.when(F.isnotnull("net_assets"), F.col("report_date"))
    )
    return (
        daily_totals(panel)
        .groupBy("fund_id", _report_month())
        .agg(
            *(F.sum(name).alias(name) for name in _FLOW_COLUMNS),
            closing_net_assets.alias("closing_net_assets")
        )
    )


def flows_by_category(panel: DataFrame, registry: Registry) -> DataFrame:
    """Aggregate fund count, flows and closing net assets by registry category and month."""
    sum_exprs = (
        F.sum(name).alias(name) for name in (*_FLOW_COLUMNS, "closing_net_assets")
    )
    monthly_df = registry.with_category(monthly_totals(panel))
    return monthly_df.groupBy("category", "month").agg(
        F.count("*").alias("fund_count"), *sum_exprs
    )


def get_top_funds(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top funds by net inflow, rounded to the cent, breaking ties by lowest fund id."""
    # Spark pushes the row_number limit below the shuffle, so no task has to process an entire month.
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("net_flow"), "fund_id")
    )
    return (
        get_latest_filings(panel)
        .groupBy("fund_id", _report_month())
        .agg(F.round(F.sum(net_flow()), 2).alias("net_flow"))
        .where(F.isnotnull("net_flow"))
        .select("month", rank.alias("flow_rank"), "fund_id", "net_flow")
        .where(F.col("flow_rank") <= count)
    )


def _report_month() -> Column:
    return F.trunc("report_date", "month").alias("month")
