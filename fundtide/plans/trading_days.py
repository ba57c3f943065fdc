"""Derive a trading calendar from report dates and find gaps in each fund's reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_trading_calendar(panel: DataFrame) -> DataFrame:
    """Return every date on which any fund reported, numbered sequentially as ``trading_day``.

    The result has one small row per date regardless of the number of funds, so it is safe to sort in a single
    partition and broadcast.
    """
    report_dates = panel.select("report_date").distinct()
    return report_dates.withColumn(
        "trading_day", F.row_number().over(Window.orderBy("report_date"))
    )


def find_reporting_gaps(panel: DataFrame) -> DataFrame:
    """Return one row for each run of missed trading days between two consecutive reports of a fund."""
    fund_window = Window.partitionBy("fund_id").orderBy("report_date")
    previous_date = F.lag("report_date").over(fund_window)
    missed_days = F.col("trading_day") - F.lag("trading_day").over(fund_window) - 1
    return (
        panel.select("fund_id", "report_date")
        .distinct()
        .join(F.broadcast(build_trading_calendar(panel)), "report_date")
        .select(
            "fund_id",
            previous_date.alias("last_before"),
            F.col("report_date").alias("first_after"),
            missed_days.cast("bigint").alias("missed_days"),
            F.datediff("report_date", previous_date)
            .cast("bigint")
            .alias("calendar_days"),
        )
        .where(F.col("missed_days") > 0)
    )
