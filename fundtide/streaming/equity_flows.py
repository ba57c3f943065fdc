"""Incrementally aggregate daily flow totals for registered equity funds from a stream of raw report lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.functions.months import month_label
from fundtide.plans.panel import with_fund_identifiers, net_flow, parse_report_lines
from fundtide.plans.registry import Registry
from fundtide.plans.universe import by_class
from fundtide.sources.scratch import materialize
from fundtide.sources.upsert_table import UpsertTable, upsert_by_key
from fundtide.streaming.runner import StreamJob

_FLOW_COLUMNS = ("inflow", "outflow", "net_flow")


@dataclass(frozen=True)
class DailyEquityFlows(StreamJob):
    """Maintains daily totals, rolled up from aggregates by fund and date so that distinct fund counts are exact."""

    registry: Registry

    def apply(self, batch_df: DataFrame, change: str) -> None:
        fund_daily_table = self.table("fund_days", F.col("report_date"))
        totals_table = self._totals
        if totals_table.last_change() == change:
            return
        panel_df = parse_report_lines(
            by_class(with_fund_identifiers(batch_df), self.registry)
        )
        lines_df = panel_df.withColumns(
            {"net_flow": net_flow(), "line_count": F.lit(1)}
        )
        incoming_df = materialize(_aggregate_by_fund_date(lines_df), "fund-days")
        fund_daily_table.upsert(
            incoming_df,
            lambda existing_df, new_df: _aggregate_by_fund_date(
                existing_df.unionByName(new_df)
            ),
            change,
        )

        agg_exprs = (
            *_sum_columns("line_count"),
            F.count("*").alias("fund_count"),
            *_sum_columns(*_FLOW_COLUMNS),
        )
        daily_totals_df = (
            fund_daily_table.read(fund_daily_table.partitions_of(incoming_df))
            .groupBy("report_date")
            .agg(*agg_exprs)
        )
        totals_table.upsert(
            materialize(daily_totals_df, "days"), upsert_by_key("report_date"), change
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @property
    def _totals(self) -> UpsertTable:
        return self.table("totals", month_label(F.col("report_date")))


def _aggregate_by_fund_date(df: DataFrame) -> DataFrame:
    return df.groupBy("report_date", "fund_id").agg(
        *_sum_columns("line_count", *_FLOW_COLUMNS)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
