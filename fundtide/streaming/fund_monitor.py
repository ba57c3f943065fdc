"""Streaming job that maintains each fund's latest returns, volatility and drawdowns from raw report rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtide.operators.series import Series
from fundtide.plans.features import LOOKBACK_ROWS, drawdowns, returns_and_volatility
from fundtide.plans.panel import build_panel, fund_order
from fundtide.sources.scratch import materialize
from fundtide.sources.upsert_table import UpsertTable
from fundtide.streaming.runner import StreamJob

_INPUT_COLUMNS = ("fund_id", "line_id", "report_date", "nav")
_FEATURE_COLUMNS = (
    "ret_1d",
    "ret_21d",
    "ret_63d",
    "ret_126d",
    "vol_21d",
    "vol_63d",
    "drawdown_63d",
    "drawdown_126d",
)


class FundMonitor(StreamJob):
    """Maintains one row per fund with the features of its latest record by report date.

    A state table holds each fund's lookback window: the latest 127 rows with a NAV and the latest 127 with
    a null NAV. The latest record's features depend only on these rows. Late-arriving data can only push
    rows further back in the window, so evicted rows are never needed again.
    """

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        lookback_table = self._by_fund("tails")
        current_table = self._by_fund("current")
        if current_table.last_change() == change_id:
            return
        panel_df = materialize(build_panel(batch_df).select(*_INPUT_COLUMNS), "lines")
        lookback_table.upsert(
            panel_df,
            lambda stored, incoming: _trim_to_lookback(stored.unionByName(incoming)),
            change_id,
        )

        buckets = current_table.partitions_of(panel_df)
        fund_ids_df = panel_df.select("fund_id").distinct()
        incoming_stats_df = panel_df.select(
            "fund_id",
            F.col("report_date").alias("first_date"),
            F.lit(1).alias("row_count"),
        )
        stored_stats_df = current_table.read(buckets, like=incoming_stats_df).select(
            *incoming_stats_df.columns
        )
        agg_exprs = (
            F.min("first_date").alias("first_date"),
            F.sum("row_count").alias("row_count"),
        )
        stats_df = (
            stored_stats_df.unionByName(incoming_stats_df)
            .groupBy("fund_id")
            .agg(*agg_exprs)
        )
        updated_df = _compute_latest_features(
            lookback_table.read(buckets).join(fund_ids_df, "fund_id", "left_semi")
        ).join(stats_df, "fund_id")
        unchanged_df = current_table.read(buckets, like=updated_df).join(
            fund_ids_df, "fund_id", "left_anti"
        )
        current_table.replace(buckets, updated_df.unionByName(unchanged_df), change_id)

    def read(self) -> DataFrame:
        age_days = F.datediff("report_date", "first_date").cast("bigint")
        return (
            self._by_fund("current")
            .read()
            .select(
                *_INPUT_COLUMNS,
                *_FEATURE_COLUMNS,
                age_days.alias("age_days"),
                "row_count"
            )
        )

    def _by_fund(self, name: str) -> UpsertTable:
        return self.keyed_table(name, "fund_id")


def _trim_to_lookback(df: DataFrame) -> DataFrame:
    # Spark pushes the row_number limit into each task before the shuffle, so a fund's full history is never shuffled.
    latest_first_window = Window.partitionBy("fund_id", F.isnull("nav")).orderBy(
        F.desc("report_date"), F.desc("line_id")
    )
    ranked_df = df.withColumn("place", F.row_number().over(latest_first_window))
    return ranked_df.where(F.col("place") <= LOOKBACK_ROWS + 1).drop("place")


def _compute_latest_features(lookback_df: DataFrame) -> DataFrame:
    series = Series(lookback_df, fund_order(lookback_df), behind=LOOKBACK_ROWS, ahead=1)
    feature_series = series.add(
        returns_and_volatility(series),
        drawdowns(series),
        [{"next_line": series.lead("line_id", 1)}],
    )
    return feature_series.result().where(F.isnull("next_line")).drop("next_line")
