"""The label: a fund's net flow over a horizon, as a fraction of its previous net assets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtide.operators.series import Layers, Series
from fundtide.plans.panel import daily_totals, fund_order, net_flow
from fundtide.plans.trading_days import build_trading_calendar

HORIZON = 21
VARIANTS = ("forward", "as_coded")


@dataclass(frozen=True)
class FlowLabel:
    """Label definition specifying the window of ``horizon`` rows over which net flow is summed.

    ``forward`` uses the rows after the current one and is the forecast target. ``as_coded`` uses a window
    ending one row ahead and never includes a fund's first row. Nearly all of those flows are already known
    at prediction time (target leakage), so use it only to reproduce earlier results.
    """

    variant: str = "forward"
    horizon: int = HORIZON

    def __post_init__(self) -> None:
        if self.variant not in VARIANTS or self.horizon < 1:
            raise ValueError(
                f"A label needs a variant out of {VARIANTS} and a positive horizon, not {self}"
            )

    @property
    def ahead(self) -> int:
        """The label's lookahead in rows."""
        return self.horizon if self.variant == "forward" else 1

    def layers(self, series: Series) -> Layers:
        """Build layers for ``flow_sum``, ``net_assets_lag``, their ratio ``flow_ratio``, and the window's end date."""
        flow_sum, end_date = (
            series.lead(name, self.ahead) for name in ("_flows", "report_date")
        )
        if self.variant == "as_coded":
            flow_sum = F.when(series.position >= self.horizon - 1, flow_sum)
        return [
            {
                "_flows": series.trailing(F.sum, net_flow(), self.horizon),
                "label_end_date": end_date,
            },
            {"flow_sum": flow_sum, "net_assets_lag": series.lag("net_assets", 1)},
            {"flow_ratio": F.try_divide("flow_sum", "net_assets_lag")},
        ]

    def of(self, panel: DataFrame) -> DataFrame:
        """Add the label columns to the panel, keeping unlabelled rows."""
        series = Series.of(
            panel, fund_order(panel), behind=self.horizon, ahead=self.ahead
        )
        return series.add(self.layers(series)).result()


FORWARD = FlowLabel("forward")
AS_CODED = FlowLabel("as_coded")


def compute_label_variants(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute each row's ``net_flow`` and one label column per variant in a single shuffle."""
    series = Series.of(panel, fund_order(panel), behind=horizon, ahead=horizon)
    for variant in VARIANTS:
        series = series.add(
            [
                *FlowLabel(variant, horizon).layers(series),
                {variant: F.col("flow_ratio")},
            ]
        )
    return series.result().select(net_flow().alias("net_flow"), *VARIANTS)


def trading_day_label(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute the forward label per fund and date over a trading-day horizon unaffected by subclasses or gaps.

    Missing days contribute no flow, but the label is null if the fund stops reporting before the horizon ends.
    """
    calendar_df = build_trading_calendar(panel).withColumn(
        "horizon_end",
        F.lead("report_date", horizon).over(Window.orderBy("trading_day")),
    )
    # Daily totals have one row per fund and date, so the number of dates bounds each window partition.
    window = Window.partitionBy("fund_id").orderBy("trading_day")
    forward_frame = window.rangeBetween(1, horizon)
    last_date = F.max("report_date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        daily_totals(panel)
        .join(F.broadcast(calendar_df), "report_date")
        .select(
            "fund_id",
            "report_date",
            "horizon_end",
            F.when(
                F.isnotnull("horizon_end"), F.count("net_flow").over(forward_frame)
            ).alias("days_reported"),
            F.when(
                last_date >= F.col("horizon_end"), F.sum("net_flow").over(forward_frame)
            ).alias("flow_sum"),
            F.lag("net_assets").over(window).alias("net_assets_lag"),
        )
        .withColumn("flow_ratio", F.try_divide("flow_sum", "net_assets_lag"))
    )
