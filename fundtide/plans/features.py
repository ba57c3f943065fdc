"""Return, risk, size and calendar features. Periods are measured in rows, not calendar days."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.functions.months import is_month_end, is_quarter_end
from fundtide.operators.moments import Moments
from fundtide.operators.rolling import rolling_max, rolling_stddev
from fundtide.operators.series import Layers, Series, SeriesOrder
from fundtide.plans.panel import FLOW_FIELDS, fund_order, get_latest_filings, net_flow
from fundtide.schema import DERIVED_FEATURES, PANEL_COLUMNS, line_key

# Window sizes in rows. All but the daily return are multiples of a trading month.
MONTH_ROWS = 21
RETURN_ROWS = (1, 21, 63, 126)
VOLATILITY_ROWS = (21, 63)
DRAWDOWN_ROWS = (63, 126)

# Maximum feature lookback in rows, excluding forward-filled NAV and full-history features.
LOOKBACK_ROWS = max(*RETURN_ROWS, *VOLATILITY_ROWS, *DRAWDOWN_ROWS)

_ALL_COLUMNS = (*PANEL_COLUMNS, *DERIVED_FEATURES)
_SUBCLASS_ORDER = SeriesOrder(("fund_id", "subclass_id"), "report_date")


def fund_series(
    panel: DataFrame, *, behind: int = LOOKBACK_ROWS, ahead: int = 0
) -> Series:
    """Build a series partitioned by fund, treating each report line as one period."""
    fill_cols = ["nav"] if "nav" in panel.columns else []
    return Series.of(
        panel, fund_order(panel), behind=behind, ahead=ahead, fill=fill_cols
    )


def subclass_series(panel: DataFrame) -> Series:
    """Build a per-subclass series of the latest filings, so windows never mix subclasses or duplicate filings."""
    return Series.of(
        get_latest_filings(panel), _SUBCLASS_ORDER, behind=LOOKBACK_ROWS, fill=["nav"]
    )


def returns(series: Series) -> Layers:
    """Build layers for ``ret_Nd``, the N-row return on forward-filled NAV."""
    return_cols = {
        f"ret_{n}d": F.try_divide("_nav", series.lag("_nav", n)) - 1
        for n in RETURN_ROWS
    }
    return [{"_nav": series.filled("nav")}, return_cols]


def returns_and_volatility(series: Series) -> Layers:
    """Build layers for returns and ``vol_Nd``, the unannualised sample stddev of the last N daily returns."""
    return returns(series) + rolling_stddev(
        series, "ret_1d", {f"vol_{n}d": n for n in VOLATILITY_ROWS}, MONTH_ROWS
    )


def drawdowns(series: Series) -> Layers:
    """Build layers for ``drawdown_Nd``, the relative decline in NAV from its peak over the last N rows."""
    peak_layers = rolling_max(
        series, "nav", {f"_peak_{n}": n for n in DRAWDOWN_ROWS}, MONTH_ROWS
    )
    columns = {
        f"drawdown_{n}d": F.try_divide(F.col("nav") - F.col(f"_peak_{n}"), f"_peak_{n}")
        for n in DRAWDOWN_ROWS
    }
    return [*peak_layers, columns]


def flow_and_size(series: Series) -> Layers:
    """Build layers for net flow, log net assets, and the change in net assets including and excluding flows."""
    return [
        {
            "net_flow": net_flow(),
            "net_assets_change": F.col("net_assets") - series.lag("net_assets", 1),
        },
        {
            "change_ex_flow": F.col("net_assets_change") - F.col("net_flow"),
            "log_net_assets": F.log("net_assets"),
        },
    ]


def age_and_calendar(series: Series) -> Layers:
    """Build a layer for days since the series' first report and 0/1 month-end and quarter-end flags."""
    report_date = F.col("report_date")
    return [
        {
            "age_days": F.datediff(report_date, series.first_date).cast("bigint"),
            "is_month_end": is_month_end(report_date).cast("int"),
            "is_quarter_end": is_quarter_end(report_date).cast("int"),
        }
    ]


def _features_with_prefix(*prefixes: str) -> set[str]:
    return {name for name in DERIVED_FEATURES if name.startswith(prefixes)}


# Each entry is (layer builder, features that require it, input fields).
_FEATURE_GROUPS = (
    (returns_and_volatility, _features_with_prefix("ret_", "vol_", "zscore_"), {"nav"}),
    (drawdowns, _features_with_prefix("drawdown_"), {"nav"}),
    (flow_and_size, _features_with_prefix("net_", "change_", "log_"), set(FLOW_FIELDS)),
    (age_and_calendar, _features_with_prefix("age_", "is_"), set()),
)


def add_zscore(series: Series, keep: Collection[str] = ()) -> Series:
    """Add ``zscore_ret_21d``, standardised over the full history, including future rows. Requires ``ret_21d``."""
    zscore = Moments.named("_history").zscore(F.col("ret_21d"))
    return series.with_moments("ret_21d", "_history", keep).add(
        [{"zscore_ret_21d": zscore}]
    )


def add_expanding_zscore(series: Series) -> Series:
    """Add the expanding-window ``zscore_to_date`` and its sample size, ``history_rows``. Requires ``ret_21d``."""
    moments = Moments.named("_known")
    columns = {
        "history_rows": moments.size,
        "zscore_to_date": moments.zscore(F.col("ret_21d")),
    }
    return series.with_moments("ret_21d", "_known", keep=(), to_date=True).add(
        [columns]
    )


def get_required_fields(columns: Collection[str]) -> set[str]:
    """Return the panel fields needed for ``columns``, either directly or as feature inputs."""
    feature_inputs = (
        fields
        for _, features, fields in _FEATURE_GROUPS
        if features.intersection(columns)
    )
    return set(PANEL_COLUMNS).intersection(columns).union(*feature_inputs)


def add_features(
    series: Series, *extra_layers: Layers, columns: Collection[str] = _ALL_COLUMNS
) -> Series:
    """Add the features in ``columns`` and any extra layers, sharing one shuffle and one sort."""
    layer_groups = (
        builder(series)
        for builder, features, _ in _FEATURE_GROUPS
        if features.intersection(columns)
    )
    series = series.add(*layer_groups, *extra_layers)
    return add_zscore(series, columns) if "zscore_ret_21d" in columns else series


def build_feature_table(series: Series) -> DataFrame:
    """Return the rows of a fund or subclass series with all features added."""
    return (
        add_features(series)
        .result()
        .select(*line_key(series.rows.columns), *PANEL_COLUMNS, *DERIVED_FEATURES)
    )
