"""Queries for the features and labels of all funds."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from fundtide.operators.series import Layers, Series
from fundtide.plans import features
from fundtide.plans.labels import AS_CODED, FORWARD, trading_day_label
from fundtide.plans.panel import FLOW_FIELDS
from fundtide.queries import inputs
from fundtide.schema import DERIVED_FEATURES, LABEL_COLUMNS, REPORT_KEY

_KEY_COLUMNS = ("line_id", "fund_id", "report_date")


def fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, monthly, quarterly and half-year returns from each fund's NAV per share."""
    series = _by_fund(spark, data_dir, features.returns)
    return series.result().select(
        *_KEY_COLUMNS, "ret_1d", "ret_21d", "ret_63d", "ret_126d"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each fund's daily returns over trailing 21- and 63-row windows."""
    series = _by_fund(spark, data_dir, features.returns_and_volatility)
    return series.result().select(*_KEY_COLUMNS, "vol_21d", "vol_63d")


def rolling_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's drawdown from its peak NAV per share over trailing 63- and 126-row windows."""
    series = _by_fund(spark, data_dir, features.drawdowns)
    return series.result().select(*_KEY_COLUMNS, "drawdown_63d", "drawdown_126d")


def return_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each fund's 21-row return over the fund's full history."""
    series = features.add_zscore(_by_fund(spark, data_dir, features.returns))
    return series.result().select(*_KEY_COLUMNS, "ret_21d", "zscore_ret_21d")


def point_in_time_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each fund's 21-row return over an expanding window, without look-ahead."""
    series = features.add_expanding_zscore(_by_fund(spark, data_dir, features.returns))
    return series.result().select(
        *_KEY_COLUMNS, "ret_21d", "history_rows", "zscore_to_date"
    )


def flow_and_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow, fund size, and the change in net assets excluding flows."""
    series = _by_fund(spark, data_dir, features.flow_and_size, FLOW_FIELDS)
    return series.result().select(
        *_KEY_COLUMNS,
        "net_flow",
        "net_assets_change",
        "change_ex_flow",
        "log_net_assets"
    )


def age_and_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fund age and the month-end and quarter-end flags for each report."""
    series = _by_fund(spark, data_dir, features.age_and_calendar, fields=())
    return series.result().select(
        *_KEY_COLUMNS, "age_days", "is_month_end", "is_quarter_end"
    )


def fund_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed panel with all 16 return, risk, size and calendar features."""
    return features.build_feature_table(
        features.fund_series(inputs.load_panel(spark, data_dir))
    )


def subclass_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 features with one row per subclass and date."""
    features_df = features.build_feature_table(
        features.subclass_series(inputs.panel(spark, data_dir))
    )
    return features_df.select("line_id", *REPORT_KEY, *DERIVED_FEATURES)


def flow_label_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's net flow over its next 21 rows, divided by lagged net assets."""
    return FORWARD.of(inputs.load_panel(spark, data_dir, FLOW_FIELDS)).select(
        *_KEY_COLUMNS, *LABEL_COLUMNS
    )


def flow_label_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label used in earlier results: 21-row net flow ending one row ahead, divided by lagged net assets."""
    return AS_CODED.of(inputs.load_panel(spark, data_dir, FLOW_FIELDS)).select(
        *_KEY_COLUMNS, *LABEL_COLUMNS
    )


def flow_label_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward label over 21 trading days rather than 21 rows."""
    return trading_day_label(inputs.panel(spark, data_dir))


def _by_fund(
    spark: SparkSession,
    data_dir: str,
    stack: Callable[[Series], Layers],
    fields: Collection[str] = ("nav",),
) -> Series:
    series = features.fund_series(inputs.load_panel(spark, data_dir, fields))
    return series.add(stack(series))
