"""Queries for chart data and other summaries of flows and stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from fundtide.plans import charts, effects, flows, predictions
from fundtide.queries import inputs
from fundtide.schema import LABEL


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the label, excluding the top and bottom 1%."""
    return charts.build_label_histogram(inputs.load_dataset(spark, data_dir, [LABEL]))


def flow_by_return_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean future flow of equity funds per quintile of 63-row return."""
    return charts.mean_label_by_return_quintile(
        inputs.load_dataset(spark, data_dir, ["ret_63d", LABEL])
    )


def approx_flow_by_return_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean future flow per return quintile, using approximate quintile boundaries."""
    return effects.approx_mean_label_by_return_quintile(
        inputs.load_dataset(spark, data_dir, ["ret_63d", LABEL])
    )


def flow_by_volatility_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean future flow per quintile of 63-row volatility, after trimming label outliers."""
    return charts.mean_label_by_volatility_quintile(
        inputs.load_dataset(spark, data_dir, ["vol_63d", LABEL])
    )


def flow_by_return_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean future flow on a 5x5 grid of return and volatility quintiles."""
    return effects.return_volatility_grid(
        inputs.load_dataset(spark, data_dir, ["ret_63d", "vol_63d", LABEL])
    )


def daily_return_quintile_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread in future flow between the top and bottom return quintiles of equity funds."""
    columns = ["line_id", "fund_id", "report_date", "ret_63d", LABEL]
    return effects.daily_return_spread(inputs.dataset(spark, data_dir, columns))


def flow_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize same-day and future flows on month ends, quarter ends and other days, by month of the year."""
    columns = [
        "report_date",
        "is_month_end",
        "is_quarter_end",
        "net_flow",
        "net_assets_lag",
        LABEL,
    ]
    return effects.compute_seasonality(inputs.load_dataset(spark, data_dir, columns))


def fund_flow_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each equity fund's future flow to its own 63-row return."""
    return effects.compute_return_sensitivity(
        inputs.load_dataset(spark, data_dir, ["fund_id", "ret_63d", LABEL])
    )


def monthly_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly inflows, outflows and closing net assets by fund category."""
    return flows.flows_by_category(
        inputs.panel(spark, data_dir), inputs.read_class_registry(spark, data_dir)
    )


def top_funds_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten equity funds with the largest net inflow in each month."""
    return flows.get_top_funds(
        inputs.load_equity_panel(spark, data_dir, ["subclass_id", "inflow", "outflow"])
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter plot data of actual vs. predicted flow, trimmed on the actual value, with a shared axis range."""
    return charts.build_prediction_scatter(inputs.predictions(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of absolute prediction errors up to their 99th percentile."""
    return charts.build_error_histogram(inputs.predictions(spark, data_dir))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted flow per date, each smoothed over a three-date window."""
    return charts.build_prediction_timeline(inputs.predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and MAE of the stored predictions."""
    return predictions.compute_error_metrics(inputs.predictions(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual flow per decile of the stored predictions to assess calibration."""
    return predictions.compute_calibration(inputs.predictions(spark, data_dir))


def prediction_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the errors of the stored predictions by registered fund category."""
    return predictions.errors_by_category(
        inputs.predictions(spark, data_dir), inputs.read_class_registry(spark, data_dir)
    )
