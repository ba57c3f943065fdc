"""Queries that parse, validate, deduplicate and aggregate the daily reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.jobs.prepare import parse_with_quarantine
from fundtide.plans import quality
from fundtide.plans.panel import (
    build_panel,
    daily_totals,
    get_first_daily_lines,
    with_fund_id,
)
from fundtide.plans.trading_days import find_reporting_gaps
from fundtide.queries import inputs
from fundtide.sources.csv_files import read_csv, write_csv
from fundtide.sources.monthly_table import (
    read_trailing_months,
    overwrite_month_partitions,
)
from fundtide.sources.scratch import scratch_path


def typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse report lines into typed columns, quarantining those without a valid fund ID or date."""
    return parse_with_quarantine(
        inputs.read_raw_reports(spark, data_dir), scratch_path(spark, "quarantine")
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that fail to parse or need repair, per report file and field."""
    return quality.profile_field_quality(inputs.read_raw_reports(spark, data_dir))


def trailing_months_scan(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF, months: int = 12
) -> DataFrame:
    """Write the typed reports partitioned by file month and read back only the trailing months."""
    path = scratch_path(spark, "monthly")
    overwrite_month_partitions(
        build_panel(inputs.read_raw_reports(spark, data_dir), "source_file"), path
    )
    return read_trailing_months(spark, path, as_of, months)


def stage_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the panel through CSV, restoring its types and fund key as a downstream stage would."""
    path = scratch_path(spark, "panel")
    write_csv(inputs.panel(spark, data_dir).drop("fund_id"), path)
    return with_fund_id(read_csv(spark, path))


def repeated_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fund-date keys, distinguishing subclasses, restatements and exact duplicates."""
    return quality.find_duplicate_keys(inputs.panel(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's missing trading days, which make row-based windows span longer periods."""
    return find_reporting_gaps(inputs.panel(spark, data_dir))


def net_asset_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose net assets do not reconcile with the previous report, the return and the day's flows."""
    return quality.find_roll_forward_breaks(inputs.panel(spark, data_dir))


def first_report_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by fund and date, keeping the first line in read order."""
    return get_first_daily_lines(inputs.panel(spark, data_dir))


def fund_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum across subclasses per fund and date, after deduplicating restated and repeated lines."""
    return daily_totals(inputs.panel(spark, data_dir))


def approx_active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of reporting funds and fund-dates, per month and overall."""
    return quality.estimate_activity(inputs.panel(spark, data_dir))
