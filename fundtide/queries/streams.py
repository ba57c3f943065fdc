"""Queries that backfill a streaming job from a stored table and return the job's resulting output."""

from pyspark.sql import DataFrame, SparkSession

from fundtide.queries import inputs
from fundtide.sources.scratch import scratch_path
from fundtide.sources.tables import read_table
from fundtide.streaming.archive_ingest import ArchiveIngest
from fundtide.streaming.equity_flows import DailyEquityFlows
from fundtide.streaming.fund_monitor import FundMonitor
from fundtide.streaming.latest_reports import LatestReports
from fundtide.streaming.runner import replay_as_stream


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives into the raw report table as they arrive, replacing files that are downloaded again."""
    stream = replay_as_stream(
        inputs.read_report_downloads(spark, data_dir), "archive_id"
    )
    return ArchiveIngest(spark, scratch_path(spark, "ingest")).catch_up(stream)


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest filing per fund, subclass and date from the report stream."""
    return LatestReports(spark, scratch_path(spark, "latest")).catch_up(
        _report_stream(spark, data_dir)
    )


def stream_daily_equity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily flow totals for registered equity funds from the report stream."""
    job = DailyEquityFlows(
        spark, scratch_path(spark, "flows"), inputs.read_class_registry(spark, data_dir)
    )
    return job.catch_up(_report_stream(spark, data_dir))


def stream_fund_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fund's current return, volatility and drawdown from the report stream."""
    return FundMonitor(spark, scratch_path(spark, "monitor")).catch_up(
        _report_stream(spark, data_dir)
    )


def _report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, "daily_reports"), "line_id")
