"""Streaming job that maintains the latest filing of each report from raw report rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtide.operators.picking import last_per_key
from fundtide.operators.ranges import reduce_by_date
from fundtide.plans.panel import build_panel
from fundtide.schema import REPORT_KEY, REPORT_NUMBERS
from fundtide.sources.scratch import materialize
from fundtide.sources.upsert_table import UpsertTable
from fundtide.streaming.runner import StreamJob


class LatestReports(StreamJob):
    """Deduplicates reports by fund, subclass and date, keeping the highest ``line_id`` and a ``filings`` count.

    The table is partitioned by report date, so a batch rewrites only the partitions for the dates it contains.
    """

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        reports_df = build_panel(batch_df).select(
            *REPORT_KEY, "line_id", *REPORT_NUMBERS, F.lit(1).alias("filings")
        )
        self._reports.upsert(
            materialize(reports_df.fillna({"subclass_id": ""}), "lines"),
            _merged,
            change_id,
            arranged=True,
        )

    def read(self) -> DataFrame:
        return self._reports.read()

    @property
    def _reports(self) -> UpsertTable:
        return self.table("reports", F.col("report_date"))


def _merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return reduce_by_date(
        stored.unionByName(incoming),
        "report_date",
        ["fund_id", "subclass_id"],
        _deduplicate_reports,
    )


def _deduplicate_reports(lines: DataFrame) -> DataFrame:
    return last_per_key(lines, REPORT_KEY, ["line_id"], filings=F.sum("filings"))
