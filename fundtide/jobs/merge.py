"""Upsert batches of published reports into a table with one row per report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtide.operators.fingerprints import table_fingerprint
from fundtide.operators.ranges import reduce_by_date
from fundtide.plans.panel import get_latest_filings
from fundtide.schema import REPORT_KEY, REPORT_NUMBERS, line_key
from fundtide.sources.scratch import materialize, scratch_scope
from fundtide.sources.upsert_table import UpsertTable


@dataclass(frozen=True)
class ReportTable:
    """Numeric report values keyed by fund, subclass and date. A missing subclass is stored as an empty string."""

    spark: SparkSession
    path: str

    def merge(self, panel: DataFrame, publication: str) -> None:
        """Upsert the panel's latest filings, including null values. Only affected date partitions are rewritten.

        ``publication`` names the batch. Rerunning the latest merge is idempotent, even after an interruption.
        Different data under the same name is treated as a new publication.
        """
        with scratch_scope(self.spark):
            lines = panel.select(
                *REPORT_KEY, *line_key(panel.columns), *REPORT_NUMBERS
            ).fillna({"subclass_id": ""})
            lines = materialize(lines, "lines")
            self._upsert(lines, f"{publication} {table_fingerprint(lines)}")

    def read(self) -> DataFrame:
        """Return the reports with their ``action`` from the latest merge: inserted, updated, unchanged or kept."""
        action = F.when(
            F.col("publication") == self._table.last_change(), F.col("action")
        ).otherwise("kept")
        return self._table.read().select(
            *REPORT_KEY, *REPORT_NUMBERS, action.alias("action")
        )

    def _upsert(self, lines: DataFrame, publication: str) -> None:
        def deduplicate_reports(df: DataFrame) -> DataFrame:
            return get_latest_filings(
                df, old=F.first("old", ignorenulls=True), is_filed=F.max("is_filed")
            )

        def merge_reports(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            values = F.struct(*REPORT_NUMBERS).alias("numbers")
            old_record = F.col("old")
            existing_df = target_df.select(
                *REPORT_KEY, F.struct(values, "publication", "action").alias("old")
            )
            incoming_df = source_df.drop("publication", "action").withColumn(
                "is_filed", F.lit(True)
            )
            combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
            is_unchanged = old_record["numbers"].eqNullSafe(values)
            action = (
                F.when(old_record.isNull(), "inserted")
                .when(is_unchanged, "unchanged")
                .otherwise("updated")
            )
            new_record = F.struct(
                values, F.lit(publication).alias("publication"), action.alias("action")
            )
            return (
                reduce_by_date(
                    combined_df,
                    "report_date",
                    ["fund_id", "subclass_id"],
                    deduplicate_reports,
                )
                .select(
                    *REPORT_KEY,
                    F.when(F.col("is_filed"), new_record)
                    .otherwise(old_record)
                    .alias("report"),
                )
                .select(
                    *REPORT_KEY,
                    "report.numbers.*",
                    "report.publication",
                    "report.action",
                )
            )

        staged_df = lines.withColumns(
            {"publication": F.lit(publication), "action": F.lit("inserted")}
        )
        self._table.upsert(staged_df, merge_reports, change=publication, arranged=True)

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path, F.col("report_date"))
