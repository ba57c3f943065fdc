"""Deterministic audit sampling. Rows are ranked by a seeded MD5 hash, independent of row order and partitioning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.months import month_label
from fundtide.operators.picking import first_per_key
from fundtide.schema import line_key

_FUND_DATE = ["fund_id", "report_date"]


@dataclass(frozen=True)
class AuditDraw:
    """How many funds and dates to sample. ``month`` (``yyyyMM``) is the reference month of the auditor's raw file."""

    funds: int = 2
    dates: int = 3
    seed: int = 42
    month: str | None = "202506"

    def eligible_funds(self, dataset: DataFrame) -> DataFrame:
        """Return the funds with enough distinct dates to be sampled."""
        return (
            dataset.select(*_FUND_DATE)
            .dropna()
            .distinct()
            .groupBy("fund_id")
            .agg(
                F.count("*").alias("date_count"),
                F.count_if(self._in_month()).alias("reference_month_dates"),
            )
            .where(F.col("date_count") >= self.dates)
        )

    def draw_funds(self, dataset: DataFrame) -> list[str]:
        """Return the ids of the sampled funds. Raises ``InputError`` if too few are eligible."""
        sampled = (
            self.eligible_funds(dataset).orderBy(self._lot("fund_id")).take(self.funds)
        )
        if len(sampled) < self.funds:
            raise InputError(
                f"The audit needs {self.funds} funds with {self.dates} dates, but found {len(sampled)}"
            )
        return [fund.fund_id for fund in sampled]

    def draw_dates(self, dataset: DataFrame) -> DataFrame:
        """Sample dates for every eligible fund and return the first row for each.

        Dates are sampled from the reference month if the fund has enough dates in it, and otherwise
        from all of the fund's dates.
        """
        # Deduplicating by fund and date bounds each window partition by the number of calendar days.
        deduplicated_df = first_per_key(
            dataset.dropna(subset=_FUND_DATE), _FUND_DATE, line_key(dataset.columns)
        )
        fund_window = Window.partitionBy("fund_id")
        return (
            deduplicated_df.withColumn(
                "from_reference_month",
                F.count_if(self._in_month()).over(fund_window) >= self.dates,
            )
            .where(self._in_month() | ~F.col("from_reference_month"))
            .withColumn("candidate_dates", F.count("*").over(fund_window))
            .withColumn(
                "_place",
                F.row_number().over(fund_window.orderBy(self._lot(*_FUND_DATE))),
            )
            .where(
                (F.col("candidate_dates") >= self.dates)
                & (F.col("_place") <= self.dates)
            )
            .select(*dataset.columns, "candidate_dates", "from_reference_month")
        )

    def draw_rows(self, dataset: DataFrame) -> DataFrame:
        """Return one dataset row for each sampled date of each sampled fund."""
        return self.draw_dates(
            dataset.where(F.col("fund_id").isin(self.draw_funds(dataset)))
        )

    def _in_month(self) -> Column:
        return month_label(F.col("report_date")).eqNullSafe(self.month)

    def _lot(self, *columns: str) -> Column:
        return F.md5(
            F.concat_ws(
                "|",
                F.lit(str(self.seed)),
                *(F.col(name).cast("string") for name in columns),
            )
        )


DEFAULT_AUDIT_SAMPLE = AuditDraw()
