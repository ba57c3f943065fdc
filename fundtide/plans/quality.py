"""Data quality checks on ingested reports: missing months, header drift, invalid values and duplicate filings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.functions.months import file_month, month_label, trailing_months
from fundtide.functions.parsing import normalize_id
from fundtide.operators.columns import require_columns
from fundtide.operators.picking import last_per_key
from fundtide.plans.features import subclass_series
from fundtide.plans.panel import net_flow, parse_field
from fundtide.schema import REPORT_FIELDS, REPORT_HEADER, REPORT_KEY, REPORT_NUMBERS
from fundtide.sources.archives import REPORT_LAYOUT, Archives
from fundtide.sources.tables import create_small_dataframe

# Relative standard error of distinct counts: an error of 5% is more than five standard deviations away.
DISTINCT_COUNT_ERROR = 0.01


def monthly_status(archives: Archives, as_of: date, months: int = 12) -> DataFrame:
    """Return each recent month's ingestion status and its counts of archives, readable archives and report rows."""
    headers = archives.headers(archives.report_members(), REPORT_LAYOUT)
    record_counts = headers.groupBy("archive_id").agg(F.sum("records").alias("records"))
    monthly_counts = (
        archives.inventory.join(record_counts, "archive_id", "left")
        .groupBy(file_month(F.col("file_name")).alias("month"))
        .agg(
            F.count("*").alias("archives"),
            F.count_if(F.isnull("error")).alias("readable_archives"),
            F.sum("records").alias("report_rows"),
        )
    )
    expected_months = create_small_dataframe(
        monthly_counts.sparkSession, zip(trailing_months(as_of, months)), "month string"
    )
    status = (
        F.when(F.col("archives") == 0, "missing")
        .when(F.col("readable_archives") == 0, "corrupt")
        .when(F.col("readable_archives") < F.col("archives"), "partial")
        .otherwise("ok")
    )
    return (
        expected_months.join(monthly_counts, "month", "left")
        .fillna(0)
        .select(
            "month",
            status.alias("status"),
            "archives",
            "readable_archives",
            "report_rows",
        )
    )


def find_corrupt_downloads(archives: Archives) -> DataFrame:
    """Return files whose latest download is unreadable, with the error, download count and a readable-copy flag."""
    latest_downloads = last_per_key(
        archives.inventory.select("file_name", "archive_id", "landed_at", "error"),
        ["file_name"],
        ["landed_at", "archive_id"],
        downloads=F.count("*"),
        has_readable_copy=F.bool_or(F.isnull("error")),
    )
    return latest_downloads.where(F.isnotnull("error")).drop("landed_at")


def detect_header_drift(archives: Archives) -> DataFrame:
    """Check each report file's header for missing, extra and reordered columns."""
    header = F.col("header")
    expected = F.lit(list(REPORT_HEADER))
    extra_columns = F.filter(header, lambda name: ~name.isin(*REPORT_HEADER))
    return archives.headers(archives.report_members(), REPORT_LAYOUT).select(
        "member_name",
        "archive_id",
        F.array_join(F.array_except(expected, header), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (
            F.array_intersect(header, expected) != F.array_intersect(expected, header)
        ).alias("reordered"),
        "records",
    )


def profile_field_quality(reports: DataFrame) -> DataFrame:
    """Count empty, invalid, valid and decimal-comma values per source file and typed field."""
    require_columns(reports, ["source_file", *REPORT_FIELDS], "the daily reports")
    numeric_fields = [
        field for field, name in REPORT_FIELDS.items() if name in REPORT_NUMBERS
    ]
    parsed_fields = {"cnpj_fundo_classe": normalize_id(F.col("cnpj_fundo_classe"))}
    parsed_fields |= {
        field: parse_field(field) for field in ("dt_comptc", *numeric_fields)
    }

    def build_field_counts(field: str) -> Column:
        raw_value = F.col(field)
        is_valid = F.col(f"{field}_valid")
        non_empty_count = F.count_if(raw_value != "")
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("line_count"),
            (F.count("*") - non_empty_count).alias("empty_count"),
            (non_empty_count - F.count_if(is_valid)).alias("invalid_count"),
            F.count_if(is_valid).alias("valid_count"),
            F.count_if(
                is_valid & raw_value.contains(",") & (field in numeric_fields)
            ).alias("decimal_comma_count"),
        )

    return (
        reports.withColumns(
            {
                f"{field}_valid": value.isNotNull()
                for field, value in parsed_fields.items()
            }
        )
        .groupBy("source_file")
        .agg(F.array(*map(build_field_counts, parsed_fields)).alias("fields"))
        .select("source_file", F.inline("fields"))
    )


def find_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return duplicate (fund, date) keys with their counts of rows, subclasses and distinct versions."""
    row_count = F.sum("row_count").alias("row_count")
    first_line_id = F.min("first_line_id").alias("first_line_id")
    return (
        panel.groupBy(*REPORT_KEY, *REPORT_NUMBERS)
        .agg(F.count("*").alias("row_count"), F.min("line_id").alias("first_line_id"))
        .groupBy("fund_id", "report_date")
        .agg(
            row_count,
            F.count_distinct(F.coalesce("subclass_id", F.lit(""))).alias(
                "subclass_count"
            ),
            F.count("*").alias("version_count"),
            first_line_id,
        )
        .where(F.col("row_count") > 1)
    )


def find_roll_forward_breaks(panel: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return latest filings whose net assets differ from the previous report's, revalued, plus the day's net flow.

    A break indicates an incorrect value or flows on unreported days, and either distorts the label. It is
    returned if the absolute ``gap`` exceeds ``tolerance`` times the larger of the reported and expected amounts.
    """
    series = subclass_series(panel)
    revalued_assets = series.lag("net_assets", 1) * F.try_divide(
        "nav", series.lag("nav", 1)
    )
    roll_forward = {
        "previous_date": series.lag("report_date", 1),
        "expected_net_assets": revalued_assets + net_flow(),
    }
    reported = F.col("net_assets")
    expected = F.col("expected_net_assets")
    return (
        series.add([roll_forward, {"gap": reported - expected}])
        .result()
        .where(F.abs("gap") > tolerance * F.greatest(F.abs(reported), F.abs(expected)))
        .select(
            "line_id",
            *REPORT_KEY,
            "previous_date",
            "net_assets",
            "expected_net_assets",
            "gap",
        )
    )


def estimate_activity(panel: DataFrame) -> DataFrame:
    """Compute exact row counts and HyperLogLog counts of distinct funds and fund-dates, per month and for ``all``."""
    with_period = panel.withColumn("period", month_label(F.col("report_date")))
    estimates = with_period.rollup("period").agg(
        F.count("*").alias("row_count"),
        F.approx_count_distinct("fund_id", DISTINCT_COUNT_ERROR).alias("fund_count"),
        F.approx_count_distinct(
            F.xxhash64("fund_id", "report_date"), DISTINCT_COUNT_ERROR
        ).alias("fund_date_count"),
    )
    # A rollup of an empty DataFrame has no grand total row, so add one explicitly.
    total_row = create_small_dataframe(panel.sparkSession, [["all"]], "period string")
    return (
        estimates.fillna({"period": "all"}).join(total_row, "period", "full").fillna(0)
    )
