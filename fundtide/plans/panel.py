"""Parse raw report lines into the typed panel, and deduplicate or aggregate it by key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.functions.parsing import (
    blank_to_null,
    with_optimizer_barrier,
    normalize_id,
    parse_count,
    parse_date,
    parse_number,
)
from fundtide.operators.columns import require_columns
from fundtide.operators.picking import first_per_key, last_per_key
from fundtide.operators.series import SeriesOrder
from fundtide.schema import PANEL_COLUMNS, REPORT_FIELDS, REPORT_KEY, line_key, type_of
from fundtide.sources.scratch import materialize

# Input fields for flows and labels.
FLOW_FIELDS = ("net_assets", "inflow", "outflow")

_PARSERS = {
    "string": blank_to_null,
    "date": parse_date,
    "double": parse_number,
    "bigint": parse_count,
}


def parse_field(field: str) -> Column:
    """Parse one of the ten raw report fields to its schema type."""
    return _PARSERS[type_of(REPORT_FIELDS[field])](F.col(field))


def with_fund_identifiers(reports: DataFrame) -> DataFrame:
    """Add ``fund_id``, ``subclass_id`` and ``fund_type`` without dropping any rows.

    Fund selection needs only these columns, so date and number parsing can be deferred until after filtering.
    """
    require_columns(
        reports, [*line_key(reports.columns), *REPORT_FIELDS], "the daily reports"
    )
    return reports.select(
        "*",
        with_optimizer_barrier(normalize_id(F.col("cnpj_fundo_classe"))).alias(
            "fund_id"
        ),
        parse_field("id_subclasse").alias("subclass_id"),
        parse_field("tp_fundo_classe").alias("fund_type"),
    )


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Add the remaining typed fields to report lines that have fund identifiers, without dropping any rows."""
    missing_cols = {
        name: parse_field(field)
        for field, name in REPORT_FIELDS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def parse_report_lines(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse lines with a non-null ``fund_id`` and a valid date into panel columns, followed by ``extra_cols``."""
    dated_df = df.where(F.isnotnull("fund_id")).withColumn(
        "report_date", with_optimizer_barrier(parse_field("dt_comptc"))
    )
    typed_df = with_typed_fields(dated_df.where(F.isnotnull("report_date")))
    return typed_df.select(*line_key(df.columns), *PANEL_COLUMNS, *extra_cols)


def build_panel(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the typed panel with one row per raw line that has a fund id and a date. Duplicates are kept."""
    return parse_report_lines(with_fund_identifiers(reports), *extra_cols)


def panel_columns(df: DataFrame, fields: Collection[str]) -> list[str]:
    """Return the line key columns, followed by the fund id, report date and ``fields`` in panel schema order."""
    selected_cols = {"fund_id", "report_date", *fields}
    return [
        *line_key(df.columns),
        *(name for name in PANEL_COLUMNS if name in selected_cols),
    ]


def materialize_panel(
    reports: DataFrame, fields: Collection[str] = PANEL_COLUMNS
) -> DataFrame:
    """Parse the given panel fields once and materialize them, since building a series takes several passes."""
    return materialize(
        build_panel(reports).select(*panel_columns(reports, fields)), "panel"
    )


def get_rejected_lines(reports: DataFrame) -> DataFrame:
    """Return the raw lines excluded from the panel, unchanged apart from an added ``reason`` column."""
    missing_id = normalize_id(F.col("cnpj_fundo_classe")).isNull()
    missing_date = parse_field("dt_comptc").isNull()
    reason = F.concat_ws(
        ",", F.when(missing_id, "no_fund_id"), F.when(missing_date, "no_report_date")
    )
    return reports.where(missing_id | missing_date).withColumn("reason", reason)


def with_fund_id(df: DataFrame) -> DataFrame:
    """Derive ``fund_id`` from ``fund_id_raw`` unless the column already exists."""
    if "fund_id" in df.columns:
        return df
    if "fund_id_raw" not in df.columns:
        raise InputError("The table has neither fund_id nor fund_id_raw")
    return df.withColumn("fund_id", normalize_id(F.col("fund_id_raw")))


def fund_order(df: DataFrame) -> SeriesOrder:
    """Return the per-fund ordering: by date, then ingestion order. Each row is one period, even if dates repeat."""
    return SeriesOrder(("fund_id",), "report_date", line_key(df.columns))


def net_flow() -> Column:
    """Return inflow minus outflow, or null if either is null."""
    return F.col("inflow") - F.col("outflow")


def get_first_daily_lines(panel: DataFrame) -> DataFrame:
    """Return the first ingested line per fund and date, with the group's ``row_count``."""
    return first_per_key(
        panel,
        ["fund_id", "report_date"],
        line_key(panel.columns),
        row_count=F.count("*"),
    )


def get_latest_filings(panel: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate restated and repeated filings, keeping the last ingested line per fund, subclass and date."""
    return last_per_key(panel, REPORT_KEY, line_key(panel.columns), **aggregates)


def daily_totals(panel: DataFrame) -> DataFrame:
    """Sum the latest subclass filings into one row per fund and date."""
    return (
        get_latest_filings(panel)
        .groupBy("fund_id", "report_date")
        .agg(
            F.count("*").alias("subclass_count"),
            *(F.sum(name).alias(name) for name in ("net_assets", "inflow", "outflow")),
            F.sum(net_flow()).alias("net_flow"),
            F.try_sum("holders").alias("holders"),
        )
    )
