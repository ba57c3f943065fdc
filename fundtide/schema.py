"""Column names and types shared across jobs."""

from collections.abc import Iterable

# Maps the ten source fields of a daily report, in file order, to their column names in the typed panel.
REPORT_FIELDS = {
    "tp_fundo_classe": "fund_type",
    "cnpj_fundo_classe": "fund_id_raw",
    "id_subclasse": "subclass_id",
    "dt_comptc": "report_date",
    "vl_total": "total_assets",
    "vl_quota": "nav",
    "vl_patrim_liq": "net_assets",
    "captc_dia": "inflow",
    "resg_dia": "outflow",
    "nr_cotst": "holders",
}
REPORT_HEADER = tuple(name.upper() for name in REPORT_FIELDS)

# Keys that identify a report line and define read order, for table and file sources respectively.
TABLE_LINE_KEY = ("line_id",)
FILE_LINE_KEY = ("member_name", "record_no")

# Business key of a report. The same report may be filed multiple times.
REPORT_KEY = ("fund_id", "subclass_id", "report_date")

REPORT_NUMBERS = ("total_assets", "nav", "net_assets", "inflow", "outflow", "holders")
PANEL_COLUMNS = (*REPORT_FIELDS.values(), "fund_id")
DERIVED_FEATURES = (
    "net_flow",
    "ret_1d",
    "ret_21d",
    "ret_63d",
    "ret_126d",
    "vol_21d",
    "vol_63d",
    "drawdown_63d",
    "drawdown_126d",
    "zscore_ret_21d",
    "log_net_assets",
    "net_assets_change",
    "change_ex_flow",
    "age_days",
    "is_month_end",
    "is_quarter_end",
)
MODEL_FEATURES = (*REPORT_NUMBERS, *DERIVED_FEATURES)
LABEL = "flow_ratio"
LABEL_COLUMNS = ("flow_sum", "net_assets_lag", LABEL)
DATASET_COLUMNS = (*PANEL_COLUMNS, *DERIVED_FEATURES, *LABEL_COLUMNS)
PREDICTION_COLUMNS = ("actual", "predicted", "abs_error")

_COLUMN_TYPES = {
    **dict.fromkeys(
        (*MODEL_FEATURES, *LABEL_COLUMNS, *PREDICTION_COLUMNS, "importance"), "double"
    ),
    **dict.fromkeys(("line_id", "record_no", "holders", "age_days"), "bigint"),
    **dict.fromkeys(
        ("is_month_end", "is_quarter_end", "importance_rank", "filled_features"), "int"
    ),
    "report_date": "date",
}


def type_of(column: str) -> str:
    """Return the declared SQL type of a column, defaulting to string."""
    return _COLUMN_TYPES.get(column, "string")


def schema_of(columns: Iterable[str]) -> str:
    """Return the declared schema of the given columns as a DDL string."""
    return ", ".join(f"`{name}` {type_of(name)}" for name in columns)


def line_key(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the file line key if all of its columns are present, otherwise the table line key."""
    return FILE_LINE_KEY if set(FILE_LINE_KEY) <= set(columns) else TABLE_LINE_KEY
