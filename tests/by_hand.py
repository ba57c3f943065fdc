"""Plain Python reference implementations for verifying Spark results."""

import csv
import io
import math
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq

from fundtide.schema import REPORT_NUMBERS


def features(rows: Iterable[Mapping]) -> dict[int, dict]:
    """Compute the window features and both labels for typed rows, keyed by line ID."""
    rows_by_fund = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["report_date"], row["line_id"])):
        rows_by_fund[row["fund_id"]].append(row)
    return {
        line_id: feature_row
        for history in rows_by_fund.values()
        for line_id, feature_row in _expected_fund_features(history).items()
    }


def archives(data_dir: str, table_name: str) -> list[dict]:
    """Read archive rows in landing order, adding ``members`` (bytes by file name, or None for a corrupt ZIP)."""
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    for row in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                row["members"] = {
                    name: archive.read(name) for name in archive.namelist()
                }
        except zipfile.BadZipFile:
            row["members"] = None
    return sorted(rows, key=lambda row: (row["landed_at"], row["archive_id"]))


def expected_latest_members(
    archive_rows: Iterable[dict],
) -> dict[str, tuple[int, bytes]]:
    """Return the archive ID and content of the latest version of each member."""
    return {
        name: (row["archive_id"], data)
        for row in archive_rows
        for name, data in (row["members"] or {}).items()
    }


def records(data: bytes, encoding: str) -> list[dict]:
    """Parse CSV bytes into records keyed by header name, omitting empty fields."""
    reader = csv.DictReader(
        io.StringIO(data.decode(encoding), newline=""), delimiter=";"
    )
    return [
        {name: value for name, value in record.items() if value} for record in reader
    ]


def expected_reconciliation(
    dataset: Iterable[Mapping], published: Iterable[Mapping]
) -> list[tuple]:
    """Return (line ID, candidate count, differing field count, status) per dataset row using pairwise comparison."""

    def month_key(record: Mapping) -> tuple:
        return (
            record["fund_id"],
            record["subclass_id"],
            record["report_date"].replace(day=1),
        )

    def values_differ(a: float | None, b: float | None) -> bool:
        return a != b if None in (a, b) else not math.isclose(a, b, rel_tol=1e-9)

    published_by_month = defaultdict(list)
    for record in published:
        published_by_month[month_key(record)].append(record)
    result = []
    for row in dataset:
        month_records = published_by_month[month_key(row)]
        candidates = [
            record
            for record in month_records
            if record["report_date"] == row["report_date"]
        ]
        min_diffs = min(
            (
                sum(values_differ(row[col], record[col]) for col in REPORT_NUMBERS)
                for record in candidates
            ),
            default=None,
        )
        unmatched_status = "missing" if month_records else "uncovered"
        result.append(
            (
                row["line_id"],
                len(candidates),
                min_diffs,
                {None: unmatched_status, 0: "match"}.get(min_diffs, "mismatch"),
            )
        )
    return sorted(result)


def _expected_fund_features(history: list[Mapping]) -> dict[int, dict]:
    navs = [row["nav"] for row in history]
    filled_navs = [
        next((nav for nav in reversed(navs[: i + 1]) if nav is not None), None)
        for i in range(len(navs))
    ]
    net_flows = [_safe_subtract(row["inflow"], row["outflow"]) for row in history]
    returns = {
        n: [
            (
                _safe_subtract(_safe_divide(filled_navs[i], filled_navs[i - n]), 1)
                if i >= n
                else None
            )
            for i in range(len(navs))
        ]
        for n in (1, 21, 63, 126)
    }
    result = {}
    for i, row in enumerate(history):
        previous_assets = history[i - 1]["net_assets"] if i else None
        peaks = {n: _aggregate_full_window(max, navs, i - n + 1, n) for n in (63, 126)}
        result[row["line_id"]] = {
            **{f"ret_{n}d": returns[n][i] for n in returns},
            **{
                f"vol_{n}d": _aggregate_full_window(
                    _sample_stddev, returns[1], i - n + 1, n
                )
                for n in (21, 63)
            },
            **{
                f"drawdown_{n}d": _safe_divide(_safe_subtract(row["nav"], peak), peak)
                for n, peak in peaks.items()
            },
            "zscore_ret_21d": _zscore(returns[21][i], returns[21]),
            "zscore_to_date": _zscore(returns[21][i], returns[21][: i + 1]),
            "history_rows": sum(value is not None for value in returns[21][: i + 1]),
            "change_ex_flow": _safe_subtract(
                _safe_subtract(row["net_assets"], previous_assets), net_flows[i]
            ),
            "age_days": (row["report_date"] - history[0]["report_date"]).days,
            "forward": _safe_divide(
                _aggregate_full_window(sum, net_flows, i + 1, 21), previous_assets
            ),
            "as_coded": (
                _safe_divide(
                    _aggregate_full_window(sum, net_flows, i - 19, 21), previous_assets
                )
                if i >= 20
                else None
            ),
        }
    return result


def _aggregate_full_window(agg_func, values: list, start: int, length: int):
    window = values[start : start + length] if start >= 0 else []
    return agg_func(window) if len(window) == length and None not in window else None


def _sample_stddev(values: list[float]) -> float:
    mean = statistics.fmean(values)
    return math.sqrt(sum((value - mean) ** 2 for value in values) / (len(values) - 1))


def _zscore(value: float | None, history: list) -> float | None:
    history = [item for item in history if item is not None]
    if value is None or len(set(history)) < 2:
        return None
    return (value - statistics.fmean(history)) / _sample_stddev(history)


def _safe_subtract(a, b):
    return None if a is None or b is None else a - b


def _safe_divide(a, b):
    return None if a is None or not b else a / b
