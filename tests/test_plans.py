"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from fundtide.queries import features, inputs, reports
from fundtide.schema import DATASET_COLUMNS
from fundtide.sources import scratch
from tests.comparing import get_physical_plan


@pytest.fixture
def stored(monkeypatch) -> list[tuple[list[str], str]]:
    """Capture the columns and physical plan of every scratch table written during the test."""
    writes, original_store = [], scratch._store

    def store_spy(df, path):
        writes.append((df.columns, get_physical_plan(df)))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return writes


def get_scanned_raw_columns(plans: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[([^]]*dt_comptc[^]]*)\]", plans)
    ]


def test_feature_query_prunes_columns_and_normalizes_ids_once(spark, data_dir, stored):
    plans = get_physical_plan(features.fund_returns(spark, data_dir)) + "".join(
        plan for _, plan in stored
    )
    assert get_scanned_raw_columns(plans) == [
        ["line_id", "cnpj_fundo_classe", "dt_comptc", "vl_quota"]
    ]
    assert plans.count("replace(cnpj_fundo_classe") == 1


def test_top_funds_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_funds_by_flow(spark, data_dir)),
    )


def test_parsing_and_windows_run_once_with_skewed_fund_and_large_registry(
    spark, data_dir, stored, as_if_huge
):
    plans = get_physical_plan(inputs.load_dataset(spark, data_dir)) + "".join(
        plan for _, plan in stored
    )
    assert len(get_scanned_raw_columns(plans)) == 1
    assert len(re.findall(r"Window \[.*lag\(_nav#\d+, -21,", plans)) == 1

    ((columns, plan),) = (table for table in stored if "ret_21d" in table[0])
    assert len(re.findall(r"Exchange hashpartitioning\(fund_id#\d+, _block", plan)) == 1
    assert len(re.findall(r"Sort \[[^]]*_block", plan)) == 1
    assert {name for name in columns if not name.startswith("_")} == {
        "line_id",
        *DATASET_COLUMNS,
    } - {"zscore_ret_21d"}


def test_unused_columns_and_zscore_are_pruned_before_materialization(
    spark, data_dir, stored, as_if_huge
):
    reports.label_distribution(spark, data_dir)
    row_level_columns = {
        name for columns, _ in stored if "line_id" in columns for name in columns
    }
    assert row_level_columns == {
        "line_id",
        "fund_id",
        "report_date",
        "net_assets",
        "inflow",
        "outflow",
    }
    assert not any("nav" in plan for _, plan in stored)
