"""Check that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from fundtide.queries import datasets, panels, reports, sql
from tests.comparing import run_duckdb_query


@pytest.fixture(scope="module")
def dataset(data_dir):
    return run_duckdb_query(sql.load_sql("prepared_dataset"), data_dir).to_pandas()


def assert_near_quantile(estimate: float, column, probability: float) -> None:
    tolerance = 0.001 + 2 / len(column)
    low, high = np.quantile(
        column, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_approx_feature_quantiles_are_within_tolerance(spark, data_dir, dataset):
    rows = datasets.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 23
    for row in rows:
        column = dataset[row.feature].dropna()
        assert row.value_count == len(column)
        for estimate, probability in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_near_quantile(estimate, column, probability)


def test_quintile_means_are_exact_for_approx_bin_edges(spark, data_dir, dataset):
    rows = (
        reports.approx_flow_by_return_quintile(spark, data_dir)
        .orderBy("quintile")
        .collect()
    )
    valid_df = dataset.dropna(subset="ret_63d")
    *edges, last_edge = [row.upper_edge for row in rows]
    assert last_edge is None
    for edge, probability in zip(edges, (0.2, 0.4, 0.6, 0.8), strict=True):
        assert_near_quantile(edge, valid_df.ret_63d, probability)
    groups = valid_df.flow_ratio.groupby(np.searchsorted(edges, valid_df.ret_63d))
    assert [row.row_count for row in rows] == groups.size().tolist()
    assert [row.mean_flow_ratio for row in rows] == pytest.approx(
        groups.mean().tolist()
    )


def test_approx_fund_counts_are_within_tolerance(spark, data_dir):
    panel = run_duckdb_query(sql.load_sql("typed_panel"), data_dir).to_pandas()
    periods = {
        "all": panel,
        **dict(list(panel.groupby(panel.report_date.map("{:%Y%m}".format)))),
    }
    rows = panels.approx_active_funds(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(periods)
    for row in rows:
        period_df = periods[row.period]
        fund_date_count = len(period_df.drop_duplicates(["fund_id", "report_date"]))
        assert row.row_count == len(period_df)
        assert row.fund_count == pytest.approx(
            period_df.fund_id.nunique(), rel=0.05, abs=2
        )
        assert row.fund_date_count == pytest.approx(fund_date_count, rel=0.05, abs=2)
