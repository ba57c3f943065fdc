"""Tests for summaries on small synthetic inputs, with hand-computed results for nulls, ties and boundaries."""

from datetime import date
from math import e, inf, log, nan, sqrt

import pytest
from pyspark.sql import DataFrame

from fundtide.modeling import evaluation, training
from fundtide.plans import (
    charts,
    effects,
    features,
    flows,
    predictions,
    profiles,
    quality,
    registry,
    universe,
)
from fundtide.plans.labels import trading_day_label
from fundtide.plans.panel import daily_totals, with_fund_identifiers
from fundtide.plans.trading_days import find_reporting_gaps
from fundtide.schema import schema_of
from fundtide.sources.tables import create_small_dataframe
from tests import building
from tests.building import day
from tests.comparing import collect_sorted_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that adds a 1-based line_id and accepts report_date as a day offset."""

    def make_df(column_names: str, *rows: tuple) -> DataFrame:
        columns = column_names.split()
        typed_rows = (
            [
                day(value) if name == "report_date" and value is not None else value
                for name, value in pairs
            ]
            for pairs in (zip(columns, row, strict=True) for row in rows)
        )
        return create_small_dataframe(
            spark,
            ((n, *row) for n, row in enumerate(typed_rows, start=1)),
            schema_of(["line_id", *columns]),
        )

    return make_df


@pytest.fixture
def panel(spark, table):
    return lambda *args: building.panel(
        spark, (row.asDict() for row in table(*args).collect())
    )


def assert_rows_close(df: DataFrame, *expected: tuple) -> None:
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert collect_sorted_rows(df) == approx_rows


def test_field_quality_distinguishes_empty_from_invalid(spark):
    records = [
        {"vl_quota": text, "cnpj_fundo_classe": text}
        for text in (None, "", " ", "nan", "1d", "1,5", "2")
    ]
    result_df = quality.profile_field_quality(
        building.make_raw_reports(spark, records)
    ).drop("source_file")
    result_df = result_df.where("field IN ('vl_quota', 'cnpj_fundo_classe')")
    assert_rows_close(
        result_df, ("cnpj_fundo_classe", 7, 2, 2, 3, 0), ("vl_quota", 7, 2, 3, 2, 1)
    )


def test_duplicate_keys_count_null_as_distinct_subclass_and_version(panel):
    rows = [
        (0, None, None),
        (0, None, None),
        (0, None, 1.0),
        (0, "a", 1.0),
        (0, "A", 1.0),
        (1, None, 1.0),
    ]
    assert_rows_close(
        quality.find_duplicate_keys(panel("report_date subclass_id nav", *rows)),
        ("01", day(0), 5, 3, 4, 1),
    )


def test_reporting_gap_requires_trading_day_strictly_between_reports(panel):
    rows = [
        ("a", 0),
        ("a", 0),
        ("a", 9),
        ("b", 0),
        ("b", 3),
        ("b", 5),
        ("b", 9),
        ("b", 20),
        ("c", 5),
    ]
    assert_rows_close(
        find_reporting_gaps(panel("fund_id report_date", *rows)),
        ("a", day(0), day(9), 2, 9),
    )


def test_roll_forward_break_must_exceed_tolerance(panel):
    rows = [
        (1.0, 45.0, 0.0, 0.0),
        (2.0, 100.0, 9.0, 0.0),
        (2.0, 90.0, 0.0, 5.0),
        (None, 7.0, 0.0, 0.0),
    ]
    result_df = quality.find_roll_forward_breaks(
        panel("nav net_assets inflow outflow", *rows)
    )
    assert_rows_close(
        result_df.select("line_id", "expected_net_assets", "gap"), (3, 95.0, -5.0)
    )


def test_daily_totals_use_latest_filing_even_with_null_values(panel):
    rows = [(None, 50.0, 9.0, 9.0), (None, None, 1.0, None), ("a", None, 4.0, 3.0)]
    result_df = daily_totals(
        panel(
            "report_date subclass_id net_assets inflow outflow",
            *((0, *row) for row in rows)
        )
    )
    assert_rows_close(result_df, ("01", day(0), 2, None, 5.0, 3.0, 1.0, None))


def test_coverage_uses_highest_priority_registry_match(spark, panel):
    current_registry = building.registry(
        spark, [(1, 1, "0.1", None), (2, 9, "01", None), (3, None, "02", None)]
    )
    legacy_registry = registry.clean_legacy_registry(
        create_small_dataframe(
            spark, zip(["02", "0-3", "03", None]), "cnpj_fundo string"
        )
    )
    result_df = registry.compute_coverage(
        panel("fund_id", *zip(["01", "01", "02", "03", "3"])),
        current_registry,
        legacy_registry,
    )
    expected = (
        ("01", "current", 2),
        ("02", "orphan_class", 1),
        ("03", "legacy", 1),
        ("3", "unknown", 1),
    )
    assert_rows_close(result_df.drop("first_date", "last_date"), *expected)


def test_rule_overlap_counts_missing_ids_as_rows_but_not_funds(spark):
    records = [
        {},
        {},
        {"id_subclasse": "S", "tp_fundo_classe": "ACOES"},
        {"cnpj_fundo_classe": "nan"},
    ]
    current_registry = building.registry(
        spark, [(5, 1, "01", "Ações")] * 2, [("S", 5), (None, 5)]
    )
    result_df = universe.rule_overlap(
        with_fund_identifiers(building.make_raw_reports(spark, records)),
        current_registry,
    )
    assert_rows_close(
        result_df,
        (False, False, False, 1, 0),
        (True, False, False, 2, 1),
        (True, True, True, 1, 1),
    )


def test_subclass_features_compare_only_latest_filings_within_subclass(panel):
    rows = [
        (None, 0, 10.0, e),
        ("a", 1, 500.0, 0.0),
        (None, 2, 99.0, 1.0),
        (None, 2, 11.0, -1.0),
        ("a", 4, None, 1.0),
    ]
    result_df = features.build_feature_table(
        features.subclass_series(panel("subclass_id report_date nav net_assets", *rows))
    )
    expected = (
        (1, None, 0, 1.0),
        (2, None, 0, None),
        (4, 0.1, 2, None),
        (5, 0.0, 3, 0.0),
    )
    assert_rows_close(
        result_df.select("line_id", "ret_1d", "age_days", "log_net_assets"), *expected
    )


def test_trading_day_label_spans_gaps_but_not_end_of_fund_history(panel):
    rows = [
        ("a", offset, 10.0 * (offset + 1), float(offset), 0.0)
        for offset in (0, 1, 3, 4)
    ]
    rows += [("b", offset, None, None, None) for offset in (2, 5)]
    result_df = trading_day_label(
        panel("fund_id report_date net_assets inflow outflow", *rows), horizon=2
    )
    assert_rows_close(
        result_df.where("fund_id = 'a'").drop("fund_id"),
        (day(0), day(2), 1, 1.0, None, None),
        (day(1), day(3), 1, 3.0, 10.0, 0.3),
        (day(3), day(5), 1, None, 20.0, None),
        (day(4), None, None, None, 40.0, None),
    )


def test_preprocessing_uses_train_bounds_and_medians_without_trimming_test_rows(table):
    rows = [(-9.0, 100.0), (0.0, 1.0), (1.0, 2.0), (9.0, 100.0), (e - 1, None)]
    dataset_df = table(
        "fund_id report_date flow_ratio nav", *(("a", 0, *row) for row in rows)
    )
    result_df = training.preprocess_with_train_stats(dataset_df).select(
        "line_id", "split", "target", "nav"
    )
    assert_rows_close(
        result_df,
        (2, "train", 0.0, 1.0),
        (3, "train", log(2), 2.0),
        (5, "test", 1.0, 1.5),
    )


def test_label_ending_on_first_test_date_is_purged(spark):
    rows = [
        (day(0), day(4), "train"),
        (day(1), day(5), "train"),
        (day(5), day(5), "test"),
        (day(6), day(9), "test"),
    ]
    result_df = training.purge_label_overlap(
        create_small_dataframe(
            spark, rows, "report_date date, label_end_date date, split string"
        )
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        "train",
        "purged",
        "test",
        "test",
    ]


def test_drift_counts_nulls_as_separate_bucket(table):
    train_df = table("nav", *zip([1.0, 1.0, 1.0, None]))
    test_df = table("nav", *zip([1.0, None]))
    assert_rows_close(
        profiles.distribution_shift(train_df, test_df, ["nav"]),
        ("nav", 0.25, 0.5, log(3) / 4),
    )


def test_labels_are_compared_within_trim_bounds(spark):
    rows = [
        (-3.0, 1.0, None),
        (None, 1.0, None),
        (0.0, 2.0, None),
        (80.0, 3.0, None),
        (1.0, 103.0, None),
    ]
    result_df = profiles.compare_labels(
        create_small_dataframe(
            spark, rows, "net_flow double, forward double, as_coded double"
        )
    )
    assert_rows_close(
        result_df,
        ("as_coded", 0, 0, None, None, None, None),
        ("forward", 5, 3, 1.0, 99.0, 2.0, 1.0),
    )


def test_quintiles_are_computed_after_trimming_and_keep_ties_together(table):
    rows = [(9.0, 0.0, -50.0), (9.0, 0.0, 50.0), (None, 0.0, 70.0)]
    rows += [
        (1.0, 1.0, 1.0),
        (1.0, 2.0, 2.0),
        (1.0, 3.0, 6.0),
        (2.0, 4.0, 4.0),
        (3.0, 4.0, 5.0),
    ]
    dataset_df = table("vol_63d ret_63d flow_ratio", *rows)
    expected = (
        ("Q1", 3, 3.0),
        ("Q2", 0, None),
        ("Q3", 0, None),
        ("Q4", 1, 4.0),
        ("Q5", 1, 5.0),
    )
    assert_rows_close(charts.mean_label_by_volatility_quintile(dataset_df), *expected)

    grid_df = effects.return_volatility_grid(dataset_df)
    expected = (
        ("Q1", "Q1", 1.0),
        ("Q2", "Q1", 2.0),
        ("Q3", "Q1", 6.0),
        ("Q4", "Q4", 4.0),
        ("Q4", "Q5", 5.0),
    )
    assert grid_df.count() == 25
    assert_rows_close(grid_df.where("row_count = 1").drop("row_count"), *expected)


def test_top_quintile_excludes_lower_bound(table):
    rows = [
        ("a", 0, None, 9.0),
        ("a", 0, 1.0, 2.0),
        ("a", 0, 7.0, 9.0),
        ("b", 0, 2.0, 9.0),
        ("c", 0, 3.0, 5.0),
    ]
    result_df = effects.daily_return_spread(
        table("fund_id report_date ret_63d flow_ratio", *rows, ("a", 1, 1.0, 4.0))
    )
    assert_rows_close(
        result_df, (day(0), 3, 1, 1, 2.0, 5.0, 3.0), (day(1), 1, 1, 0, 4.0, None, None)
    )


def test_seasonality_aggregates_across_years_and_excludes_null_flows_from_ratio(table):
    rows = [(89, 1, 1, 2.0, 10.0, 1.0), (454, 1, 1, None, 90.0, 3.0)]
    rows += [(30, 1, 0, 1.0, 0.0, 1.0), (0, 0, 0, None, 1.0, 3.0)]
    dataset_df = table(
        "report_date is_month_end is_quarter_end net_flow net_assets_lag flow_ratio",
        *rows
    )
    expected = (
        (1, "month_end", 1, 1.0, None),
        (1, "other", 1, 3.0, None),
        (3, "quarter_end", 2, 2.0, 0.2),
    )
    assert_rows_close(effects.compute_seasonality(dataset_df), *expected)


def test_sensitivity_requires_return_variance_and_correlation_requires_label_variance(
    table,
):
    rows = [
        ("a", 1.0, 5.0),
        ("a", 3.0, 1.0),
        ("a", None, 2.0),
        ("b", 1.0, 1.0),
        ("b", 1.0, 5.0),
    ]
    result_df = effects.compute_return_sensitivity(
        table("fund_id ret_63d flow_ratio", *rows, ("c", 1.0, 2.0), ("c", 2.0, 2.0))
    )
    assert_rows_close(
        result_df,
        ("a", 2, -2.0, 7.0, -1.0),
        ("b", 2, None, None, None),
        ("c", 2, 0.0, 2.0, None),
    )


def test_category_flows_use_last_non_null_net_assets_as_closing_balance(spark, panel):
    current_registry = building.registry(
        spark, [(1, 1, "a", "b"), (2, 1, "a", "Z"), (3, 1, "a", ""), (4, 9, "b", "Z")]
    )
    rows = [
        ("a", 0, 5.0, 1.0, None),
        ("a", 1, 7.0, 3.0, 1.0),
        ("a", 2, None, None, None),
        ("b", 31, None, None, None),
    ]
    result_df = flows.flows_by_category(
        panel("fund_id report_date net_assets inflow outflow", *rows), current_registry
    )
    assert_rows_close(
        result_df,
        ("(none)", FEBRUARY, 1, None, None, None, None),
        ("Z", JANUARY, 1, 4.0, 1.0, 2.0, 7.0),
    )


def test_top_funds_rank_by_net_flow_rounded_to_cents(panel):
    rows = [
        ("b", 0, 1.004, 0.0),
        ("a", 0, 50.0, 0.0),
        ("a", 0, 1.0, 0.0),
        ("c", 0, 0.0, 2.0),
        ("d", 0, 9.0, None),
    ]
    result_df = flows.get_top_funds(
        panel("fund_id report_date inflow outflow", *rows, ("e", 0, 0.0, 3.0)), count=3
    )
    assert_rows_close(
        result_df,
        (JANUARY, 1, "a", 1.0),
        (JANUARY, 2, "b", 1.0),
        (JANUARY, 3, "c", -2.0),
    )


def test_prediction_reports_exclude_non_finite_values(spark, table):
    rows = [
        ("a", 0, 1.0, 4.0),
        ("a", 0, 3.0, -1.0),
        ("b", 1, 2.0, 2.0),
        (None, 9, 5.0, 5.0),
        ("b", None, 2.0, 2.0),
    ]
    predictions_df = table(
        "fund_id report_date actual predicted",
        *rows,
        ("a", 0, nan, 1.0),
        ("c", 5, 1.0, inf)
    )
    assert_rows_close(
        predictions.compute_error_metrics(predictions_df), (5, 2, sqrt(5), 1.4)
    )
    assert_rows_close(
        charts.build_prediction_scatter(predictions_df),
        *[(2.0, 2.0, -1.0, 3.0)] * 2,
        (3.0, -1.0, -1.0, 3.0)
    )

    expected = (
        (day(0), 2, 2.0, 1.5, None, None),
        (day(1), 1, 2.0, 2.0, None, None),
        (day(9), 1, 5.0, 5.0, 3.0, 8.5 / 3),
    )
    assert_rows_close(charts.build_prediction_timeline(predictions_df), *expected)

    expected = (
        (1, 1, -1.0, 3.0, 0.0),
        (3, 2, 2.0, 2.0, 1.0),
        (8, 1, 4.0, 1.0, 1.0),
        (10, 1, 5.0, 5.0, 1.0),
    )
    assert_rows_close(predictions.compute_calibration(predictions_df), *expected)

    result_df = predictions.errors_by_category(
        predictions_df, building.registry(spark, [(1, 1, "a", "X")] * 2)
    )
    assert_rows_close(
        result_df, ("(none)", 3, 1, 0.0, 0.0, 0.0), ("X", 2, 1, -0.5, 3.5, sqrt(12.5))
    )


def test_persistence_baseline_uses_21_row_lag_and_falls_back_to_train_mean(table):
    dataset_df = table(
        "fund_id report_date flow_ratio",
        *(("a", offset, float(offset)) for offset in range(25))
    )
    result_df = evaluation.naive_errors(dataset_df).select(
        "baseline", "test_rows", "mae"
    )
    assert_rows_close(
        result_df,
        ("persistence", 5, (10.5 + 4 * 21) / 5),
        ("train_mean", 5, 12.5),
        ("zero", 5, 22.0),
    )
