"""Tests for time series features and labels, with and without block partitioning."""

import pytest
from pyspark.sql import functions as F

from fundtide.operators.series import Series, SeriesOrder
from fundtide.plans import features
from fundtide.plans.dataset import label_panel
from fundtide.plans.labels import AS_CODED, FlowLabel
from fundtide.settings import BROADCAST_BYTES, SKEWED_KEY_ROWS
from tests import building, by_hand
from tests.comparing import assert_close, get_physical_plan, collect_sorted_rows, values

HISTORY = building.make_edge_case_history()
EXPECTED = by_hand.features(HISTORY)
WINDOW_FEATURES = (
    *("ret_1d", "ret_21d", "ret_63d", "ret_126d", "vol_21d", "vol_63d"),
    *("drawdown_63d", "drawdown_126d", "zscore_ret_21d", "change_ex_flow", "age_days"),
)
PARTITION_CONFIGS = {
    "whole": {},
    "blocks longer than the windows": {SKEWED_KEY_ROWS.key: 640},
    "blocks shorter than the windows, nothing broadcast": {
        SKEWED_KEY_ROWS.key: 16,
        BROADCAST_BYTES.key: -1,
    },
}


@pytest.fixture(params=PARTITION_CONFIGS)
def history(request, spark):
    with building.configured(spark, PARTITION_CONFIGS[request.param]):
        yield building.panel(spark, HISTORY)


def assert_matches_reference(
    df, column_mapping: dict[str, str], key: str = "line_id"
) -> None:
    actual = df.collect()
    assert sorted(row[key] for row in actual) == sorted(EXPECTED)
    for column, reference_name in column_mapping.items():
        expected = [EXPECTED[row[key]][reference_name] for row in actual]
        assert any(value is not None for value in expected)
        assert_close([row[column] for row in actual], expected, column)


def test_features_and_forward_label_match_reference(history):
    assert_matches_reference(
        label_panel(history),
        {"flow_ratio": "forward", **{name: name for name in WINDOW_FEATURES}},
    )


def test_label_ending_at_next_row_matches_reference(history):
    assert_matches_reference(AS_CODED.of(history), {"flow_ratio": "as_coded"})


def test_expanding_zscore_matches_reference(history):
    series = features.fund_series(history)
    df = features.add_expanding_zscore(series.add(features.returns(series))).result()
    assert not [name for name in df.columns if name.startswith("_")]
    assert_matches_reference(
        df, {"zscore_to_date": "zscore_to_date", "history_rows": "history_rows"}
    )


def test_file_rows_are_ordered_by_file_name_and_record_number(spark, as_if_huge):
    member_name = F.when(F.col("line_id") < 1003, "B.csv").otherwise("a.csv")
    record_no = F.when(F.col("line_id") < 1003, F.col("line_id") + 1000).otherwise(
        F.col("line_id") - 1000
    )
    df = building.panel(spark, HISTORY).withColumns(
        {"member_name": member_name, "record_no": record_no}
    )
    series = features.fund_series(df.withColumnRenamed("line_id", "origin"))
    assert_matches_reference(
        series.add(features.returns(series)).result(),
        {"ret_126d": "ret_126d"},
        key="origin",
    )


def test_block_size_is_bounded_when_all_rows_share_one_date(spark):
    df = spark.range(20_000).select(
        F.col("id").alias("line_id"), F.lit("a").alias("fund"), F.lit(1).alias("day")
    )
    with building.configured(spark, {SKEWED_KEY_ROWS.key: 1000}):
        series = Series.of(
            df, SeriesOrder(("fund",), "day", ("line_id",)), behind=126, ahead=21
        )
    assert max(values(series.rows.groupBy("_block").count(), "count", "_block")) <= 600
    assert series.result().count() == 20_000


def test_block_partitioning_handles_sparse_line_ids(spark):
    id_col = F.col("id")
    df = spark.range(6000).select(
        id_col,
        ((id_col - 1500) * (id_col - 1500) * (id_col - 1500) * 1000).alias("line_id"),
        F.lit("a").alias("fund"),
        (id_col / 4000).cast("int").alias("day"),
        F.when(id_col % 1700 == 100, id_col).alias("mark"),
    )
    with building.configured(spark, {SKEWED_KEY_ROWS.key: 1000}):
        series = Series.of(
            df, SeriesOrder(("fund",), "day", ("line_id",)), behind=3, fill=["mark"]
        )
        window_columns = {
            "at": series.position,
            "lag": series.lag("id", 3),
            "last": series.filled("mark"),
        }
        actual_df = (
            series.add([{**window_columns, "since": series.first_date}])
            .result()
            .select("id", *window_columns, "since")
        )
        assert collect_sorted_rows(actual_df) == [
            (
                i,
                i,
                i - 3 if i >= 3 else None,
                i - (i - 100) % 1700 if i >= 100 else None,
                0,
            )
            for i in range(6000)
        ]


def test_linear_series_matches_hand_computed_values(spark):
    linear_df = building.panel(
        spark,
        [
            {"nav": 99.0 + i, "inflow": float(i), "outflow": 0.0, "net_assets": 1000.0}
            for i in range(1, 131)
        ],
    )
    rows = {row.line_id: row for row in label_panel(linear_df).collect()}
    for name, first_valid_id in {
        "vol_21d": 22,
        "vol_63d": 64,
        "drawdown_63d": 63,
    }.items():
        assert min(i for i in rows if rows[i][name] is not None) == first_valid_id
    assert sorted(i for i in rows if rows[i].flow_ratio is not None) == list(
        range(2, 110)
    )
    assert (rows[21].flow_ratio, rows[22].ret_21d, rows[127].ret_126d) == pytest.approx(
        (0.672, 0.21, 1.26)
    )

    assert values(AS_CODED.of(linear_df), "flow_ratio")[19:21] == pytest.approx(
        [None, 0.252]
    )
    assert values(FlowLabel(horizon=2).of(linear_df), "flow_sum")[:2] == [5.0, 7.0]


def test_dataset_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark):
    plan = get_physical_plan(label_panel(building.panel(spark, HISTORY)))
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        4,
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_rejects_lag_beyond_declared_lookback(spark):
    series = features.fund_series(building.panel(spark, [{}]), behind=5)
    with pytest.raises(ValueError, match="laid out for 5"):
        series.lag("nav", 6)


def test_rejects_unknown_label_variant():
    with pytest.raises(ValueError, match="variant"):
        FlowLabel("sideways")
