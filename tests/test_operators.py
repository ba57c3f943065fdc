"""Tests comparing quantiles, ranking, joins and binning with NumPy, pandas and built-in Spark operators."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundtide.operators import joins, quantiles
from fundtide.operators.binning import QUINTILE_EDGES, bucket_means, histogram
from fundtide.operators.fingerprints import table_fingerprint
from fundtide.operators.picking import first_per_key, last_per_key
from fundtide.operators.quantiles import (
    exact_quantiles,
    grouped_quantiles,
    trim_outliers,
    compute_trim_bounds,
)
from fundtide.operators.ranking import is_in_earliest_fraction, with_global_row_number
from fundtide.plans.profiles import label_correlations
from fundtide.settings import BROADCAST_BYTES, QUANTILE_BUCKETS
from fundtide.sources.tables import create_small_dataframe
from tests.building import configured, day
from tests.comparing import get_physical_plan, collect_sorted_rows, values

PROBABILITIES = [0.0, 0.0001, 0.01, 1 / 3, 0.5, 0.99, 1.0]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def create_numeric_df(spark, numbers):
    return create_small_dataframe(spark, ([number] for number in numbers), "x double")


@pytest.mark.parametrize("buckets", [10_000, 8])
def test_quantiles_are_exact_regardless_of_bucket_count(spark, buckets):
    columns = {
        "smooth": F.randn(1),
        "heavy_tails": F.randn(2) / F.rand(3),
        "a_third_tied": F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.randn(4)),
        "two_halves": (F.col("id") % 2).cast("double"),
        "close_together": 1 + F.rand(5) / 1e9,
        "nearly_empty": F.when(F.col("id") < 3, F.col("id") * 1.5),
    }
    df = spark.range(400_000, numPartitions=7).withColumns(columns).drop("id")
    with configured(spark, {QUANTILE_BUCKETS.key: buckets}):
        actual = exact_quantiles(df, list(columns), PROBABILITIES)
    arrow_table = df.toArrow()
    for name in columns:
        expected = np.nanquantile(arrow_table[name].to_numpy(), PROBABILITIES)
        assert actual[name] == pytest.approx(expected, rel=1e-15, abs=0), name


def test_quantile_refinement_skips_resolved_columns_and_out_of_range_rows(
    spark, monkeypatch
):
    columns = {
        "flag": F.col("id") % 2,
        "rising": F.sqrt("id"),
        "gaps": F.when(F.col("id") % 3 > 0, -F.rand(1)),
    }
    df = spark.range(50_000, numPartitions=3).withColumns(columns)
    counts_per_pass = []
    original_split_spans = quantiles._split_spans

    def split_spans_spy(stacked_df, spans):
        counts_per_pass.append(dict(stacked_df.groupBy("column").count().collect()))
        return original_split_spans(stacked_df, spans)

    monkeypatch.setattr(quantiles, "_split_spans", split_spans_spy)
    actual = exact_quantiles(df, list(columns), [0.5])
    arrow_table = df.toArrow()
    for name in columns:
        assert actual[name] == pytest.approx(
            [np.nanmedian(arrow_table[name].to_numpy())], rel=1e-15, abs=0
        ), name
    assert counts_per_pass and all(
        0 not in counts and max(counts.values()) < 2_500 for counts in counts_per_pass
    )


def test_quantiles_handle_small_and_empty_inputs(spark):
    assert exact_quantiles(
        create_numeric_df(spark, [1, 2, 3, 10, None]), ["x"], [0.5]
    ) == {"x": [2.5]}
    assert exact_quantiles(create_numeric_df(spark, [None]), ["x"], [0.5]) == {
        "x": [None]
    }
    assert exact_quantiles(
        create_numeric_df(spark, [-1e308, -5e-324, -0.0, 0.0, 5e-324]),
        ["x"],
        [0, 0.25, 0.5, 1],
    ) == {"x": [-1e308, -5e-324, 0.0, 5e-324]}
    assert compute_trim_bounds(
        create_numeric_df(spark, range(1, 101)), "x"
    ) == pytest.approx((1.99, 99.01))
    assert trim_outliers(create_numeric_df(spark, [4, 4, 4]), "x").count() == 3
    assert trim_outliers(create_numeric_df(spark, []), "x").count() == 0


def test_grouped_quantiles_with_skewed_group(spark, as_if_huge):
    rng = random.Random(1)
    groups = {
        "large": [rng.choice([0.0, rng.random()]) for _ in range(900)],
        "pair": [1.0, 2.0],
        "one": [5.0],
    }
    records = [(key, x) for key, xs in groups.items() for x in (*xs, None)]
    df = create_small_dataframe(
        spark,
        ((n, *record) for n, record in enumerate(records)),
        "id int, key string, x double",
    )
    with configured(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            grouped_quantiles(df, ["key"], "x", ["id"], low=0.2, high=0.8)
        )
    assert [key for key, *_ in actual] == sorted(groups)
    for key, *bounds in actual:
        assert bounds == pytest.approx(np.quantile(groups[key], [0.2, 0.8]))


def test_row_numbers_and_earliest_fraction_use_code_point_order(spark):
    rng = random.Random(2)
    funds = ["a", "B", "é", "\uffff", "\U0001f600"]
    keys = [
        (day(rng.choice([1, 2, 2, 2, 3])), rng.choice(funds), n) for n in range(503)
    ]
    df = create_small_dataframe(spark, keys, "day date, fund string, line long")
    with configured(spark, NO_COALESCE_CONF):
        assert collect_sorted_rows(with_global_row_number(df, df.columns)) == [
            (*key, n) for n, key in enumerate(sorted(keys), start=1)
        ]
        for fraction in (0.001, 0.5, 1.0):
            earliest_df = df.where(
                is_in_earliest_fraction(df, "day", ["fund", "line"], fraction)
            )
            assert (
                collect_sorted_rows(earliest_df)
                == sorted(keys)[: int(fraction * len(keys))]
            )


def test_rank_correlation_with_many_ties_and_nulls(spark, as_if_huge):
    rng = random.Random(3)
    labels = [
        rng.choice([0.0, -0.0, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(800)
    ]
    pdf = pd.DataFrame(
        {
            "line_id": range(800),
            "flow_ratio": labels,
            "gappy": [None if rng.random() < 0.4 else y + rng.random() for y in labels],
            "stepped": [float(round(y + rng.random())) for y in labels],
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    schema = "line_id long, " + ", ".join(f"{name} double" for name in pdf.columns[1:])
    df = create_small_dataframe(
        spark,
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False),
        schema,
    )
    actual = {
        name: stats
        for name, *stats in label_correlations(df, list(pdf.columns[2:])).collect()
    }

    trimmed_pdf = pdf[pdf.flow_ratio.between(*pdf.flow_ratio.quantile([0.01, 0.99]))]
    for name in ("gappy", "stepped"):
        pairs = trimmed_pdf[[name, "flow_ratio"]].dropna()
        assert actual[name] == pytest.approx(
            [len(pairs), pairs.corr().iloc[0, 1], pairs.rank().corr().iloc[0, 1]]
        )
    assert (actual["constant"], actual["empty"]) == (
        [len(trimmed_pdf), None, None],
        [0, None, None],
    )


@pytest.mark.parametrize(
    ("how", "row_id"),
    [("inner", ()), ("left", ["id"]), ("left_semi", ["id"]), ("left_anti", ())],
)
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how, row_id):
    keys = (
        ["hot"] * 300 + [None] * 100 + ["unlisted"] * 100 + ["cold", "twice", "other"]
    )
    df = create_small_dataframe(spark, enumerate(keys), "id int, key string")
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("cold", 2), ("twice", 3), ("twice", 4), (None, 5)],
        "key string, v int",
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, row_id)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_skewed_children_join_matches_left_join_without_broadcast(spark, as_if_huge):
    parents_df = create_small_dataframe(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), *[(None, "c")] * 50],
        "key int, parent string",
    )
    children_df = create_small_dataframe(
        spark, [*[(1, "x")] * 200, (3, "y"), (None, "z")], "key int, child string"
    )
    joined_df = joins.left_join_skewed_children(
        parents_df, children_df, ["key"]
    ).select("key", "parent", "child")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        parents_df.join(children_df, "key", "left")
    )


def test_broadcast_depends_on_byte_size_not_just_row_count(spark):
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        assert joins.fits_broadcast(
            create_small_dataframe(spark, [["x"], [None]], "name string")
        )
        assert not joins.fits_broadcast(
            create_small_dataframe(spark, [["x" * 2000]], "name string")
        )


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    records = [(None, 1, None, "a"), (None, 2, 5, "b"), (None, 3, 6, None)]
    df = create_small_dataframe(spark, records, "k int, n int, x int, y string")
    assert collect_sorted_rows(first_per_key(df, ["k"], ["n"], lines=F.count("*"))) == [
        (None, 1, None, "a", 3)
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["n"])) == [(None, 3, 6, None)]


def test_histogram_edges(spark):
    assert values(
        histogram(create_numeric_df(spark, [0, 1, 2, 3, 4, None]), "x", 4),
        "row_count",
        "bin",
    ) == [1, 1, 1, 2]
    assert collect_sorted_rows(histogram(create_numeric_df(spark, [7, 7]), "x", 2)) == [
        (1, 6.5, 7.0, 0),
        (2, 7.0, 7.5, 2),
    ]
    assert collect_sorted_rows(histogram(create_numeric_df(spark, [None]), "x")) == []


@pytest.mark.parametrize(
    ("items", "counts"),
    [(range(1, 11), [2] * 5), ([3] * 10, [10, 0, 0, 0, 0]), ([], [])],
)
def test_quintiles_keep_ties_together(spark, items, counts):
    df = create_numeric_df(spark, items).withColumn("y", F.col("x"))
    assert (
        values(
            bucket_means(df, exact_quantiles(df, ["x"], QUINTILE_EDGES), "y"),
            "row_count",
            "x",
        )
        == counts
    )


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    def compute_fingerprint(*rows):
        return table_fingerprint(create_small_dataframe(spark, rows, "a int, b int"))

    assert compute_fingerprint((1, None), (2, 3)) == compute_fingerprint(
        (2, 3), (1, None)
    )
    assert (
        len(
            {
                compute_fingerprint((1, None)),
                compute_fingerprint((None, 1)),
                compute_fingerprint((1, None), (1, None)),
                compute_fingerprint(),
            }
        )
        == 4
    )
