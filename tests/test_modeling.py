"""Tests for modeling on a synthetic dataset whose label depends on the 63-row return."""

import csv
import json
import pickle
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.jobs.folder import StudyFolder
from fundtide.jobs.model import score_latest, train_model
from fundtide.jobs.report import write_charts
from fundtide.modeling import (
    evaluation,
    growing,
    linear,
    tree_paths,
    tree_tasks,
    what_if,
)
from fundtide.modeling.boosting import BoostingParams, FlowModel
from fundtide.modeling.training import Holdout, TrainingTable
from fundtide.settings import CACHED_FIT_ROWS, SKEWED_KEY_ROWS
from fundtide.sources import files
from fundtide.sources.csv_files import read_csv, write_csv
from fundtide.sources.scratch import application_folder, materialize
from fundtide.sources.tables import create_small_dataframe
from tests import building, by_hand
from tests.comparing import assert_close, get_physical_plan, collect_sorted_rows, values

SMALL_BOOSTING_PARAMS = BoostingParams(trees=6, depth=3, learning_rate=0.3)
FEATURES = ["ret_63d", "vol_63d", "holders", "is_month_end"]


@pytest.fixture(scope="module")
def dataset(spark):
    df = spark.range(3000, numPartitions=3).select(
        F.col("id").alias("line_id"),
        (F.col("id") % 25).cast("string").alias("fund_id"),
        F.date_add(F.lit(date(2025, 1, 1)), (F.col("id") / 25).cast("int")).alias(
            "report_date"
        ),
        (F.randn(1) / 10).alias("ret_63d"),
        F.when(F.col("id") % 4 > 0, F.rand(20)).alias("vol_63d"),
        (F.col("id") % 7).alias("holders"),
        F.lit(0).alias("is_month_end"),
        F.lit(None).cast("double").alias("ret_126d"),
        (F.randn(40) / (F.rand(60) + 0.05) / 500).alias("flow_sum"),
    )
    return materialize(
        df.withColumn("flow_ratio", F.col("ret_63d") / 2 + F.col("flow_sum")), "planted"
    )


@pytest.fixture(scope="module")
def table(dataset):
    return TrainingTable.fit(dataset)


@pytest.fixture(scope="module")
def holdout(table):
    return Holdout.split(table.rows)


@pytest.fixture(scope="module")
def study(spark, dataset, tmp_path_factory):
    folder = StudyFolder(spark, str(tmp_path_factory.mktemp("study")))
    write_csv(dataset, folder.dataset)
    assert train_model(folder, SMALL_BOOSTING_PARAMS).first().asDict() == json.loads(
        Path(folder.metrics).read_text()
    )
    return folder


@pytest.fixture(scope="module")
def model(spark, study):
    return FlowModel.load(spark, study.model)


@pytest.fixture(scope="module")
def metrics(study):
    return json.loads(Path(study.metrics).read_text())


def test_features_exclude_keys_label_components_and_all_null_columns(table, dataset):
    assert table.features == FEATURES
    with pytest.raises(InputError, match="No numeric feature"):
        TrainingTable.fit(dataset.drop(*FEATURES))


def test_trained_model_beats_baseline_and_metrics_match_predictions(
    spark, study, metrics
):
    predictions = read_csv(spark, study.predictions).toArrow().to_pandas()
    errors = (predictions.predicted - predictions.flow_ratio).abs()
    assert predictions.abs_error.tolist() == errors.tolist()
    assert predictions.vol_63d.isna().any() and predictions.predicted.notna().all()
    assert (metrics["train_rows"], metrics["test_rows"], metrics["n_features"]) == (
        2352,
        588,
        4,
    )
    assert (metrics["rmse"], metrics["mae"]) == pytest.approx(
        (np.sqrt((errors**2).mean()), errors.mean())
    )
    assert metrics["rmse"] < 0.5 * metrics["baseline_rmse"]


def test_feature_importances_identify_predictive_feature(study):
    (csv_path,) = Path(study.importances).glob("*.csv")
    importances = {
        row["feature"]: float(row["importance"])
        for row in csv.DictReader(csv_path.read_text().splitlines())
    }
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["ret_63d"] > 0.95
        and importances["is_month_end"] == 0
    )


def test_fit_is_independent_of_partitioning_and_cached_by_content(
    holdout, table, model, tmp_path
):
    def fit_or_load(train_df, params=SMALL_BOOSTING_PARAMS):
        return FlowModel.fit_or_load(train_df, table.medians, str(tmp_path), params)

    new_model = fit_or_load(holdout.train.repartition(7))
    assert values(new_model.predict(holdout.test), "predicted") == values(
        model.predict(holdout.test), "predicted"
    )
    assert fit_or_load(holdout.train).trees.uid == new_model.trees.uid

    stump_params = replace(SMALL_BOOSTING_PARAMS, trees=1, depth=1)
    stump_models = fit_or_load(holdout.train, stump_params), fit_or_load(
        holdout.train.withColumn("holders", -F.col("holders")), stump_params
    )
    assert (
        len({Path(saved.trees_path).parent for saved in (new_model, *stump_models)})
        == 3
    )


def test_save_supersedes_previous_model_without_deleting_it(spark, model, tmp_path):
    previous = model.save(spark, str(tmp_path))
    latest = replace(model, medians=dict.fromkeys(model.medians, 1.0)).save(
        spark, str(tmp_path)
    )
    loaded = FlowModel.load(spark, str(tmp_path))
    assert (loaded.medians, loaded.trees_path) == (latest.medians, latest.trees_path)
    assert (
        previous.trees_path != latest.trees_path
        and previous.nodes(spark).count() == latest.nodes(spark).count()
    )


def test_predictions_and_permutation_errors_are_independent_of_cluster_size(
    spark, dataset, table, monkeypatch
):
    replicated_df = dataset.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(5)))
    )
    df = materialize(
        replicated_df.withColumn("line_id", F.col("line_id") * 6 + F.col("copy")).drop(
            "copy"
        ),
        "larger",
    )

    def fit_and_evaluate(cores: int, skew_threshold: int) -> tuple[list, list]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with building.configured(spark, {SKEWED_KEY_ROWS.key: skew_threshold}):
            fitted = FlowModel.fit(
                df, table.medians, replace(SMALL_BOOSTING_PARAMS, trees=2)
            )
            errors_df = what_if.permutation_errors(fitted, df)
            return values(fitted.predict(df), "predicted"), values(
                errors_df, "shuffled_rmse", "feature"
            )

    for small_result, large_result in zip(
        fit_and_evaluate(2, 50_000), fit_and_evaluate(64, 100), strict=True
    ):
        assert_close(small_result, large_result)


def test_boosting_step_scales_residual_by_learning_rate(spark):
    feature_grid = [(0, 0), (0, 1), (1, 0), (1, 1)]
    records = [
        {"nav": float(a), "inflow": float(b), "outflow": 4.0 * a + b}
        for a, b in feature_grid
    ]
    df = building.panel(spark, records).withColumn("flow_ratio", F.expm1("outflow"))
    params = BoostingParams(
        trees=2, depth=1, learning_rate=0.2, row_share=1.0, feature_share=1.0
    )
    fitted = FlowModel.fit(df, {"nav": 0.0, "inflow": 0.0}, params)
    assert np.log1p(values(fitted.predict(df), "predicted")) == pytest.approx(
        [0.4, 0.6, 4.4, 4.6]
    )
    # The squared error falls from 17 to 1 with the first tree, and to 0.64 with the second.
    importances = values(fitted.importances(spark), "importance", "importance_rank")
    assert importances == pytest.approx([16 / 16.36, 0.36 / 16.36])


def test_fit_runs_one_stage_per_tree_level_and_unpersists_rdds(spark, holdout, table):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_stages(num_trees: int) -> int:
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"fit of {num_trees} trees"
        )
        try:
            FlowModel.fit(
                holdout.train,
                table.medians,
                replace(SMALL_BOOSTING_PARAMS, trees=num_trees),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sum(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(job_group)
        )

    cached_before = set(sc._jsc.getPersistentRDDs())
    assert count_stages(3) - count_stages(1) == 2 * SMALL_BOOSTING_PARAMS.depth
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_trees_match_exhaustive_split_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    inputs = rng.integers(0, 30, (900, 3)).astype(float)
    targets = np.sin(inputs[:, 0] / 5) * inputs[:, 1] / 30 + rng.normal(0, 0.1, 900)

    def predict_reference_tree(
        mask: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        if depth == 0:
            return mask * residuals[mask].mean()
        left_masks = [
            mask & (column <= threshold)
            for column in inputs.T
            for threshold in np.unique(column[mask])[:-1]
        ]
        splits = [(left, mask & ~left) for left in left_masks] or [(mask,)]
        best_split = min(
            splits,
            key=lambda split: sum(
                residuals[child].var() * child.sum() for child in split
            ),
        )
        return sum(
            predict_reference_tree(child, residuals, depth - 1) for child in best_split
        )

    expected = np.zeros(900)
    for rate in (1.0, 0.3, 0.3, 0.3):
        expected += rate * predict_reference_tree(
            np.ones(900, bool), targets - expected, 3
        )

    monkeypatch.setattr(growing, "_MIN_PARTITION_ROWS", 300)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 2)
    records = zip(
        range(900), *inputs.T, np.sign(targets) * np.expm1(np.abs(targets)), strict=True
    )
    df = create_small_dataframe(
        spark, records, "line_id long, a double, b double, c double, flow_ratio double"
    )
    params = BoostingParams(
        trees=4, depth=3, learning_rate=0.3, row_share=1.0, feature_share=1.0
    )
    fitted = FlowModel.fit(df, dict.fromkeys("abc", 0.0), params)
    predictions = np.array(values(fitted.predict(df), "predicted"))
    assert np.sign(predictions) * np.log1p(np.abs(predictions)) == pytest.approx(
        expected, abs=1e-10
    )


def test_trees_subsample_rows_and_are_independent_of_task_count(table, monkeypatch):
    def train_trees() -> list:
        return growing.grow_trees(
            table.model_input(),
            FEATURES,
            ["line_id"],
            replace(SMALL_BOOSTING_PARAMS, trees=3),
        )

    trees = train_trees()
    sample_sizes = {tree[0].rows for tree in trees}
    assert len(sample_sizes) > 1 and all(
        0.77 < size / 2940 < 0.83 for size in sample_sizes
    )
    monkeypatch.setattr(growing, "_MIN_PARTITION_ROWS", 500)
    assert train_trees() == trees


def test_fit_caches_bins_once_then_only_residuals(spark, monkeypatch):
    features = {f"x{i}": F.rand(i) for i in range(40)}
    train_df = spark.range(2000, numPartitions=1).withColumns(
        {**features, "target": F.sin("id")}
    )
    cached_sizes = []
    original_unpersist = RDD.unpersist

    def unpersist_spy(rdd: RDD) -> RDD:
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        cached_sizes.extend(
            info.memSize()
            for info in jvm_context.getRDDStorageInfo()
            if info.id() == rdd.id()
        )
        return original_unpersist(rdd)

    monkeypatch.setattr(RDD, "unpersist", unpersist_spy)
    growing.grow_trees(
        train_df, list(features), ["id"], replace(SMALL_BOOSTING_PARAMS, trees=3)
    )
    *residual_sizes, bins_size = sorted(cached_sizes)
    assert (
        bins_size > 2000 * 40
        and len(residual_sizes) == 3
        and max(residual_sizes) < 2000 * 10
    )


@pytest.mark.parametrize("bins", [256, 300])
def test_large_fit_produces_same_trees_without_sending_bins_to_tasks(
    spark, monkeypatch, bins
):
    features = {f"x{i}": F.rand(i) for i in range(40)}
    train_df = spark.range(2000, numPartitions=2).withColumns(
        {**features, "target": F.sin("id")}
    )
    serialized_sizes = []
    original_grow_level = growing._grow_level

    def grow_level_spy(trees: list, blocks: RDD, *args) -> None:
        serialized_sizes.append(len(pickle.dumps(blocks.collect())))
        original_grow_level(trees, blocks, *args)

    def train_trees() -> list:
        serialized_sizes.clear()
        return growing.grow_trees(
            train_df,
            list(features),
            ["id"],
            replace(SMALL_BOOSTING_PARAMS, trees=3, depth=2, bins=bins),
        )

    monkeypatch.setattr(growing, "_grow_level", grow_level_spy)
    monkeypatch.setattr(growing, "_MIN_PARTITION_ROWS", 700)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 2)
    expected_trees = train_trees()
    scratch_files = files.list_names(spark, application_folder(spark))
    with building.configured(spark, {CACHED_FIT_ROWS.key: 100}):
        assert train_trees() == expected_trees and max(serialized_sizes) < 2000 * 10
        assert files.list_names(spark, application_folder(spark)) == scratch_files
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
        assert train_trees() == expected_trees and min(serialized_sizes) > 2000 * 40


def test_learning_curve_ends_at_model_rmse(model, holdout, metrics):
    first, last = (
        evaluation.learning_curve(model, holdout, step=4).orderBy("trees").collect()
    )
    assert (first.trees, last.trees, last.train_rows, last.test_rows) == (
        4,
        6,
        2352,
        588,
    )
    assert last.train_rmse < first.train_rmse
    assert last.test_rmse == pytest.approx(metrics["rmse"], rel=1e-12)


def test_contributions_sum_to_each_prediction(model, holdout):
    attributions = tree_paths.attributions(model, holdout.test).toArrow().to_pandas()
    predictions = values(model.predict(holdout.test), "predicted")
    assert_close(
        attributions.groupby("line_id").contribution.sum().tolist(), predictions
    )
    assert_close(
        attributions.groupby("line_id").predicted.first().tolist(), predictions
    )
    mean_abs_contributions = (
        attributions.contribution.abs().groupby(attributions.term).mean()
    )
    assert sorted(mean_abs_contributions.index) == sorted(["baseline", *FEATURES])
    assert (
        mean_abs_contributions.idxmax() == "ret_63d"
        and mean_abs_contributions["is_month_end"] == 0
    )


def test_tree_computes_feature_contributions_per_leaf():
    nodes = [
        (0, 5, 1, 2, 10),
        (0, 0, 1, 1, 4),
        (1, 0, 3, 4, 13),
        (0, 0, 3, 3, 11),
        (0, 7, 5, 6, 18),
    ]
    tree = tree_tasks.Tree(
        *np.array([*nodes, (0, 0, 5, 5, 17), (0, 0, 6, 6, 20)]).T, depth=3
    )
    leaves = tree.leaf(np.array([[5.0, 9.0], [6.0, 0.0], [7.0, 1.0], [np.nan, 1.0]]))
    assert tree.credits(2)[leaves].tolist() == [[-6, 0], [3, -2], [2, 5], [5, 5]]


def test_permutation_increases_rmse_only_for_used_features(model, holdout, metrics):
    errors_by_feature = {
        row.feature: row
        for row in what_if.permutation_errors(model, holdout.test).collect()
    }
    assert errors_by_feature["ret_63d"].base_rmse == pytest.approx(metrics["rmse"])
    assert errors_by_feature["ret_63d"].rmse_increase > metrics["rmse"]
    assert errors_by_feature["is_month_end"].rmse_increase == 0


def test_permutation_does_not_explode_rows_per_feature(model, holdout, monkeypatch):
    plans = []
    original_first = type(holdout.test).first

    def first_spy(df):
        plans.append(get_physical_plan(df))
        return original_first(df)

    monkeypatch.setattr(type(holdout.test), "first", first_spy)
    assert what_if.permutation_errors(model, holdout.test).count() == len(FEATURES)
    assert plans and not any("Generate" in plan for plan in plans)


def test_permutation_uses_each_row_exactly_once(holdout, as_if_huge):
    permuted_ids = values(
        what_if.with_permuted_columns(holdout.test, ["line_id"]), "donor.line_id"
    )
    line_ids = values(holdout.test, "line_id")
    assert (
        sorted(permuted_ids) == line_ids
        and abs(np.corrcoef(permuted_ids, line_ids)[0, 1]) < 0.15
    )
    assert permuted_ids == values(
        what_if.with_permuted_columns(holdout.test.repartition(3), ["line_id"]),
        "donor.line_id",
    )


def test_partial_dependence_matches_predictions_with_fixed_feature(model, holdout):
    curve = (
        what_if.partial_dependence(model, holdout, ["ret_63d", "ret_126d"])
        .orderBy("decile")
        .collect()
    )
    deciles = np.quantile(values(holdout.train, "ret_63d"), np.arange(1, 10) / 10)
    assert [point.feature_value for point in curve] == pytest.approx(deciles)
    predictions_df = model.predict(
        holdout.test.withColumn("ret_63d", F.lit(curve[-1].feature_value))
    )
    assert (
        curve[0].mean_predicted
        < curve[-1].mean_predicted
        == pytest.approx(np.mean(values(predictions_df, "predicted")))
    )


@pytest.mark.parametrize("depth", [0, 9])
def test_scenario_predictions_match_predictions_on_modified_rows(
    spark, table, holdout, depth
):
    fitted = FlowModel.fit(
        holdout.train,
        table.medians,
        replace(SMALL_BOOSTING_PARAMS, trees=2, depth=depth),
    )
    roots = fitted.nodes(spark).where("id = 0").collect()
    fixed_values = [
        None,
        np.nan,
        np.inf,
        -np.inf,
        *(
            threshold
            for root in roots
            for threshold in root.split.leftCategoriesOrThreshold
        ),
    ]
    scenarios = [
        ("holders", 6 - F.col("holders")),
        *(("ret_63d", F.lit(value)) for value in fixed_values),
    ]
    df = holdout.test.withColumn("flow_ratio", F.col("line_id").cast("double"))
    actual = np.array(
        values(
            tree_paths.predict_scenarios(fitted, df, scenarios),
            "forecasts",
            "flow_ratio",
        )
    )
    for predictions, scenario_df in zip(
        actual.T,
        [df, *(df.withColumn(*scenario) for scenario in scenarios)],
        strict=True,
    ):
        assert predictions == pytest.approx(
            values(fitted.predict(scenario_df), "predicted"), abs=1e-14
        )


def test_walk_forward_trains_on_earlier_months_only(table):
    folds = evaluation.walk_forward(
        table, months=5, params=replace(SMALL_BOOSTING_PARAMS, trees=2)
    ).collect()
    days = values(table.rows, "report_date")
    assert [(fold.test_month, fold.train_rows, fold.test_rows) for fold in folds] == [
        (
            date(2025, month, 1),
            sum(day.month < month for day in days),
            sum(day.month == month for day in days),
        )
        for month in (2, 3, 4)
    ]
    assert all(fold.mae <= fold.rmse < fold.baseline_rmse for fold in folds)


def test_hyperparameter_search_prefers_deeper_trees_without_test_leakage(dataset):
    corrupted_df = dataset.withColumn(
        "ret_63d", F.when(F.col("line_id") < 2400, F.col("ret_63d")).otherwise(9.0)
    )
    trials = evaluation.search_parameters(
        corrupted_df, [1, 4], [0.3], replace(SMALL_BOOSTING_PARAMS, trees=2), step=1
    ).collect()
    ranking = [(trial.search_rank, trial.depth, trial.trees) for trial in trials]
    assert ranking == [(1, 4, 2), (2, 4, 1), (3, 1, 2), (4, 1, 1)]
    assert trials[0].validation_rows <= 480 and trials[0].validation_rmse < 0.02


def test_batched_training_shares_jobs_and_matches_individual_training(
    table, monkeypatch
):
    base_params = replace(SMALL_BOOSTING_PARAMS, trees=3)
    param_sets = [
        replace(base_params, depth=1, learning_rate=0.1),
        base_params,
        replace(base_params, depth=2, row_share=0.5),
    ]
    train_args = table.model_input(), FEATURES, ["line_id"]
    expected = [growing.grow_trees(*train_args, params) for params in param_sets]
    reduce_calls, original_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: reduce_calls.append(args) or original_reduce(*args),
    )
    assert growing.grow_models(*train_args, param_sets) == expected
    assert len(reduce_calls) == base_params.trees * base_params.depth
    with pytest.raises(ValueError, match="same trees, bins and seed"):
        growing.grow_models(*train_args, [base_params, replace(base_params, bins=16)])


def test_score_latest_imputes_with_stored_medians(spark, study, model):
    history = building.make_edge_case_history()
    scored = score_latest(
        building.make_raw_reports(spark, map(building.as_raw, history)), None, study
    ).collect()
    sorted_history = sorted(
        history, key=lambda record: (record["report_date"], record["line_id"])
    )
    assert {row.fund_id: row.line_id for row in scored} == {
        record["fund_id"]: record["line_id"] for record in sorted_history
    }
    expected = by_hand.features(history)
    assert_close(
        [row.ret_63d for row in scored],
        [expected[row.line_id]["ret_63d"] for row in scored],
    )

    (single_report,) = (row for row in scored if row.fund_id == "single")
    medians_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in model.medians.items()}
    )
    assert (single_report.filled_features, single_report.predicted) == (
        3,
        model.predict(medians_df).first().predicted,
    )


def test_score_latest_prefilters_to_latest_date_per_fund(spark, study):
    records = [
        {"tp_fundo_classe": "Ações", "dt_comptc": str(building.day(offset))}
        for offset in (2, 2, 1)
    ]
    scored_df = score_latest(building.make_raw_reports(spark, records), None, study)
    assert "LeftSemi" in get_physical_plan(scored_df) and values(
        scored_df, "line_id"
    ) == [2]


def test_report_job_writes_empty_charts_for_missing_columns(
    spark, study, dataset, tmp_path
):
    partial_study = StudyFolder(spark, str(tmp_path))
    write_csv(dataset.drop("vol_63d"), partial_study.dataset)
    write_csv(
        read_csv(spark, study.predictions).drop("report_date"),
        partial_study.predictions,
    )
    write_csv(read_csv(spark, study.importances), partial_study.importances)
    assert collect_sorted_rows(write_charts(partial_study)) == [
        (1, "label_distribution", 2940, 40),
        (2, "actual_vs_predicted", 576, 576),
        (3, "error_distribution", 582, 40),
        (4, "top_features", 4, 4),
        (5, "flow_by_return_quintile", 3000, 5),
        (6, "flow_by_volatility_quintile", 0, 0),
        (7, "prediction_timeline", 0, 0),
    ]
    assert (
        values(
            spark.read.parquet(f"{partial_study.charts}/top_features"),
            "feature",
            "importance_rank",
        )[0]
        == "ret_63d"
    )


def test_report_job_reads_parquet_dataset_until_replaced_by_csv(
    spark, study, dataset, tmp_path
):
    new_study = StudyFolder(spark, str(tmp_path))
    write_csv(read_csv(spark, study.predictions), new_study.predictions)
    write_csv(read_csv(spark, study.importances), new_study.importances)
    new_study.write_dataset_table(dataset.drop("vol_63d"))
    assert values(write_charts(new_study), "used_rows", "chart_no") == [
        2940,
        576,
        582,
        4,
        3000,
        0,
        588,
    ]
    write_csv(dataset.where("line_id = 7"), new_study.dataset)
    assert collect_sorted_rows(new_study.read_dataset_columns(["line_id", "nav"])) == [
        (7, None)
    ]


@pytest.mark.parametrize("threshold", [np.inf, 0.01, 0.0001])
def test_linear_models_converge_to_minimum_loss(table, threshold):
    features = ["ret_63d", "vol_63d", "is_month_end", "ret_126d"]
    if np.isinf(threshold):
        actual = dict(linear.ridge_coefficients(table, features).collect())
    else:
        actual = dict(linear.huber_coefficients(table, features, threshold).collect())
    assert actual["is_month_end"] == actual["ret_126d"] == 0

    pdf = table.model_input().toArrow().to_pandas()
    nonconstant = pdf[features[:2]]
    clipped = nonconstant.clip(
        nonconstant.quantile(0.01), nonconstant.quantile(0.99), axis=1
    )
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), (clipped - clipped.mean()) / clipped.std()]
    )
    coefficients = np.array([actual[term] for term in ("intercept", *features[:2])])
    clipped_residuals = np.clip(
        pdf.target - design_matrix @ coefficients, -threshold, threshold
    )
    gradient = 0.001 * coefficients * [
        0,
        1,
        1,
    ] - design_matrix.T @ clipped_residuals / len(pdf)
    assert np.abs(gradient).max() < 1e-11
