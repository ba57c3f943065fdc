"""The model queries agree with each other and with the SQL split. A short model keeps this quick."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from fundtide.modeling.boosting import BoostingParams
from fundtide.queries import catalog, models, sql
from tests import building
from tests.comparing import run_duckdb_query

SMALL_BOOSTING_PARAMS = BoostingParams(trees=3, depth=4)
NON_TREE_QUERIES = (
    models.baseline_forecast_errors,
    models.linear_flow_drivers,
    models.robust_flow_drivers,
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run(query):
        rows = (
            query(spark, data_dir)
            if query in NON_TREE_QUERIES
            else query(spark, data_dir, SMALL_BOOSTING_PARAMS)
        )
        return rows.toArrow().to_pandas()

    queries = {
        name: query
        for name, query in catalog().items()
        if query.__module__ == models.__name__
    }
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(queries, pool.map(run, queries.values()), strict=True))


@pytest.fixture(scope="module")
def split(data_dir):
    return run_duckdb_query(sql.load_sql("split_dataset"), data_dir).to_pandas()


def test_the_hold_out_rows_are_those_of_the_split(results, split):
    test_ids = sorted(split.line_id[split.split == "test"])
    assert sorted(results["holdout_predictions"].line_id) == test_ids
    assert sorted(results["prediction_attributions"].line_id.unique()) == test_ids
    for name in (
        "model_run",
        "boosting_learning_curve",
        "permutation_importance",
        "driver_response_curves",
    ):
        assert set(results[name].test_rows) == {len(test_ids)}, name


def test_every_analysis_describes_the_model_of_the_job(results):
    metrics = results["model_run"].iloc[0]
    errors = [
        np.sqrt((results["holdout_predictions"].abs_error ** 2).mean()),
        results["boosting_learning_curve"].test_rmse.item(),
        results["permutation_importance"].base_rmse[0],
    ]
    assert errors == pytest.approx([metrics.rmse] * 3, rel=1e-10)
    baselines = results["baseline_forecast_errors"].set_index("baseline")
    assert metrics.baseline_rmse == pytest.approx(baselines.rmse["train_mean"])
    assert (
        results["top_features"].feature.tolist()
        == results["feature_importance"].feature[:10].tolist()
    )


def test_models_beat_the_mean_on_later_rows(results):
    for name in ("model_run", "model_run_as_coded", "walk_forward_validation"):
        assert results[name].rmse.mean() < results[name].baseline_rmse.mean(), name


def test_the_search_tries_every_setting_up_to_the_studys_own(results, split):
    trials = results["boosting_parameter_search"]
    assert set(zip(trials.depth, trials.learning_rate, strict=True)) == {
        (3, 0.05),
        (3, 0.2),
        (6, 0.05),
        (6, 0.2),
    }
    assert (
        trials.validation_rmse[trials.search_rank == 1].item() < split.flow_ratio.std()
    )
    defaults = (
        inspect.signature(models.boosting_parameter_search).parameters["params"].default
    )
    assert (defaults.trees, defaults.bins) == (300, 256)


def test_the_report_goes_on_when_there_is_nothing_to_train_on(
    spark, data_dir, tmp_path
):
    for name in ("legacy_registry", "past_predictions"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    building.make_raw_reports(spark, [{"tp_fundo_classe": "Ações"}]).write.parquet(
        f"{tmp_path}/daily_reports.parquet"
    )
    charts = models.report_run(spark, str(tmp_path)).orderBy("chart_no").collect()
    assert [row.used_rows == row.table_rows == 0 for row in charts] == [
        True,
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_flows_follow_past_returns(results, split):
    scores = results["score_latest_reports"]
    assert (
        scores.fund_id.is_unique
        and scores[["ret_63d", "predicted"]].rank().corr().iloc[0, 1] > 0
    )
    ridge, robust = (
        results[f"{kind}_flow_drivers"].set_index("term").coefficient
        for kind in ("linear", "robust")
    )
    assert ridge["ret_63d"] > 0 and robust["ret_63d"] > 0
    assert ridge["intercept"] == pytest.approx(
        (np.sign(split.flow_ratio) * np.log1p(split.flow_ratio.abs())).mean()
    )


def test_the_jobs_store_every_table(results, split):
    report = results["report_run"].set_index("chart")
    assert len(report) == 7 and (report.table_rows > 0).all()
    assert (
        report.used_rows["label_distribution"],
        report.used_rows["top_features"],
    ) == (len(split), 22)
    stages = results["full_study_run"].set_index("stage").output_rows
    assert stages.index.tolist() == ["unpack", "prepare", "model", "audit"]
    assert (
        stages["model"] == pytest.approx(0.2 * 0.98 * stages["prepare"], abs=2)
        and stages["audit"] == 6
    )
