"""Tests for how often jobs shuffle and materialize rows, which determines their disk usage."""

import gzip
import re

import pytest
from pyspark.sql import DataFrameWriter

from fundtide.jobs.folder import StudyFolder
from fundtide.jobs.merge import ReportTable
from fundtide.jobs.prepare import prepare
from fundtide.jobs.refresh import RefreshedDataset
from fundtide.modeling.boosting import BoostingParams
from fundtide.plans.dataset import build_dataset
from fundtide.plans.labels import AS_CODED, FORWARD
from fundtide.plans.panel import build_panel
from fundtide.plans.profiles import label_correlations
from fundtide.plans.registry import Registry
from fundtide.queries import models
from fundtide.schema import MODEL_FEATURES
from fundtide.settings import CACHED_FIT_ROWS, SKEWED_KEY_ROWS, PLAIN_CSV_ROWS
from fundtide.sources import files
from fundtide.streaming.latest_reports import LatestReports
from tests import building
from tests.comparing import assert_tables_equal, get_physical_plan, collect_sorted_rows

TWO_TREE_PARAMS = BoostingParams(trees=2, depth=2)


@pytest.fixture
def written(monkeypatch) -> list[tuple[list[str], str]]:
    """Record the columns and physical plan of every Parquet or CSV write during the test."""
    writes = []

    def spy_on(write):
        def record_and_write(writer, *args, **kwargs):
            writes.append((writer._df.columns, get_physical_plan(writer._df)))
            write(writer, *args, **kwargs)

        return record_and_write

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, file_format, spy_on(getattr(DataFrameWriter, file_format))
        )
    return writes


@pytest.fixture(scope="module")
def reports(spark):
    return building.make_raw_reports(
        spark, map(building.as_raw, building.make_edge_case_history())
    )


@pytest.fixture(scope="module")
def data_folder(spark, reports, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("data")
    reports.coalesce(1).write.parquet(f"{folder}/daily_reports.parquet")
    registry_df = spark.createDataFrame([], "cnpj_fundo string, denom_social string")
    registry_df.write.parquet(f"{folder}/legacy_registry.parquet")
    return str(folder)


def count_shuffles(
    writes: list[tuple[list[str], str]], *required_columns: str
) -> list[int]:
    """Return the shuffle count of each recorded write that includes all the required columns."""
    return [
        len(re.findall(r"\bExchange ", plan))
        for columns, plan in writes
        if set(required_columns) <= set(columns)
    ]


def test_filing_batch_is_shuffled_once_unless_skewed(spark, reports, written, tmp_path):
    def apply_batches(name: str) -> list[tuple]:
        job = LatestReports(spark, str(tmp_path / name))
        for predicate in ("line_id % 2 = 0", "line_id % 2 != 0"):
            job.apply(
                reports.where("dt_comptc between '2025-01-28' and '2025-02-02'").where(
                    predicate
                ),
                predicate,
            )
        return collect_sorted_rows(job.read())

    baseline = apply_batches("plain")
    assert count_shuffles(written, "filings", "part") == [1, 1]
    with building.configured(spark, {SKEWED_KEY_ROWS.key: 20}):
        assert apply_batches("long") == baseline


@pytest.mark.parametrize("label", [FORWARD, AS_CODED])
def test_skewed_fund_features_are_written_once_in_sorted_order(
    spark, reports, written, tmp_path, label
):
    with building.configured(
        spark,
        {
            SKEWED_KEY_ROWS.key: 200,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        dataset = prepare(reports, None, StudyFolder(spark, str(tmp_path)), label)
    assert count_shuffles(written, "ret_63d") == [1]
    parts = [
        path.read_text(encoding="utf-8").splitlines()[1:]
        for path in sorted(tmp_path.glob("dataset/*.csv"))
    ]
    expected_ids = [
        line_id
        for *_, line_id in sorted(
            collect_sorted_rows(dataset.select("fund_id", "report_date", "line_id"))
        )
    ]
    assert (
        len(parts) > 1
        and [int(line.split(",")[0]) for part in parts for line in part] == expected_ids
    )
    assert_tables_equal(dataset, build_dataset(reports, None, label))


def test_large_dataset_csv_is_gzipped_to_under_half_size(spark, reports, tmp_path):
    study = StudyFolder(spark, str(tmp_path))
    rows = collect_sorted_rows(prepare(reports, None, study))
    uncompressed = [
        path.read_bytes() for path in sorted(tmp_path.glob("dataset/*.csv"))
    ]
    with building.configured(spark, {PLAIN_CSV_ROWS.key: 100}):
        assert collect_sorted_rows(prepare(reports, None, study)) == rows
    compressed = [path.read_bytes() for path in sorted(tmp_path.glob("dataset/part-*"))]
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert sum(map(len, compressed)) < sum(map(len, uncompressed)) / 2
    assert collect_sorted_rows(study.read_dataset()) == rows


def test_large_dataset_with_legacy_registry_is_gzipped(spark, reports, tmp_path):
    registry = Registry.from_legacy(
        spark.createDataFrame([], "cnpj_fundo string, denom_social string")
    )
    with building.configured(spark, {PLAIN_CSV_ROWS.key: 100}):
        dataset = prepare(reports, registry, StudyFolder(spark, str(tmp_path)))
    assert {path.suffix for path in tmp_path.glob("dataset/part-*")} == {".gz"}
    assert_tables_equal(dataset, build_dataset(reports, None))


def test_merge_batch_is_shuffled_once_unless_skewed(spark, reports, written, tmp_path):
    def merge_batches(name: str) -> list[tuple]:
        table = ReportTable(spark, str(tmp_path / name))
        for predicate in ("line_id % 2 = 0", "line_id % 2 != 0"):
            table.merge(
                build_panel(
                    reports.where(
                        "dt_comptc between '2025-01-28' and '2025-02-02'"
                    ).where(predicate)
                ),
                predicate,
            )
        return collect_sorted_rows(table.read())

    baseline = merge_batches("plain")
    assert sum(count_shuffles(written, "nav")) == 2
    with building.configured(spark, {SKEWED_KEY_ROWS.key: 20}):
        assert merge_batches("long") == baseline


def test_dataset_rebuild_adds_no_shuffle_after_window_functions(
    spark, reports, written, tmp_path
):
    RefreshedDataset(spark, str(tmp_path)).rebuild(reports, None, "first")
    assert count_shuffles(written, "ret_63d") == [1]


def test_correlations_do_not_materialize_row_level_ranks(spark, written):
    df = spark.range(500).selectExpr(
        "id as line_id", "sqrt(id) as flow_ratio", "-id * id as nav"
    )
    assert label_correlations(df, ["nav"]).first().spearman == pytest.approx(-1)
    assert count_shuffles(written, "line_id") == []


def test_top_features_prunes_report_text_columns(spark, data_folder, written):
    assert models.top_features(spark, data_folder, TWO_TREE_PARAMS).count() == 10
    assert (
        count_shuffles(written, *MODEL_FEATURES) == [1]
        and count_shuffles(written, "fund_id_raw") == []
    )


def test_permutation_importance_prunes_report_text_columns(spark, data_folder, written):
    importances = models.permutation_importance(
        spark, data_folder, TWO_TREE_PARAMS
    ).collect()
    all_null_features = "total_assets", "holders"
    assert [row.feature for row in importances] == [
        name for name in MODEL_FEATURES if name not in all_null_features
    ]
    assert (
        count_shuffles(written, *MODEL_FEATURES) == [1]
        and count_shuffles(written, "fund_id_raw") == []
    )


def test_walk_forward_validation_prunes_report_text_columns(
    spark, data_folder, written
):
    assert (
        models.walk_forward_validation(spark, data_folder, TWO_TREE_PARAMS).count() == 3
    )
    assert (
        count_shuffles(written, *MODEL_FEATURES) == [1]
        and count_shuffles(written, "fund_id_raw") == []
    )


@pytest.mark.parametrize("job", [models.model_run, models.model_run_as_coded])
def test_large_model_job_memory_maps_rows_and_matches_cached_metrics(
    spark, data_folder, monkeypatch, job
):
    calls, mounted_path = [], files.mounted_path
    monkeypatch.setattr(
        files, "mounted_path", lambda *args: calls.append(args) or mounted_path(*args)
    )
    cached_metrics = (
        job(spark, data_folder, TWO_TREE_PARAMS).drop("model_name").first().asDict()
    )
    with building.configured(spark, {CACHED_FIT_ROWS.key: 10}):
        mmap_metrics = (
            job(spark, data_folder, TWO_TREE_PARAMS).drop("model_name").first().asDict()
        )
    assert mmap_metrics == pytest.approx(cached_metrics, rel=1e-12) and len(calls) == 1
