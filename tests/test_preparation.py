"""Tests for equity fund selection, the preparation job and incremental dataset refresh."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.jobs.folder import StudyFolder
from fundtide.jobs.prepare import prepare, parse_with_quarantine
from fundtide.jobs.refresh import RefreshedDataset
from fundtide.plans.dataset import build_dataset
from fundtide.plans.panel import build_panel, with_fund_identifiers
from fundtide.plans.registry import Registry
from fundtide.plans.universe import select_equity
from fundtide.sources.csv_files import write_csv
from fundtide.sources.tables import create_small_dataframe
from fundtide.sources.upsert_table import UpsertTable
from tests import building
from tests.comparing import assert_tables_equal, collect_sorted_rows

RAW_ROWS = [
    {"cnpj_fundo_classe": "0.1", "dt_comptc": None},
    {"cnpj_fundo_classe": None, "id_subclasse": "S"},
    {
        "cnpj_fundo_classe": "03",
        "id_subclasse": "",
        "tp_fundo_classe": "FUNDO DE ACOES",
    },
]


@pytest.fixture(scope="module")
def reports(spark):
    return building.make_raw_reports(
        spark, map(building.as_raw, building.make_edge_case_history())
    )


@pytest.mark.parametrize(
    ("classes", "subclasses", "expected"),
    [
        (
            [(5, 1, "01", "AÇÕES"), (6, 1, "0-1", "Obrigações")],
            [("S", 5)],
            (1, "class"),
        ),
        (
            [(5, 1, "99", "Ações"), (6, 1, None, "Ações")],
            [("S", 5), ("S", 6)],
            (2, "subclass"),
        ),
        ([(5, 1, "99", "Ações")], [("", 5), (None, 5), ("S", None)], (3, "type")),
        ([(5, 2, "01", "Ações"), (6, 1, "01", "Acoes")], [("S", 5)], (3, "type")),
    ],
)
def test_select_equity_applies_only_first_matching_rule(
    spark, classes, subclasses, expected
):
    reports_df = with_fund_identifiers(building.make_raw_reports(spark, RAW_ROWS))
    equity_df = select_equity(reports_df, building.registry(spark, classes, subclasses))
    assert collect_sorted_rows(equity_df.select("line_id", "matched_by")) == [expected]


def test_select_equity_falls_back_to_type_rule_without_registry_categories(spark):
    schema = "id_registro_fundo int, id_registro_classe int, cnpj_classe string, id_subclasse string"
    registry_df = create_small_dataframe(spark, [(1, 5, "01", "S")], schema)
    reports_df = with_fund_identifiers(building.make_raw_reports(spark, RAW_ROWS))
    for registry in (Registry.from_tables(registry_df, registry_df, registry_df), None):
        assert collect_sorted_rows(
            select_equity(reports_df, registry).select("line_id", "matched_by")
        ) == [(3, "type")]


def test_prepare_fails_without_equity_rows_or_required_columns(spark, tmp_path):
    study = StudyFolder(spark, str(tmp_path))
    with pytest.raises(InputError, match="equity"):
        prepare(
            building.make_raw_reports(spark, RAW_ROWS[:2]),
            building.registry(spark, []),
            study,
        )
    with pytest.raises(InputError, match="dt_comptc, vl_quota"):
        prepare(
            building.make_raw_reports(spark, RAW_ROWS).drop("vl_quota", "dt_comptc"),
            None,
            study,
        )
    with pytest.raises(InputError, match="id_registro_fundo"):
        Registry.from_tables(spark.range(1), spark.range(1), spark.range(1))
    assert not list(tmp_path.iterdir())


def test_every_row_is_parsed_or_quarantined(spark, tmp_path):
    raw_df = building.make_raw_reports(
        spark, [*RAW_ROWS, {"cnpj_fundo_classe": "nan", "dt_comptc": "2025-02-30"}]
    )
    assert collect_sorted_rows(
        parse_with_quarantine(raw_df, str(tmp_path)).select("line_id", "subclass_id")
    ) == [(3, None)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("line_id", "reason")
    ) == [
        (1, "no_report_date"),
        (2, "no_fund_id"),
        (4, "no_fund_id,no_report_date"),
    ]


def test_accepts_uppercase_source_column_names(spark):
    raw_df = building.make_raw_reports(spark, RAW_ROWS)
    uppercase_df = raw_df.toDF(
        *raw_df.columns[:2], *(name.upper() for name in raw_df.columns[2:])
    )
    assert collect_sorted_rows(build_panel(uppercase_df)) == collect_sorted_rows(
        build_panel(raw_df)
    )


def test_prepare_writes_sorted_dataset_with_column_list_and_overwrites_on_rerun(
    spark, reports, tmp_path
):
    study = StudyFolder(spark, str(tmp_path))
    with building.configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        dataset = prepare(reports, None, study)
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(Path(study.dataset).glob("*.csv"))
    ]
    keys = [
        (row["fund_id"], row["report_date"], int(row["line_id"]))
        for part in parts
        for row in csv.DictReader(part)
    ]
    assert len(parts) > 1 and len(keys) == dataset.count() > 1000
    assert keys == sorted(keys)
    assert Path(study.dataset_columns).read_text().splitlines() == dataset.columns

    prepare(reports.where(F.col("cnpj_fundo_classe") == "single"), None, study)
    assert study.read_dataset().dtypes == dataset.dtypes
    assert study.read_dataset().count() == 0


def test_refresh_matches_full_rebuild_and_rewrites_only_changed_partitions(
    spark, reports, tmp_path
):
    dataset = RefreshedDataset(spark, str(tmp_path))
    dataset.rebuild(reports, None, "first")
    first_ids = {row.line_id for row in dataset.read().collect()}
    first_files = set(dataset.read().inputFiles())

    base_record = {
        "fund_id": "constant",
        "fund_type": "Ações",
        "nav": 0.2,
        "net_assets": 1.0,
        "outflow": 0.0,
    }
    late_record_without_flow = building.as_raw(
        {**base_record, "line_id": 9000, "report_date": building.day(60)}
    )
    latest_record = building.as_raw(
        {
            **base_record,
            "line_id": 9001,
            "report_date": building.day(300),
            "inflow": 1.0,
        }
    )
    batch_df = building.make_raw_reports(
        spark, [late_record_without_flow, latest_record]
    )
    combined_df = reports.union(batch_df)
    dataset.append(batch_df, None, "second")
    second_files = set(dataset.read().inputFiles())
    dataset.append(batch_df, None, "second")

    assert_tables_equal(
        dataset.read().drop("added_by"), build_dataset(combined_df, None)
    )
    added_by = dict(dataset.read().select("line_id", "added_by").collect())
    assert added_by == {
        line_id: "first" if line_id in first_ids else "second" for line_id in added_by
    }
    assert first_ids - added_by.keys() and added_by.keys() - first_ids
    assert (
        set(dataset.read().inputFiles()) == second_files and first_files & second_files
    )


def test_refresh_recovers_from_interruption_and_handles_selection_rule_change(
    spark, reports, tmp_path, monkeypatch
):
    dataset = RefreshedDataset(spark, str(tmp_path))
    dataset.append(reports.limit(0), None, "nothing")
    assert dataset.read().count() == 0

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            UpsertTable, "replace", building.fail_before_table_update("months")
        )
        dataset.append(reports, None, "by type")
    dataset.append(reports, None, "by type")
    assert_tables_equal(dataset.read().drop("added_by"), build_dataset(reports, None))

    registry = building.registry(spark, [(5, 1, "constant", "Ações")])
    dataset.append(reports, registry, "by class")
    dataset.append(
        reports.where(F.col("cnpj_fundo_classe") == "crowded"), registry, "by type only"
    )
    assert_tables_equal(
        dataset.read().drop("added_by"), build_dataset(reports, registry)
    )


def test_refresh_skips_month_partitions_outside_window_range(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(3)

    def make_record(fund_id: str, offset: int) -> dict:
        # One fund's last non-null NAV is much older than any of the rows the refresh reads.
        nav = None if fund_id == "silent" and 9 < offset < 385 else rng.uniform(90, 110)
        flows = {"net_assets": 1000.0, "inflow": rng.randrange(9) / 4, "outflow": 1.0}
        return {
            "fund_id": fund_id,
            "fund_type": "Ações",
            "report_date": building.day(offset),
            "nav": nav,
            **flows,
        }

    records = [
        make_record(fund_id, offset)
        for offset in range(396)
        for fund_id in ("daily", "silent")
    ]
    records += [
        make_record("daily", 340),
        *(make_record("newcomer", offset) for offset in range(365, 396)),
    ]
    reports_df = building.make_raw_reports(
        spark, (building.as_raw({**row, "line_id": n}) for n, row in enumerate(records))
    )
    dataset = RefreshedDataset(spark, str(tmp_path))
    dataset.rebuild(reports_df.where("line_id < 730"), None, "2025")
    initial_partitions = set(tmp_path.glob("rows/data/*/part=*"))
    dataset.append(reports_df.where("line_id >= 730"), None, "January")

    rewritten_partitions = {
        path.name
        for path in set(tmp_path.glob("rows/data/*/part=*")) - initial_partitions
    }
    assert len(initial_partitions) == 12 and rewritten_partitions == {
        "part=202511",
        "part=202512",
        "part=202601",
    }
    assert_tables_equal(
        dataset.read().drop("added_by"), build_dataset(reports_df, None)
    )


def test_falls_back_to_legacy_registry_when_current_tables_are_missing(
    spark, reports, tmp_path
):
    create_small_dataframe(spark, [(1,)], "id_registro_fundo long").write.parquet(
        f"{tmp_path}/registry_funds.parquet"
    )
    with pytest.raises(
        InputError, match="registry_classes and registry_subclasses nor legacy_registry"
    ):
        Registry.read(spark, str(tmp_path))

    create_small_dataframe(spark, [], "cnpj_fundo string").write.parquet(
        f"{tmp_path}/legacy_registry.parquet"
    )
    study = StudyFolder(spark, f"{tmp_path}/study")
    assert_tables_equal(
        prepare(reports, Registry.read(spark, str(tmp_path)), study),
        build_dataset(reports, None),
    )
    assert json.loads(Path(study.dataset_source).read_text()) == {
        "registry_source": "cad_fi",
        "matched_by": "type",
    }


def test_read_dataset_uses_csv_after_csv_is_overwritten(spark, reports, tmp_path):
    study = StudyFolder(spark, str(tmp_path))
    prepare(reports, None, study)
    assert all("dataset.parquet" in path for path in study.read_dataset().inputFiles())
    write_csv(study.read_dataset().where("fund_id = 'short'"), study.dataset)
    assert collect_sorted_rows(study.read_dataset().select("fund_id").distinct()) == [
        ("short",)
    ]
