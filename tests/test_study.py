"""End-to-end CLI tests for the study pipeline, using synthetic archives."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fundtide.cli import main
from fundtide.jobs import study as study_job
from fundtide.jobs.folder import StudyFolder
from fundtide.schema import REPORT_FIELDS
from fundtide.sources.scratch import application_folder
from tests import building, by_hand


@pytest.fixture
def command(tmp_path) -> list[str]:
    rows = sorted(
        map(building.as_raw, building.make_edge_case_history()),
        key=lambda row: row["line_id"],
    )
    csv_text = "\n".join(
        [
            building.HEADER,
            *(";".join(row[field] or "" for field in REPORT_FIELDS) for row in rows),
        ]
    )
    reports_dir = tmp_path / "reports"
    registry_dir = tmp_path / "registry"
    reports_dir.mkdir()
    registry_dir.mkdir()
    (reports_dir / "inf_diario_fi_202507.zip").write_bytes(
        building.make_zip({"lines.csv": csv_text, "note.txt": "x"})
    )
    (registry_dir / "registry.zip").write_bytes(
        building.make_zip({"cad_fi.csv": "CNPJ_FUNDO\n01\n"})
    )
    return [
        *(
            "study",
            "--zips",
            str(reports_dir),
            str(registry_dir),
            "--study",
            str(tmp_path / "study"),
        ),
        *("--as-of", "2025-07-31", "--trees", "2", "--depth", "2"),
    ]


def test_interrupted_study_resumes_from_first_incomplete_stage(
    spark, command, tmp_path, monkeypatch
):
    study = StudyFolder(spark, str(tmp_path / "study"))

    def read_stage_markers() -> dict[str, dict]:
        return {
            path.stem: json.loads(path.read_text())
            for path in Path(study.progress).glob("*.json")
        }

    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study_job, "train_model", raise_interrupted)
        main(command)
    initial_markers = read_stage_markers()
    assert not Path(study.predictions).exists() and not Path(study.audit_guide).exists()

    main(command)
    resumed_markers = read_stage_markers()
    labelled_count = sum(
        row["forward"] is not None
        for row in by_hand.features(building.make_edge_case_history()).values()
    )
    test_count = json.loads(Path(study.metrics).read_text())["test_rows"]
    row_counts = {
        stage: marker["output_rows"] for stage, marker in resumed_markers.items()
    }
    assert row_counts == {
        "unpack": 3,
        "prepare": labelled_count,
        "model": test_count,
        "audit": 6,
    }
    assert {
        stage
        for stage in resumed_markers
        if resumed_markers[stage] != initial_markers.get(stage)
    } == {"model", "audit"}

    main([*command, "--audit-funds", "3"])
    rerun_row_counts = {
        stage: marker["output_rows"]
        for stage, marker in read_stage_markers().items()
        if marker != resumed_markers[stage]
    }
    assert rerun_row_counts == {"audit": 9}


def test_each_stage_runs_standalone_and_cleans_up_scratch_tables(
    spark, command, tmp_path
):
    study_dir = tmp_path / "study"
    scratch_dir = Path(urlparse(application_folder(spark)).path)
    main(["unpack", *command[1:8]])
    tables_before = set(scratch_dir.iterdir())
    stages = {
        "prepare": ([], "dataset/*.csv"),
        "model": (["--trees", "2", "--depth", "2"], "metrics.json"),
        "report": ([], "charts/top_features/*.parquet"),
        "audit": ([], "audit_guide/*.csv"),
    }
    for stage, (options, output_glob) in stages.items():
        assert not list(study_dir.glob(output_glob))
        main([stage, "--study", str(study_dir), *options])
        assert (
            list(study_dir.glob(output_glob))
            and set(scratch_dir.iterdir()) == tables_before
        ), stage

    registry_dir = tmp_path / "flat"
    other_study = StudyFolder(spark, str(tmp_path / "other"))
    registry_dir.mkdir()
    (registry_dir / "cad_fi.csv").touch()
    main(
        [
            "prepare",
            "--study",
            str(tmp_path / "other"),
            "--folders",
            str(study_dir / "raw/reports"),
            str(registry_dir),
        ]
    )
    assert (
        other_study.read_dataset().count()
        == StudyFolder(spark, str(study_dir)).read_dataset().count()
        > 1000
    )


def test_land_command_reports_empty_download_as_unreadable(
    spark, command, tmp_path, capsys
):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "inf_diario_fi_202506.zip").touch()
    main(
        [
            "land",
            "--downloads",
            str(tmp_path),
            "--study",
            str(tmp_path / "study"),
            "--as-of",
            "2025-07-31",
        ]
    )
    assert "unreadable" in capsys.readouterr().out


def test_cli_lists_queries_and_writes_query_result(spark, data_dir, tmp_path, capsys):
    main(["queries"])
    assert "regression_metrics: Root mean squared" in capsys.readouterr().out
    main(
        [
            "query",
            "regression_metrics",
            "--data",
            data_dir,
            "--out",
            str(tmp_path / "metrics"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == 1
