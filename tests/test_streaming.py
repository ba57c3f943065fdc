"""Tests for streaming jobs, covering recovery from a mid-batch failure and idempotent replay of that batch."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fundtide.plans.panel import build_panel, get_latest_filings
from fundtide.sources.upsert_table import UpsertTable
from fundtide.streaming.archive_ingest import ArchiveIngest
from fundtide.streaming.equity_flows import DailyEquityFlows
from fundtide.streaming.fund_monitor import FundMonitor
from fundtide.streaming.latest_reports import LatestReports
from fundtide.streaming.runner import replay_as_stream
from tests import building, by_hand
from tests.building import make_report_file, make_zip
from tests.comparing import assert_close, collect_sorted_rows

# One fund's history ends with a long run of null NAVs, so its features depend on a much earlier record.
HISTORY = [
    (
        {**record, "nav": None}
        if record["fund_id"] == "silent" and record["report_date"] > building.day(9)
        else record
    )
    for record in building.make_edge_case_history()
]


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    def run(job, first_df, second_df, failing_table: str):
        input_dir = str(tmp_path / "inbox")
        first_df.write.parquet(input_dir)
        stream_df = spark.readStream.schema(first_df.schema).parquet(input_dir)
        job.catch_up(stream_df)

        second_df.write.parquet(input_dir, mode="append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(
                UpsertTable, "replace", building.fail_before_table_update(failing_table)
            )
            job.catch_up(stream_df)
        job.catch_up(stream_df)
        job.apply(second_df, "batch1")
        return job.read()

    return run


@pytest.fixture(scope="module")
def deliveries(spark):
    reports_df = building.make_raw_reports(spark, map(building.as_raw, HISTORY))
    return reports_df.where(F.col("line_id") % 2 == 0), reports_df.where(
        F.col("line_id") % 2 != 0
    )


def test_latest_reports(spark, tmp_path, deliveries, run_with_a_stop):
    result_df = run_with_a_stop(
        LatestReports(spark, str(tmp_path / "job")), *deliveries, "reports"
    )
    expected_df = get_latest_filings(build_panel(deliveries[0].union(deliveries[1])))
    assert collect_sorted_rows(
        result_df.select("line_id", "nav")
    ) == collect_sorted_rows(expected_df.select("line_id", "nav"))
    assert result_df.agg(F.sum("filings")).first()[0] == len(HISTORY)


def test_daily_equity_flows(spark, tmp_path, deliveries, run_with_a_stop):
    equity_ids = ("crowded", "crowded", "oneday")
    registry = building.registry(
        spark, [(key, 1, fund_id, "Ações") for key, fund_id in enumerate(equity_ids)]
    )
    result_df = run_with_a_stop(
        DailyEquityFlows(spark, str(tmp_path / "job"), registry), *deliveries, "totals"
    )
    records_by_date = defaultdict(list)
    for record in HISTORY:
        if record["fund_id"] in equity_ids:
            records_by_date[record["report_date"]].append(record)
    assert collect_sorted_rows(
        result_df.select("report_date", "line_count", "fund_count", "outflow")
    ) == [
        (
            day,
            len(records),
            len({record["fund_id"] for record in records}),
            sum(record["outflow"] for record in records),
        )
        for day, records in sorted(records_by_date.items())
    ]


def test_fund_monitor(spark, tmp_path, deliveries, run_with_a_stop):
    job = FundMonitor(spark, str(tmp_path / "job"))
    actual = run_with_a_stop(job, *deliveries, "current").collect()
    expected = by_hand.features(HISTORY)
    assert sorted(row.fund_id for row in actual) == sorted(
        {record["fund_id"] for record in HISTORY}
    )
    for row in actual:
        sort_keys = [
            (record["report_date"], record["line_id"])
            for record in HISTORY
            if record["fund_id"] == row.fund_id
        ]
        assert (row.report_date, row.line_id, row.row_count) == (
            *max(sort_keys),
            len(sort_keys),
        )
        columns = [name for name in expected[row.line_id] if name in row]
        assert_close(
            [row[name] for name in columns],
            [expected[row.line_id][name] for name in columns],
            row.fund_id,
        )


def test_archive_ingest_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, run_with_a_stop
):
    old_zip = make_zip(
        {
            "replaced.csv": make_report_file(1, 2, 3),
            "emptied.csv": make_report_file(4),
            "kept.csv": make_report_file(5),
        }
    )
    new_zip = make_zip(
        {
            "replaced.csv": make_report_file(7),
            "emptied.csv": "",
            "overtaken.csv": make_report_file(8, 9),
        }
    )
    first_df = building.downloads(
        spark,
        [
            (1, "a", 1, old_zip),
            (2, "b", 9, make_zip({"overtaken.csv": make_report_file(6)})),
        ],
    )
    second_df = building.downloads(
        spark, [(3, "a", 5, new_zip), (4, "a", 23, old_zip[:40])]
    )
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    result_df = run_with_a_stop(job, first_df, second_df, "files").select(
        "member_name", "archive_id", "vl_quota"
    )
    assert collect_sorted_rows(result_df) == [
        ("kept.csv", 1, "5"),
        ("overtaken.csv", 2, "6"),
        ("replaced.csv", 3, "7"),
    ]
    assert collect_sorted_rows(job.unreadable().select("archive_id")) == [(4,)]


def test_replay_as_stream_produces_multiple_micro_batches(spark, tmp_path):
    reports_df = building.make_raw_reports(spark, [{}] * 30)
    result_df = LatestReports(spark, str(tmp_path)).catch_up(
        replay_as_stream(reports_df, "line_id")
    )
    assert collect_sorted_rows(result_df.select("line_id", "filings")) == [(30, 30)]
    assert len(list(Path(tmp_path, "checkpoint", "commits").glob("[0-9]"))) == 3


def test_empty_stream_produces_empty_table(spark, tmp_path):
    result_df = LatestReports(spark, str(tmp_path)).catch_up(
        replay_as_stream(building.make_raw_reports(spark, []), "line_id")
    )
    assert result_df.count() == 0 and "filings" in result_df.columns


@pytest.mark.parametrize("kind", [LatestReports, FundMonitor])
def test_single_row_batch_does_not_rewrite_other_partitions(spark, tmp_path, kind):
    records = [
        {"cnpj_fundo_classe": str(i), "dt_comptc": str(building.day(i))}
        for i in range(20)
    ]
    job = kind(spark, str(tmp_path))
    job.apply(building.make_raw_reports(spark, records), "first")
    files_before = set(job.read().inputFiles())
    job.apply(
        building.make_raw_reports(spark, [{**records[7], "line_id": 99}]), "second"
    )
    assert (
        len(files_before) > 12 and len(files_before - set(job.read().inputFiles())) == 1
    )
