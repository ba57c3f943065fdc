"""Tests for CSV I/O, the month-partitioned table, upserts and scratch storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundtide.errors import InputError
from fundtide.jobs.merge import ReportTable
from fundtide.plans.panel import build_panel, with_fund_id
from fundtide.sources.csv_files import read_csv, write_csv
from fundtide.sources.monthly_table import (
    read_trailing_months,
    overwrite_month_partitions,
)
from fundtide.sources.scratch import application_folder, materialize, scratch_scope
from fundtide.sources.tables import create_small_dataframe
from fundtide.sources.upsert_table import UpsertTable, upsert_by_key
from tests import building
from tests.comparing import get_physical_plan, collect_sorted_rows

# Synthetic strings that exercise edge cases in the CSV writer and reader.
EDGE_CASE_TEXTS = [
    *(
        " 007 ",
        " ",
        '"',
        '""',
        '"a"',
        'a"b',
        "a,b",
        "#x",
        "\\",
        '\\"',
        "null",
        "NaN",
        "\t",
        "\0",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "x\r",
        "Ações",
        "\N{BYTE ORDER MARK}x",
        "é" * 50_000,
    ),
]
ROW_STRATEGY = st.tuples(
    st.none() | st.text(min_size=1) | st.text('",\r\n \\', min_size=1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.dates(),
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW_STRATEGY, min_size=60, max_size=80))
@example([(text, 0.1 + 0.2, date(1, 1, 1)) for text in EDGE_CASE_TEXTS])
@example([])
def test_csv_round_trip_is_lossless_and_overwrites_previous_output(
    spark, tmp_path, records
):
    rows = [(line_id, *record) for line_id, record in enumerate(records)]
    input_df = create_small_dataframe(
        spark, rows, "line_id bigint, fund_id_raw string, nav double, report_date date"
    )
    write_csv(input_df, str(tmp_path))
    restored_df = read_csv(spark, str(tmp_path))
    assert restored_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(restored_df) == rows


@pytest.mark.parametrize("name", ["notes.txt", "partners.csv"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("mine")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "mine"


def test_with_fund_id_uses_existing_column_or_derives_from_raw_id(spark):
    df = create_small_dataframe(
        spark, [("0.1", "stored")], "fund_id_raw string, fund_id string"
    )
    assert with_fund_id(df).first().fund_id == "stored"
    assert with_fund_id(df.drop("fund_id")).first().fund_id == "01"
    with pytest.raises(InputError, match="neither"):
        with_fund_id(spark.range(1))


def test_month_overwrite_preserves_other_partitions(spark, tmp_path):
    def write_months(*records: tuple[str, str]) -> None:
        raw_rows = [
            {"source_file": f"inf_diario_fi_{month}.csv", "vl_quota": nav}
            for month, nav in records
        ]
        overwrite_month_partitions(
            build_panel(building.make_raw_reports(spark, raw_rows), "source_file"),
            str(tmp_path),
        )

    write_months(("202412", "1"), ("202501", "2"), ("202502", "3"), ("extra", "4"))
    write_months(("202502", "5"))
    recent_df = read_trailing_months(spark, str(tmp_path), date(2025, 2, 3), months=2)
    assert collect_sorted_rows(recent_df.select("file_month", "nav")) == [
        ("202501", 2.0),
        ("202502", 5.0),
    ]
    assert "PartitionFilters: [file_month" in get_physical_plan(recent_df)
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_upsert_is_atomic_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "key int, value string")

    def failing_merge(existing_df, incoming_df):
        return incoming_df.withColumn("value", F.raise_error("stopped").cast("string"))

    table = UpsertTable(spark, str(tmp_path), F.col("key") % 2)
    table.upsert(make_df((1, "a"), (2, "b")), upsert_by_key("key"), "first")
    even_key_files = table.read(["0"]).inputFiles()

    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(make_df((1, "c"), (3, "d")), failing_merge, "second")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    table.upsert(make_df((1, "c"), (3, "d")), upsert_by_key("key"), "second")
    table.upsert(make_df((5, "ignored")), upsert_by_key("key"), "second")
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "b"), (3, "d")]
    assert table.read(["0"]).inputFiles() == even_key_files

    table.replace(["0"], make_df(), "third")
    assert collect_sorted_rows(table.read()) == [(1, "c"), (3, "d")]
    assert any(folder in even_key_files[0] for folder in table.superseded_folders())
    assert not any(
        folder in path
        for folder in table.superseded_folders()
        for path in table.read().inputFiles()
    )


def test_merge_overwrites_with_nulls_and_never_deletes_rows(spark, tmp_path):
    def make_panel(*records):
        return building.panel(
            spark,
            [
                {"report_date": building.day(offset), "nav": nav}
                for offset, nav in records
            ],
        )

    table = ReportTable(spark, str(tmp_path))
    table.merge(
        make_panel((1, 1.0), (2, 2.0), (3, None), (4, 4.0), (40, 5.0)), "original"
    )
    for _ in range(2):
        table.merge(
            make_panel((1, 9.0), (1, 1.0), (2, None), (3, None), (70, 6.0)), "revised"
        )
        assert [
            row[1:]
            for row in collect_sorted_rows(
                table.read().select("report_date", "subclass_id", "nav", "action")
            )
        ] == [
            ("", 1.0, "unchanged"),
            ("", None, "updated"),
            ("", None, "unchanged"),
            ("", 4.0, "kept"),
            ("", 5.0, "kept"),
            ("", 6.0, "inserted"),
        ]


def test_merge_applies_new_rows_when_last_publication_name_is_reused(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.merge(building.panel(spark, [{"nav": 1.0}]), "archives")
    table.merge(building.panel(spark, [{"nav": 2.0}, {"nav": 3.0}]), "archives")
    assert collect_sorted_rows(table.read().select("nav", "action")) == [
        (2.0, "updated"),
        (3.0, "inserted"),
    ]


def test_bucket_and_file_counts_stay_constant_across_upserts(spark, tmp_path):
    UpsertTable.by_hash(spark, str(tmp_path), "id", buckets=3).upsert(
        spark.range(30), upsert_by_key("id"), "all"
    )
    table = UpsertTable.by_hash(spark, str(tmp_path), "id", buckets=50)
    file_counts = []
    for i in range(6):
        previous_df = table.read()
        table.upsert(spark.range(1), upsert_by_key("id"), f"update {i}")
        assert previous_df.count() == table.read().count() == 30
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert table.buckets == 3 and len(set(file_counts[1:])) == 1
    assert len(table.superseded_folders()) == 1


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3), "inside"))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(application_folder(spark)).path)
