"""Compare archive queries with reference SQL run on independently extracted archives."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundtide.queries import audits, datasets, ingestion, sql, streams
from fundtide.schema import REPORT_FIELDS, REPORT_KEY, REPORT_NUMBERS
from tests import by_hand
from tests.comparing import assert_tables_equal, run_duckdb_query, collect_sorted_rows

REGISTRY_TABLES = {
    "registro_fundo.csv": (
        "registry_funds",
        ["ID_Registro_Fundo", "Denominacao_Social"],
    ),
    "registro_classe.csv": (
        "registry_classes",
        [
            "ID_Registro_Fundo",
            "ID_Registro_Classe",
            "CNPJ_Classe",
            "Classificacao_Anbima",
        ],
    ),
    "registro_subclasse.csv": (
        "registry_subclasses",
        ["ID_Registro_Classe", "ID_Subclasse"],
    ),
}


@pytest.fixture(scope="module")
def reports(data_dir):
    return by_hand.archives(data_dir, "report_archives")


@pytest.fixture(scope="module")
def registries(data_dir):
    return by_hand.archives(data_dir, "registry_archives")


@pytest.fixture(scope="module")
def lines(reports) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"archive_id": archive_id, "member_name": name, "record_no": record_no}
            | {field: record.get(field.upper()) for field in REPORT_FIELDS}
            for name, (archive_id, data) in sorted(
                by_hand.expected_latest_members(reports).items()
            )
            if name.endswith(".csv")
            for record_no, record in enumerate(
                by_hand.records(data, "utf-8-sig"), start=1
            )
        ]
    )


@pytest.fixture(scope="module")
def opened_dir(lines, registries, tmp_path_factory) -> str:
    """Extract the archives to Parquet. ``line_id`` indexes ``lines``; registry keys are prefixed with the archive ID."""
    folder = tmp_path_factory.mktemp("opened")
    indexed = lines.append_column("line_id", pa.array(range(lines.num_rows)))
    pq.write_table(
        indexed.append_column("source_file", lines["member_name"]),
        folder / "daily_reports.parquet",
    )

    def get_field(archive: dict, record: dict, column: str) -> str | None:
        is_key = column.startswith("ID_Registro") and column in record
        return (
            f"{archive['archive_id']}/{record[column]}"
            if is_key
            else record.get(column)
        )

    for member, (table, columns) in REGISTRY_TABLES.items():
        rows = [
            {column.lower(): get_field(archive, record, column) for column in columns}
            for archive in registries
            if REGISTRY_TABLES.keys() <= archive["members"].keys()
            for record in by_hand.records(archive["members"][member], "latin-1")
        ]
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{table}.parquet")
    return str(folder)


def run_reference_sql(name: str, folder: str) -> list[dict]:
    return run_duckdb_query(sql.load_sql(name), folder).to_pylist()


def filter_2025_archives(archives: list[dict]) -> list[dict]:
    return [
        archive
        for archive in archives
        if archive["file_name"].startswith("inf_diario_fi_2025")
    ]


@pytest.mark.parametrize(
    "query", [ingestion.archive_report_rows, streams.stream_archive_ingest]
)
def test_report_rows_match_reference(spark, data_dir, lines, query):
    assert_tables_equal(query(spark, data_dir), lines)


def test_unpacked_files_match_archive_members(spark, data_dir, reports, registries):
    members = [
        ("report", key, name, data)
        for name, (key, data) in by_hand.expected_latest_members(
            filter_2025_archives(reports)
        ).items()
    ]
    members += [
        ("registry", row["archive_id"], *member)
        for row in registries
        for member in row["members"].items()
    ]
    expected = [
        (*source, len(data), hashlib.sha256(data).hexdigest())
        for *source, data in members
    ]
    assert collect_sorted_rows(ingestion.unpack_archives(spark, data_dir)) == sorted(
        expected
    )


def test_unpacked_report_rows_match_reference(spark, data_dir, reports, lines):
    recent_members = by_hand.expected_latest_members(filter_2025_archives(reports))
    expected = lines.filter(
        [name in recent_members for name in lines["member_name"].to_pylist()]
    ).drop_columns("archive_id")
    assert_tables_equal(ingestion.unpacked_report_rows(spark, data_dir), expected)


def test_ingest_checks_report_row_counts_and_corrupt_archives(
    spark, data_dir, reports, lines
):
    month_by_archive = {
        archive["archive_id"]: archive["file_name"][14:20] for archive in reports
    }
    rows_per_month = Counter(
        month_by_archive[archive_id] for archive_id in lines["archive_id"].to_pylist()
    )
    status = collect_sorted_rows(
        ingestion.ingest_status(spark, data_dir).select("month", "report_rows")
    )
    assert status == [
        (f"2025{month:02d}", rows_per_month[f"2025{month:02d}"])
        for month in range(1, 13)
    ]

    headers_df = ingestion.header_drift(spark, data_dir).select(
        "member_name", "records"
    )
    assert Counter(dict(headers_df.collect())) == Counter(
        lines["member_name"].to_pylist()
    )

    latest_archives = {archive["file_name"]: archive for archive in reports}.values()
    corrupt_ids = sorted(
        (archive["archive_id"],)
        for archive in latest_archives
        if archive["members"] is None
    )
    assert (
        collect_sorted_rows(
            ingestion.archives_to_download_again(spark, data_dir).select("archive_id")
        )
        == corrupt_ids
    )


def test_registry_load_matches_reference(spark, data_dir, registries, opened_dir):
    rows = ingestion.registry_load(spark, data_dir).collect()
    columns = ("subclass_id", "fund_id", "fund_name", "category")
    current_rows = Counter(
        tuple(row[name] for name in columns)
        for row in rows
        if row.registry_source != "cad_fi"
    )
    assert current_rows == Counter(
        tuple(row[name] for name in columns)
        for row in run_reference_sql("registry_flatten", opened_dir)
    )
    assert Counter(
        (row.archive_id, row.fund_name)
        for row in rows
        if row.registry_source == "cad_fi"
    ) == Counter(
        (archive["archive_id"], record.get("DENOM_SOCIAL"))
        for archive in registries
        if not REGISTRY_TABLES.keys() <= archive["members"].keys()
        for record in by_hand.records(archive["members"]["cad_fi.csv"], "latin-1")
    )


def test_dataset_from_archives_matches_reference(spark, data_dir, lines, opened_dir):
    dataset = run_duckdb_query(sql.load_sql("prepared_dataset"), opened_dir)
    lineage = lines.select(["member_name", "record_no"]).take(dataset["line_id"])
    expected = dataset.set_column(0, "record_no", lineage[1]).add_column(
        0, "member_name", lineage[0]
    )
    assert_tables_equal(datasets.prepare_from_archives(spark, data_dir), expected)


def test_merge_upserts_republished_reports(spark, data_dir, opened_dir):
    def get_latest_reports(folder: str) -> dict:
        rows = run_reference_sql("stream_latest_reports", folder)
        return {
            tuple(row[name] for name in REPORT_KEY): tuple(
                row[name] for name in REPORT_NUMBERS
            )
            for row in rows
        }

    def get_merge_action(key: tuple) -> str:
        if key not in existing or key not in incoming:
            return "kept" if key in existing else "inserted"
        return "unchanged" if existing[key] == incoming[key] else "updated"

    existing = get_latest_reports(data_dir)
    incoming = get_latest_reports(opened_dir)
    expected = [
        (*key, *values, get_merge_action(key))
        for key, values in sorted((existing | incoming).items())
    ]
    assert (
        collect_sorted_rows(ingestion.merge_republished_reports(spark, data_dir))
        == expected
    )


def test_reconciliation_matches_reference(spark, data_dir, opened_dir):
    expected = by_hand.expected_reconciliation(
        run_reference_sql("prepared_dataset", data_dir),
        run_reference_sql("typed_panel", opened_dir),
    )
    actual_df = audits.audit_reconcile(spark, data_dir).select(
        "line_id", "raw_rows", "differing_fields", "status"
    )
    assert collect_sorted_rows(actual_df) == expected
