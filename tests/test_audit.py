"""Tests for audit sampling, spreadsheet export, and reconciliation against published records."""

import hashlib
import random
from datetime import date
from pathlib import Path

import pytest

from fundtide.errors import InputError
from fundtide.jobs.audit import export_raw_layout, write_audit_guide
from fundtide.jobs.folder import StudyFolder
from fundtide.plans.reconciliation import reconcile
from fundtide.plans.sampling import AuditDraw
from fundtide.schema import REPORT_NUMBERS
from fundtide.sources.csv_files import read_spreadsheet_csv, write_csv
from tests import building, by_hand
from tests.comparing import collect_sorted_rows

DATES = {
    "001": [date(2025, 6, n) for n in (2, 3, 4, 5, 5)]
    + [date(2025, 7, 1), date(2024, 6, 3)],
    "002": [date(2025, 6, 2), date(2025, 6, 3), date(2025, 5, 5), date(2025, 5, 6)],
    "003": [date(2025, 6, 2)] * 5 + [date(2025, 6, 3)],
}


@pytest.fixture(scope="module")
def dataset(spark):
    rows = [
        {"fund_id": fund, "fund_id_raw": f"{fund}-", "report_date": day}
        for fund in DATES
        for day in DATES[fund]
    ]
    return building.panel(spark, rows)


def sample_dates(fund: str, candidates: list[date], seed: int = 42) -> list[date]:
    return sorted(
        sorted(
            set(candidates),
            key=lambda day: hashlib.md5(f"{seed}|{fund}|{day}".encode()).hexdigest(),
        )[:3]
    )


def test_audit_guide_is_written_as_single_sorted_csv(spark, dataset, tmp_path):
    study = StudyFolder(spark, str(tmp_path))
    write_csv(dataset.drop("fund_id").repartition(5), study.dataset)
    guide_df = write_audit_guide(study)

    (csv_path,) = Path(study.audit_guide).glob("*.csv")
    samples = [
        ("001", sample_dates("001", DATES["001"][:5])),
        ("002", sample_dates("002", DATES["002"])),
    ]
    lines = [
        building.HEADER,
        *(f";{fund}-;;{day};;;;;;" for fund, days in samples for day in days),
    ]
    assert csv_path.read_bytes() == "".join(f"{line}\n" for line in lines).encode(
        "utf-8-sig"
    )
    assert collect_sorted_rows(
        read_spreadsheet_csv(spark, study.audit_guide)
    ) == collect_sorted_rows(guide_df)


def test_sampling_without_preferred_month_uses_all_dates(dataset):
    sample_df = (
        AuditDraw(seed=7, month=None)
        .draw_dates(dataset)
        .select("fund_id", "report_date")
    )
    assert collect_sorted_rows(sample_df) == [
        (fund, day)
        for fund in ("001", "002")
        for day in sample_dates(fund, DATES[fund], seed=7)
    ]


def test_sampling_raises_with_too_few_eligible_funds(dataset):
    with pytest.raises(InputError, match="found 2"):
        AuditDraw(funds=3).draw_funds(dataset)


def test_exported_files_are_spreadsheet_compatible(spark, tmp_path):
    row = {
        "fund_type": 'a;"b"',
        "report_date": date(2025, 1, 2),
        "nav": 1.5,
        "inflow": 1234.5,
        "holders": 3,
    }
    export_raw_layout(
        building.panel(spark, [row] * 4).drop("total_assets").repartition(2),
        str(tmp_path),
    )
    contents = [path.read_bytes() for path in tmp_path.glob("*.csv")]
    assert all(
        content.startswith(building.HEADER.encode("utf-8-sig")) for content in contents
    )
    lines = [line for content in contents for line in content.decode().splitlines()[1:]]
    assert lines == ['"a;""b""";;;2025-01-02;;1.500000000000;;1234.50;;3'] * 4


def test_reconcile_finds_closest_match_among_many_versions(spark, as_if_huge):
    rng = random.Random(4)

    def make_row(day: int, subclass: str | None = None) -> dict:
        bases = [
            rng.choice([None, 0.0, 1.0, -1.0, 250.5, 7e9, 3e-8]) for _ in REPORT_NUMBERS
        ]
        values = [
            base and base * (1 + rng.choice([0, 4e-10, -4e-10, 1.3e-9, 5e-8]))
            for base in bases
        ]
        key = {
            "fund_id": "01",
            "subclass_id": subclass,
            "report_date": building.day(day),
        }
        return (
            key
            | dict(zip(REPORT_NUMBERS, values, strict=True))
            | {"holders": rng.choice([None, 1, 2, 3])}
        )

    published = (
        [make_row(1) for _ in range(200)]
        + [make_row(2)] * 90
        + [make_row(3, "A"), make_row(3, "A")]
    )
    rows = (
        [make_row(1) for _ in range(60)]
        + published[150:160]
        + published[-50:]
        + [make_row(4), make_row(3, "B"), make_row(40)]
    )
    dataset = [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]

    actual_df = reconcile(
        building.panel(spark, dataset), building.panel(spark, published)
    )
    expected = by_hand.expected_reconciliation(dataset, published)
    assert {status for *_, status in expected} == {
        "match",
        "mismatch",
        "missing",
        "uncovered",
    }
    assert (
        collect_sorted_rows(
            actual_df.select("line_id", "raw_rows", "differing_fields", "status")
        )
        == expected
    )
