"""Tests for reading and unpacking archives. The corrupt downloads and malicious member names are synthetic."""

import csv
import hashlib
import io
import re
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtide.errors import InputError
from fundtide.jobs.unpack import land_downloads, unpack
from fundtide.plans import quality
from fundtide.plans.registry import Registry
from fundtide.sources import zip_tasks
from fundtide.sources.archives import Archives, read_report_archives
from fundtide.sources.downloads import scan_zip_folder
from fundtide.sources.raw_folders import RawFolders, read_report_folder
from fundtide.sources.scratch import materialize
from tests.building import HEADER, downloads, make_report_file, make_zip
from tests.comparing import get_physical_plan, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (
    f"inf_diario_fi_20250{month}_v00000.zip" for month in (1, 2, 3)
)
BAD_CHECKSUM_ZIP = make_zip(
    {"fine.csv": make_report_file(1), "a.csv": make_report_file(777)}
).replace(b"777", b"778")
CURRENT_REGISTRY_FILES = {
    "registro_fundo.csv": 'Denominacao_Social;ID_Registro_Fundo\r\n"Fundo ""Ação"";\nB";1\r\nSó;x\r\n',
    "registro_classe.csv": "ID_Registro_Classe;ID_Registro_Fundo;CNPJ_Classe;Classificacao_Anbima\r\n5;1;0.1;Ações\r\n",
    "registro_subclasse.csv": "ID_Subclasse;ID_Registro_Classe\r\nS1;5\r\nS2;5\r\nS3;\r\n",
}
LEGACY_REGISTRY_FILES = {"cad_fi.csv": "CNPJ_FUNDO;DENOM_SOCIAL\r\n0-2;Antigo\r\n"}


def create_registry_downloads_df(spark, *volumes):
    contents = [
        volume if isinstance(volume, bytes) else make_zip(volume, "latin-1")
        for volume in volumes
    ]
    return downloads(
        spark,
        [
            (key, "registry.zip", 0, content)
            for key, content in enumerate(contents, start=1)
        ],
    )


def test_columns_are_aligned_by_header_name(spark):
    members = {
        "a.csv": '\N{BYTE ORDER MARK}"VL_QUOTA";NOTE;DT_COMPTC\r\n 1 ;"x; ""y""\nz";d1\r\n\r\n2\r\n;;d3;surplus\r\n',
        "b.csv": "DT_COMPTC;vl_quota\nd4;9",
        "empty.csv": "",
        "note.txt": "DT_COMPTC\nd5",
    }
    archives_df = downloads(spark, [(1, JANUARY, 0, make_zip(members))])
    assert collect_sorted_rows(
        read_report_archives(archives_df).select(
            "member_name", "record_no", "vl_quota", "dt_comptc"
        )
    ) == [
        ("a.csv", 1, " 1 ", "d1"),
        ("a.csv", 2, "2", None),
        ("a.csv", 3, None, "d3"),
        ("b.csv", 1, None, "d4"),
    ]
    drift = {
        row.member_name: row
        for row in quality.detect_header_drift(Archives.check(archives_df)).collect()
    }
    assert {
        name: (row.extra_columns, row.reordered, row.records)
        for name, row in drift.items()
    } == {
        "a.csv": ("NOTE", True, 3),
        "b.csv": ("vl_quota", False, 1),
        "empty.csv": ("", False, 0),
    }
    assert drift["empty.csv"].missing_columns == HEADER.replace(";", ",")


def test_large_files_and_fields_are_not_truncated(spark):
    navs = [*range(1, 25_001), "9" * 200_000]
    df = read_report_archives(
        downloads(
            spark, [(1, JANUARY, 0, make_zip({"a.csv": make_report_file(*navs)}))]
        )
    )
    assert collect_sorted_rows(df.select("record_no", "vl_quota")) == [
        (n, str(nav)) for n, nav in enumerate(navs, start=1)
    ]


def test_uses_latest_readable_archive(spark):
    archives_df = downloads(
        spark,
        [
            (9, JANUARY, 1, make_zip({"a.csv": make_report_file(1, 2, 3)})),
            (2, JANUARY, 2, make_zip({"a.csv": make_report_file(4)})),
            (3, JANUARY, 2, make_zip({"a.csv": make_report_file(5)})),
            (4, JANUARY, 3, BAD_CHECKSUM_ZIP),
            (5, FEBRUARY, 0, b""),
            (6, FEBRUARY, 1, make_zip({"b.csv": make_report_file(6)})[:-30]),
            (7, MARCH, 0, make_zip({})),
        ],
    )
    assert collect_sorted_rows(
        read_report_archives(archives_df).select("archive_id", "vl_quota")
    ) == [(3, "5")]
    checked_archives = Archives.check(archives_df)
    assert collect_sorted_rows(
        quality.monthly_status(checked_archives, date(2025, 4, 1), months=4)
    ) == [
        ("202501", "partial", 4, 3, 1),
        ("202502", "corrupt", 2, 0, 0),
        ("202503", "ok", 1, 1, 0),
        ("202504", "missing", 0, 0, 0),
    ]
    assert collect_sorted_rows(
        quality.find_corrupt_downloads(checked_archives).drop("error")
    ) == [(JANUARY, 4, 4, True), (FEBRUARY, 6, 2, False)]


def test_raises_when_archives_have_no_csv_files(spark):
    with pytest.raises(InputError, match="CSV"):
        read_report_archives(
            downloads(
                spark,
                [
                    (1, JANUARY, 0, make_zip({"note.txt": "x"})),
                    (2, MARCH, 0, b"<html>"),
                ],
            )
        )


def test_scan_zip_folder_returns_archive_table(spark, tmp_path):
    (tmp_path / JANUARY).write_bytes(make_zip({"a.csv": make_report_file(1, 2)}))
    (tmp_path / "other.txt").write_text("x")
    assert collect_sorted_rows(
        read_report_archives(scan_zip_folder(spark, str(tmp_path))).select("vl_quota")
    ) == [("1",), ("2",)]


def test_registry_volumes_are_flattened_independently(spark):
    no_subclasses = {
        **CURRENT_REGISTRY_FILES,
        "registro_subclasse.csv": "ID_Subclasse;ID_Registro_Classe\r\n",
    }
    incomplete = {
        "registro_fundo.csv": CURRENT_REGISTRY_FILES["registro_fundo.csv"],
        **LEGACY_REGISTRY_FILES,
    }
    registry = Registry.from_archives(
        create_registry_downloads_df(
            spark,
            CURRENT_REGISTRY_FILES | LEGACY_REGISTRY_FILES,
            no_subclasses,
            incomplete,
        )
    )
    fund_name = 'Fundo "Ação";\nB'
    assert collect_sorted_rows(registry.flatten()) == [
        (1, "registro_fundo_classe", None, None, None, None, "Só", None),
        (1, "registro_fundo_classe", 1, 5, "S1", "01", fund_name, "Ações"),
        (1, "registro_fundo_classe", 1, 5, "S2", "01", fund_name, "Ações"),
        (2, "registro_fundo_classe", None, None, None, None, "Só", None),
        (2, "registro_fundo_classe", 1, 5, None, "01", fund_name, "Ações"),
        (3, "cad_fi", None, None, None, "02", "Antigo", None),
    ]


@pytest.mark.parametrize(
    ("volumes", "message"),
    [
        ((), "no registry archive"),
        ((CURRENT_REGISTRY_FILES, b"junk"), "unreadable"),
        ((CURRENT_REGISTRY_FILES, {}), "neither"),
    ],
)
def test_missing_or_invalid_registry_raises(spark, volumes, message):
    with pytest.raises(InputError, match=message):
        Registry.from_archives(create_registry_downloads_df(spark, *volumes))


def test_unpack_overwrites_extracted_files_and_preserves_others(spark, tmp_path):
    root = tmp_path / "raw files"
    raw = RawFolders(spark, str(root))
    registry_df = create_registry_downloads_df(spark, LEGACY_REGISTRY_FILES)
    (root / "reports").mkdir(parents=True)
    (root / "reports" / "foreign.txt").write_text("mine")
    (root / "reports" / "b.csv").write_text("stale")
    reports_df = downloads(
        spark,
        [
            (1, JANUARY, 0, make_zip({"a.csv": make_report_file(1)})),
            (
                2,
                FEBRUARY,
                0,
                make_zip(
                    {
                        "b.csv": make_report_file(2),
                        "../_up +1.csv": make_report_file(3),
                        "folder/": "",
                    }
                ),
            ),
            (3, FEBRUARY, 1, BAD_CHECKSUM_ZIP),
        ],
    )
    assert (
        unpack(reports_df, registry_df, raw, date(2025, 1, 31), months=1)
        .where("archive_id > 0")
        .count()
        == 2
    )

    manifest = collect_sorted_rows(
        unpack(reports_df, registry_df, raw, date(2025, 2, 1), months=1)
    )
    assert [row[:3] for row in manifest] == [
        ("registry", 1, "cad_fi.csv"),
        ("report", None, "a.csv"),
        ("report", None, "foreign.txt"),
        ("report", 2, "../_up +1.csv"),
        ("report", 2, "b.csv"),
    ]
    content = (root / "reports" / "b.csv").read_bytes()
    assert content == make_report_file(2).encode()
    assert manifest[-1][3:] == (len(content), hashlib.sha256(content).hexdigest())
    assert manifest[2][3:] == (4, hashlib.sha256(b"mine").hexdigest())
    assert (root / "reports" / "foreign.txt").read_text() == "mine"
    assert {path.parent.relative_to(root) for path in tmp_path.rglob("*.csv")} == {
        Path("reports"),
        Path("registry/1"),
    }
    assert collect_sorted_rows(
        spark.read.parquet(str(root / "unreadable")).select("archive_id")
    ) == [(3,)]

    assert (
        collect_sorted_rows(
            unpack(reports_df, registry_df, raw, date(2025, 2, 1), months=1)
        )
        == manifest
    )
    records_df = read_report_folder(spark, raw.reports).select(
        "member_name", "vl_quota"
    )
    assert collect_sorted_rows(records_df) == [
        ("../_up +1.csv", "3"),
        ("a.csv", "1"),
        ("b.csv", "2"),
    ]
    assert collect_sorted_rows(
        Registry.from_folder(spark, raw.registry).flatten().select("volume", "fund_id")
    ) == [("1", "02")]
    assert not list((root / "_drafts").iterdir())


def test_unpack_writes_nothing_when_registry_is_unreadable(spark, tmp_path):
    raw = RawFolders(spark, str(tmp_path))
    reports_df = downloads(
        spark, [(1, JANUARY, 0, make_zip({"a.csv": make_report_file(1)}))]
    )
    with pytest.raises(InputError, match="unreadable"):
        unpack(
            reports_df, create_registry_downloads_df(spark, b""), raw, date(2025, 1, 31)
        )
    assert not list(tmp_path.iterdir())
    with pytest.raises(InputError, match="no CSV file"):
        read_report_folder(spark, raw.reports)


def fill(folder: Path, contents: dict[str, bytes | str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode("latin-1") if isinstance(content, str) else content
        )
    return str(folder)


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    archives_df = downloads(
        spark,
        [(1, JANUARY, 0, make_zip({"a.csv": "VL_QUOTA;X\r\n1\r2;x\r\n\x1br\r\x1b\n"}))],
    )
    assert collect_sorted_rows(
        read_report_archives(archives_df).select("record_no", "vl_quota")
    ) == [(1, "1\r2"), (2, "\x1br\r\x1b")]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*'aé;;""\n\ufeff', "\r\n"]), max_size=40).map("".join),
    st.sampled_from([3, 7, 1000]),
)
def test_csv_parser_matches_stdlib_across_chunk_boundaries(body, chunk_size):
    text = f"\nx;y\n{body}"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(zip_tasks, "_CHUNK_SIZE", chunk_size)
        chunks = list(zip_tasks._parse_csv_stream(io.BytesIO(text.encode()), "utf-8"))
    actual = [
        row
        for _, numbers, (x, y) in chunks
        for row in zip(numbers, x.to_pylist(), y.to_pylist(), strict=True)
    ]
    _, *records = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    assert actual == [
        (record_no, *[*record, None][:2])
        for record_no, record in enumerate(records, start=1)
    ]


def test_readers_avoid_shuffling_archive_bytes_and_loading_whole_files(
    spark, as_if_huge, tmp_path
):
    versions = [
        (key, JANUARY, key, make_zip({"a.csv": make_report_file(key)}))
        for key in (1, 2)
    ]
    records_df = read_report_archives(
        materialize(downloads(spark, versions), "archives")
    )
    (scan_parent,) = re.findall(
        r"([^\n]*)\n[^\n]*FileScan parquet \[[^]]*content",
        get_physical_plan(records_df),
    )
    assert "MapInArrow" in scan_parent and collect_sorted_rows(
        records_df.select("vl_quota")
    ) == [("2",)]
    assert "content" not in get_physical_plan(
        read_report_folder(spark, fill(tmp_path, {"a.csv": make_report_file(1)}))
    )


def test_registry_from_flat_folder_matches_archive_including_empty_files(
    spark, tmp_path
):
    for index, members in enumerate(
        [
            CURRENT_REGISTRY_FILES
            | LEGACY_REGISTRY_FILES
            | {"registro_subclasse.csv": ""},
            CURRENT_REGISTRY_FILES,
            LEGACY_REGISTRY_FILES,
        ]
    ):
        from_archive = Registry.from_archives(
            create_registry_downloads_df(spark, members)
        )
        from_folder = Registry.from_folder(
            spark, fill(tmp_path / f"my registry {index}", members)
        )
        assert collect_sorted_rows(
            from_folder.flatten().drop("volume")
        ) == collect_sorted_rows(from_archive.flatten().drop("archive_id"))
        assert (
            from_folder.source
            == from_archive.source
            == (
                "cad_fi"
                if members is LEGACY_REGISTRY_FILES
                else "registro_fundo_classe"
            )
        )
    with pytest.raises(InputError, match="neither"):
        Registry.from_folder(
            spark, fill(tmp_path / "incomplete", {"registro_fundo.csv": ""})
        )


def test_land_downloads_reports_status_for_every_file(spark, tmp_path):
    contents = {
        f"report/archive_id=1/landed_at=9/{JANUARY}": make_zip(
            {"a.csv": "new", "note.txt": ""}
        ),
        f"report/archive_id=2/landed_at=5/{JANUARY}": make_zip({"a.csv": "older"}),
        f"report/archive_id=3/landed_at=5/{FEBRUARY}": b"",
        f"report/archive_id=4/landed_at=5/{MARCH}": make_zip({}),
        "report/archive_id=5/landed_at=5/inf_diario_fi_202001.zip": b"",
        "registry/archive_id=1/landed_at=0/registry": make_zip({"cad_fi.csv": "x"}),
    }
    raw = RawFolders(spark, str(tmp_path / "raw"))
    folder = fill(tmp_path / "downloads", contents)
    status_df = land_downloads(folder, raw, date(2025, 3, 31))
    assert collect_sorted_rows(status_df.drop("file_name", "byte_count")) == [
        ("registry", 1, "unpacked", 1, 1),
        ("report", 1, "unpacked", 2, 3),
        ("report", 2, "superseded", 0, 0),
        ("report", 3, "unreadable", 0, 0),
        ("report", 4, "unpacked", 0, 0),
        ("report", 5, "ignored", 0, 0),
    ]
    assert collect_sorted_rows(status_df.select("byte_count")) == sorted(
        (len(content),) for content in contents.values()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{raw.root}/unreadable").select("file_name")
    ) == [(FEBRUARY,)]

    with pytest.raises(InputError, match="empty.zip is unreadable"):
        land_downloads(
            fill(Path(folder), {"registry/empty.zip": b""}), raw, date(2025, 3, 31)
        )
    with pytest.raises(InputError, match="no registry archive"):
        land_downloads(str(tmp_path), raw, date(2025, 3, 31))
