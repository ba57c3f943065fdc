"""Builders for small test inputs. All funds, IDs and figures are synthetic."""

import io
import random
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fundtide.plans.registry import Registry
from fundtide.schema import PANEL_COLUMNS, REPORT_FIELDS, REPORT_HEADER, schema_of
from fundtide.sources.archives import ARCHIVE_SCHEMA
from fundtide.sources.tables import create_small_dataframe
from fundtide.sources.upsert_table import UpsertTable

RAW_COLUMNS = ("line_id", "source_file", *REPORT_FIELDS)
HEADER = ";".join(REPORT_HEADER)

_DEFAULT_LINE = {
    "source_file": "inf_diario_fi_202501.csv",
    "tp_fundo_classe": "FI",
    "cnpj_fundo_classe": "01",
    "dt_comptc": "2025-01-02",
}


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Set Spark session options on entry and unset them on exit."""
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)


def make_raw_reports(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Create a raw reports DataFrame with line IDs starting at 1 and defaults for omitted fields."""
    rows = (
        {**_DEFAULT_LINE, "line_id": line_id, **line}
        for line_id, line in enumerate(lines, start=1)
    )
    return create_small_dataframe(
        spark,
        ([row.get(name) for name in RAW_COLUMNS] for row in rows),
        schema_of(RAW_COLUMNS),
    )


def panel(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Create a typed panel DataFrame, defaulting to one fund, consecutive dates and line IDs starting at 1."""
    columns = ("line_id", *PANEL_COLUMNS)
    rows = (
        {"line_id": n, "fund_id": "01", "report_date": day(n), **line}
        for n, line in enumerate(lines, start=1)
    )
    return create_small_dataframe(
        spark, ([row.get(name) for name in columns] for row in rows), schema_of(columns)
    )


def as_raw(line: Mapping) -> dict:
    """Convert a typed row to the raw report format, deriving the source file from its report month."""
    typed_row = {"fund_id_raw": line["fund_id"], **line}
    fields = {
        field: None if typed_row.get(name) is None else str(typed_row[name])
        for field, name in REPORT_FIELDS.items()
    }
    return {
        "line_id": line["line_id"],
        "source_file": f"inf_diario_fi_{line['report_date']:%Y%m}.csv",
        **fields,
    }


def make_edge_case_history(seed: int = 7) -> list[dict]:
    """Generate typed rows covering window function edge cases, with line IDs out of date order."""
    rng = random.Random(seed)

    def make_row(fund_id: str, day_offset: int, nav: float | None) -> dict:
        return {
            "fund_id": fund_id,
            "fund_type": "Fundo de Ações",
            "subclass_id": rng.choice([None, "A", "B"]),
            "report_date": day(day_offset),
            "nav": nav,
            "net_assets": (
                rng.choice([None, 0.0, -50.0])
                if rng.random() < 0.03
                else rng.randint(900, 1100) * 1.0
            ),
            "inflow": None if rng.random() < 0.004 else rng.randint(0, 40) / 4,
            "outflow": rng.randint(0, 40) / 4,
        }

    def random_nav() -> float | None:
        return (
            rng.choice([None, 0.0])
            if rng.random() < 0.004
            else round(rng.uniform(90, 110), 4)
        )

    rows = [
        *(make_row("crowded", rng.randrange(90), random_nav()) for _ in range(700)),
        *(make_row("oneday", 30, random_nav()) for _ in range(300)),
        *(
            make_row("silent", n // 2, None if 20 <= n < 330 else random_nav())
            for n in range(380)
        ),
        *(make_row("constant", n, 0.1) for n in range(170)),
        *(make_row("short", n, random_nav()) for n in range(35)),
        make_row("single", 5, 1.0),
    ]
    line_ids = rng.sample(range(-500, 2500), len(rows))
    return [
        {"line_id": line_id, **row} for line_id, row in zip(line_ids, rows, strict=True)
    ]


def registry(
    spark: SparkSession,
    classes: Iterable[tuple],
    subclasses: Iterable[tuple] = (),
    funds=(1,),
) -> Registry:
    """Build a registry from fund keys and (class key, fund key, entity ID, category) and (subclass ID, class key) rows."""
    class_schema = "id_registro_classe long, id_registro_fundo long, cnpj_classe string, classificacao_anbima string"
    return Registry.from_tables(
        create_small_dataframe(spark, zip(funds), "id_registro_fundo long"),
        create_small_dataframe(spark, classes, class_schema),
        create_small_dataframe(
            spark, subclasses, "id_subclasse string, id_registro_classe long"
        ),
    )


def make_zip(members: Mapping[str, str], encoding: str = "utf-8") -> bytes:
    """Build a ZIP archive, left uncompressed so that tests can corrupt a member by editing its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode(encoding))
    return buffer.getvalue()


def downloads(
    spark: SparkSession, archives: Iterable[tuple[int, str, int, bytes]]
) -> DataFrame:
    """Create an archives DataFrame from (archive ID, file name, landing hour, content) tuples."""
    rows = (
        (archive_id, name, datetime(2025, 12, 1, hour, tzinfo=UTC), content)
        for archive_id, name, hour, content in archives
    )
    return create_small_dataframe(spark, rows, ARCHIVE_SCHEMA)


def make_report_file(*navs: object) -> str:
    """Return the contents of a report CSV with one row per NAV."""
    return (
        "\n".join([HEADER, *(f"FI;01;;2025-01-02;1;{nav};1;0;0;1" for nav in navs)])
        + "\n"
    )


def fail_before_table_update(table_name: str) -> Callable:
    """Return a patch for ``UpsertTable.replace`` that raises just before the named table is updated."""
    original_replace = UpsertTable.replace

    def replace_or_raise(table: UpsertTable, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped for the test")
        original_replace(table, *args)

    return replace_or_raise
