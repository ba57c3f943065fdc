"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import random
import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundtide.queries import catalog, sql
from tests.comparing import assert_tables_equal, run_duckdb_query, get_physical_plan

QUERIES_WITH_SQL = [name for name in catalog() if sql.has_sql(name)]
SKEW_AWARE_QUERIES = [
    "registry_flatten",
    "universe_rule_overlap",
    "prepared_dataset",
    "baseline_forecast_errors",
]


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Write copies of the tables in random row order, with injected nulls and duplicate registry rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(5)
    for name in (
        "daily_reports",
        "registry_funds",
        "registry_classes",
        "registry_subclasses",
    ):
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        rows = [
            {
                key: (
                    None
                    if key not in ("line_id", "source_file") and rng.random() < 0.01
                    else row[key]
                )
                for key in row
            }
            for row in table.to_pylist()
        ]
        if name != "daily_reports":
            rows += rng.sample(rows, 20) + rows[:1] * 50
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def started(spark, data_dir, request) -> dict[str, Future]:
    """Build the selected queries concurrently, since on small tables they spend most of their time waiting."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(catalog()[name], spark, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(started, data_dir, name):
    expected = run_duckdb_query(sql.load_sql(name), data_dir)
    assert expected.num_rows > 0
    result_df = started[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_tables_equal(result_df, expected)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_aware_query_matches_reference_sql_on_dirty_data(
    spark, odd_dir, as_if_huge, name
):
    assert_tables_equal(
        catalog()[name](spark, odd_dir), run_duckdb_query(sql.load_sql(name), odd_dir)
    )
