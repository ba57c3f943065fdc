"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, comparing floats with absolute and relative ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
            is_equal = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~is_equal)
        assert mismatch_indices.size == 0, (
            f"{name} differs in {mismatch_indices.size} rows, first in\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()}\ninstead of\n{expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def assert_close(
    actual: list[float | None], expected: list[float | None], name: str = ""
) -> None:
    """Assert that null positions match and values are equal within floating-point tolerance."""
    assert [value is None for value in actual] == [
        value is None for value in expected
    ], name
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), 1e-9, 1e-12, err_msg=name
    )


def values(df: DataFrame, column: str, order_by: str = "line_id") -> list:
    """Collect one column as a list, sorted by the ``order_by`` column."""
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by all columns with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
