"""Reference implementations of the queries in DuckDB SQL, used by the tests to check results.

The SQL uses no hashes or indexes, and does pairwise comparisons by brute force.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement, a self-contained query over the input tables."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
