"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

The SQL uses plain windows and joins and shares no code with the Spark implementation. In a SQL file,
``$name`` expands to ``name.sql`` as a subquery, which is another query or one of the shared ``steps``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def has_sql(query_name: str) -> bool:
    """Return whether a SQL file exists for the query."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a SQL template and expand it recursively into a self-contained statement over the input tables."""
    folder = _SQL_DIR if has_sql(name) else _SQL_DIR / "steps"
    template = Template((folder / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: f"(\n{load_sql(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )
