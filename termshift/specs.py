"""Reference SQL queries that specify the output of the jobs and reports.

Each spec is in the ``sql`` folder next to the code it describes. Specs are written for DuckDB and
favor clarity over scalability. The tests validate the Spark code against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "operators" / "sql" / "shared_terms.sql"


def list_spec_names() -> list[str]:
    """List the jobs, reports and streams that have a SQL spec."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path != _SHARED_CTES_PATH
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``eligible``, to make a query self-contained."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_spec_sql(name: str) -> str:
    """Load the reference query over the input tables for ``name`` with its default parameters."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))
