"""Reference SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside the plan modules computes the job's result with
plain SQL (DuckDB dialect) over the source tables registered as views under
their own names. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()
