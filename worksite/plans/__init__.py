"""Jobs: each takes (spark, data_dir), reads the raw tables, runs operators,
writes its side outputs under the storage root and returns its result.

``sql/`` holds, for many jobs, an independent statement of the same result
in plain SQL over the raw tables (as DuckDB views).  The tests run both and
compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
