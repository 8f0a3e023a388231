"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["projects", "subprojects", "employees", "professions", "profession_requirements",
          "employee_reservations", "absences", "machine_models", "machine_items",
          "machine_requirements", "machine_reservations", "machine_outages"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} sql {cols}"
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    if got == exp:
        return ""
    from collections import Counter
    cg, ce = Counter(got), Counter(exp)
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    return (f"rows spark={len(got)} sql={len(exp)}; only in spark: {extra}; "
            f"only in sql: {missing}")
