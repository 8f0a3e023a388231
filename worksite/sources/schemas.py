"""Declared schemas of the twelve raw planning tables.

Dates arrive as text (``year-month-day``) and are parsed by the jobs, never
by the reader, so a malformed value can be reported instead of silently
becoming null.  Feed tables (absences, machine_outages) carry the UTC time a
report was recorded.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, TS = StringType(), LongType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "projects": _schema(("project_id", L), ("name", S), ("location", S),
                        ("start_date", S), ("end_date", S)),
    "subprojects": _schema(("subproject_id", L), ("name", S), ("start_date", S),
                           ("end_date", S), ("project_id", L),
                           ("prerequisite_ids", ArrayType(L))),
    "employees": _schema(("employee_id", S), ("name", S),
                         ("professions", ArrayType(S))),
    "professions": _schema(("profession", S)),
    "profession_requirements": _schema(("subproject_id", L), ("profession", S),
                                       ("required_amount", L)),
    "employee_reservations": _schema(("subproject_id", L), ("profession", S),
                                     ("employee_id", S)),
    "absences": _schema(("employee_id", S), ("substitute_id", S),
                        ("start_date", S), ("end_date", S), ("recorded_at", TS)),
    "machine_models": _schema(("model", S), ("description", S),
                              ("manufacturer", S), ("size", L),
                              ("energy_consumption", L)),
    "machine_items": _schema(("item_id", L), ("model", S)),
    "machine_requirements": _schema(("requirement_id", L), ("subproject_id", L),
                                    ("model", S), ("required_amount", L),
                                    ("start_date", S), ("end_date", S)),
    "machine_reservations": _schema(("item_id", L), ("requirement_id", L)),
    "machine_outages": _schema(("item_id", L), ("start_date", S), ("end_date", S),
                               ("recorded_at", TS)),
}

TABLE_NAMES = list(RAW_SCHEMAS)

# Declared primary keys.  Date key parts (feeds) compare as parsed dates.
PRIMARY_KEYS: dict[str, list[str]] = {
    "projects": ["project_id"],
    "subprojects": ["subproject_id"],
    "employees": ["employee_id"],
    "professions": ["profession"],
    "profession_requirements": ["subproject_id", "profession"],
    "employee_reservations": ["subproject_id", "profession", "employee_id"],
    "absences": ["employee_id", "start_date"],
    "machine_models": ["model"],
    "machine_items": ["item_id"],
    "machine_requirements": ["requirement_id"],
    "machine_reservations": ["item_id", "requirement_id"],
    "machine_outages": ["item_id", "start_date"],
}

# Columns the source schema declares NOT NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "projects": ["project_id", "name", "location", "start_date", "end_date"],
    "subprojects": ["subproject_id", "name", "start_date", "end_date", "project_id"],
    "employees": ["employee_id", "name"],
    "professions": ["profession"],
    "profession_requirements": ["subproject_id", "profession", "required_amount"],
    "employee_reservations": ["subproject_id", "profession", "employee_id"],
    "absences": ["employee_id", "start_date"],
    "machine_models": ["model"],
    "machine_items": ["item_id", "model"],
    "machine_requirements": ["requirement_id", "subproject_id", "model",
                             "required_amount", "start_date", "end_date"],
    "machine_reservations": ["item_id", "requirement_id"],
    "machine_outages": ["item_id", "start_date"],
}

# Text date columns per table.
DATE_COLUMNS: dict[str, list[str]] = {
    "projects": ["start_date", "end_date"],
    "subprojects": ["start_date", "end_date"],
    "absences": ["start_date", "end_date"],
    "machine_requirements": ["start_date", "end_date"],
    "machine_outages": ["start_date", "end_date"],
}

FEEDS = ("absences", "machine_outages")
