"""Integrity checks and validation of the raw planning tables.

Parquet enforces none of the declared rules, so they are checked as jobs:
required columns, date text, primary keys, references and value rules.
Each check is one pass of aggregates per table; results are small DataFrames
with one row per column, key, reference or rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksite.functions.dates import is_invalid_date, is_padded_date, parse_date
from worksite.sources.schemas import DATE_COLUMNS, FEEDS, PRIMARY_KEYS, REQUIRED_COLUMNS


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _key_valid(name: str) -> Column:
    cond = F.lit(True)
    for k in PRIMARY_KEYS[name]:
        cond = cond & (parse_date(k).isNotNull() if k == "start_date" else F.col(k).isNotNull())
    return cond


def profile_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text date column: padded, unpadded-but-valid, invalid and null counts."""
    out = []
    for name, cols in DATE_COLUMNS.items():
        df = tables[name]
        for c in cols:
            valid = parse_date(c).isNotNull()
            out.append(df.agg(
                F.count_if(is_padded_date(c)).alias("n_padded"),
                F.count_if(valid & ~is_padded_date(c)).alias("n_unpadded"),
                F.count_if(is_invalid_date(c)).alias("n_invalid"),
                F.count_if(F.col(c).isNull()).alias("n_null"),
            ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     *[F.col(x).cast("bigint") for x in
                       ("n_padded", "n_unpadded", "n_invalid", "n_null")]))
    return _union(out)


def rejected_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null date text that is not a valid date."""
    out = []
    for name, cols in DATE_COLUMNS.items():
        for c in cols:
            out.append(tables[name].filter(is_invalid_date(c)).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).alias("raw_text")))
    return _union(out)


def typed(name: str, df: DataFrame) -> DataFrame:
    """The table with its text dates parsed (invalid text becomes null, so
    callers must filter with the validation reasons first)."""
    for c in DATE_COLUMNS.get(name, []):
        df = df.withColumn(c, parse_date(c))
    return df


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for name, cols in REQUIRED_COLUMNS.items():
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        out.append(agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, violations)")
                   .select(F.lit(name).alias("table_name"), "column_name",
                           F.col("violations").cast("bigint")))
    return _union(out)


def _in_key_order(name: str, df: DataFrame) -> DataFrame:
    """All rows of a table, each with

    * ``_first``: whether it is the first of its copies,
    * ``_keyed``: whether all parts of its key are there and valid,
    * ``_current``: false for reports that a later one about the same key
      replaces, and for those that don't say when they were recorded,
    * ``_nth``: its number among the differing rows of its key, current ones first.

    Rows are dealt out once, by the first column of their key, and sorted by key
    and value, so that copies and rows with the same key are neighbours.  No task
    has to keep all rows of its input at hand to find them, and a join on that
    first column needs no further shuffle.
    """
    key = PRIMARY_KEYS[name]
    dealt = df.repartition(key[0]).withColumn("_keyed", _key_valid(name))
    if "start_date" in key:
        dealt = dealt.withColumn("_day", parse_date("start_date"))
    in_order = Window.partitionBy(_key_columns(name)).orderBy(*[F.desc("recorded_at")] * (name in FEEDS), *df.columns)
    replaced = ~F.col("recorded_at").eqNullSafe(F.first("recorded_at").over(in_order)) | F.col("recorded_at").isNull()
    return dealt.withColumns({
        "_first": F.row_number().over(in_order) == F.rank().over(in_order),
        "_nth": F.dense_rank().over(in_order),
        "_current": ~F.col("_keyed") | ~replaced if name in FEEDS else F.lit(True)})


def _key_columns(name: str) -> list[str]:
    return ["_day" if k == "start_date" else k for k in PRIMARY_KEYS[name]]


def _current_rows(name: str, df: DataFrame) -> DataFrame:
    """Distinct rows, for feeds without replaced reports, with ``_keyed`` and
    ``_sharing``: how many of them have the row's key."""
    rows = _in_key_order(name, df).filter("_first and _current")
    sharing = F.count(F.lit(1)).over(Window.partitionBy(_key_columns(name)))
    return rows.withColumn("_sharing", sharing).select(*df.columns, "_keyed", "_sharing")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([_in_key_order(name, tables[name]).agg(
        # a key is in conflict once, however many rows differ
        F.count_if(F.expr("_first and _keyed and _current and _nth = 2")).alias("conflicting_keys"),
        F.count_if(~F.col("_first")).alias("surplus_copies"))
        .select(F.lit(name).alias("table_name"), "conflicting_keys", "surplus_copies") for name in PRIMARY_KEYS])


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def qualifications_of(employees: DataFrame) -> DataFrame:
    return (employees.select("employee_id", F.explode("professions").alias("profession"))
            .filter(F.col("employee_id").isNotNull() & F.col("profession").isNotNull())
            .distinct())


# (child table, column, parent table, parent column)
SIMPLE_REFERENCES = [
    ("subprojects", "project_id", "projects", "project_id"),
    ("profession_requirements", "subproject_id", "subprojects", "subproject_id"),
    ("profession_requirements", "profession", "professions", "profession"),
    ("employee_reservations", "subproject_id", "subprojects", "subproject_id"),
    ("absences", "employee_id", "employees", "employee_id"),
    ("absences", "substitute_id", "employees", "employee_id"),
    ("machine_items", "model", "machine_models", "model"),
    ("machine_requirements", "subproject_id", "subprojects", "subproject_id"),
    ("machine_requirements", "model", "machine_models", "model"),
    ("machine_reservations", "item_id", "machine_items", "item_id"),
    ("machine_reservations", "requirement_id", "machine_requirements", "requirement_id"),
    ("machine_outages", "item_id", "machine_items", "item_id"),
]
# (child table, list column, parent table, parent column)
LIST_REFERENCES = [
    ("subprojects", "prerequisite_ids", "subprojects", "subproject_id"),
    ("employees", "professions", "professions", "profession"),
]
REFERENCE_ORDER = [
    "subprojects.project_id", "subprojects.prerequisite_ids", "employees.professions",
    "profession_requirements.subproject_id", "profession_requirements.profession",
    "employee_reservations.subproject_id", "employee_reservations.qualification",
    "absences.employee_id", "absences.substitute_id", "machine_items.model",
    "machine_requirements.subproject_id", "machine_requirements.model",
    "machine_reservations.item_id", "machine_reservations.requirement_id",
    "machine_outages.item_id",
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct child rows (list columns: distinct (row, entry) pairs) whose
    non-null reference matches no parent row.  Parents are raw rows."""
    out = []
    for child, col, parent, pcol in SIMPLE_REFERENCES:
        orphans = (tables[child].filter(F.col(col).isNotNull())
                   .join(_ids(tables[parent], pcol, col), col, "left_anti").dropDuplicates())
        out.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                   .withColumn("reference", F.lit(f"{child}.{col}")))
    for child, col, parent, pcol in LIST_REFERENCES:
        # distinct (row, entry) pairs: the row's columns plus the entry
        pairs = (tables[child].select(*tables[child].columns, F.explode(col).alias("_entry"))
                 .filter(F.col("_entry").isNotNull()).dropDuplicates())
        orphans = pairs.join(_ids(tables[parent], pcol, "_entry"), "_entry", "left_anti")
        out.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                   .withColumn("reference", F.lit(f"{child}.{col}")))
    bookings = tables["employee_reservations"].dropDuplicates()
    unqualified = bookings.join(qualifications_of(tables["employees"]),
                                ["employee_id", "profession"], "left_anti").filter(
        F.col("employee_id").isNotNull() & F.col("profession").isNotNull())
    out.append(unqualified.agg(F.count(F.lit(1)).alias("violations"))
               .withColumn("reference", F.lit("employee_reservations.qualification")))
    return _union(out).select("reference", F.col("violations").cast("bigint"))


def _end_before_start() -> Column:
    s, e = parse_date("start_date"), parse_date("end_date")
    return s.isNotNull() & e.isNotNull() & (e < s)


RULES = [
    ("projects", "end_after_start", _end_before_start),
    ("subprojects", "end_after_start", _end_before_start),
    ("absences", "end_after_start", _end_before_start),
    ("machine_requirements", "end_after_start", _end_before_start),
    ("machine_outages", "end_after_start", _end_before_start),
    ("profession_requirements", "amount_positive", lambda: F.col("required_amount") <= 0),
    ("machine_requirements", "amount_positive", lambda: F.col("required_amount") <= 0),
    ("machine_models", "size_positive", lambda: F.col("size") <= 0),
    ("machine_models", "energy_positive", lambda: F.col("energy_consumption") <= 0),
]


def check_rules(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for name, rule, breach in RULES:
        rows = _current_rows(name, tables[name])
        if name in FEEDS:
            rows = rows.filter("_keyed and _sharing = 1")
        out.append(rows.agg(F.count_if(F.coalesce(breach(), F.lit(False))).cast("bigint")
                            .alias("violations"))
                   .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                           "violations"))
    return _union(out)


def row_reason(name: str) -> Column:
    """First single-row defect of a raw row: 'null', 'date' or 'rule'."""
    null = F.lit(False)
    for c in REQUIRED_COLUMNS[name]:
        null = null | F.col(c).isNull()
    bad_date = F.lit(False)
    for c in DATE_COLUMNS.get(name, []):
        bad_date = bad_date | is_invalid_date(c)
    rule = F.lit(False)
    for table, _, breach in RULES:
        if table == name:
            rule = rule | F.coalesce(breach(), F.lit(False))
    return (F.when(null, "null").when(bad_date, "date").when(rule, "rule"))


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """Distinct rows with ``reason``: the first single-row defect, or
    'key' when differing rows share the key; null when the row is valid.

    Feeds keep, per valid key, every distinct report at the latest recorded_at
    (ties are key conflicts), and keep reports whose start date is invalid.
    """
    shared = F.when(F.col("_keyed") & (F.col("_sharing") > 1), F.lit("key"))
    return _current_rows(name, df).select(*df.columns, F.coalesce(row_reason(name), shared).alias("reason"))
