"""Integrity jobs: date profiling, rule checks and the validated snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.functions.dates import is_invalid_date
from worksite.operators import integrity as I
from worksite.sources.schemas import DATE_COLUMNS, TABLE_NAMES
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables
from worksite.sources.views import register_views


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = RawTables(spark, data_dir)
    return {name: t.get(name) for name in TABLE_NAMES}


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text date column; write the rows whose dates are valid
    or null as typed tables, the others as they are, and each rejected value."""
    tables = _tables(spark, data_dir)
    out = JobOutputs(spark, "normalize_dates")
    for name, columns in DATE_COLUMNS.items():
        invalid = reduce(lambda a, b: a | b, [F.coalesce(is_invalid_date(c), F.lit(False)) for c in columns])
        out.write(f"typed/{name}", I.typed(name, tables[name].filter(~invalid)))
        out.write(f"rejected_rows/{name}", tables[name].filter(invalid))
    out.write("rejected_values", I.rejected_dates(tables))
    return out.write_result(I.profile_dates(tables))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column the schema declares required."""
    return I.check_not_null(_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting keys and surplus identical copies per table."""
    return I.check_primary_keys(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References pointing at no parent row, per declared reference."""
    return I.check_foreign_keys(_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the date-order and positivity rules."""
    return I.check_rules(_tables(spark, data_dir))


# Parents are decided before children.  (column, parent table, parent column)
LOAD_ORDER = ["projects", "subprojects", "professions", "employees", "profession_requirements",
              "employee_reservations", "absences", "machine_models", "machine_items",
              "machine_requirements", "machine_reservations", "machine_outages"]
PARENTS = {
    "subprojects": [("project_id", "projects", "project_id")],
    "profession_requirements": [("subproject_id", "subprojects", "subproject_id"),
                                ("profession", "professions", "profession")],
    "employee_reservations": [("subproject_id", "subprojects", "subproject_id")],
    "absences": [("employee_id", "employees", "employee_id"),
                 ("substitute_id", "employees", "employee_id")],
    "machine_items": [("model", "machine_models", "model")],
    "machine_requirements": [("subproject_id", "subprojects", "subproject_id"),
                             ("model", "machine_models", "model")],
    "machine_reservations": [("item_id", "machine_items", "item_id"),
                             ("requirement_id", "machine_requirements", "requirement_id")],
    "machine_outages": [("item_id", "machine_items", "item_id")],
}
LAYOUT = {
    "projects": ["project_id"], "subprojects": ["project_id", "subproject_id"],
    "profession_requirements": ["subproject_id"], "employee_reservations": ["subproject_id"],
    "machine_requirements": ["subproject_id"], "machine_reservations": ["requirement_id"],
    "machine_items": ["item_id"], "machine_outages": ["item_id"], "absences": ["employee_id"],
    "employees": ["employee_id"],
}


def _clean_list(df: DataFrame, id_col: str, list_col: str, allowed: DataFrame,
                drop_own: bool) -> DataFrame:
    """Drop list entries not in ``allowed`` (column ``entry``), the row's own
    id and repeats, keeping the first-seen order.  ``id_col`` is unique in
    ``df`` (accepted rows never share a key)."""
    ex = df.select(id_col, F.posexplode(list_col).alias("_pos", "entry"))
    ex = ex.join(allowed, "entry", "left_semi")
    if drop_own:
        ex = ex.filter(F.col("entry") != F.col(id_col))
    kept = ex.groupBy(id_col).agg(F.array_distinct(F.transform(
        F.array_sort(F.collect_list(F.struct("_pos", "entry"))), lambda s: s["entry"])
    ).alias("_clean"))
    out = df.join(kept, id_col, "left").withColumn(
        list_col, F.when(F.col(list_col).isNull(), F.lit(None)).otherwise(
            F.coalesce("_clean", F.array().cast(df.schema[list_col].dataType))))
    return out.drop("_clean")


def accept_table(out: JobOutputs, name: str, raw: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Validate ``raw`` against its rules and its ``accepted`` parents, and add
    its valid rows, typed, to ``accepted``.  Returns all distinct rows with the
    ``reason`` of those rejected."""
    v = I.validate_table(name, raw)
    for col, parent, pcol in PARENTS.get(name, []):
        # accepted keys are unique.  Most absences name no substitute: looked up by the absentee, they spread over all tasks
        sought = F.coalesce(col, "employee_id") if col == "substitute_id" else F.col(col)
        ok = accepted[parent].select(F.col(pcol).alias("_parent"))
        v = v.join(ok, sought == F.col("_parent"), "left").withColumn("reason", F.coalesce(
            "reason", F.when(F.col(col).isNotNull() & F.col("_parent").isNull(), "parent"))).drop("_parent")
    if name == "employee_reservations":
        q = I.qualifications_of(accepted["employees"]).withColumn("_ok", F.lit(True))
        v = v.join(q, ["employee_id", "profession"], "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_ok").isNull(), "qualification"))).drop("_ok")
    v = out.spark.read.parquet(out.write(f"decided/{name}", v))
    good = v.filter(F.col("reason").isNull()).drop("reason")
    if name == "subprojects":
        good = _clean_list(good, "subproject_id", "prerequisite_ids",
                           good.select(F.col("subproject_id").alias("entry")), True)
    if name == "employees":
        good = _clean_list(good, "employee_id", "professions",
                           accepted["professions"].select(F.col("profession").alias("entry")), False)
    accepted[name] = out.spark.read.parquet(out.write(
        f"snapshot/{name}", I.typed(name, good).select(*raw.columns), layout=LAYOUT.get(name)))
    return v


def load_snapshot(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Validate all twelve raw tables into one typed snapshot.

    Identical copies count once; the feeds keep their current reports.  A
    row is accepted when it has its required values, valid dates, passes the
    value rules, shares its key with no differing row and every non-null
    reference finds an accepted parent.  Rejected rows go to a quarantine
    with their table and reason.  Returns rows read, accepted and rejected
    per table.
    """
    raw = _tables(spark, data_dir)
    out = JobOutputs(spark, "load_snapshot")
    accepted: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        v = accept_table(out, name, raw[name], accepted)
        out.write(f"quarantine/{name}", v.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*raw[name].columns)).alias("row")))
        counts.append(raw[name].agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("read").alias("m"), "v"))
        counts.append(accepted[name].agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("accepted").alias("m"), "v"))
        counts.append(v.agg(F.count_if(F.col("reason").isNotNull()).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("rejected").alias("m"), "v"))
    register_views(spark, out.path("snapshot"), as_of or "2024-06-15")
    allc = reduce(lambda a, b: a.unionByName(b), counts)

    def metric(m: str):
        return F.sum(F.when(F.col("m") == m, F.col("v"))).cast("bigint")

    return out.write_result(allc.groupBy("table_name").agg(
        metric("read").alias("rows_read"), metric("accepted").alias("rows_accepted"),
        metric("rejected").alias("rows_rejected")))
