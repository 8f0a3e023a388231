"""Per-project reports: details, parts, staff, machines, counts, slippage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.functions.dates import days_between, parse_date


def _known_projects(projects: DataFrame) -> DataFrame:
    return projects.select("project_id").filter(F.col("project_id").isNotNull()).distinct()


def project_details(projects: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored project rows for a batch of requested ids."""
    return projects.join(requests.select("project_id").distinct(), "project_id",
                         "left_semi").select("project_id", "name", "location",
                                             "start_date", "end_date")


def project_subprojects(projects: DataFrame, subprojects: DataFrame) -> DataFrame:
    return subprojects.join(_known_projects(projects), "project_id", "left_semi").select(
        "project_id", "subproject_id", "name", "start_date", "end_date")


def project_staff(projects: DataFrame, subprojects: DataFrame, reservations: DataFrame,
                  employees: DataFrame) -> DataFrame:
    sp = subprojects.select("subproject_id", "project_id").join(
        _known_projects(projects), "project_id", "left_semi")
    names = employees.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("name").alias("name"))
    b = reservations.select("subproject_id", "profession", "employee_id").distinct()
    return b.join(sp, "subproject_id").join(names, "employee_id").select(
        "project_id", "subproject_id", "employee_id", "name", "profession")


def project_machines(projects: DataFrame, subprojects: DataFrame, requirements: DataFrame,
                     reservations: DataFrame) -> DataFrame:
    sp = subprojects.select("subproject_id", "project_id").join(
        _known_projects(projects), "project_id", "left_semi")
    req = requirements.select("requirement_id", "subproject_id", "model")
    res = reservations.select("item_id", "requirement_id").distinct()
    return res.join(req, "requirement_id").join(sp, "subproject_id").select(
        "project_id", "subproject_id", "requirement_id", "model", "item_id")


def subprojects_per_project(projects: DataFrame, subprojects: DataFrame) -> DataFrame:
    n = subprojects.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    return projects.select("project_id", "name").join(n, "project_id").select(
        "project_id", "name", "n")


def project_dossier(projects: DataFrame, subprojects: DataFrame, reservations: DataFrame,
                    requirements: DataFrame, machine_reservations: DataFrame) -> DataFrame:
    """One summary row per project; counts are 0 when there is nothing."""
    sp = subprojects.select("subproject_id", "project_id")
    n_sub = sp.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_subprojects"))
    bookings = (reservations.select("subproject_id", "profession", "employee_id").distinct()
                .join(sp, "subproject_id")
                .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_bookings"),
                                           F.count_distinct("employee_id").alias("n_staff")))
    res = (machine_reservations.select("item_id", "requirement_id").distinct()
           .join(requirements.select("requirement_id", "subproject_id"), "requirement_id")
           .join(sp, "subproject_id")
           .groupBy("project_id").agg(F.count(F.lit(1)).alias("n_reservations"),
                                      F.count_distinct("item_id").alias("n_items")))
    out = (projects.select("project_id", "name", "location")
           .join(n_sub, "project_id", "left").join(bookings, "project_id", "left")
           .join(res, "project_id", "left"))
    counts = ["n_subprojects", "n_bookings", "n_staff", "n_reservations", "n_items"]
    return out.select("project_id", "name", "location",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def project_slippage(projects: DataFrame, subprojects: DataFrame) -> DataFrame:
    p = projects.select("project_id", parse_date("start_date").alias("p_start"),
                        parse_date("end_date").alias("p_end")).filter(
        F.col("p_start").isNotNull() & F.col("p_end").isNotNull())
    s = subprojects.select("project_id", parse_date("start_date").alias("s_start"),
                           parse_date("end_date").alias("s_end")).filter(
        F.col("s_start").isNotNull() & F.col("s_end").isNotNull())
    out = (s.join(p, "project_id")
           .filter((F.col("s_start") < F.col("p_start")) | (F.col("s_end") > F.col("p_end"))))
    return out.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_outside"),
        F.greatest(F.max(days_between("p_start", "s_start")), F.lit(0)).cast("bigint")
        .alias("max_days_early"),
        F.greatest(F.max(days_between("s_end", "p_end")), F.lit(0)).cast("bigint")
        .alias("max_days_late"))
