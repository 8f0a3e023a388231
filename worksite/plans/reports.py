"""Project report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksite.operators import reports as R
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables


def project_details(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Stored project rows for requested ids (requests: project_id)."""
    return R.project_details(RawTables(spark, data_dir).projects, requests)


def project_subprojects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subprojects of every known project, as stored."""
    t = RawTables(spark, data_dir)
    return R.project_subprojects(t.projects, t.subprojects)


def project_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff bookings per known project with name and profession."""
    t = RawTables(spark, data_dir)
    return R.project_staff(t.projects, t.subprojects, t.employee_reservations, t.employees)


def project_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine reservations per known project with the requested model."""
    t = RawTables(spark, data_dir)
    return R.project_machines(t.projects, t.subprojects, t.machine_requirements,
                              t.machine_reservations)


def subprojects_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subprojects per project; projects without any are left out."""
    t = RawTables(spark, data_dir)
    return R.subprojects_per_project(t.projects, t.subprojects)


def project_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects whose subprojects start early or end late, and by how much."""
    t = RawTables(spark, data_dir)
    return R.project_slippage(t.projects, t.subprojects)


def project_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per project; the detail lists are written beside it."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "project_dossier")
    out.write("details", t.projects, layout=["project_id"])
    out.write("subprojects", R.project_subprojects(t.projects, t.subprojects),
              layout=["project_id"])
    out.write("staff", R.project_staff(t.projects, t.subprojects, t.employee_reservations,
                                       t.employees), layout=["project_id"])
    out.write("machines", R.project_machines(t.projects, t.subprojects, t.machine_requirements,
                                             t.machine_reservations), layout=["project_id"])
    return out.write_result(R.project_dossier(t.projects, t.subprojects, t.employee_reservations,
                                              t.machine_requirements, t.machine_reservations),
                            layout=["project_id"])
