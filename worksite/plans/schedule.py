"""Schedule jobs: dependencies, violations, shifts and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.operators import graph as G
from worksite.operators import schedule as S
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables


def direct_dependants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subprojects waiting directly for each subproject."""
    return S.direct_dependants(S.dependency_edges(RawTables(spark, data_dir).subprojects))


def parent_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing project each subproject belongs to."""
    t = RawTables(spark, data_dir)
    return S.parent_project(t.subprojects, t.projects)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subprojects starting before prerequisites end, with how many."""
    sub = RawTables(spark, data_dir).subprojects
    return S.dependency_violations(S.dependency_edges(sub), S.sub_dates(sub))


def shift_after_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift violating subprojects one hop and store the new snapshot."""
    sub = RawTables(spark, data_dir).subprojects
    shifted = S.shift_after_dependencies(S.dependency_edges(sub), S.sub_dates(sub))
    out = JobOutputs(spark, "shift_after_dependencies")
    result = out.write_result(shifted.drop("n"), layout=["subproject_id"])
    out.write("subprojects", S.apply_subproject_dates(sub, result), layout=["project_id"])
    return result


def dependency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect, shift one hop, store, and report what still violates."""
    from worksite.operators.integrity import validate_table
    sub = RawTables(spark, data_dir).subprojects
    out = JobOutputs(spark, "dependency_repair")
    out.write("subprojects_rejected", validate_table("subprojects", sub).filter(
        F.col("reason").isNotNull()))
    edges = G._cut(S.dependency_edges(sub))
    dates = S.sub_dates(sub)
    shifted = G._cut(S.shift_after_dependencies(edges, dates))
    flagged = S.still_violated(shifted, edges, dates)
    result = out.write_result(flagged.select(
        "subproject_id", "new_start", "new_end", F.col("n").cast("bigint").alias("n_before"),
        "still_violated"), layout=["subproject_id"])
    out.write("subprojects", S.apply_subproject_dates(
        sub, result.select("subproject_id", "new_start", "new_end")), layout=["project_id"])
    out.write("remaining_violations", result.filter("still_violated"))
    return result


def reschedule_subprojects(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Apply explicit date requests (subproject_id, start_date?, end_date)
    and store the new snapshot; bookings and machine needs do not move."""
    sub = RawTables(spark, data_dir).subprojects
    out = JobOutputs(spark, "reschedule_subprojects")
    result = out.write_result(S.reschedule(sub, requests), layout=["subproject_id"])
    changed = result.filter(F.col("status") == "changed")
    out.write("subprojects", S.apply_subproject_dates(sub, changed), layout=["project_id"])
    return result


def extend_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move project ends out to their latest subproject end; store projects."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "extend_projects")
    result = out.write_result(S.extend_projects(t.projects, t.subprojects))
    new = (t.projects.join(result.select("project_id", F.date_format("new_end", "yyyy-MM-dd")
                                         .alias("ne")), "project_id", "left")
           .withColumn("end_date", F.coalesce("ne", "end_date")).drop("ne"))
    out.write("projects", new, layout=["project_id"])
    return result


def transitive_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subproject each one waits for, directly or through chains."""
    sub = RawTables(spark, data_dir).subprojects
    return G.transitive_closure(S.dependency_edges(sub, keep_self=False))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subprojects waiting on themselves, grouped by strongly connected component."""
    return G.strongly_connected(S.dependency_edges(RawTables(spark, data_dir).subprojects))


def forward_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate delays through every chain until no dependency is violated."""
    return S.forward_schedule(RawTables(spark, data_dir).subprojects)


def dependency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected work groups of subprojects linked by dependencies."""
    return S.dependency_components(RawTables(spark, data_dir).subprojects)


def project_finish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast project finish after delay propagation against the plan."""
    t = RawTables(spark, data_dir)
    sched = G._cut(S.forward_schedule(t.subprojects))
    return S.project_finish_forecast(t.projects, t.subprojects, sched)


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest chain of dependent work in each project, which sets its finish date."""
    t = RawTables(spark, data_dir)
    sched = G._cut(S.forward_schedule(t.subprojects))
    return S.critical_path(t.projects, t.subprojects, sched)


def subproject_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days by which each subproject's end can slip without moving a project's finish."""
    sub = RawTables(spark, data_dir).subprojects
    return S.subproject_slack(sub, G._cut(S.forward_schedule(sub)))
