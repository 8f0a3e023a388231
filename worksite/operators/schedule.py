"""Subproject dates and dependencies.

An entry p in subproject d's ``prerequisite_ids`` means d waits for p.
Entries naming unknown subprojects are ignored; repeats count once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.functions.dates import days_between, parse_date
from worksite.operators import graph as G


def dependency_edges(subprojects: DataFrame, keep_self: bool = True) -> DataFrame:
    """Distinct (prerequisite_id, dependant_id) edges to known subprojects."""
    e = (subprojects.select(F.col("subproject_id").alias("dependant_id"),
                            F.explode("prerequisite_ids").alias("prerequisite_id"))
         .filter(F.col("prerequisite_id").isNotNull() & F.col("dependant_id").isNotNull()))
    known = subprojects.select(F.col("subproject_id").alias("prerequisite_id")).filter(
        F.col("prerequisite_id").isNotNull()).distinct()
    e = e.join(known, "prerequisite_id", "left_semi").distinct()
    if not keep_self:
        e = e.filter(F.col("prerequisite_id") != F.col("dependant_id"))
    return e.select("prerequisite_id", "dependant_id")


def sub_dates(subprojects: DataFrame) -> DataFrame:
    return subprojects.select("subproject_id", "project_id",
                              parse_date("start_date").alias("start"),
                              parse_date("end_date").alias("end"))


def direct_dependants(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("prerequisite_id").alias("subproject_id"), "dependant_id")


def parent_project(subprojects: DataFrame, projects: DataFrame) -> DataFrame:
    known = projects.select("project_id").filter(F.col("project_id").isNotNull()).distinct()
    return subprojects.select("subproject_id", "project_id").join(
        known, "project_id", "left_semi").select("subproject_id", "project_id")


def violated_edges(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Edges whose prerequisite ends strictly after the dependant starts."""
    d = dates.select(F.col("subproject_id").alias("dependant_id"),
                     F.col("start").alias("d_start"), F.col("end").alias("d_end"))
    p = dates.select(F.col("subproject_id").alias("prerequisite_id"),
                     F.col("end").alias("p_end"))
    return (edges.join(d, "dependant_id").join(p, "prerequisite_id")
            .filter(F.col("d_start").isNotNull() & F.col("p_end").isNotNull()
                    & (F.col("p_end") > F.col("d_start"))))


def dependency_violations(edges: DataFrame, dates: DataFrame) -> DataFrame:
    return (violated_edges(edges, dates).groupBy("dependant_id")
            .agg(F.count_distinct("prerequisite_id").alias("n")))


def shift_after_dependencies(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """One-hop shift of each violating subproject to start the day its
    latest prerequisite ends, keeping its duration; old dates only."""
    targets = dependency_violations(edges, dates).select(
        F.col("dependant_id").alias("subproject_id"), "n")
    own = dates.filter(F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "subproject_id", F.col("start").alias("old_start"), F.col("end").alias("old_end"))
    p_end = dates.select(F.col("subproject_id").alias("prerequisite_id"), F.col("end").alias("p_end"))
    latest = (edges.join(p_end, "prerequisite_id").filter(F.col("p_end").isNotNull())
              .groupBy(F.col("dependant_id").alias("subproject_id"))
              .agg(F.max("p_end").alias("new_start")))
    return (targets.join(own, "subproject_id").join(latest, "subproject_id")
            .withColumn("new_end", F.date_add("new_start", F.datediff("old_end", "old_start")))
            .select("subproject_id", "old_start", "old_end", "new_start", "new_end", "n"))


def still_violated(shifted: DataFrame, edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Flag targets that, with all shifts applied, still start before a
    prerequisite ends."""
    new_dates = (dates.join(shifted.select("subproject_id", "new_start", "new_end"),
                            "subproject_id", "left")
                 .select("subproject_id", "project_id",
                         F.coalesce("new_start", "start").alias("start"),
                         F.coalesce("new_end", "end").alias("end")))
    bad = (violated_edges(edges.join(shifted.select(F.col("subproject_id").alias("dependant_id")),
                                     "dependant_id", "left_semi"), new_dates)
           .select(F.col("dependant_id").alias("subproject_id")).distinct()
           .withColumn("still_violated", F.lit(True)))
    return shifted.join(bad, "subproject_id", "left").withColumn(
        "still_violated", F.coalesce("still_violated", F.lit(False)))


def reschedule(subprojects: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests (subproject_id, start_date?, end_date) with date values;
    a null start keeps the old one.  Rejected when the resulting start or
    end is missing or invalid, or the end falls before the start."""
    old = sub_dates(subprojects).select("subproject_id", F.col("start").alias("old_start"),
                                        F.col("end").alias("old_end"))
    j = requests.select("subproject_id", F.col("start_date").alias("req_start"),
                        F.col("end_date").alias("req_end")).join(old, "subproject_id")
    start = F.coalesce("req_start", "old_start")
    ok = start.isNotNull() & F.col("req_end").isNotNull() & (F.col("req_end") >= start)
    ok = ok & F.col("old_start").isNotNull() & F.col("old_end").isNotNull()
    return j.select("subproject_id", "old_start", "old_end",
                    F.when(ok, start).otherwise(F.col("old_start")).alias("new_start"),
                    F.when(ok, F.col("req_end")).otherwise(F.col("old_end")).alias("new_end"),
                    F.when(ok, "changed").otherwise("rejected").alias("status"))


def apply_subproject_dates(subprojects: DataFrame, changes: DataFrame) -> DataFrame:
    """New subprojects snapshot: rows in ``changes`` (subproject_id,
    new_start, new_end) get those dates as ISO text, others stay as stored."""
    c = changes.select("subproject_id", F.date_format("new_start", "yyyy-MM-dd").alias("ns"),
                       F.date_format("new_end", "yyyy-MM-dd").alias("ne"))
    j = subprojects.join(c, "subproject_id", "left")
    return j.select("subproject_id", "name",
                    F.coalesce("ns", "start_date").alias("start_date"),
                    F.coalesce("ne", "end_date").alias("end_date"),
                    "project_id", "prerequisite_ids")


def extend_projects(projects: DataFrame, subprojects: DataFrame) -> DataFrame:
    p = projects.select("project_id", parse_date("start_date").alias("p_start"),
                        parse_date("end_date").alias("old_end")).filter(
        F.col("p_start").isNotNull() & F.col("old_end").isNotNull())
    latest = (sub_dates(subprojects).filter(F.col("end").isNotNull())
              .groupBy("project_id").agg(F.max("end").alias("new_end")))
    return (p.join(latest, "project_id").filter(F.col("new_end") > F.col("old_end"))
            .select("project_id", "old_end", "new_end"))


def _edges_between(subprojects: DataFrame, ids: DataFrame) -> DataFrame:
    """Dependencies between the subprojects of ``ids``, self entries dropped."""
    e = dependency_edges(subprojects, keep_self=False)
    for end in ("prerequisite_id", "dependant_id"):
        e = e.join(ids.select(F.col("subproject_id").alias(end)), end, "left_semi")
    return e


def forward_schedule(subprojects: DataFrame) -> DataFrame:
    """Delay propagation over all chains, leaving out subprojects on a
    cycle or downstream of one (those are never settled by the peeling)."""
    dates = sub_dates(subprojects).filter(F.col("start").isNotNull() & F.col("end").isNotNull())
    return G.peel_schedule(dates, _edges_between(subprojects, dates))


def subproject_slack(subprojects: DataFrame, schedule: DataFrame) -> DataFrame:
    """How far the end of each subproject of ``schedule``, a result of
    :func:`forward_schedule`, can slip before a project finishes later.

    A project finishes with its last subproject.  Latest ends are found from
    the finishes back through all dependencies: what waits must still fit in
    before its own latest end.
    """
    planned = schedule.join(subprojects.select("subproject_id", "project_id"), "subproject_id")
    finish = planned.groupBy("project_id").agg(F.max("new_end").alias("finish"))
    planned = G._cut(planned.join(finish, "project_id"))
    # latest ends counted backwards in time behave like starts in a forward schedule
    nodes = planned.select("subproject_id", (-F.unix_date("finish")).alias("least"),
                           F.datediff("new_end", "new_start").alias("length"))
    back = _edges_between(subprojects, schedule).select(
        F.col("dependant_id").alias("prerequisite_id"), F.col("prerequisite_id").alias("dependant_id"))
    latest = G.latest_after(nodes, back).select(
        "subproject_id", F.date_from_unix_date((-F.col("value")).cast("int")).alias("latest_end"))
    return planned.join(latest, "subproject_id").select(
        "subproject_id", "new_end", "latest_end", days_between("latest_end", "new_end").alias("slack_days"))


def delayed_subprojects(subprojects: DataFrame, own_delays: DataFrame) -> DataFrame:
    """Subprojects whose end moves when those of ``own_delays(subproject_id,
    own_delay)`` take so many days longer.

    All that waits for a delayed subproject starts later by the greatest delay
    it waits for; delays don't add up, and slack doesn't absorb them.
    Subprojects without valid dates pass delays on but get no row.
    """
    own = G._cut(own_delays.filter("own_delay > 0"))
    passed = G.greatest_upstream(own.withColumnRenamed("own_delay", "amount"), dependency_edges(subprojects, keep_self=False))
    moved = own.join(passed, "subproject_id", "full").select(
        "subproject_id", F.coalesce("own_delay", F.lit(0)).cast("long").alias("own_delay"),
        F.coalesce("amount", F.lit(0)).cast("int").alias("later"))
    dates = sub_dates(subprojects).filter(F.col("start").isNotNull() & F.col("end").isNotNull())
    return dates.join(moved, "subproject_id").select(
        "subproject_id", "own_delay", F.col("start").alias("old_start"), F.col("end").alias("old_end"),
        F.date_add("start", F.col("later")).alias("new_start"),
        F.date_add("end", F.greatest("later", F.col("own_delay").cast("int"))).alias("new_end"))


def project_finish_forecast(projects: DataFrame, subprojects: DataFrame,
                            schedule: DataFrame) -> DataFrame:
    sp = subprojects.select("subproject_id", "project_id")
    per = (schedule.join(sp, "subproject_id").groupBy("project_id").agg(
        F.max("new_end").alias("forecast_end"),
        F.count(F.when(F.col("shift_days") > 0, 1)).alias("n_shifted")))
    p = projects.select("project_id", parse_date("end_date").alias("planned_end")).dropDuplicates(
        ["project_id"])
    return p.join(per, "project_id").select(
        "project_id", "planned_end", "forecast_end",
        days_between("forecast_end", "planned_end").alias("delay_days"),
        F.col("n_shifted").cast("bigint").alias("n_shifted"))


def critical_path(projects: DataFrame, subprojects: DataFrame, schedule: DataFrame) -> DataFrame:
    """The chain of dependent subprojects with the longest total duration in
    each project.

    ``schedule`` names the subprojects that count: those of
    :func:`forward_schedule`, which lie on no cycle.  Ids must be unique.
    Round k holds, for each subproject, the longest chain of k subprojects
    that ends with it, so a round reads only the one before and the last
    chain to end sets the number of rounds.  Where no chain of k ends, no longer
    one does, so dependencies on such subprojects are left out of later rounds.
    """
    known = projects.select("project_id").distinct()
    work = G._cut(sub_dates(subprojects).join(schedule.select("subproject_id"), "subproject_id", "left_semi")
                  .join(known, "project_id", "left_semi")
                  .select("project_id", "subproject_id", days_between("end", "start").alias("days")))
    before = work.select("project_id", F.col("subproject_id").alias("prerequisite_id"))
    steps = G._cut(dependency_edges(subprojects, keep_self=False)
                   .join(work.withColumnRenamed("subproject_id", "dependant_id"), "dependant_id")
                   .join(before, ["project_id", "prerequisite_id"]))
    chains = G._cut(work.select("project_id", "subproject_id", F.struct(
        F.col("days").alias("total_days"), F.array("subproject_id").alias("subproject_ids")).alias("chain")))
    rounds = chains
    for step in itertools.count(1):
        if chains.isEmpty():
            break
        if G._thins_out(step):
            ends = chains.select("project_id", F.col("subproject_id").alias("prerequisite_id"))
            steps = G._cut(steps.join(ends, ["project_id", "prerequisite_id"], "left_semi"))
        longer = F.struct((F.col("chain.total_days") + F.col("days")).alias("total_days"),
                          F.concat("chain.subproject_ids", F.array("dependant_id")).alias("subproject_ids"))
        chains = G._cut(chains.withColumnRenamed("subproject_id", "prerequisite_id")
                        .join(steps, ["project_id", "prerequisite_id"])
                        .groupBy("project_id", F.col("dependant_id").alias("subproject_id"))
                        .agg(F.max(longer).alias("chain")))
        rounds = rounds.unionByName(chains)
    return rounds.groupBy("project_id").agg(F.max("chain").alias("chain")).select("project_id", "chain.*")


def dependency_components(subprojects: DataFrame) -> DataFrame:
    e = dependency_edges(subprojects, keep_self=False)
    comp = G.connected_components(e)
    proj = subprojects.select("subproject_id", "project_id")
    j = comp.join(proj, "subproject_id", "left")
    stats = j.groupBy("component_id").agg(
        F.count_distinct("subproject_id").alias("component_size"),
        F.count_distinct("project_id").alias("n_projects"))
    return comp.join(stats, "component_id").select(
        "subproject_id", "component_id", "component_size", "n_projects")
