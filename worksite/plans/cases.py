"""Case runs: multi-step jobs that record, analyse, decide and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.functions.dates import parse_date
from worksite.operators import changes as C
from worksite.operators import machines as M
from worksite.operators import schedule as SC
from worksite.operators import staff as S
from worksite.operators.booking import greedy_booking
from worksite.operators.feeds import current_absences, current_outages
from worksite.operators.integrity import validate_table
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables


def outage_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record outages, find the bookings they hit, look for replacements and
    count the work waiting on the hit subprojects; one row per outage that
    hits something."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "outage_response")
    out.write("recorded_outages", C.record_outages(t.machine_outages, t.machine_items))
    outages = current_outages(t.machine_outages)
    outages = spark.read.parquet(out.write("current_outages", outages))
    impact = M.outage_impact(outages, t.machine_reservations, t.machine_requirements)
    impact = spark.read.parquet(out.write("impacted_reservations", impact))
    repl = M.replacement_machines(impact, t.machine_items, t.machine_models,
                                  t.machine_reservations, t.machine_requirements, outages)
    repl = spark.read.parquet(out.write("replacement_candidates", repl))
    okey = ["item_id", "outage_start"]
    counts = (impact.join(repl.select(*okey, "requirement_id", "n_candidates"),
                          [*okey, "requirement_id"], "left")
              .groupBy(*okey).agg(F.count(F.lit(1)).alias("n_reservations"),
                                  F.count_if(F.col("n_candidates") > 0).alias("n_replaceable"),
                                  F.count_distinct("subproject_id").alias("n_subprojects")))
    hit = impact.select(*okey, "subproject_id").distinct()
    edges = SC.dependency_edges(t.subprojects)
    waiting = (hit.join(edges.withColumnRenamed("prerequisite_id", "subproject_id"),
                        "subproject_id")
               .select(*okey, F.col("dependant_id").alias("subproject_id")).distinct()
               .join(hit, [*okey, "subproject_id"], "left_anti")
               .groupBy(*okey).agg(F.count(F.lit(1)).alias("n_dependants")))
    result = counts.join(waiting, okey, "left").select(
        *okey, *[F.col(c).cast("bigint") for c in ("n_reservations", "n_replaceable",
                                                   "n_subprojects")],
        F.coalesce("n_dependants", F.lit(0)).cast("bigint").alias("n_dependants"))
    return out.write_result(result)


def outage_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay the subprojects whose machines are out of use, and all work that
    waits for them, by the length of the outage, as if no machine were replaced.

    Stores the new subprojects, projects and machine requirements, the
    reservations whose item is taken on the added days, and the hits of ongoing
    outages, whose length nobody knows yet.  Returns the delayed subprojects.
    """
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "outage_delays")
    outages = spark.read.parquet(out.write("current_outages", current_outages(t.machine_outages)))
    impact = spark.read.parquet(out.write("impacted_reservations", M.outage_impact(
        outages, t.machine_reservations, t.machine_requirements)))
    out.write("undecided", impact.filter(F.col("outage_end").isNull()))
    own = (impact.withColumn("own_delay", F.datediff("outage_end", "outage_start")).filter("own_delay >= 1")
           .groupBy("subproject_id").agg(F.max("own_delay").cast("long").alias("own_delay")))
    result = out.write_result(SC.delayed_subprojects(t.subprojects, own), layout=["subproject_id"])

    layout = ["project_id", "subproject_id"]
    subprojects = spark.read.parquet(out.write("subprojects", SC.apply_subproject_dates(t.subprojects, result), layout))
    ends = SC.extend_projects(t.projects, subprojects).select("project_id", F.date_format("new_end", "yyyy-MM-dd").alias("_end"))
    out.write("projects", t.projects.join(ends, "project_id", "left").withColumn(
        "end_date", F.coalesce("_end", "end_date")).drop("_end"), ["project_id"])

    longer = spark.read.parquet(out.write("extended_requirements", (
        impact.select("requirement_id", "subproject_id", F.col("end").alias("old_end")).distinct()
        .join(result.select("subproject_id", "new_end"), "subproject_id").filter("new_end > old_end"))))
    ends = longer.select("requirement_id", F.date_format("new_end", "yyyy-MM-dd").alias("_end"))
    requirements = t.machine_requirements.join(ends, "requirement_id", "left").withColumn(
        "end_date", F.coalesce("_end", "end_date")).drop("_end").select(*t.machine_requirements.columns)
    requirements = spark.read.parquet(out.write("machine_requirements", requirements, ["subproject_id"]))

    # the days added to each reservation, against the other reservations as they stand now, and outages
    asked = t.machine_reservations.distinct().join(longer, "requirement_id").select(
        "item_id", "requirement_id", F.date_add("old_end", 1).alias("lo"), F.col("new_end").alias("hi"))
    asked = spark.read.parquet(out.write("added_days", asked))
    taken = M.machine_conflicts(asked, t.machine_reservations, requirements).select("item_id", "requirement_id")
    days = asked.select("item_id", F.col("requirement_id").alias("asking"), "lo", "hi")
    broken = M.overlapping_pairs(outages.select("item_id", "start_date", "end_date"), days, ["item_id"], "start_date",
                                 "end_date", "lo", "hi", M.horizon_of((outages, "start_date"), (days, "lo")))
    out.write("items_not_free", taken.unionByName(
        broken.select("item_id", F.col("asking").alias("requirement_id"))).distinct())
    return result


def absence_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record absences, find the roles each leaves empty, look for
    substitutes and store the chosen one."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "absence_response")
    out.write("recorded_absences", C.record_absences(t.absences, t.employees))
    absences = spark.read.parquet(out.write("current_absences", current_absences(t.absences)))
    busy = S.busy_periods(t.employee_reservations, t.subprojects, absences)
    impact = spark.read.parquet(out.write("impacted_roles", S.absence_impact(
        absences, t.employee_reservations, t.subprojects)))
    cands = spark.read.parquet(out.write("substitute_candidates",
                                         S.substitute_candidates(impact, t.employees, busy)))
    chosen = C.choose_substitutes(absences, cands).withColumnRenamed("substitute_id", "_chosen")
    per = (cands.withColumnRenamed("absence_start", "start_date")
           .groupBy("employee_id", "start_date")
           .agg(F.count(F.lit(1)).alias("n_roles"),
                F.count_if(F.col("n_candidates") > 0).alias("n_covered")))
    result = (per.join(absences.select("employee_id", "start_date", "substitute_id"),
                       ["employee_id", "start_date"])
              .join(chosen, ["employee_id", "start_date"], "left")
              .select("employee_id", "start_date", F.col("n_roles").cast("bigint"),
                      F.col("n_covered").cast("bigint"),
                      F.coalesce("substitute_id", "_chosen").alias("substitute_id"),
                      (F.col("substitute_id").isNull() & F.col("_chosen").isNotNull())
                      .alias("chosen")))
    result = out.write_result(result)
    stored = (absences.join(chosen, ["employee_id", "start_date"], "left")
              .withColumn("substitute_id", F.coalesce("substitute_id", "_chosen"))
              .drop("_chosen"))
    out.write("absences", stored, layout=["employee_id"])
    return result


def _write_rejected(out: JobOutputs, tables: RawTables, *names: str) -> None:
    """Validate raw tables and store their invalid rows with the reason."""
    for name in names:
        out.write(f"{name}_rejected", validate_table(name, tables.get(name)).filter(
            F.col("reason").isNotNull()))


def machine_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book free items of the requested model for every requirement still
    short; store the new reservations and the requirements left short."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "machine_booking")
    _write_rejected(out, t, "machine_requirements", "machine_reservations")
    req = M.dated_requirements(t.machine_requirements).filter(
        (F.col("end") >= F.col("start")) & (F.col("required_amount") > 0)).join(
        t.machine_models.select("model").distinct(), "model")
    res = t.machine_reservations.select("item_id", "requirement_id").dropDuplicates()
    have = res.groupBy("requirement_id").agg(F.count(F.lit(1)).alias("have"))
    req = (req.join(have, "requirement_id", "left")
           .withColumn("need", F.col("required_amount") - F.coalesce("have", F.lit(0))))
    req = spark.read.parquet(out.write("requirements", req))
    requests = req.select("requirement_id", F.col("model").alias("grp"),
                          F.col("start").alias("lo"), F.col("end").alias("hi"), "need")
    members = t.machine_items.select(F.col("model").alias("grp"), F.col("item_id").alias("member"))
    busy = M.machine_busy(t.machine_reservations, t.machine_requirements,
                          current_outages(t.machine_outages))
    new = greedy_booking(requests, members, busy, ["requirement_id"],
                         exclude=res.select("requirement_id", F.col("item_id").alias("member")))
    result = out.write_result(new.select(F.col("member").alias("item_id"), "requirement_id"),
                              layout=["requirement_id"])
    out.write("machine_reservations", t.machine_reservations.unionByName(result),
              layout=["requirement_id"])
    got = result.groupBy("requirement_id").agg(F.count(F.lit(1)).alias("got"))
    out.write("requirements_left_short", req.join(got, "requirement_id", "left").withColumn(
        "still_short", F.col("need") - F.coalesce("got", F.lit(0))).filter(
        F.col("still_short") > 0))
    return result


def staffing_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book free qualified people for every understaffed requirement; store
    the new bookings and the requirements left short."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "staffing_round")
    _write_rejected(out, t, "profession_requirements", "employee_reservations")
    gap = S.staffing_shortfall(t.profession_requirements, t.employee_reservations)
    sub = S.dated_subprojects(t.subprojects).drop("project_id")
    keys = ["subproject_id", "profession"]
    req = spark.read.parquet(out.write("requirements", gap.join(sub, "subproject_id")))
    requests = req.select(*keys, F.col("profession").alias("grp"), F.col("start").alias("lo"),
                          F.col("end").alias("hi"), F.col("shortfall").alias("need"))
    members = S.qualifications(t.employees).select(F.col("profession").alias("grp"),
                                                   F.col("employee_id").alias("member"))
    absences = current_absences(t.absences)
    busy = S.busy_intervals(t.employee_reservations, t.subprojects, absences).select(
        F.col("employee_id").alias("member"), F.col("start_date").alias("start"),
        F.col("end_date").alias("end"))
    booked = t.employee_reservations.select(*keys, F.col("employee_id").alias("member"))
    new = greedy_booking(requests, members, busy, keys, exclude=booked)
    result = out.write_result(new.select(*keys, F.col("member").alias("employee_id")),
                              layout=["subproject_id"])
    out.write("employee_reservations", t.employee_reservations.unionByName(result),
              layout=["subproject_id"])
    got = result.groupBy(*keys).agg(F.count(F.lit(1)).alias("got"))
    out.write("requirements_left_short", req.join(got, keys, "left").withColumn(
        "still_short", F.col("shortfall") - F.coalesce("got", F.lit(0))).filter(
        F.col("still_short") > 0))
    return result
