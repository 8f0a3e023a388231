"""Steps whose work must stay in proportion to the tables, on made-up rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from worksite.functions.intervals import merge_intervals
from worksite.operators import graph
from worksite.operators import integrity
from worksite.operators import staff
from worksite.operators.availability import free_members
from worksite.plans import integrity as loading
from worksite.plans import staff as staff_plans
from worksite.sources.schemas import RAW_SCHEMAS
from worksite.sources.store import JobOutputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(monkeypatch):
    """Frames that graph steps store, in order."""
    stored, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: stored.append(cut(df)) or stored[-1])
    return stored


def _long_chain_among_pairs(spark, length=12, pairs=50):
    edges = [(i, i + 1) for i in range(length)] + [(1000 + 2 * i, 1001 + 2 * i) for i in range(pairs)]
    return spark.createDataFrame(edges, "prerequisite_id long, dependant_id long")


def test_closure_leaves_out_what_is_done(spark, monkeypatch):
    stored = _stored(monkeypatch)
    closure = graph.transitive_closure(_long_chain_among_pairs(spark))
    assert closure.count() == 12 * 13 // 2 + 50
    edges = [d.count() for d in stored if d.columns == ["via", "ancestor_id"]]
    assert edges[0] == 62 and edges[-1] < 12


def test_late_rounds_of_a_schedule_leave_out_settled_nodes(spark, monkeypatch):
    edges = _long_chain_among_pairs(spark)
    nodes = edges.select(F.explode(F.array("prerequisite_id", "dependant_id")).alias("subproject_id")).distinct().select(
        "subproject_id", F.lit(0).alias("least"), F.lit(2).alias("length"))
    stored = _stored(monkeypatch)
    found = {r.subproject_id: r.value for r in graph.latest_after(nodes, edges).collect()}
    assert len(found) == 113 and found[12] == 24 and found[1001] == 2
    left = [d.count() for d in stored if set(d.columns) == {"prerequisite_id", "dependant_id"}]
    assert left[0] == 62 and left[-1] < 12


def test_merging_sorts_without_gathering_periods(spark):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1), None)], "k string, start_date date, end_date date")
    assert "Aggregate" not in _plan(merge_intervals(rows, ["k"]))


def test_windows_are_counted_by_stretch_of_the_calendar(spark):
    day = dt.date(2024, 1, 1)
    requests = spark.createDataFrame([(1, "g", day, day)], "rid int, grp string, lo date, hi date")
    members = spark.createDataFrame([("g", 1), ("g", 2)], "grp string, member long")
    busy = spark.createDataFrame([(1, day, day)], "member long, start date, end date")
    free = free_members(requests, members, busy, ["rid"])
    assert re.search(r"FlatMapCoGroupsInPandas \[grp#\d+, part#\d+\]", _plan(free))
    assert [tuple(r) for r in free.collect()] == [(1, 1, 2)]


def _unreadable_bookings(spark):
    """Bookings that fail as soon as a job reads them."""
    return spark.range(3).select(F.col("id").alias("subproject_id"), F.lit("p").alias("profession"),
                                 F.raise_error(F.concat(F.lit("read "), "id")).cast("string").alias("employee_id"))


def test_bookings_are_not_read_to_find_the_latest_start(spark):
    subprojects = spark.createDataFrame([(i, 1, "2024-01-01", "2024-02-01") for i in range(3)],
                                        "subproject_id long, project_id long, start_date string, end_date string")
    absences = spark.createDataFrame([("a", "b", dt.date(2024, 1, 5), None)],
                                     "employee_id string, substitute_id string, start_date date, end_date date")
    bookings = _unreadable_bookings(spark)
    staff.employee_double_bookings(bookings, subprojects)
    staff.absence_impact(absences, bookings, subprojects)
    staff.substitute_conflicts(absences, staff.busy_periods(bookings, subprojects, absences),
                               staff.latest_start(subprojects, absences))


def test_people_are_dealt_by_project_before_they_are_counted(spark, small_dir):
    plan = _plan(staff_plans.approx_staff_per_project(spark, small_dir))
    assert re.search(r"hashpartitioning\(project_id#\d+L?, \d+\), REPARTITION_BY_COL", plan)


def test_requirements_are_dealt_by_subproject_before_they_are_grouped(spark):
    """No task that reads requirements holds their keys."""
    asked = spark.createDataFrame([(1, "mason", 2), (1, "mason", 3), (1, "smith", 0), (2, "mason", 4), (9, "mason", 1)],
                                  RAW_SCHEMAS["profession_requirements"])
    subprojects = spark.createDataFrame([(1, 1, "2024-01-01", "2024-02-01"), (2, 1, "2024-1-1", "2024-01-01")],
                                        "subproject_id long, project_id long, start_date string, end_date string")
    crews = staff.required_crews(asked, subprojects)
    assert re.search(r"hashpartitioning\(subproject_id#\d+L?, \d+\), REPARTITION_BY_NUM", _plan(crews))
    assert {(r.subproject_id, r.profession, r.amount) for r in crews.collect()} == {(1, "mason", 3), (2, "mason", 4)}


def test_keys_are_checked_in_sorted_rows(spark):
    """No step groups whole rows, which would hold all rows of a task's input."""
    tables = {n: spark.createDataFrame([], schema) for n, schema in RAW_SCHEMAS.items()}
    morning, noon = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 12)
    tables["machine_items"] = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (1, "C"), (2, "A")], RAW_SCHEMAS["machine_items"])
    tables["machine_outages"] = spark.createDataFrame(
        [(1, "2024-01-01", None, morning), (1, "2024-1-1", None, noon), (2, "2024-01-01", None, noon),
         (2, "2024-1-1", None, noon), (3, "soon", None, noon), (3, "later", None, noon)], RAW_SCHEMAS["machine_outages"])
    found = integrity.check_primary_keys(tables)
    assert not re.search(r"keys=\[\w", _plan(found))
    assert {tuple(r) for r in found.collect() if r[1] or r[2]} == {("machine_items", 1, 1), ("machine_outages", 1, 0)}


def test_rows_are_validated_after_one_shuffle(spark):
    rows = spark.createDataFrame([(1, "mason", 2), (1, "mason", 2), (2, "mason", 1), (2, "mason", 3), (3, "mason", 0), (None, "mason", 1)],
                                 RAW_SCHEMAS["profession_requirements"])
    checked = integrity.validate_table("profession_requirements", rows)
    assert _plan(checked).count("Exchange") == 1
    assert sorted((r.subproject_id or 0, r.reason or "") for r in checked.collect()) == [
        (0, "null"), (1, ""), (2, "key"), (2, "key"), (3, "rule")]


def test_missing_substitutes_spread_over_tasks(spark):
    """Absences without a substitute are not looked up under one and the same key."""
    people = [(f"P{i}", "somebody", None) for i in range(40)]
    absences = [(p[0], None, "2024-01-01", None, dt.datetime(2024, 1, 1)) for p in people] + [
        ("P1", "nobody", "2024-02-01", None, dt.datetime(2024, 2, 1))]
    plans = {}

    class Planned(JobOutputs):
        def write(self, name, df, layout=None):
            plans[name] = _plan(df)
            return super().write(name, df, layout)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        out = Planned(spark, "test_missing_substitutes")
        accepted = {"employees": spark.createDataFrame(people, RAW_SCHEMAS["employees"])}
        rows = loading.accept_table(out, "absences", spark.createDataFrame(absences, RAW_SCHEMAS["absences"]), accepted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.employee_id, r.reason) for r in rows.filter("reason is not null").collect()] == [("P1", "parent")]
    assert accepted["absences"].count() == 40
    assert "hashpartitioning(coalesce(substitute_id" in plans["decided/absences"]
