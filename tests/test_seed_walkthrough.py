"""Planning questions about the made-up builder, with answers worked out by hand."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.seed import SEED, T0, write_seed
from worksite.plans import changes, integrity, machines, reports, schedule, staff


@pytest.fixture(scope="module")
def seed(spark):
    return write_seed(spark)


def stored(spark, job, table):
    """What the latest run of a job stored."""
    root = spark.conf.get("spark.checkpoint.dir")
    return spark.read.parquet(max(glob.glob(f"{root}/worksite/{job}/*/{table}"), key=os.path.getmtime))


@pytest.mark.parametrize("window, items", [
    (("2023-04-10", "2023-04-12"), {81, 82, 83, 91}),      # 71 lifts the deck, 72 is broken
    (("2023-03-03", "2023-03-03"), {71, 72, 81, 91}),  # last day of two welding sets
    (("2023-03-04", "2023-03-05"), {71, 72, 81, 82, 83, 91}),
    (("2030-01-01", "2030-01-31"), {71, 72, 81, 82, 83}),  # 91 never came back
])
def test_free_machines(spark, seed, window, items):
    assert {r.item_id for r in machines.free_machines(spark, seed, *window).collect()} == items


def test_the_paver_breaks_down_during_its_job(spark, seed):
    hit = machines.outage_impact(spark, seed).collect()
    assert [(r.item_id, r.requirement_id, r.subproject_id) for r in hit] == [(91, 903, 601)]
    other = machines.replacement_machines(spark, seed).filter("item_id = 91").collect()
    assert [(r.n_candidates, r.first_candidate) for r in other] == [(0, None)]


def test_work_that_starts_too_early(spark, seed):
    late = {(r.dependant_id, r.n) for r in schedule.dependency_violations(spark, seed).collect()}
    assert late == {(402, 1), (403, 1)}
    moved = {(r.subproject_id, str(r.new_start), str(r.new_end))
             for r in schedule.shift_after_dependencies(spark, seed).collect()}
    assert moved == {(402, "2023-03-10", "2023-05-02"), (403, "2023-04-28", "2023-05-16")}


def test_counts(spark, seed):
    assert {(r.project_id, r.n) for r in reports.subprojects_per_project(spark, seed).collect()} == {
        (40, 3), (50, 2), (60, 1)}
    assert [(r.profession, r.n) for r in staff.employees_per_profession(spark, seed).collect()] == [
        ("crane operator", 1), ("glazier", 2), ("mason", 2), ("welder", 2)]


def test_leave(spark, seed):
    def away(day):
        return {r.employee_id for r in staff.currently_on_leave(spark, seed, day).collect()}
    assert (away("2023-04-30"), away("2023-06-20"), away("2023-08-11")) == (set(), {"P12", "P14"}, {"P11", "P14"})
    assert {r.employee_id for r in staff.missing_substitute(spark, seed).collect()} == {"P11", "P14"}
    days = {r.employee_id: r.avg_days for r in staff.average_absence(spark, seed).collect()}
    assert days == {"P10": 0.0, "P11": 4.0, "P12": 11.0, "P13": 0.0, "P14": 0.0, "P15": 0.0, "All": 7.5}


def test_who_is_free(spark, seed):
    free = {(r.subproject_id, r.profession): r.n_free
            for r in staff.free_qualified_employees(spark, seed).collect()}
    assert free[(601, "mason")] == 1  # Udo; Vik is on open leave
    assert free.get((502, "glazier"), 0) == 0  # Tamm is booked, Udo stands in for Tamm
    ill = write_seed(spark, {"absences": SEED["absences"] + [("P11", None, "2023-04-10", "2023-04-14", T0)]})
    found = staff.substitute_candidates(spark, ill).filter("employee_id = 'P11'").collect()
    assert [(r.n_candidates, r.first_candidate) for r in found] == [(1, "P10")]


def test_invalid_dates_are_rejected_whole(spark):
    odd = write_seed(spark, {"machine_outages": SEED["machine_outages"] + [(81, "2023-05-02", "2023-02-30", T0)]})
    integrity.normalize_dates(spark, odd)
    typed = stored(spark, "normalize_dates", "typed/machine_outages").collect()
    assert {(r.item_id, str(r.end_date)) for r in typed} == {(72, "2023-04-14"), (91, "None")}
    assert [r.item_id for r in stored(spark, "normalize_dates", "rejected_rows/machine_outages").collect()] == [81]


def test_intervals_outside_the_reported_months(spark):
    far = write_seed(spark, {"absences": [("P10", None, "2018-11-05", "2018-11-09", T0),
                                          ("P11", None, "2027-02-01", "2027-02-05", T0),
                                          ("P15", None, "2024-05-30", "2024-06-02", T0)],
                             "employee_reservations": []})
    got = {str(r.month)[:7]: r.n_busy_approx for r in staff.approx_busy_employees_per_month(spark, far).collect()}
    assert got == {"2024-05": 1, "2024-06": 1}


def test_inserting_into_a_table_with_rows(spark, seed):
    held = spark.createDataFrame([(401, "welder", 1)], "subproject_id long, profession string, required_amount long")
    batch = spark.createDataFrame([(1, 401, "welder", 5), (2, 403, "welder", 1), (3, 999, "welder", 1)],
                                  "seq long, subproject_id long, profession string, required_amount long")
    told = {r.seq: r.reason for r in changes.append_rows(spark, seed, batch, held).collect()}
    assert told == {1: "key", 2: None, 3: "parent"}
    now = {tuple(r) for r in stored(spark, "append_rows", "profession_requirements").collect()}
    assert now == {(401, "welder", 1), (403, "welder", 1)}

    held = spark.createDataFrame([(401, "welder", "P10")], "subproject_id long, profession string, employee_id string")
    batch = spark.createDataFrame([(401, "welder", "P10"), (403, "welder", "P11"), (403, "welder", "P14")], held.schema)
    told = {r.employee_id: r.reason for r in changes.reserve_employees(spark, seed, batch, held).collect()}
    assert told == {"P10": "key", "P11": None, "P14": "qualification"}
    assert stored(spark, "reserve_employees", "employee_reservations").count() == 2


def test_patching_any_table(spark):
    table = spark.createDataFrame([("P1", "welder", 3), ("P2", "welder", 5), ("P3", "painter", 4), ("P4", None, 1)],
                                  "employee_id string, profession string, level int")
    patches = spark.createDataFrame([(2, "welder", 9, "joiner"), (1, "welder", 6, "fitter"), (1, "painter", 2, "x"),
                                     (1, "mason", 7, "y")],
                                    "seq int, profession string, new_level long, new_profession string")
    done = changes.update_rows(spark, "staff", table, ["profession"], patches, F.col("new_level") > F.col("level"))
    assert {(r.employee_id, r.status) for r in done.collect()} == {("P1", "changed"), ("P2", "changed"), ("P3", "rejected")}
    now = stored(spark, "update_rows", "staff")
    assert now.schema == table.schema
    assert {tuple(r) for r in now.collect()} == {("P1", "fitter", 6), ("P2", "fitter", 6), ("P3", "painter", 4),
                                                 ("P4", None, 1)}
    assert [r.new_level for r in stored(spark, "update_rows", "conflicting_patches").collect()] == [9]
