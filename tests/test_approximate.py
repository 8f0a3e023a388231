"""Approximate reports stay inside their error bounds."""

from pyspark.sql import functions as F

from worksite.operators.feeds import current_absences
from worksite.plans import staff
from worksite.sources.tables import RawTables


def _within(pairs):
    ratios = [abs(a - e) / e for a, e in pairs if e]
    assert all(r <= 0.30 for r in ratios)
    assert sum(r <= 0.10 for r in ratios) >= 0.95 * len(ratios)


def test_staff_per_project(spark, data_root):
    d = f"{data_root}/sf0.01"
    t = RawTables(spark, d)
    exact = {r.project_id: r.n for r in (
        t.employee_reservations.join(t.subprojects.select("subproject_id", "project_id"),
                                     "subproject_id")
        .join(t.projects.select("project_id"), "project_id")
        .groupBy("project_id").agg(F.count_distinct("employee_id").alias("n")).collect())}
    approx = {r.project_id: r.n_staff_approx
              for r in staff.approx_staff_per_project(spark, d).collect()}
    assert set(approx) == set(exact)
    _within([(approx[k], exact[k]) for k in exact])


def test_busy_employees_per_month(spark, data_root):
    d = f"{data_root}/sf0.01"
    busy = staff.employee_busy_intervals(spark, d)
    months = busy.withColumn("e", F.coalesce("end_date", F.lit("2026-12-31").cast("date"))) \
        .withColumn("month", F.explode(F.sequence(F.trunc(F.least("start_date", "e"), "month"),
                                                  F.trunc(F.greatest("start_date", "e"), "month"),
                                                  F.expr("INTERVAL 1 MONTH")))) \
        .filter((F.col("start_date") <= F.last_day("month")) & (F.col("e") >= F.col("month"))
                & (F.col("month") >= F.lit("2019-01-01").cast("date"))
                & (F.col("month") <= F.lit("2026-12-01").cast("date")))
    exact = {r.month: r.n for r in months.groupBy("month").agg(
        F.count_distinct("employee_id").alias("n")).collect()}
    approx = {r.month: r.n_busy_approx
              for r in staff.approx_busy_employees_per_month(spark, d).collect()}
    assert set(approx) == set(exact)
    _within([(approx[k], exact[k]) for k in exact])


def test_absence_length_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    cur = current_absences(RawTables(spark, d).absences)
    lengths = {}
    for r in cur.filter(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
                        ).collect():
        lengths.setdefault(r.start_date.year, []).append((r.end_date - r.start_date).days)
    for r in staff.absence_length_quantiles(spark, d).collect():
        xs = lengths[r.year]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n
