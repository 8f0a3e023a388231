"""Staff jobs: busy calendars, availability, absences and staffing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.operators import staff as S
from worksite.operators import workforce
from worksite.operators.feeds import current_absences
from worksite.operators.graph import _cut
from worksite.sources.tables import RawTables

DEFAULT_AS_OF = "2024-06-15"
# Planning span used by calendar reports; ongoing periods run to its end.
SPAN_LO, SPAN_HI = "2019-01-01", "2026-12-31"
MIN_GAP_DAYS = 14


def _busy(t: RawTables) -> DataFrame:
    return S.busy_intervals(t.employee_reservations, t.subprojects,
                            current_absences(t.absences))


def _busy_periods(t: RawTables) -> DataFrame:
    return S.busy_periods(t.employee_reservations, t.subprojects, current_absences(t.absences))


def employee_busy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's booked, absent and standing-in periods."""
    return _busy(RawTables(spark, data_dir))


def merged_busy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy intervals merged into maximal continuous periods."""
    return S.merged_busy_calendar(_busy_periods(RawTables(spark, data_dir)))


def employee_free_gaps(spark: SparkSession, data_dir: str, span_lo: str = SPAN_LO,
                       span_hi: str = SPAN_HI, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Free stretches of at least ``min_days`` per employee inside the span."""
    t = RawTables(spark, data_dir)
    return S.employee_free_gaps(t.employees, S.merged_busy_calendar(_busy_periods(t)), span_lo,
                                span_hi, min_days)


def free_qualified_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staffing requirement, qualified people free for the whole subproject."""
    t = RawTables(spark, data_dir)
    busy = _busy_periods(t)
    return S.free_qualified_employees(t.profession_requirements, t.subprojects, t.employees, busy)


def absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles each current absence leaves empty."""
    t = RawTables(spark, data_dir)
    imp = S.absence_impact(current_absences(t.absences), t.employee_reservations, t.subprojects)
    return imp.select("employee_id", "absence_start", "subproject_id", "profession")


def substitute_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free colleagues holding each role an absence leaves empty."""
    t = RawTables(spark, data_dir)
    absences = current_absences(t.absences).cache()
    busy = S.busy_periods(t.employee_reservations, t.subprojects, absences)
    imp = _cut(S.absence_impact(absences, t.employee_reservations, t.subprojects))
    return S.substitute_candidates(imp, t.employees, busy)


def currently_on_leave(spark: SparkSession, data_dir: str,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Absences covering ``as_of``, open-ended ones included."""
    return S.currently_on_leave(current_absences(RawTables(spark, data_dir).absences), as_of)


def missing_substitute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current absences, past or present, without a substitute."""
    return S.missing_substitute(current_absences(RawTables(spark, data_dir).absences))


def average_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absence length per employee plus the overall mean ('All')."""
    t = RawTables(spark, data_dir)
    return S.average_absence(t.employees, current_absences(t.absences))


def employee_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """People booked on two subprojects whose dates overlap."""
    t = RawTables(spark, data_dir)
    return S.employee_double_bookings(t.employee_reservations, t.subprojects)


def substitute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named substitutes who are busy elsewhere during the absence they cover."""
    t = RawTables(spark, data_dir)
    absences = current_absences(t.absences).cache()
    busy = S.busy_periods(t.employee_reservations, t.subprojects, absences)
    return S.substitute_conflicts(absences, busy, S.latest_start(t.subprojects, absences))


def employee_booked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and year: booked days, absent days and days both."""
    t = RawTables(spark, data_dir)
    return S.employee_booked_days(t.employee_reservations, t.subprojects,
                                  current_absences(t.absences), SPAN_HI, 2018, 2028)


def daily_profession_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily headcount asked for and booked per profession."""
    t = RawTables(spark, data_dir)
    return S.daily_profession_demand(t.profession_requirements, t.employee_reservations,
                                     t.subprojects)


def approx_busy_employees_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct busy employees per month of the planning span."""
    return S.approx_busy_employees_per_month(_busy(RawTables(spark, data_dir)), SPAN_HI,
                                             SPAN_LO, "2026-12-01")


def approx_staff_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people booked per project (HyperLogLog++)."""
    t = RawTables(spark, data_dir)
    sub = t.subprojects.select("subproject_id", "project_id").join(
        t.projects.select("project_id").distinct(), "project_id")
    # dealt by project first: a sketch takes some kilobytes, and one task would hold one for nearly every project
    booked = t.employee_reservations.select("subproject_id", "employee_id").join(
        sub, "subproject_id").select("project_id", "employee_id").repartition("project_id")
    return booked.groupBy("project_id").agg(
        F.approx_count_distinct("employee_id", 0.02).cast("bigint").alias("n_staff_approx"))


def absence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absence length per start year."""
    return S.absence_length_quantiles(current_absences(RawTables(spark, data_dir).absences))


def staffing_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount asked for against distinct people booked, per requirement."""
    t = RawTables(spark, data_dir)
    return S.staffing_shortfall(t.profession_requirements, t.employee_reservations)


def employees_per_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per profession text, sorted by profession."""
    return S.employees_per_profession(RawTables(spark, data_dir).employees)


def profession_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders against requirements and bookings per catalogued profession."""
    t = RawTables(spark, data_dir)
    return S.profession_balance(t.professions, t.employees, t.profession_requirements,
                                t.employee_reservations)


def hiring_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profession and year, the day on which people are scarcest and how many are missing then."""
    t = RawTables(spark, data_dir)
    return workforce.hiring_needs(t.professions, t.profession_requirements, t.subprojects, t.employees,
                                  current_absences(t.absences))


def leave_as_known_on(spark: SparkSession, data_dir: str, span_lo: str = SPAN_LO,
                      span_hi: str = SPAN_HI) -> DataFrame:
    """Per day, people on leave as reported by that day against people on leave as known now."""
    return workforce.leave_as_known_on(RawTables(spark, data_dir).absences, span_lo, span_hi)
