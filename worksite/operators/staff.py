"""Staff availability, absences and staffing reports.

The busy calendar of a person is the union of the dates of the subprojects
they are booked on, their own current absences and the absences they stand
in for.  Availability questions subtract that calendar from the holders of a
profession (see :mod:`worksite.operators.availability`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.functions.dates import parse_date
from worksite.functions.intervals import merge_intervals, overlap_days
from worksite.operators.availability import (free_members, horizon_of,
                                             overlapping_pairs)
from worksite.operators.graph import _cut


def dated_subprojects(subprojects: DataFrame) -> DataFrame:
    """subproject_id, project_id, start, end for subprojects whose start and
    end are both valid dates (an end before the start is kept)."""
    return (subprojects.select("subproject_id", "project_id",
                               parse_date("start_date").alias("start"),
                               parse_date("end_date").alias("end"))
            .filter(F.col("start").isNotNull() & F.col("end").isNotNull()))


def dated_bookings(reservations: DataFrame, subprojects: DataFrame) -> DataFrame:
    """Bookings dated by their subproject, copies included: subproject_id,
    profession, employee_id, start, end."""
    return reservations.select("subproject_id", "profession", "employee_id").join(
        dated_subprojects(subprojects).drop("project_id"), "subproject_id")


def qualifications(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, profession) pairs listed in employees rows;
    texts as stored."""
    return (employees.select("employee_id", F.explode("professions").alias("profession"))
            .filter(F.col("employee_id").isNotNull() & F.col("profession").isNotNull())
            .distinct())


def busy_periods(reservations: DataFrame, subprojects: DataFrame,
                 absences: DataFrame) -> DataFrame:
    """(employee_id, start_date, end_date): booked, absent or standing in;
    a period may come several times.  ``absences`` are current absences
    (dates parsed)."""
    booked = dated_bookings(reservations, subprojects).select(
        "employee_id", F.col("start").alias("start_date"), F.col("end").alias("end_date"))
    away = absences.select(F.explode(F.array("employee_id", "substitute_id")).alias("employee_id"),
                           "start_date", "end_date")
    return booked.unionByName(away).filter(F.col("employee_id").isNotNull())


def busy_intervals(reservations: DataFrame, subprojects: DataFrame,
                   absences: DataFrame) -> DataFrame:
    """Distinct :func:`busy_periods`."""
    return busy_periods(reservations, subprojects, absences).distinct()


def latest_start(subprojects: DataFrame, absences: DataFrame | None = None):
    """A day on or after the start of every booking and of ``absences``, read
    from the dates themselves: no booking is joined for it."""
    dated = [(dated_subprojects(subprojects), "start")]
    return horizon_of(*dated, *([(absences, "start_date")] if absences is not None else []))


def _busy_members(busy: DataFrame) -> DataFrame:
    return busy.select(F.col("employee_id").alias("member"),
                       F.col("start_date").alias("start"), F.col("end_date").alias("end"))


def free_qualified_employees(requirements: DataFrame, subprojects: DataFrame,
                             employees: DataFrame, busy: DataFrame) -> DataFrame:
    """Per requirement key, the holders of the profession free on every day
    of the subproject."""
    req = (requirements.select("subproject_id", "profession").distinct()
           .join(dated_subprojects(subprojects).drop("project_id"), "subproject_id")
           .select("subproject_id", "profession", F.col("profession").alias("grp"),
                   F.col("start").alias("lo"), F.col("end").alias("hi")))
    members = qualifications(employees).select(F.col("profession").alias("grp"),
                                               F.col("employee_id").alias("member"))
    free = free_members(req, members, _busy_members(busy), ["subproject_id", "profession"],
                        with_first=False)
    return free.select("subproject_id", "profession", "n_free")


def absence_impact(absences: DataFrame, reservations: DataFrame,
                   subprojects: DataFrame) -> DataFrame:
    """Roles an absent employee is booked on during the absence."""
    ab = absences.select("employee_id", F.col("start_date").alias("absence_start"),
                         F.col("end_date").alias("absence_end"))
    bk = dated_bookings(reservations, subprojects)
    horizon = latest_start(subprojects, absences)
    pairs = overlapping_pairs(ab, bk, ["employee_id"], "absence_start", "absence_end",
                              "start", "end", horizon)
    return pairs.select("employee_id", "absence_start", "absence_end", "subproject_id",
                        "profession").dropDuplicates(
        ["employee_id", "absence_start", "subproject_id", "profession"])


def substitute_candidates(impact: DataFrame, employees: DataFrame, busy: DataFrame) -> DataFrame:
    """For each impacted role: colleagues holding the profession and free for
    the whole absence (an ongoing absence has no end)."""
    keys = ["employee_id", "absence_start", "profession"]
    req = impact.select(*keys, F.col("profession").alias("grp"),
                        F.col("absence_start").alias("lo"), F.col("absence_end").alias("hi"),
                        F.col("employee_id").alias("absentee")).distinct()
    members = qualifications(employees).select(F.col("profession").alias("grp"),
                                               F.col("employee_id").alias("member"))
    free = free_members(req, members, _busy_members(busy), keys, exclude_col="absentee")
    return impact.select(*keys, "subproject_id").join(free, keys).select(
        "employee_id", "absence_start", "subproject_id", "profession",
        F.col("n_free").alias("n_candidates"), F.col("first_free").alias("first_candidate"))


def currently_on_leave(absences: DataFrame, as_of: str) -> DataFrame:
    day = F.lit(as_of).cast("date")
    return absences.filter((F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") >= day))).select(
        "employee_id", "substitute_id", "start_date", "end_date")


def missing_substitute(absences: DataFrame) -> DataFrame:
    return absences.filter(F.col("substitute_id").isNull()).select(
        "employee_id", "start_date", "end_date")


def average_absence(employees: DataFrame, absences: DataFrame,
                    overall_id: str = "All") -> DataFrame:
    """Mean absence length (end - start days) per employee, 0.0 when never
    absent, plus an overall row averaging absences (null when none)."""
    closed = absences.filter(F.col("end_date").isNotNull()
                             & (F.col("end_date") >= F.col("start_date"))).select(
        "employee_id", F.datediff("end_date", "start_date").alias("len"))
    per = closed.groupBy("employee_id").agg(F.avg("len").alias("avg_days"))
    ids = (employees.select("employee_id").unionByName(closed.select("employee_id"))
           .filter(F.col("employee_id").isNotNull()).distinct())
    rows = ids.join(per, "employee_id", "left").select(
        "employee_id", F.coalesce("avg_days", F.lit(0.0)).cast("double").alias("avg_days"))
    total = closed.agg(F.avg("len").cast("double").alias("avg_days")).select(
        F.lit(overall_id).alias("employee_id"), "avg_days")
    return rows.unionByName(total)


def employee_double_bookings(reservations: DataFrame, subprojects: DataFrame) -> DataFrame:
    bk = (dated_bookings(reservations, subprojects)
          .select("employee_id", "subproject_id", "start", "end").distinct())
    a = bk.select("employee_id", F.col("subproject_id").alias("subproject_a"),
                  F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    b = bk.select("employee_id", F.col("subproject_id").alias("subproject_b"),
                  F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    horizon = latest_start(subprojects)
    pairs = overlapping_pairs(a, b, ["employee_id"], "a_start", "a_end", "b_start", "b_end",
                              horizon)
    return (pairs.filter(F.col("subproject_a") < F.col("subproject_b"))
            .withColumn("overlap_days", overlap_days("a_start", "a_end", "b_start", "b_end"))
            .filter(F.col("overlap_days") >= 1)
            .select("employee_id", "subproject_a", "subproject_b", "overlap_days"))


def substitute_conflicts(absences: DataFrame, busy: DataFrame, horizon=None) -> DataFrame:
    """Named substitutes busy elsewhere during the absence they cover.
    ``horizon`` is a day on or after every start; without it, ``busy`` is read
    once more to find it."""
    ab = absences.filter(F.col("substitute_id").isNotNull()).select(
        "employee_id", "start_date", "end_date", F.col("substitute_id").alias("member"))
    bz = busy.select(F.col("employee_id").alias("member"), F.col("start_date").alias("b_start"),
                     F.col("end_date").alias("b_end"))
    if horizon is None:
        horizon = horizon_of((ab, "start_date"), (bz, "b_start"))
    pairs = overlapping_pairs(ab, bz, ["member"], "start_date", "end_date", "b_start", "b_end",
                              horizon)
    own = (pairs["b_start"] == pairs["start_date"]) & pairs["b_end"].eqNullSafe(pairs["end_date"])
    counted = (pairs.filter(~own).groupBy("employee_id", "start_date", "member")
               .agg(F.count_distinct("b_start", F.coalesce("b_end", F.lit("9999-12-31")
                                                          .cast("date"))).alias("n_conflicts")))
    return counted.select("employee_id", "start_date", F.col("member").alias("substitute_id"),
                          "n_conflicts",
                          (F.col("member") == F.col("employee_id")).alias("self_substitute"))


def merged_busy_calendar(busy: DataFrame) -> DataFrame:
    """Maximal busy periods per employee; intervals ending before they start
    cover no day and are left out."""
    days = busy.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    return merge_intervals(days, ["employee_id"], "start_date", "end_date")


def free_gaps(entities: DataFrame, merged: DataFrame, key: str, span_lo: str, span_hi: str,
              min_days: int) -> DataFrame:
    """Free runs of at least ``min_days`` inside [span_lo, span_hi] for every
    ``key`` of ``entities``, given their merged busy periods (key,
    start_date, end_date; null end = ongoing).

    For each period the gap after it runs to the next period's start (a
    lead over the key's merged, calendar-bounded periods); the gap before
    the first period starts at span_lo; a key with no period is free for
    the whole span.
    """
    from pyspark.sql import Window
    lo, hi = F.lit(span_lo).cast("date"), F.lit(span_hi).cast("date")
    ids = entities.select(key).filter(F.col(key).isNotNull()).distinct()
    p = merged.filter((F.col("start_date") <= hi)
                      & (F.col("end_date").isNull() | (F.col("end_date") >= lo))).join(
        ids, key, "left_semi")
    w = Window.partitionBy(key).orderBy("start_date")
    after = (p.withColumn("next_start", F.lead("start_date").over(w))
             .withColumn("is_first", F.row_number().over(w) == 1))
    gaps_after = after.filter(F.col("end_date").isNotNull()).select(
        key, F.greatest(F.date_add("end_date", 1), lo).alias("gap_start"),
        F.least(F.coalesce(F.date_sub("next_start", 1), hi), hi).alias("gap_end"))
    gaps_before = after.filter("is_first").select(
        key, lo.alias("gap_start"), F.date_sub("start_date", 1).alias("gap_end"))
    idle = ids.join(p.select(key).distinct(), key, "left_anti").select(
        key, lo.alias("gap_start"), hi.alias("gap_end"))
    gaps = gaps_after.unionByName(gaps_before).unionByName(idle)
    return (gaps.withColumn("days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint"))
            .filter(F.col("days") >= min_days)
            .select(key, "gap_start", "gap_end", "days"))


def employee_free_gaps(employees: DataFrame, merged: DataFrame, span_lo: str, span_hi: str,
                       min_days: int) -> DataFrame:
    """Free runs of at least ``min_days`` per employee inside the span."""
    return free_gaps(employees, merged, "employee_id", span_lo, span_hi, min_days)


def _year_days(intervals: DataFrame, keys: list[str], name: str, lo: str, hi: str) -> DataFrame:
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    c = (intervals.withColumn("start", F.greatest("start", lo_d))
         .withColumn("end", F.least("end", hi_d)).filter(F.col("end") >= F.col("start")))
    y = c.withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    y_lo = F.make_date("year", F.lit(1), F.lit(1))
    y_hi = F.make_date("year", F.lit(12), F.lit(31))
    return (y.select(*keys, "year", (F.datediff(F.least("end", y_hi), F.greatest("start", y_lo))
                                     + 1).alias("d"))
            .groupBy(*keys, "year").agg(F.sum("d").cast("bigint").alias(name)))


def employee_booked_days(reservations: DataFrame, subprojects: DataFrame, absences: DataFrame,
                         open_until: str, year_lo: int, year_hi: int) -> DataFrame:
    until = F.lit(open_until).cast("date")
    booked = (dated_bookings(reservations, subprojects).filter(F.col("end") >= F.col("start"))
              .select("employee_id", "start", "end"))
    absent = (absences.select("employee_id", F.col("start_date").alias("start"),
                              F.coalesce("end_date", F.greatest(until, F.col("start_date")))
                              .alias("end"))
              .filter(F.col("end") >= F.col("start")))
    # both calendars are read three times below
    mb = _cut(merge_intervals(booked, ["employee_id"], "start", "end"))
    ma = _cut(merge_intervals(absent, ["employee_id"], "start", "end"))
    a = mb.select("employee_id", F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    b = ma.select("employee_id", F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    horizon = horizon_of((a, "b_start"), (b, "a_start"))
    both = overlapping_pairs(a, b, ["employee_id"], "b_start", "b_end", "a_start", "a_end",
                             horizon).select(
        "employee_id", F.greatest("b_start", "a_start").alias("start"),
        F.least("b_end", "a_end").alias("end"))
    lo, hi = f"{year_lo}-01-01", f"{year_hi}-12-31"
    keys = ["employee_id"]
    yb = _year_days(mb, keys, "booked_days", lo, hi)
    ya = _year_days(ma, keys, "absent_days", lo, hi)
    yboth = _year_days(both, keys, "both_days", lo, hi)
    out = yb.join(ya, ["employee_id", "year"], "full").join(yboth, ["employee_id", "year"], "left")
    return out.select("employee_id", F.col("year").cast("int").alias("year"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("booked_days", "absent_days", "both_days")]).filter(
        (F.col("booked_days") + F.col("absent_days")) > 0)


def _segments(events: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running sum of +/- change events per key, as constant segments
    [day, next_day - 1].  Events are first summed per (key, day), so the
    ordered window sees at most one row per key and calendar day."""
    from pyspark.sql import Window
    per_day = events.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys).orderBy("day")
    return (per_day.withColumn(value, F.sum("delta").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("seg_end", F.date_sub(F.lead("day").over(w), 1))
            .filter((F.col(value) != 0) & F.col("seg_end").isNotNull())
            .select(*keys, F.col("day").alias("seg_start"), "seg_end", value))


def _interval_events(df: DataFrame, keys: list[str], amount) -> DataFrame:
    start = df.select(*keys, F.col("start").alias("day"), amount.alias("delta"))
    stop = df.select(*keys, F.date_add("end", 1).alias("day"), (-amount).alias("delta"))
    return start.unionByName(stop)


def required_crews(requirements: DataFrame, subprojects: DataFrame) -> DataFrame:
    """subproject_id, profession, amount, start, end: the headcount each
    subproject with valid, ordered dates asks for."""
    sub = dated_subprojects(subprojects).filter(F.col("end") >= F.col("start")).drop("project_id")
    # dealt by subproject first: keys hardly repeat, and a task that reads many rows would hold a key for each;
    # with their number given, parts are not put together again
    parts = int(requirements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = requirements.filter(F.col("required_amount") > 0).select(
        "subproject_id", "profession", "required_amount").repartition(parts, "subproject_id")
    return (asked.groupBy("subproject_id", "profession").agg(F.max("required_amount").alias("amount"))
            .join(sub, "subproject_id"))


def daily_profession_demand(requirements: DataFrame, reservations: DataFrame,
                            subprojects: DataFrame) -> DataFrame:
    """Per profession and day: headcount asked for by running subprojects and
    distinct people booked in that profession on running subprojects.

    Computed as a sweep: +amount on the first day, -amount after the last,
    summed per (profession, day) before an ordered running sum, so the cost
    follows the calendar, not the number of requirement-days.
    """
    need = required_crews(requirements, subprojects)
    demand = _segments(_interval_events(need, ["profession"], F.col("amount")),
                       ["profession"], "demand")
    bk = dated_bookings(reservations, subprojects).filter(F.col("end") >= F.col("start"))
    merged = merge_intervals(bk.select("profession", "employee_id", "start", "end"),
                             ["profession", "employee_id"], "start", "end")
    booked = _segments(_interval_events(merged, ["profession"], F.lit(1)),
                       ["profession"], "booked")
    d_days = demand.filter(F.col("demand") > 0).select(
        "profession", F.explode(F.sequence("seg_start", "seg_end")).alias("day"), "demand")
    b_days = booked.select("profession", F.explode(F.sequence("seg_start", "seg_end"))
                           .alias("day"), "booked")
    return d_days.join(b_days, ["profession", "day"], "left").select(
        "profession", "day", F.col("demand").cast("bigint").alias("demand"),
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"))


def approx_busy_employees_per_month(busy: DataFrame, open_until: str, month_lo: str,
                                    month_hi: str, rsd: float = 0.02) -> DataFrame:
    until = F.lit(open_until).cast("date")
    lo, hi = F.lit(month_lo).cast("date"), F.lit(month_hi).cast("date")
    iv = busy.select("employee_id", F.col("start_date").alias("s"),
                     F.coalesce("end_date", until).alias("e"))
    iv = iv.filter((F.greatest("s", "e") >= lo) & (F.least("s", "e") <= F.last_day(hi)))
    months = iv.withColumn("month", F.explode(F.sequence(
        F.greatest(F.trunc(F.least("s", "e"), "month"), lo),
        F.least(F.trunc(F.greatest("s", "e"), "month"), hi), F.expr("INTERVAL 1 MONTH"))))
    hit = months.filter((F.col("s") <= F.last_day("month")) & (F.col("e") >= F.col("month")))
    return hit.groupBy("month").agg(
        F.approx_count_distinct("employee_id", rsd).cast("bigint").alias("n_busy_approx"))


def absence_length_quantiles(absences: DataFrame, accuracy: int = 10000) -> DataFrame:
    closed = absences.filter(F.col("end_date").isNotNull()
                             & (F.col("end_date") >= F.col("start_date"))).select(
        F.year("start_date").alias("year"),
        F.datediff("end_date", "start_date").cast("bigint").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return closed.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.col("year").cast("int").alias("year"), "n", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"))


def staffing_shortfall(requirements: DataFrame, reservations: DataFrame) -> DataFrame:
    req = (requirements.filter(F.col("required_amount") > 0)
           .groupBy("subproject_id", "profession").agg(F.max("required_amount").alias("required")))
    booked = (reservations.select("subproject_id", "profession", "employee_id")
              .filter(F.col("employee_id").isNotNull()).distinct()
              .groupBy("subproject_id", "profession").agg(F.count(F.lit(1)).alias("booked")))
    out = req.join(booked, ["subproject_id", "profession"], "left").withColumn(
        "booked", F.coalesce("booked", F.lit(0)))
    return out.select("subproject_id", "profession", F.col("required").cast("bigint"),
                      F.col("booked").cast("bigint"),
                      F.greatest(F.col("required") - F.col("booked"), F.lit(0)).cast("bigint")
                      .alias("shortfall"),
                      F.greatest(F.col("booked") - F.col("required"), F.lit(0)).cast("bigint")
                      .alias("surplus"))


def employees_per_profession(employees: DataFrame) -> DataFrame:
    return (qualifications(employees).groupBy("profession")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("profession"))


def profession_balance(professions: DataFrame, employees: DataFrame, requirements: DataFrame,
                       reservations: DataFrame) -> DataFrame:
    holders = qualifications(employees).groupBy("profession").agg(
        F.count(F.lit(1)).alias("n_holders"))
    req = (requirements.filter(F.col("subproject_id").isNotNull())
           .groupBy("subproject_id", "profession")
           .agg(F.max(F.when(F.col("required_amount") > 0, F.col("required_amount"))).alias("amt"))
           .groupBy("profession").agg(F.count(F.lit(1)).alias("n_requirements"),
                                      F.coalesce(F.sum("amt"), F.lit(0)).alias("total_required")))
    bookings = (reservations.select("subproject_id", "profession", "employee_id").distinct()
                .groupBy("profession").agg(F.count(F.lit(1)).alias("n_bookings")))
    out = (professions.select("profession").join(holders, "profession", "left")
           .join(req, "profession", "left").join(bookings, "profession", "left"))
    return out.select("profession", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                      ("n_holders", "n_requirements", "total_required",
                                       "n_bookings")])
