"""The workforce day by day: where people are missing, and how well reports
described who was on leave.

Both reports are sweeps.  Intervals become changes on their first day and on
the day after their last, changes are summed per day before the running sum,
and so the ordered step holds one row per calendar day at most, however many
people and reports there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksite.functions.dates import open_end, utc_date
from worksite.functions.intervals import clip, merge_intervals
from worksite.operators.feeds import current_absences, parsed_absences
from worksite.operators.staff import qualifications, required_crews


def _changes(intervals: DataFrame, keys: list[str], amounts: dict) -> DataFrame:
    """keys, day and the ``amounts`` that start to count on that day; they
    stop counting on the day after the end, or never when the end is null."""
    starts = intervals.select(*keys, F.col("start").alias("day"), *[a.alias(n) for n, a in amounts.items()])
    stops = intervals.filter(F.col("end").isNotNull()).select(
        *keys, F.date_add("end", 1).alias("day"), *[(-a).alias(n) for n, a in amounts.items()])
    return starts.unionByName(stops)


def _ordered(absences: DataFrame) -> DataFrame:
    """employee_id, start, end of absences that cover at least one day."""
    return absences.filter(F.col("employee_id").isNotNull() & (F.col("start_date") <= open_end("end_date"))).select(
        "employee_id", F.col("start_date").alias("start"), F.col("end_date").alias("end"))


def hiring_needs(professions: DataFrame, requirements: DataFrame, subprojects: DataFrame, employees: DataFrame,
                 absences: DataFrame) -> DataFrame:
    """(profession, year, peak_day, demand, supply, to_hire) for catalogued
    professions and years in which somebody is asked for.

    Demand is the headcount of the subprojects running on a day, supply the
    people who list the profession and are not absent; bookings do not lower
    it.  ``peak_day`` is the first day, among those with demand, on which
    demand exceeds supply by most.  ``absences`` are current absences.
    """
    holders = qualifications(employees)
    away = merge_intervals(_ordered(absences), ["employee_id"], "start", "end").join(holders, "employee_id")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    changes = _changes(required_crews(requirements, subprojects), ["profession"],
                       {"demand": F.col("amount").cast("bigint"), "absent": none}).unionByName(
        _changes(away, ["profession"], {"demand": none, "absent": one}))
    in_order = Window.partitionBy("profession").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (changes.groupBy("profession", "day").agg(F.sum("demand").alias("demand"), F.sum("absent").alias("absent"))
                 .select("profession", F.col("day").alias("lo"), F.date_sub(F.lead("day").over(in_order), 1).alias("hi"),
                         F.sum("demand").over(so_far).alias("demand"), F.sum("absent").over(so_far).alias("absent"))
                 .filter("demand > 0"))
    # demand and absence are constant over a stretch, so its first day in each year stands for it
    days = stretches.withColumn("year", F.explode(F.sequence(F.year("lo"), F.year("hi")))).withColumn(
        "day", F.greatest("lo", F.make_date("year", F.lit(1), F.lit(1))))
    scarcest = F.max(F.struct((F.col("demand") + F.col("absent")).alias("gap"), (-F.unix_date("day")).alias("early"),
                              "day", "demand", "absent")).alias("peak")
    size = holders.groupBy("profession").agg(F.count(F.lit(1)).alias("holders"))
    supply = (F.coalesce("holders", F.lit(0)) - F.col("peak.absent")).alias("supply")
    return (days.groupBy("profession", "year").agg(scarcest)
            .join(professions.select("profession").distinct(), "profession").join(size, "profession", "left")
            .select("profession", "year", F.col("peak.day").alias("peak_day"), F.col("peak.demand").alias("demand"), supply)
            .withColumn("to_hire", F.greatest(F.col("demand") - F.col("supply"), none)))


def known_leave(reports: DataFrame) -> DataFrame:
    """(employee_id, start, end): the days on which somebody was on leave by
    the reports recorded up to the end of that very day (UTC).

    The last report of a day about a leave holds from that day until the day
    before the next one about the same leave.  Reports without a time of
    recording, with invalid dates or without an employee tell nothing.
    """
    told = (parsed_absences(reports).filter(~F.col("bad_dates") & F.col("employee_id").isNotNull()
                                            & F.col("recorded_at").isNotNull())
            .groupBy("employee_id", "start", utc_date("recorded_at").alias("told"))
            .agg(F.max(F.struct("recorded_at", open_end("end").alias("until"))).alias("last")))
    replaced = F.lead("told").over(Window.partitionBy("employee_id", "start").orderBy("told"))
    held = told.select("employee_id", F.greatest("start", "told").alias("start"),
                       F.least("last.until", F.date_sub(replaced, 1)).alias("end"))
    return held.filter(F.col("start") <= F.col("end"))


def leave_as_known_on(reports: DataFrame, span_lo: str, span_hi: str) -> DataFrame:
    """(day, known, actual, unreported, mistaken) for each day of the span:
    people on leave by the reports of that time, by all reports, and those
    found in only one of the two.

    People in both are never matched up: the union of both calendars is
    counted as well, and what it has beyond one calendar is only in the other.
    """
    known = known_leave(reports)
    actual = _ordered(current_absences(reports))
    sources = (known.withColumn("source", F.lit("known")).unionByName(actual.withColumn("source", F.lit("actual")))
               .withColumn("source", F.explode(F.array("source", F.lit("either")))))
    people = merge_intervals(clip(sources, "start", "end", span_lo, span_hi), ["source", "employee_id"], "start", "end")
    counts = {s: F.when(F.col("source") == s, 1).otherwise(0) for s in ("known", "actual", "either")}
    first, last = F.lit(span_lo).cast("date"), F.lit(span_hi).cast("date")
    calendar = reports.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    per_day = _changes(people, [], counts).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return running.select("day", "known", "actual", (F.col("either") - F.col("known")).alias("unreported"),
                          (F.col("either") - F.col("actual")).alias("mistaken"))
