"""Machine availability, outages and machine reports.

Inputs are raw tables (or current outages from :mod:`worksite.operators.feeds`).
A reservation is dated by its requirement; requirements with an invalid date
block nothing.  Interval joins go through
:func:`worksite.operators.availability.overlapping_pairs`, which bins by month
so a machine booked very often is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksite.functions.dates import days_between, parse_date
from worksite.functions.intervals import explode_months, merge_intervals, overlap_days
from worksite.operators.availability import (free_members, horizon_of,
                                             overlapping_pairs)


def dated_requirements(requirements: DataFrame) -> DataFrame:
    """Requirements whose start and end are both valid dates."""
    return (requirements.select("requirement_id", "subproject_id", "model",
                                "required_amount",
                                parse_date("start_date").alias("start"),
                                parse_date("end_date").alias("end"))
            .filter(F.col("start").isNotNull() & F.col("end").isNotNull()))


def reservation_intervals(reservations: DataFrame, requirements: DataFrame) -> DataFrame:
    """Distinct reservations dated by a requirement with valid dates:
    item_id, requirement_id, subproject_id, model (requested), start, end."""
    res = reservations.select("item_id", "requirement_id").dropDuplicates()
    return res.join(dated_requirements(requirements).drop("required_amount"),
                    "requirement_id")


def item_kinds(items: DataFrame, models: DataFrame) -> DataFrame:
    """item_id, model, description for items whose model is catalogued."""
    return items.select("item_id", "model").join(
        models.select("model", "description"), "model")


def free_machines(items: DataFrame, reservations: DataFrame, requirements: DataFrame,
                  outages: DataFrame, lo: str, hi: str) -> DataFrame:
    """Items with no reservation and no current outage overlapping [lo, hi].

    ``outages`` are current outages (start_date, end_date as dates).  An
    outage blocks only its own item; copies of a reservation do not matter.
    """
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    res = reservation_intervals(reservations, requirements)
    by_res = res.filter((F.col("start") <= hi_d) & (F.col("end") >= lo_d)).select("item_id")
    by_out = outages.filter((F.col("start_date") <= hi_d)
                            & (F.col("end_date").isNull() | (F.col("end_date") >= lo_d))
                            ).select("item_id")
    # distinct first: map-side aggregation collapses a much-booked item to
    # one row before the anti-join shuffles on item_id
    blocked = by_res.unionByName(by_out).distinct()
    return items.select("item_id", "model").join(blocked, "item_id", "left_anti")


def free_machines_in_windows(requests: DataFrame, items: DataFrame, reservations: DataFrame,
                             requirements: DataFrame, outages: DataFrame) -> DataFrame:
    """(request_id, item_id, model) of all items free on every day of each of
    ``requests(request_id, lo date, hi date)``; free is as in
    :func:`free_machines`.  A request without dates, or with hi before lo,
    gets no row.

    An item is free when one of its idle stretches holds the window.  Windows
    and stretches meet by the month of lo, so blocked items are never listed.
    """
    requests = requests.filter("lo <= hi").select("request_id", "lo", "hi")
    span = requests.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if span["lo"] is None:
        return requests.join(items.select("item_id", "model"), F.lit(False)).select("request_id", "item_id", "model")
    idle = machine_idle_windows(items.select("item_id").distinct(), reservations, requirements, outages,
                                str(span["lo"]), str(span["hi"]), 1)
    month = explode_months("gap_start", "gap_end").alias("month")
    free = (requests.withColumn("month", F.trunc("lo", "month"))
            .join(idle.select("item_id", "gap_start", "gap_end", month), "month")
            .filter("gap_start <= lo and gap_end >= hi"))
    # an interval written end before start is no busy stretch, but blocks windows that hold both its days
    odd = machine_busy(reservations, requirements, outages).filter(F.col("end") < F.col("start")).select(
        F.col("member").alias("odd_item"), "start", "end")
    blocked = (F.col("item_id") == F.col("odd_item")) & (F.col("start") <= F.col("hi")) & (F.col("end") >= F.col("lo"))
    return (free.join(odd, blocked, "left_anti").join(items.select("item_id", "model"), "item_id")
            .select("request_id", "item_id", "model"))


def free_machines_per_requirement(requirements: DataFrame, items: DataFrame, reservations: DataFrame,
                                  outages: DataFrame) -> DataFrame:
    """(requirement_id, n_items, n_free) for requirements with valid, ordered
    dates: items of exactly the requirement's model, and those of them free
    from its start to its end.  An item reserved for the requirement itself
    is busy; a model without items gives zeros."""
    windows = (dated_requirements(requirements).filter(F.col("end") >= F.col("start"))
               .select("requirement_id", F.col("model").alias("grp"), F.col("start").alias("lo"),
                       F.col("end").alias("hi")).distinct())
    members = items.select(F.col("model").alias("grp"), F.col("item_id").alias("member")).distinct()
    free = free_members(windows, members, machine_busy(reservations, requirements, outages),
                        ["requirement_id"], with_first=False)
    sizes = members.filter("member is not null").groupBy("grp").agg(F.count(F.lit(1)).alias("n_items"))
    return (windows.join(sizes, "grp", "left").join(free, "requirement_id")
            .select("requirement_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"), "n_free"))


def outage_impact(outages: DataFrame, reservations: DataFrame,
                  requirements: DataFrame) -> DataFrame:
    """(item_id, outage_start, requirement_id, subproject_id) for every
    distinct reservation of an outaged item whose requirement overlaps the
    outage; an ongoing outage overlaps everything from its start."""
    res = reservation_intervals(reservations, requirements)
    out = outages.select("item_id", F.col("start_date").alias("outage_start"),
                         F.col("end_date").alias("outage_end"))
    horizon = horizon_of((out, "outage_start"), (res, "start"))
    pairs = overlapping_pairs(out, res, ["item_id"], "outage_start", "outage_end",
                              "start", "end", horizon)
    return pairs.select("item_id", "outage_start", "requirement_id", "subproject_id",
                        "outage_end", "start", "end").dropDuplicates(
        ["item_id", "outage_start", "requirement_id"])


def machine_busy(reservations: DataFrame, requirements: DataFrame,
                 outages: DataFrame) -> DataFrame:
    """Busy intervals of items: reservations by requirement dates and current
    outages.  Columns member, start, end."""
    res = reservation_intervals(reservations, requirements).select(
        F.col("item_id").alias("member"), "start", "end")
    out = outages.select(F.col("item_id").alias("member"),
                         F.col("start_date").alias("start"), F.col("end_date").alias("end"))
    return res.unionByName(out)


def replacement_machines(impact: DataFrame, items: DataFrame, models: DataFrame,
                         reservations: DataFrame, requirements: DataFrame,
                         outages: DataFrame) -> DataFrame:
    """For each impacted reservation, free items of the same kind over the
    clash (the overlap of outage and requirement dates)."""
    kinds = item_kinds(items, models).filter(F.col("description").isNotNull())
    req = (impact.withColumn("window_start", F.greatest("outage_start", "start"))
           .withColumn("window_end", F.least(F.coalesce("outage_end", "end"), F.col("end")))
           .join(kinds.select("item_id", F.col("description").alias("grp")), "item_id", "left")
           .withColumn("lo", F.col("window_start")).withColumn("hi", F.col("window_end"))
           .withColumn("self", F.col("item_id")))
    members = kinds.select(F.col("description").alias("grp"), F.col("item_id").alias("member"))
    keys = ["item_id", "outage_start", "requirement_id"]
    free = free_members(req, members, machine_busy(reservations, requirements, outages),
                        keys, exclude_col="self")
    return (req.select(*keys, "window_start", "window_end").join(free, keys)
            .select(*keys, "window_start", "window_end",
                    F.col("n_free").alias("n_candidates"),
                    F.col("first_free").alias("first_candidate")))


def machine_reservation_count(subprojects: DataFrame, reservations: DataFrame,
                              requirements: DataFrame) -> DataFrame:
    res = reservations.select("item_id", "requirement_id").dropDuplicates()
    per_sub = (res.join(requirements.select("requirement_id", "subproject_id"), "requirement_id")
               .groupBy("subproject_id").agg(F.count(F.lit(1)).alias("n")))
    return (subprojects.select("subproject_id").distinct().join(per_sub, "subproject_id", "left")
            .select("subproject_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def machine_conflicts(requests: DataFrame, reservations: DataFrame,
                      requirements: DataFrame) -> DataFrame:
    """Requests (item_id, requirement_id, lo, hi) -> other subprojects whose
    reservation of the same item overlaps the proposed window.  The asking
    requirement never matches itself."""
    res = reservation_intervals(reservations, requirements).select(
        "item_id", F.col("requirement_id").alias("other_requirement"),
        "subproject_id", "start", "end")
    req = requests.select("item_id", "requirement_id", "lo", "hi")
    horizon = horizon_of((req, "lo"), (res, "start"))
    pairs = overlapping_pairs(req, res, ["item_id"], "lo", "hi", "start", "end", horizon)
    return (pairs.filter(F.col("other_requirement") != F.col("requirement_id"))
            .select("item_id", "requirement_id", "subproject_id").dropDuplicates())


def model_exists(items: DataFrame, requirements: DataFrame, models: DataFrame) -> DataFrame:
    used = (items.select("model").unionByName(requirements.select("model"))
            .filter(F.col("model").isNotNull()).distinct())
    cat = models.select("model", F.lit(1).cast("bigint").alias("n")).dropDuplicates(["model"])
    return used.join(cat, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def machines_per_model(items: DataFrame) -> DataFrame:
    return (items.filter(F.col("model").isNotNull()).select("model", "item_id").distinct()
            .groupBy("model").agg(F.count(F.lit(1)).alias("n")))


def free_machines_by_kind(items: DataFrame, models: DataFrame, free: DataFrame) -> DataFrame:
    kinds = item_kinds(items, models).filter(F.col("description").isNotNull()).select(
        "item_id", "description").distinct()
    flagged = kinds.join(free.select("item_id").distinct().withColumn("is_free", F.lit(1)),
                         "item_id", "left")
    return flagged.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("is_free").alias("n_free"))


def machines_out_of_use(outages: DataFrame, items: DataFrame, as_of: str) -> DataFrame:
    day = F.lit(as_of).cast("date")
    hit = outages.filter((F.col("start_date") <= day)
                         & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    return hit.join(items.select("item_id", "model").dropDuplicates(["item_id"]),
                    "item_id", "left").select("item_id", "start_date", "end_date", "model")


def _days_per_period(intervals: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Split closed, bounded intervals at calendar boundaries ('year' or
    'month'); one row per (keys, period start) with the days inside."""
    step = "INTERVAL 1 YEAR" if period == "year" else "INTERVAL 1 MONTH"
    p = intervals.withColumn("p", F.explode(F.sequence(
        F.trunc("start", period), F.trunc("end", period), F.expr(step))))
    next_p = F.add_months("p", 12 if period == "year" else 1)
    return p.select(*keys, "p", (F.datediff(F.least(F.col("end"), F.date_sub(next_p, 1)),
                                            F.greatest(F.col("start"), F.col("p"))) + 1
                                 ).cast("bigint").alias("days"))


def outage_days_per_model(outages: DataFrame, items: DataFrame, open_until: str) -> DataFrame:
    """Yearly out-of-use item-days per model; overlapping outages of one item
    count a day once.  An ongoing outage runs to ``open_until`` (or only its
    start day if it starts later)."""
    until = F.lit(open_until).cast("date")
    iv = (outages.select("item_id", F.col("start_date").alias("start"),
                         F.coalesce("end_date", F.greatest(until, F.col("start_date"))).alias("end"))
          .filter(F.col("end") >= F.col("start")))
    merged = merge_intervals(iv, ["item_id"], "start", "end")
    model = items.filter(F.col("model").isNotNull()).select("item_id", "model").dropDuplicates(
        ["item_id"])
    per = _days_per_period(merged.join(model, "item_id"), ["model", "item_id"], "year")
    return per.groupBy("model", F.year("p").alias("year")).agg(
        F.sum("days").cast("bigint").alias("outage_days"),
        F.count_distinct("item_id").alias("n_items"))


def monthly_model_utilization(items: DataFrame, reservations: DataFrame,
                              requirements: DataFrame) -> DataFrame:
    model = items.filter(F.col("model").isNotNull()).select("item_id", "model").dropDuplicates(
        ["item_id"])
    iv = (reservation_intervals(reservations, requirements)
          .filter(F.col("end") >= F.col("start")).select("item_id", "start", "end"))
    merged = merge_intervals(iv, ["item_id"], "start", "end")
    per = _days_per_period(merged.join(model, "item_id"), ["model", "item_id"], "month")
    reserved = per.groupBy("model", F.col("p").alias("month")).agg(
        F.sum("days").cast("bigint").alias("reserved_days"))
    fleet = model.groupBy("model").agg(F.count(F.lit(1)).alias("n_items"))
    return (reserved.filter(F.col("reserved_days") > 0).join(fleet, "model")
            .withColumn("utilization", F.col("reserved_days")
                        / (F.col("n_items") * F.dayofmonth(F.last_day("month"))))
            .select("model", "month", "reserved_days", "n_items", "utilization"))


def top_demand_models(utilization: DataFrame, k: int = 20) -> DataFrame:
    totals = utilization.groupBy("model").agg(F.sum("reserved_days").cast("bigint")
                                              .alias("reserved_days"))
    # a top-k sort keeps k rows per partition before merging; only those k
    # rows are then numbered
    top = totals.orderBy(F.col("reserved_days").desc(), F.col("model")).limit(k)
    w = Window.orderBy(F.col("reserved_days").desc(), F.col("model"))
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "model",
                                                                 "reserved_days")


def machine_shortfall(requirements: DataFrame, reservations: DataFrame,
                      items: DataFrame) -> DataFrame:
    req = requirements.filter(F.col("required_amount") > 0).select(
        "requirement_id", "required_amount", F.col("model").alias("req_model"))
    res = reservations.select("item_id", "requirement_id").dropDuplicates()
    item_model = items.select("item_id", F.col("model").alias("item_model"),
                              F.lit(True).alias("known")).dropDuplicates(["item_id"])
    per = (res.join(req.select("requirement_id", "req_model"), "requirement_id")
           .join(item_model, "item_id", "left")
           .groupBy("requirement_id").agg(
               F.count(F.lit(1)).alias("reserved"),
               F.count(F.when(F.col("known") & (F.col("item_model").isNull()
                                                | (F.col("item_model") != F.col("req_model"))),
                              1)).alias("wrong_model")))
    out = req.join(per, "requirement_id", "left")
    reserved = F.coalesce("reserved", F.lit(0)).cast("bigint")
    return out.select("requirement_id", "required_amount", reserved.alias("reserved"),
                      F.greatest(F.col("required_amount") - reserved, F.lit(0)).cast("bigint")
                      .alias("shortfall"),
                      F.coalesce("wrong_model", F.lit(0)).cast("bigint").alias("wrong_model"))


def machine_double_bookings(reservations: DataFrame, requirements: DataFrame) -> DataFrame:
    res = reservation_intervals(reservations, requirements).select(
        "item_id", "requirement_id", "start", "end")
    a = res.select("item_id", F.col("requirement_id").alias("requirement_a"),
                   F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    b = res.select("item_id", F.col("requirement_id").alias("requirement_b"),
                   F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    horizon = horizon_of((res, "start"))
    pairs = overlapping_pairs(a, b, ["item_id"], "a_start", "a_end", "b_start", "b_end",
                              horizon)
    days = overlap_days("a_start", "a_end", "b_start", "b_end")
    return (pairs.filter(F.col("requirement_a") < F.col("requirement_b"))
            .withColumn("overlap_days", days).filter(F.col("overlap_days") >= 1)
            .select("item_id", "requirement_a", "requirement_b", "overlap_days"))


def requirements_outside_subproject(requirements: DataFrame, subprojects: DataFrame) -> DataFrame:
    req = dated_requirements(requirements).select("requirement_id", "subproject_id",
                                                  "start", "end")
    sub = subprojects.select("subproject_id", parse_date("start_date").alias("s_start"),
                             parse_date("end_date").alias("s_end")).filter(
        F.col("s_start").isNotNull() & F.col("s_end").isNotNull())
    j = req.join(sub, "subproject_id")
    return (j.filter((F.col("start") < F.col("s_start")) | (F.col("end") > F.col("s_end")))
            .select("requirement_id", "subproject_id",
                    F.greatest(days_between("s_start", "start"), F.lit(0)).cast("bigint")
                    .alias("days_before"),
                    F.greatest(days_between("end", "s_end"), F.lit(0)).cast("bigint")
                    .alias("days_after")))


def machine_idle_windows(items: DataFrame, reservations: DataFrame, requirements: DataFrame,
                         outages: DataFrame, span_lo: str, span_hi: str,
                         min_days: int) -> DataFrame:
    """Stretches of at least ``min_days`` in which an item is neither
    reserved (requirement with valid dates) nor out of use."""
    from worksite.operators.staff import free_gaps
    busy = machine_busy(reservations, requirements, outages).filter(
        F.col("end").isNull() | (F.col("end") >= F.col("start")))
    merged = merge_intervals(busy.select(F.col("member").alias("item_id"),
                                         F.col("start").alias("start_date"),
                                         F.col("end").alias("end_date")), ["item_id"])
    return free_gaps(items, merged, "item_id", span_lo, span_hi, min_days)


def daily_model_demand(requirements: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per model and day: units asked for by requirements running that day,
    and distinct items reserved that day against requirements of the model.

    Requirements need valid dates, an end on or after the start and a
    positive amount.  A sweep (+amount on the first day, -amount after the
    last, summed per (model, day) before the ordered running sum) keeps the
    cost on the calendar; reserved items are merged per (model, item) first
    so an item counts once a day.
    """
    from worksite.operators.staff import _interval_events, _segments
    req = dated_requirements(requirements).filter(
        (F.col("end") >= F.col("start")) & (F.col("required_amount") > 0))
    asked = _segments(_interval_events(req, ["model"], F.col("required_amount")),
                      ["model"], "demand")
    res = reservations.select("item_id", "requirement_id").join(
        req.select("requirement_id", "model", "start", "end"), "requirement_id")
    merged = merge_intervals(res.select("model", "item_id", "start", "end"),
                             ["model", "item_id"], "start", "end")
    held = _segments(_interval_events(merged, ["model"], F.lit(1)), ["model"], "reserved")
    d_days = asked.filter(F.col("demand") > 0).select(
        "model", F.explode(F.sequence("seg_start", "seg_end")).alias("day"), "demand")
    r_days = held.select("model", F.explode(F.sequence("seg_start", "seg_end")).alias("day"),
                         "reserved")
    return d_days.join(r_days, ["model", "day"], "left").select(
        "model", "day", F.col("demand").cast("bigint").alias("demand"),
        F.coalesce("reserved", F.lit(0)).cast("bigint").alias("reserved"),
        F.greatest(F.col("demand") - F.coalesce("reserved", F.lit(0)), F.lit(0)).cast("bigint")
        .alias("unfilled"))
