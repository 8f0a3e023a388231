"""Distributed greedy booking of free members (machines, people) to requests.

Each round, every request still short proposes up to ``need`` members of its
group that are free over its window, found by probing a block of members at
a pseudo-random offset so requests spread over the group instead of all
asking for the lowest ids.  Each member then accepts proposals in window
order, skipping any that overlaps an earlier proposal to it, so its new
bookings never overlap.  Rounds repeat until every request has what it needs
or has no free member left: the result is maximal, and no request gets more
than it needs.

The joins of a round are sort-merge joins.  Probes are many more than the
requests they come from, so the planner, which sizes them by the requests,
would send them all to the driver and from there to every executor.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksite.operators.graph import _cut


def _index_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    m = members.select("grp", "member").filter(
        F.col("grp").isNotNull() & F.col("member").isNotNull()).distinct()
    indexed = m.withColumn("idx", F.row_number().over(
        Window.partitionBy("grp").orderBy("member")).cast("bigint"))
    sizes = indexed.groupBy("grp").agg(F.count(F.lit(1)).alias("n_members"))
    return _cut(indexed), _cut(sizes)


def _merged(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by shuffling and sorting both."""
    return left.join(right.hint("merge"), on, how)


def greedy_booking(requests: DataFrame, members: DataFrame, busy: DataFrame,
                   key: list[str], exclude: DataFrame | None = None,
                   first_width: int = 4, growth: int = 4) -> DataFrame:
    """requests: key + grp, lo, hi, need; members: grp, member;
    busy: member, start, end (null end = ongoing); exclude: optional key +
    member pairs never to propose (already booked).  Returns key + member for
    the new bookings.

    Requests that nobody in their group can serve are dropped first with the
    calendar-bounded free count.  Then each round every open request probes
    a block of members starting at a pseudo-random offset in its group and
    checks only those members' own intervals (existing and new), so a round
    costs what its probes cost, never all busy people times all requests.
    A request whose probes all fail probes a block ``growth`` times larger
    next round; it leaves the loop when it has what it needs or when a
    probe of its whole group finds nobody free, which keeps the result
    maximal.
    """
    from worksite.operators.availability import free_members
    indexed, sizes = _index_members(members)
    req = _cut(requests.select(*key, "grp", "lo", "hi", "need").filter(F.col("need") > 0)
               .join(sizes, "grp"))
    base_busy = _cut(busy.select("member", "start", "end").filter(F.col("start").isNotNull()))
    servable = free_members(req.select(*key, "grp", "lo", "hi"), indexed.select("grp", "member"),
                            base_busy, key, with_first=False).filter(F.col("n_free") > 0)
    left = _cut(_merged(req, servable.select(*key), key, "left_semi")
                .withColumn("width", F.least(F.greatest(F.col("need") * 2,
                                                        F.lit(first_width)), "n_members")))
    excl = None
    if exclude is not None:
        excl = _cut(_merged(_merged(exclude, req.select(*key, "grp"), key), indexed, ["grp", "member"])
                    .select(*key, "member").distinct())
    taken = base_busy.withColumnRenamed("member", "b_member")
    booked = None
    lo_r = F.least("lo", F.coalesce("hi", "lo"))
    hi_r = F.greatest("lo", F.coalesce("hi", "lo"))
    for rnd in itertools.count():
        if left.isEmpty():
            break
        offset = F.pmod(F.xxhash64(*key, F.lit(rnd)), F.col("n_members"))
        probes = (left.select(*key, "grp", "lo", "hi", "need", "n_members", "width",
                              F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("j"))
                  .withColumn("idx", (1 + F.pmod(offset + F.col("j"), F.col("n_members")))
                              .cast("bigint")))
        probes = _merged(probes, indexed, ["grp", "idx"]).select(*key, "member", "lo", "hi", "need", "j")
        if excl is not None:
            probes = _merged(probes, excl, [*key, "member"], "left_anti")
        probes = _cut(probes)
        # existing busy intervals block as written; new bookings block by
        # their date range, as in the acceptance step
        hit = _merged(probes, taken, (F.col("member") == F.col("b_member"))
                      & (F.col("hi").isNull() | (F.col("start") <= F.col("hi")))
                      & (F.col("end").isNull() | (F.col("end") >= F.col("lo"))), "left_semi").select(*key, "member")
        if booked is not None:
            mine = booked.select(F.col("member").alias("b_member"), lo_r.alias("b_lo"), hi_r.alias("b_hi"))
            hit = hit.unionByName(_merged(
                probes, mine, (F.col("member") == F.col("b_member")) & (F.col("b_lo") <= hi_r)
                & (F.col("b_hi") >= lo_r), "left_semi").select(*key, "member"))
        free = _merged(probes, hit, [*key, "member"], "left_anti")
        pick = Window.partitionBy(*key).orderBy("j")
        proposals = _cut(free.withColumn("_k", F.row_number().over(pick))
                         .filter(F.col("_k") <= F.col("need"))
                         .select(*key, "member", "lo", "hi"))
        w = Window.partitionBy("member").orderBy(lo_r, *key).rowsBetween(
            Window.unboundedPreceding, -1)
        accepted = _cut(proposals.withColumn("_prev", F.max(hi_r).over(w))
                        .filter(F.col("_prev").isNull() | (lo_r > F.col("_prev")))
                        .select(*key, "member", "lo", "hi"))
        booked = accepted if booked is None else _cut(booked.unionByName(accepted))
        got = accepted.groupBy(*key).agg(F.count(F.lit(1)).alias("got"))
        found = proposals.select(*key).distinct().withColumn("_found", F.lit(True))
        nxt = (_merged(_merged(left, got, key, "left"), found, key, "left")
               .withColumn("need", F.col("need") - F.coalesce("got", F.lit(0)))
               # a full probe of the group that found nobody free: done
               .filter(F.col("_found").isNotNull() | (F.col("width") < F.col("n_members")))
               .withColumn("width", F.when(F.col("_found").isNull(), F.least(
                   F.col("width") * growth, F.col("n_members"))).otherwise(F.col("width")))
               .drop("got", "_found").filter(F.col("need") > 0))
        left = _cut(nxt)
    if booked is None:
        return requests.select(*key).limit(0).withColumn(
            "member", F.lit(None).cast(members.schema["member"].dataType))
    return booked.select(*key, "member")
