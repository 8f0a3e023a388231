"""Who or what in a group is free during a window.

``free_members`` answers, for many request windows at once, how many members
of a group (people holding a profession, machines of a kind) have no busy
interval overlapping the window, and which free member has the lowest id.

A busy interval from s to e blocks the windows with ``lo <= e and hi >= s``.
Of a member's intervals only those matter that no other one covers in this
sense; in order, both their starts and their ends rise.  Between two of them
lies a *frame*, from the day after one's end to the day before the next one's
start, and a window is free exactly when it fits into a frame.  Where
neighbouring frames share windows, their common part counts as minus one, so
each free member counts once.  This holds for the dates as written, also when
an interval or a window ends before it starts.

Frames are summed to (group, first day, last day) classes, and a window asks
for the classes around it (:mod:`worksite.operators.dominance`).  So the work
grows with the calendar, not with the number of people, bookings or requests,
and no step pairs requests with members.  A window is compared day by day only
with frames that begin in its own stretch of the calendar; those of earlier
stretches are summed by stretch first, so that no task holds a whole group.

``overlapping_pairs`` (the general interval join) bins both sides by
calendar quarter and equi-joins on (key, quarter), emitting each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksite.operators.dominance import quadrant_counts, quadrant_members


def _range_lo(s: str, e: str):
    return F.least(F.col(s), F.coalesce(F.col(e), F.col(s)))


def _range_hi(s: str, e: str, horizon):
    hi = F.greatest(F.col(s), F.coalesce(F.col(e), horizon))
    return F.least(hi, horizon)


def horizon_of(*dfs_and_cols) -> object:
    """Latest interval start over the given (DataFrame, column) pairs, as a
    date literal.  Ongoing or far ends are clipped to it: two intervals that
    both start on or before it overlap exactly when their clipped forms do."""
    best = None
    for df, c in dfs_and_cols:
        v = df.agg(F.max(c)).first()[0]
        if v is not None and (best is None or v > best):
            best = v
    return F.lit(best).cast("date") if best is not None else F.lit("1970-01-01").cast("date")


def overlapping_pairs(left: DataFrame, right: DataFrame, on: list[str],
                      l_start: str, l_end: str, r_start: str, r_end: str,
                      horizon) -> DataFrame:
    """Rows of left x right that agree on ``on`` and whose closed intervals
    overlap (null end = ongoing; inverted intervals are tested as written).

    Both sides are binned by quarter over [min, max] of their two dates, so a
    pair is compared only when it shares a quarter and is emitted once.  Most
    intervals lie in one quarter, so few rows are copied.
    """
    def quarters(s: str, e: str):
        return F.explode(F.sequence(F.trunc(_range_lo(s, e), "quarter"), F.trunc(_range_hi(s, e, horizon), "quarter"),
                                    F.expr("INTERVAL 3 MONTH")))

    lb = left.withColumn("_bin", quarters(l_start, l_end))
    rb = right.withColumn("_bin", quarters(r_start, r_end))
    first = F.trunc(F.greatest(_range_lo(l_start, l_end), _range_lo(r_start, r_end)), "quarter")
    cond = ((F.col(r_end).isNull() | (F.col(l_start) <= F.col(r_end)))
            & (F.col(l_end).isNull() | (F.col(l_end) >= F.col(r_start)))
            & (F.col("_bin") == first))
    return lb.join(rb, [*on, "_bin"]).filter(cond).drop("_bin")


NEG_INF, POS_INF = -10_000_000, 10_000_000
STRETCH_DAYS = 64


def _covering(busy: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose interval [s, e] no other one of the same ``keys`` makes
    needless by starting no later and ending no earlier."""
    before = Window.partitionBy(*keys).orderBy("s", F.desc("e")).rowsBetween(Window.unboundedPreceding, -1)
    longest = F.max("e").over(before)
    return busy.withColumn("_longest", longest).filter("_longest is null or e > _longest").drop("_longest")


def busy_steps(busy: DataFrame, salts: int = 16) -> DataFrame:
    """(member, s, e) as day numbers: the intervals of each member that
    decide which windows are free; s and e rise together.

    A first pass per salt spreads a member with very many intervals over
    ``salts`` tasks and leaves at most one per calendar day and salt.
    """
    days = busy.filter(F.col("member").isNotNull() & F.col("start").isNotNull()).select(
        "member", F.unix_date("start").alias("s"), F.coalesce(F.unix_date("end"), F.lit(POS_INF)).alias("e"))
    salted = days.distinct().withColumn("_salt", F.pmod(F.xxhash64("s", "e"), F.lit(salts)))
    return _covering(_covering(salted, ["member", "_salt"]).drop("_salt"), ["member"])


def free_frames(steps: DataFrame) -> DataFrame:
    """(member, x, y, sign): a window with ``lo >= x and hi <= y`` fits; the
    signs of all frames of a member that it fits add up to one when the
    member is free for it, else to zero."""
    in_order = Window.partitionBy("member").orderBy("s")

    def frame(x, y, sign):
        return F.struct(x.alias("x"), y.alias("y"), F.lit(sign).alias("sign"))

    last_end, start, after = F.lag("e").over(in_order), F.col("s") - 1, F.col("e") + 1
    framed = steps.select(
        "member", frame(F.coalesce(last_end + 1, F.lit(NEG_INF)), start, 1).alias("ahead"),
        frame(after, start, -1).alias("shared"), frame(after, F.lit(POS_INF), 1).alias("rest"),
        F.lead("s").over(in_order).isNull().alias("is_last"))
    frames = F.when(F.col("is_last"), F.array("ahead", "shared", "rest")).otherwise(F.array("ahead", "shared"))
    return framed.select("member", F.inline(frames)).filter(F.col("x") <= POS_INF)


def _free_themselves(requests: DataFrame, steps: DataFrame) -> DataFrame:
    """Distinct (member, qx, qy) of ``requests`` whose member is free for the
    window: the first of its intervals that ends on qx or later starts after qy."""
    asked = requests.select("member", "qx", "qy").distinct()
    none = F.lit(None).cast("int")
    both = asked.select("member", F.col("qx").alias("day"), F.lit(1).alias("asks"), none.alias("s"), "qy").unionByName(
        steps.select("member", F.col("e").alias("day"), F.lit(0).alias("asks"), "s", none.alias("qy")))
    later = Window.partitionBy("member").orderBy(F.desc("day"), "asks").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("next_start", F.min("s").over(later))
            .filter("asks = 1 and (next_start is null or next_start > qy)")
            .select("member", F.col("day").alias("qx"), "qy"))


def _stretch(day: str):
    """Number of the stretch of the calendar that ``day`` lies in."""
    return F.floor(F.col(day) / STRETCH_DAYS).cast("int")


def _frame_classes(frames: DataFrame, with_first: bool) -> DataFrame:
    """(grp, part, x, y, n), and where members are to be named (named, v):
    frames summed by their group and days, dealt by group and stretch."""
    fits = F.col("sign") == 1
    first = [F.max(fits).alias("named"), F.coalesce(F.min(F.when(fits, F.col("member"))), F.min("member")).alias("v")]
    return (frames.select("grp", _stretch("x").alias("part"), "x", "y", "sign", *["member"] * with_first)
            .repartition("grp", "part").groupBy("grp", "part", "x", "y")
            .agg(F.sum("sign").alias("n"), *first * with_first))


def _frames_around(windows: DataFrame, classes: DataFrame, member_type: str | None) -> DataFrame:
    """(grp, qx, qy, count), and with a ``member_type`` the lowest member, of
    the frames that each of ``windows`` fits."""
    first = [F.max("named").alias("named"), F.coalesce(F.min(F.when(F.col("named"), F.col("v"))), F.min("v")).alias("v")]
    # frames of a stretch count as beginning with the next one: later windows see them, its own don't
    earlier = (classes.groupBy("grp", ((F.col("part") + 1) * STRETCH_DAYS).alias("x"), "y")
               .agg(F.sum("n").alias("n"), *first * bool(member_type)))
    count = quadrant_members if member_type else quadrant_counts
    schema = "grp string, qx int, qy int, count long" + (f", lowest {member_type}" if member_type else "")
    within = (classes.groupBy("grp", "part").cogroup(windows.withColumn("part", _stretch("qx")).groupBy("grp", "part"))
              .applyInPandas(count, schema))
    before = earlier.groupBy("grp").cogroup(windows.groupBy("grp")).applyInPandas(count, schema)
    return within.unionByName(before).groupBy("grp", "qx", "qy").agg(
        F.sum("count").alias("count"), *[F.min("lowest").alias("lowest")] * bool(member_type))


def free_members(requests: DataFrame, members: DataFrame, busy: DataFrame, request_keys: list[str],
                 exclude_col: str | None = None, with_first: bool = True) -> DataFrame:
    """Count free members per request and, when asked, name the lowest one.

    requests: request_keys + grp, lo, hi (hi null = open-ended window)
    members:  grp, member (a member may belong to several groups)
    busy:     member, start, end (null end = ongoing)
    exclude_col: optional request column naming a member never to offer.
    Returns request_keys + n_free (bigint) [+ first_free, null when none].
    """
    from worksite.operators.graph import _cut
    extra = [exclude_col] if exclude_col else []
    # requests and busy intervals are usually joins themselves and are read
    # several times below; materialise them once
    req = _cut(requests.select(*request_keys, "grp", "lo", "hi", *extra, F.unix_date("lo").alias("qx"),
                               F.coalesce(F.unix_date("hi"), F.lit(POS_INF)).alias("qy")))
    steps = _cut(busy_steps(busy))
    m = _cut(members.select("grp", "member").filter("grp is not null and member is not null").distinct())
    member_type = m.schema["member"].dataType.simpleString()

    classes = _frame_classes(free_frames(steps).join(m, "member"), with_first)
    idle = m.join(steps.select("member").distinct(), "member", "left_anti").groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_idle"), F.min("member").alias("first_idle"))
    windows = req.select("grp", "qx", "qy").filter("grp is not null and qx is not null").distinct()
    found = _frames_around(windows, _cut(classes), member_type if with_first else None)
    out = req.join(found, ["grp", "qx", "qy"], "left").join(idle, "grp", "left").withColumn(
        "n_free", F.coalesce("count", F.lit(0)) + F.coalesce("n_idle", F.lit(0))).withColumn(
        "first_free", F.least("lowest", "first_idle") if with_first else F.lit(None))
    if exclude_col:
        own = req.withColumn("member", F.col(exclude_col)).join(m, ["grp", "member"], "left_semi")
        own_free = (own.join(_free_themselves(own, steps), ["member", "qx", "qy"], "left_semi")
                    .select(*request_keys, F.lit(1).alias("own_free")))
        out = out.join(own_free, request_keys, "left").withColumn(
            "n_free", F.col("n_free") - F.coalesce("own_free", F.lit(0)))
    if not with_first:
        return out.select(*request_keys, "n_free")
    if not exclude_col:
        return out.select(*request_keys, "n_free", "first_free")
    # where the excluded member is the lowest free one, the next one is probed
    out = _cut(out.select(*request_keys, "grp", "lo", "hi", exclude_col, "n_free", "first_free"))
    clash = F.col("first_free") == F.col(exclude_col)
    again = out.filter(clash & (F.col("n_free") > 0))
    settled = out.withColumn("first_free", F.when(~clash, F.col("first_free"))).select(
        *request_keys, "n_free", "first_free")
    if again.isEmpty():
        return settled
    blocked = steps.select("member", F.date_from_unix_date("s").alias("start"),
                           F.when(F.col("e") < POS_INF, F.date_from_unix_date("e")).alias("end"))
    nxt = first_free(again, m, blocked, request_keys, exclude_col).withColumnRenamed("first_free", "_next")
    return settled.join(nxt, request_keys, "left").select(
        *request_keys, "n_free", F.coalesce("first_free", "_next").alias("first_free"))


def first_free(requests: DataFrame, members: DataFrame, busy: DataFrame,
               request_keys: list[str], exclude_col: str | None = None,
               first_block: int = 8, growth: int = 4) -> DataFrame:
    """request_keys + first_free: the lowest member of the group with no
    busy interval overlapping the window (null when none).

    Members are probed in id order: the first ``first_block`` of each
    group, then blocks ``growth`` times larger, each probe checked against
    that member's own intervals; a request leaves the loop once a probe is
    free or its group is exhausted.  Each round ranks only the members up to
    the block's upper bound (a row_number limit, which Spark evaluates as a
    per-partition top-k before the shuffle), so a very large group is never
    sorted whole in one task.
    """
    from worksite.operators.graph import _cut
    extra = [exclude_col] if exclude_col else []
    m = _cut(members.select("grp", "member").filter(
        F.col("grp").isNotNull() & F.col("member").isNotNull()).distinct())
    sizes = m.groupBy("grp").agg(F.count(F.lit(1)).alias("n_members"))
    left = _cut(requests.select(*request_keys, "grp", "lo", "hi", *extra).join(sizes, "grp"))
    b = busy.select("member", "start", "end")
    rank = Window.partitionBy("grp").orderBy("member")
    found = None
    lo_idx, width = 0, first_block
    while not left.isEmpty():
        block = (m.withColumn("idx", F.row_number().over(rank))
                 .filter(F.col("idx") <= lo_idx + width).filter(F.col("idx") > lo_idx))
        probes = left.join(block, "grp")
        if exclude_col:
            probes = probes.filter(F.col("member") != F.col(exclude_col))
        hit = (probes.join(b, "member")
               .filter((F.col("hi").isNull() | (F.col("start") <= F.col("hi")))
                       & (F.col("end").isNull() | (F.col("end") >= F.col("lo"))))
               .select(*request_keys, "member").distinct())
        free = (probes.select(*request_keys, "member", "idx")
                .join(hit, [*request_keys, "member"], "left_anti")
                .groupBy(*request_keys).agg(F.min_by("member", "idx").alias("first_free")))
        free = _cut(free)
        found = free if found is None else found.unionByName(free)
        lo_idx += width
        width *= growth
        left = _cut(left.join(free, request_keys, "left_anti")
                    .filter(F.col("n_members") > lo_idx))
    out = requests.select(*request_keys)
    if found is None:
        return out.withColumn("first_free",
                              F.lit(None).cast(members.schema["member"].dataType))
    return out.join(found, request_keys, "left")
