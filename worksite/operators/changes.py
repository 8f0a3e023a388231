"""Batch changes: validated inserts and patches.

Plain Parquet has no UPDATE or MERGE, so a change produces decisions (one
row per request with a status and reason) and a new snapshot written to a
fresh folder; the old snapshot is never overwritten.  Every request in one
call sees the same old snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksite.functions.dates import is_invalid_date, open_end, parse_date


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    The frame is range-sorted, each partition is counted, the (small) table
    of partition counts gives every partition its offset, and rows are
    numbered inside their partition.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # _mid is increasing inside a partition, so its rank there is the position.
    w = Window.partitionBy("_pid").orderBy("_mid")
    return (ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.row_number().over(w)).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The label of the first check whose condition holds, else null."""
    expr = None
    for label, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def flag_missing(df: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str],
                 flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-null ``cols`` match no row of
    ``parent`` (exact comparison)."""
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    keys = keys.withColumn("_found", F.lit(True))
    nonnull = F.lit(True)
    for c in cols:
        nonnull = nonnull & F.col(c).isNotNull()
    return (df.join(keys, cols, "left")
            .withColumn(flag, nonnull & F.col("_found").isNull()).drop("_found"))


def append(existing: DataFrame | None, batch: DataFrame, key: list[str],
           checks: list[tuple[str, Column]], seq: str = "seq") -> DataFrame:
    """Decide a batch insert.  ``checks`` are (reason, condition) pairs
    evaluated in order; a row passing all of them is then rejected with
    'key' when ``existing`` already holds its key or a lower ``seq`` of the
    same key passed.  Returns the batch with status and reason."""
    decided = batch.withColumn("reason", first_reason(*checks))
    if existing is not None:
        held = existing.select(*key).distinct().withColumn("_held", F.lit(True))
        decided = decided.join(held, key, "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_held"), F.lit("key")))).drop("_held")
    best = (decided.filter(F.col("reason").isNull()).groupBy(*key)
            .agg(F.min(seq).alias("_best")))
    decided = decided.join(best, key, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col(seq) != F.col("_best"), F.lit("key"))))
    return decided.drop("_best").withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def patch(table: DataFrame, patches: DataFrame, match: list[str], row_ok: Column) -> DataFrame:
    """Decide patches that match rows on ``match`` (not necessarily a key).
    ``row_ok`` is evaluated on each touched row (table columns plus the
    patch's columns); a patch is rejected whole when any of its rows fails.
    Returns touched rows with the patch columns and ``status``."""
    touched = table.join(patches, match)
    ok = touched.groupBy(*match).agg(F.min(F.coalesce(row_ok, F.lit(False)).cast("int"))
                                     .alias("_ok"))
    return touched.join(ok, match).withColumn(
        "status", F.when(F.col("_ok") == 1, "changed").otherwise("rejected")).drop("_ok")


# ---- machines -------------------------------------------------------------

def reserve_machines(req_batch: DataFrame, res_batch: DataFrame, items: DataFrame,
                     models: DataFrame, subprojects: DataFrame,
                     stored_req: DataFrame | None = None,
                     stored_res: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert requirements, then reservations against them (parent first),
    where the stored tables (None: empty) don't have their keys yet.
    Returns (requirement decisions, reservation decisions); reservation
    copies are decided once, further copies are rejected as 'key'."""
    s, e = parse_date("start_date"), parse_date("end_date")
    r = flag_missing(req_batch, ["model"], models, ["model"], "_no_model")
    r = flag_missing(r, ["subproject_id"], subprojects, ["subproject_id"], "_no_sub")
    r = flag_held(r, stored_req, ["requirement_id"], "_held")
    req = r.withColumn("reason", first_reason(
        ("null", F.col("requirement_id").isNull() | F.col("model").isNull()
         | F.col("subproject_id").isNull() | F.col("required_amount").isNull()
         | F.col("start_date").isNull() | F.col("end_date").isNull()),
        ("date", s.isNull() | e.isNull()),
        ("rule", (e < s) | (F.col("required_amount") <= 0)),
        ("parent_model", F.col("_no_model")),
        ("parent_subproject", F.col("_no_sub")),
        ("key", F.col("_held")))).drop("_no_model", "_no_sub", "_held")
    req = req.withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                         .otherwise("rejected"))
    ok_req = req.filter(F.col("status") == "accepted").select("requirement_id")
    if stored_req is not None:
        ok_req = ok_req.unionByName(stored_req.select("requirement_id"))
    res = (res_batch.groupBy("item_id", "requirement_id")
           .agg(F.count(F.lit(1)).alias("copies")))
    res = flag_missing(res, ["item_id"], items, ["item_id"], "_no_item")
    res = flag_missing(res, ["requirement_id"], ok_req, ["requirement_id"], "_no_req")
    res = flag_held(res, stored_res, ["item_id", "requirement_id"], "_held")
    res = res.withColumn("reason", first_reason(
        ("null", F.col("item_id").isNull() | F.col("requirement_id").isNull()),
        ("parent_item", F.col("_no_item")),
        ("parent_requirement", F.col("_no_req")),
        ("key", F.col("_held")))).drop("_no_item", "_no_req", "_held")
    res = res.withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                         .otherwise("rejected"))
    return req, res


def current_outage_reports(outages: DataFrame) -> DataFrame:
    """Current report per (item_id, start text): latest recorded_at, ties
    keep the later end (null latest)."""
    order = F.struct(F.col("recorded_at").alias("o0"), open_end(parse_date("end_date")).alias("o1"),
                     F.coalesce(F.col("end_date"), F.lit("")).alias("o2"),
                     *[F.col(c) for c in outages.columns])
    return (outages.groupBy("item_id", F.col("start_date").alias("_st"))
            .agg(F.max(order).alias("b"))
            .select(*[F.col(f"b.{c}").alias(c) for c in outages.columns]))


def record_outages(outages: DataFrame, items: DataFrame) -> DataFrame:
    cur = current_outage_reports(outages)
    s, e = parse_date("start_date"), parse_date("end_date")
    cur = flag_missing(cur, ["item_id"], items, ["item_id"], "_no_item")
    d = cur.withColumn("reason", first_reason(
        ("date", s.isNull() | is_invalid_date("end_date")),
        ("rule", e < s),
        ("parent", F.col("_no_item")))).drop("_no_item")
    d = d.withColumn("_start", s)
    rank = F.struct(F.col("recorded_at"), open_end(e), F.col("start_date"))
    win = (d.filter(F.col("reason").isNull()).groupBy("item_id", "_start")
           .agg(F.max(rank).alias("_win")))
    d = d.join(win, ["item_id", "_start"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(rank != F.col("_win"), F.lit("key"))))
    return d.drop("_win", "_start").withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def extend_machine_requirements(requirements: DataFrame, subprojects: DataFrame) -> DataFrame:
    """Set every requirement's end to its subproject's end, per (subproject,
    model) patch; a patch is rejected whole when a row's start is invalid or
    after the new end."""
    sub_end = subprojects.select("subproject_id", parse_date("end_date").alias("new_end_date")
                                 ).filter(F.col("new_end_date").isNotNull())
    patches = (requirements.select("subproject_id", "model").distinct()
               .join(sub_end, "subproject_id"))
    start = parse_date("start_date")
    d = patch(requirements, patches, ["subproject_id", "model"],
              start.isNotNull() & (start <= F.col("new_end_date")))
    old = parse_date("end_date")
    status = (F.when(F.col("status") == "rejected", "rejected")
              .when(old.eqNullSafe(F.col("new_end_date")), "unchanged").otherwise("changed"))
    return d.select("requirement_id", old.alias("old_end_date"),
                    F.when(F.col("status") == "rejected", old).otherwise(F.col("new_end_date"))
                    .alias("new_end_date"), status.alias("status"))


def register_machines(models: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Models used by items but missing from the catalogue, as new catalogue
    rows with unknown attributes, and the per-model item counts."""
    used = items.filter(F.col("model").isNotNull()).select("model", "item_id").distinct()
    missing = used.join(models.select("model"), "model", "left_anti")
    added = missing.groupBy("model").agg(F.count(F.lit(1)).alias("n_items"))
    new_rows = added.select("model", *[F.lit(None).cast(models.schema[c].dataType).alias(c)
                                       for c in models.columns if c != "model"])
    return added, models.unionByName(new_rows)


# ---- staff ----------------------------------------------------------------

def add_profession_requirements(requirements: DataFrame, subprojects: DataFrame,
                                batch: DataFrame) -> DataFrame:
    b = flag_missing(batch, ["subproject_id"], subprojects, ["subproject_id"], "_no_sub")
    held = requirements.select("subproject_id", "profession").distinct().withColumn(
        "_held", F.lit(True))
    b = b.join(held, ["subproject_id", "profession"], "left")
    return (b.withColumn("reason", first_reason(("parent", F.col("_no_sub")),
                                                ("key", F.col("_held").isNotNull())))
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                        .otherwise("rejected")).drop("_no_sub", "_held"))


def flag_held(df: DataFrame, stored: DataFrame | None, key: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: ``stored`` already has the row's ``key``."""
    if stored is None:
        return df.withColumn(flag, F.lit(False))
    held = stored.select(*key).distinct().withColumn(flag, F.lit(True))
    return df.join(held, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def reserve_employees(batch: DataFrame, subprojects: DataFrame, employees: DataFrame,
                      stored: DataFrame | None = None) -> DataFrame:
    """Bookings: the subproject must exist, the person must hold the
    profession (exact text) and ``stored`` must not have the booking yet;
    availability is not checked."""
    from worksite.operators.staff import qualifications
    b = batch.select("subproject_id", "profession", "employee_id").distinct()
    b = flag_missing(b, ["subproject_id"], subprojects, ["subproject_id"], "_no_sub")
    q = qualifications(employees).withColumn("_q", F.lit(True))
    b = b.join(q, ["employee_id", "profession"], "left")
    b = flag_held(b, stored, ["subproject_id", "profession", "employee_id"], "_held")
    return (b.withColumn("reason", first_reason(("parent", F.col("_no_sub")),
                                                ("qualification", F.col("_q").isNull()),
                                                ("key", F.col("_held"))))
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted")
                        .otherwise("rejected")).drop("_no_sub", "_q")
            .select("subproject_id", "profession", "employee_id", "status", "reason"))


def current_absence_reports(absences: DataFrame) -> DataFrame:
    """Current report per (employee_id, start text): latest recorded_at;
    ties keep the later end (null latest), then the greater substitute."""
    order = F.struct(F.col("recorded_at").alias("o0"), open_end(parse_date("end_date")).alias("o1"),
                     F.col("substitute_id").isNotNull().alias("o2"),
                     F.coalesce("substitute_id", F.lit("")).alias("o3"),
                     F.coalesce(F.col("end_date"), F.lit("")).alias("o4"),
                     *[F.col(c) for c in absences.columns])
    return (absences.groupBy("employee_id", F.col("start_date").alias("_st"))
            .agg(F.max(order).alias("b"))
            .select(*[F.col(f"b.{c}").alias(c) for c in absences.columns]))


def record_absences(absences: DataFrame, employees: DataFrame) -> DataFrame:
    cur = current_absence_reports(absences)
    s, e = parse_date("start_date"), parse_date("end_date")
    cur = flag_missing(cur, ["employee_id"], employees, ["employee_id"], "_no_emp")
    cur = flag_missing(cur, ["substitute_id"], employees, ["employee_id"], "_no_sub")
    d = cur.withColumn("reason", first_reason(
        ("date", s.isNull() | is_invalid_date("end_date")),
        ("rule", e < s),
        ("parent", F.col("_no_emp") | F.col("_no_sub")))).drop("_no_emp", "_no_sub")
    d = d.withColumn("_start", s)
    rank = F.struct(F.col("recorded_at"), open_end(e), F.col("substitute_id").isNotNull(),
                    F.coalesce("substitute_id", F.lit("")), F.col("start_date"))
    win = (d.filter(F.col("reason").isNull()).groupBy("employee_id", "_start")
           .agg(F.max(rank).alias("_win")))
    d = d.join(win, ["employee_id", "_start"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(rank != F.col("_win"), F.lit("key"))))
    return d.drop("_win", "_start").withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def absence_rule(employees: DataFrame, absences: DataFrame) -> DataFrame:
    """``absences`` (dates parsed) with ``reason``: the first rule they break."""
    d = flag_missing(absences, ["employee_id"], employees, ["employee_id"], "_no_emp")
    d = flag_missing(d, ["substitute_id"], employees, ["employee_id"], "_no_sub")
    return d.withColumn("reason", first_reason(
        ("rule", F.col("end_date") < F.col("start_date")),
        ("parent", F.col("_no_emp") | F.col("_no_sub")))).drop("_no_emp", "_no_sub")


def merge_absences(stored: DataFrame, batch: DataFrame, employees: DataFrame) -> DataFrame:
    """What each absence of ``batch`` does to the ``stored`` ones; both have
    one row per employee and start date, with dates parsed.  Returns the batch
    with ``status``, ``reason`` and the values stored before and afterwards."""
    key = ["employee_id", "start_date"]
    old = stored.select(*key, F.col("substitute_id").alias("old_substitute_id"), F.col("end_date").alias("old_end_date"),
                        F.lit(True).alias("_held"))
    d = absence_rule(employees, batch).join(old, key, "left")
    same = (F.col("substitute_id").eqNullSafe(F.col("old_substitute_id"))
            & F.col("end_date").eqNullSafe(F.col("old_end_date")))
    status = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_held").isNull(), "inserted")
              .when(same, "unchanged").otherwise("updated"))
    rejected = F.col("reason").isNotNull()
    return d.select(
        *key, status.alias("status"), "reason", "old_substitute_id",
        F.when(rejected, F.col("old_substitute_id")).otherwise(F.col("substitute_id")).alias("new_substitute_id"),
        "old_end_date", F.when(rejected, F.col("old_end_date")).otherwise(F.col("end_date")).alias("new_end_date"),
        "recorded_at")


def choose_substitutes(absences: DataFrame, candidates: DataFrame) -> DataFrame:
    """For current absences without a substitute: the smallest first
    candidate over the roles they leave empty."""
    pick = (candidates.filter(F.col("first_candidate").isNotNull())
            .groupBy("employee_id", F.col("absence_start").alias("start_date"))
            .agg(F.min("first_candidate").alias("substitute_id")))
    return (absences.filter(F.col("substitute_id").isNull())
            .select("employee_id", "start_date").join(pick, ["employee_id", "start_date"]))
