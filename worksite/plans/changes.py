"""Change jobs: validated inserts and patches that write new snapshots.

Each job writes its decisions and the new table snapshot into a fresh run
folder and returns the decisions read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.functions.dates import parse_date
from worksite.operators import changes as C
from worksite.operators import staff as S
from worksite.operators.feeds import current_absences, parsed_absences
from worksite.operators.graph import _cut
from worksite.operators.integrity import qualifications_of, row_reason
from worksite.plans.integrity import PARENTS
from worksite.sources.schemas import PRIMARY_KEYS
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables

DECIDED = ["status", "reason"]


def _with_stored(stored: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """The new snapshot: what the table held, then what was accepted."""
    return accepted if stored is None else stored.select(*accepted.columns).unionByName(accepted)


def append_rows(spark: SparkSession, data_dir: str, batch: DataFrame, stored: DataFrame | None = None,
                name: str = "profession_requirements") -> DataFrame:
    """Insert the rows of ``batch`` (with a unique ``seq``) into the ``stored``
    table ``name`` (None: an empty one).  A row is rejected for the first that
    applies: a required value is missing, a date is invalid, a value rule is
    broken, the raw tables have no parent for a reference, or its key is taken.
    A stored key wins, and among valid rows of one key the lowest seq."""
    t = RawTables(spark, data_dir)
    columns = [c for c in batch.columns if c != "seq"]
    missing = F.lit(False)
    for column, parent, key in PARENTS.get(name, []):
        batch = C.flag_missing(batch, [column], t.get(parent), [key], f"_no_{column}")
        missing = missing | F.col(f"_no_{column}")
    if name == "employee_reservations":
        batch = C.flag_missing(batch, ["employee_id", "profession"], qualifications_of(t.employees),
                               ["employee_id", "profession"], "_no_qualification")
        missing = missing | F.col("_no_qualification")
    reason = row_reason(name)
    checks = [(r, reason == r) for r in ("null", "date", "rule")] + [("parent", missing)]
    # keys with a date compare as dates, however they are written
    dated = "start_date" in PRIMARY_KEYS[name]
    key = [c if c != "start_date" else "_start" for c in PRIMARY_KEYS[name]]
    if dated:
        batch = batch.withColumn("_start", parse_date("start_date"))
    held = stored.withColumn("_start", parse_date("start_date")) if dated and stored is not None else stored
    out = JobOutputs(spark, "append_rows")
    result = out.write_result(C.append(held, batch, key, checks).select("seq", *columns, *DECIDED), layout=["seq"])
    accepted = result.filter(F.col("status") == "accepted").select(*columns)
    out.write(name, _with_stored(stored, accepted), layout=PRIMARY_KEYS[name][:1])
    out.write("rejected", result.filter(F.col("status") == "rejected"))
    return result


def update_rows(spark: SparkSession, name: str, table: DataFrame, match: list[str],
                patches: DataFrame, row_ok: Column) -> DataFrame:
    """Patch the rows of ``table`` that equal a patch in the ``match`` columns.

    ``patches`` hold those columns, ``seq`` and, for every column x to set,
    ``new_x``.  Of patches that match the same rows only the lowest ``seq`` is
    considered; the others are stored as conflicts.  A patch is rejected whole
    if ``row_ok``, which sees the old row and the new values, fails on a row it
    touches.  Returns the touched rows with the new values and ``status``;
    ``name`` is what the new snapshot is stored as."""
    sets = [c for c in patches.columns if c.startswith("new_")]
    first = patches.groupBy(*match).agg(F.min(F.struct("seq", *sets)).alias("_first"))
    out = JobOutputs(spark, "update_rows")
    result = out.write_result(
        C.patch(table, first.select(*match, *[F.col(f"_first.{c}").alias(c) for c in sets]), match, row_ok))
    new = (result.filter(F.col("status") == "changed").select(*match, *sets).distinct()
           .withColumn("_changed", F.lit(True)))
    out.write(name, table.join(new, match, "left").select(*[
        F.when(F.col("_changed"), F.col(f"new_{c}").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if f"new_{c}" in sets else F.col(c) for c in table.columns]), layout=match[:1])
    out.write("rejected_patches", result.filter(F.col("status") == "rejected"))
    out.write("conflicting_patches", patches.join(first, match).filter(F.col("seq") > F.col("_first.seq")).drop("_first"))
    return result


def _apply_requirement_ends(req: DataFrame, decided: DataFrame) -> DataFrame:
    changed = decided.filter(F.col("status") == "changed").select(
        "requirement_id", F.date_format("new_end_date", "yyyy-MM-dd").alias("_ne"))
    return (req.join(changed, "requirement_id", "left")
            .withColumn("end_date", F.coalesce("_ne", "end_date")).drop("_ne")
            .select(*req.columns))


def extend_machine_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align requirement ends with their subproject's end; store the result."""
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "extend_machine_requirements")
    result = out.write_result(C.extend_machine_requirements(t.machine_requirements,
                                                            t.subprojects),
                              layout=["requirement_id"])
    out.write("machine_requirements", _apply_requirement_ends(t.machine_requirements, result),
              layout=["subproject_id"])
    return result


def reserve_machines(spark: SparkSession, data_dir: str, requirements: DataFrame,
                     reservations: DataFrame, stored_requirements: DataFrame | None = None,
                     stored_reservations: DataFrame | None = None) -> DataFrame:
    """Insert requirements, then reservations, into the stored tables (None:
    empty ones); one row per distinct reservation."""
    t = RawTables(spark, data_dir)
    req, res = C.reserve_machines(requirements, reservations, t.machine_items,
                                  t.machine_models, t.subprojects, stored_requirements,
                                  stored_reservations)
    out = JobOutputs(spark, "reserve_machines")
    req = out.spark.read.parquet(out.write("requirement_decisions", req))
    out.write("machine_requirements", _with_stored(
        stored_requirements, req.filter(F.col("status") == "accepted").select(*requirements.columns)),
        layout=["subproject_id"])
    result = out.write_result(res.select("item_id", "requirement_id", "status", "reason"),
                              layout=["requirement_id"])
    out.write("machine_reservations", _with_stored(
        stored_reservations, result.filter(F.col("status") == "accepted").select("item_id", "requirement_id")),
        layout=["requirement_id"])
    copies = res.filter(F.col("copies") > 1).select(
        "item_id", "requirement_id", F.lit("rejected").alias("status"),
        F.lit("key").alias("reason"), (F.col("copies") - 1).alias("n_rows"))
    rejected = (req.filter(F.col("status") == "rejected")
                .select(F.lit("machine_requirements").alias("table_name"),
                        F.to_json(F.struct(*requirements.columns)).alias("row"), "reason")
                .unionByName(result.filter(F.col("status") == "rejected").select(
                    F.lit("machine_reservations").alias("table_name"),
                    F.to_json(F.struct("item_id", "requirement_id")).alias("row"), "reason"))
                .unionByName(copies.select(F.lit("machine_reservations").alias("table_name"),
                                           F.to_json(F.struct("item_id", "requirement_id",
                                                              "n_rows")).alias("row"),
                                           "reason")))
    out.write("rejected", rejected)
    return result


def record_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current outage reports of known items; bookings are not touched."""
    t = RawTables(spark, data_dir)
    d = C.record_outages(t.machine_outages, t.machine_items)
    out = JobOutputs(spark, "record_outages")
    d = out.spark.read.parquet(out.write("decisions", d))
    out.write("machine_outages", d.filter(F.col("status") == "accepted").select(
        "item_id", parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"), "recorded_at"), layout=["item_id"])
    out.write("rejected", d.filter(F.col("status") == "rejected"))
    return out.write_result(d.select("item_id", F.col("start_date").alias("start_text"),
                                     *DECIDED))


def register_machines(spark: SparkSession, data_dir: str, items: DataFrame) -> DataFrame:
    """Catalogue models the items use but the catalogue lacks, then register
    the items; items without a model are rejected."""
    t = RawTables(spark, data_dir)
    added, models = C.register_machines(t.machine_models, items)
    out = JobOutputs(spark, "register_machines")
    out.write("machine_models", models)
    out.write("machine_items", items.filter(F.col("model").isNotNull()), layout=["item_id"])
    out.write("rejected_items", items.filter(F.col("model").isNull()))
    return out.write_result(added)


def add_profession_requirements(spark: SparkSession, data_dir: str,
                                batch: DataFrame) -> DataFrame:
    """Append requirement rows (subproject_id, profession, required_amount)
    for subprojects that exist and do not ask for that profession yet."""
    t = RawTables(spark, data_dir)
    d = C.add_profession_requirements(t.profession_requirements, t.subprojects, batch)
    out = JobOutputs(spark, "add_profession_requirements")
    result = out.write_result(d.select("subproject_id", "profession", *DECIDED,
                                       "required_amount"))
    out.write("profession_requirements", t.profession_requirements.unionByName(
        result.filter(F.col("status") == "accepted").select(
            "subproject_id", "profession", "required_amount")), layout=["subproject_id"])
    return result.drop("required_amount")


def reserve_employees(spark: SparkSession, data_dir: str, batch: DataFrame,
                      stored: DataFrame | None = None) -> DataFrame:
    """Book staff in the ``stored`` table (None: an empty one): the subproject
    must exist, the person must hold the profession and the booking must be
    new; overlapping bookings and unrequested roles are accepted."""
    t = RawTables(spark, data_dir)
    d = C.reserve_employees(batch, t.subprojects, t.employees, stored)
    out = JobOutputs(spark, "reserve_employees")
    result = out.write_result(d, layout=["subproject_id"])
    accepted = result.filter(F.col("status") == "accepted").select(
        "subproject_id", "profession", "employee_id")
    out.write("employee_reservations", _with_stored(stored, accepted), layout=["subproject_id"])
    out.write("rejected", result.filter(F.col("status") == "rejected"))
    return result


def record_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current leave reports as absences; reject bad dates, unknown
    people and ends before starts."""
    t = RawTables(spark, data_dir)
    d = C.record_absences(t.absences, t.employees)
    out = JobOutputs(spark, "record_absences")
    d = out.spark.read.parquet(out.write("decisions", d))
    out.write("absences", d.filter(F.col("status") == "accepted").select(
        "employee_id", "substitute_id", parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"), "recorded_at"), layout=["employee_id"])
    out.write("rejected", d.filter(F.col("status") == "rejected"))
    return out.write_result(d.select("employee_id", F.col("start_date").alias("start_text"),
                                     *DECIDED))


def absence_changes(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Merge the leave reports recorded from ``since`` on (a day, UTC) into the
    absences known before, and tell what each does: new leaves, substitutes
    chosen, ends set or moved, and reports rejected by a rule."""
    t = RawTables(spark, data_dir)
    later = F.col("recorded_at") >= F.lit(f"{since} 00:00:00 UTC").cast("timestamp")
    out = JobOutputs(spark, "absence_changes")
    stored = C.absence_rule(t.employees, current_absences(t.absences.filter(~later)))
    stored = spark.read.parquet(out.write("stored", stored.filter(F.col("reason").isNull()).drop("reason")))
    decided = C.merge_absences(stored, current_absences(t.absences.filter(later)), t.employees)
    decided = spark.read.parquet(out.write("decisions", decided, layout=["employee_id"]))
    out.write("rejected", decided.filter(F.col("status") == "rejected"))
    out.write("quarantine", parsed_absences(t.absences.filter(later)).filter("bad_dates").select(*t.absences.columns))
    changed = decided.filter(F.col("status").isin("inserted", "updated")).select(
        "employee_id", F.col("new_substitute_id").alias("substitute_id"), "start_date",
        F.col("new_end_date").alias("end_date"), "recorded_at")
    kept = stored.join(changed, ["employee_id", "start_date"], "left_anti").select(*changed.columns)
    out.write("absences", kept.unionByName(changed), layout=["employee_id"])
    return decided.drop("recorded_at")


def substitute_choices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current absences, chosen substitutes) with all choices seeing the
    old calendar."""
    t = RawTables(spark, data_dir)
    absences = current_absences(t.absences).cache()
    busy = S.busy_periods(t.employee_reservations, t.subprojects, absences)
    impact = _cut(S.absence_impact(absences, t.employee_reservations, t.subprojects))
    cands = S.substitute_candidates(impact, t.employees, busy)
    return absences, C.choose_substitutes(absences, cands)


def assign_substitutes(spark: SparkSession, data_dir: str, choices: DataFrame | None = None) -> DataFrame:
    """Store substitutes in a new absences snapshot.

    ``choices(employee_id, start_date date, substitute_id)``, one row an absence,
    are stored as given, also over an earlier substitute; those that name no
    current absence or no known employee are stored as rejected.  Without
    choices, every absence that has no substitute gets the lowest-coded free
    colleague."""
    out = JobOutputs(spark, "assign_substitutes")
    key = ["employee_id", "start_date"]
    if choices is None:
        absences, chosen = substitute_choices(spark, data_dir)
    else:
        t = RawTables(spark, data_dir)
        absences = spark.read.parquet(out.write("current_absences", current_absences(t.absences)))
        known = t.employees.select(F.col("employee_id").alias("substitute_id")).distinct()
        chosen = choices.join(absences.select(*key), key, "left_semi").join(known, "substitute_id", "left_semi")
        chosen = chosen.select(*key, "substitute_id")
        out.write("rejected", choices.join(chosen, key, "left_anti"))
    result = out.write_result(chosen, layout=["employee_id"])
    new = (absences.join(result.withColumnRenamed("substitute_id", "_chosen"), key, "left")
           .withColumn("substitute_id", F.coalesce("_chosen", "substitute_id")).drop("_chosen"))
    out.write("absences", new, layout=["employee_id"])
    return result
