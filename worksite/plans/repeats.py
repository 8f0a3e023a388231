"""Planning work again that has been planned before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.operators import integrity as I
from worksite.operators.changes import with_sequence
from worksite.plans.integrity import LAYOUT, LOAD_ORDER, accept_table
from worksite.sources.schemas import DATE_COLUMNS
from worksite.sources.store import JobOutputs
from worksite.sources.tables import RawTables

COPIED = ["projects", "subprojects", "profession_requirements", "machine_requirements"]
GREATEST_KEY = (1 << 63) - 1


def new_keys(rows: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    """(key, new_key): a key for a copy of each row, held by no row of ``taken``."""
    held = taken.agg(F.max(key).alias("top"), F.min(key).alias("low"), F.count(F.lit(1)).alias("n")).first()
    numbered = with_sequence(rows.select(key), [F.col(key)], "_n")
    above = held["n"] == 0 or held["top"] <= GREATEST_KEY - held["n"]
    new = F.lit(held["top"] or 0) + F.col("_n") if above else F.lit(held["low"]) - F.col("_n")
    return numbered.select(key, new.cast("long").alias(f"new_{key}"))


def _moved(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key`` replaced by the copy's."""
    return rows.join(keys, key).withColumn(key, F.col(f"new_{key}")).drop(f"new_{key}")


def _as_text(name: str, rows: DataFrame) -> DataFrame:
    for c in DATE_COLUMNS.get(name, []):
        rows = rows.withColumn(c, F.date_format(c, "yyyy-MM-dd"))
    return rows


def repeat_projects(spark: SparkSession, data_dir: str, days: int = 364) -> DataFrame:
    """Plan every valid project again ``days`` later: its subprojects, their
    dependencies and their needs of staff and machines are copied under new
    keys; bookings are not.

    Stores the four tables with old and new rows, once all of them keep the
    declared rules.  Returns one row per copied subproject, with the original
    and what was copied with it.
    """
    t = RawTables(spark, data_dir)
    out = JobOutputs(spark, "repeat_projects")
    stored: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        if name in (*COPIED, "professions", "machine_models"):
            accept_table(out, name, t.get(name), stored)
    keys = {key: spark.read.parquet(out.write(f"keys/{key}", new_keys(stored[name], t.get(name), key)))
            for name, key in (("projects", "project_id"), ("subprojects", "subproject_id"),
                              ("machine_requirements", "requirement_id"))}
    later = {name: stored[name].withColumns({c: F.date_add(c, days) for c in DATE_COLUMNS.get(name, [])}) for name in COPIED}

    # the copies wait for each other as the originals do, across projects too
    waits = (stored["subprojects"].select("subproject_id", F.posexplode("prerequisite_ids").alias("_pos", "_old"))
             .join(keys["subproject_id"].select(F.col("subproject_id").alias("_old"), F.col("new_subproject_id").alias("_new")), "_old")
             .groupBy("subproject_id").agg(F.array_sort(F.collect_list(F.struct("_pos", "_new")))["_new"].alias("_waits")))
    subprojects = later["subprojects"].join(waits, "subproject_id", "left").withColumn("prerequisite_ids", F.coalesce(
        "_waits", F.when(F.col("prerequisite_ids").isNotNull(), F.array().cast("array<long>")))).drop("_waits")
    copies = {
        "projects": _moved(later["projects"], keys["project_id"], "project_id"),
        "subprojects": _moved(_moved(subprojects, keys["project_id"], "project_id"), keys["subproject_id"], "subproject_id"),
        "profession_requirements": _moved(later["profession_requirements"], keys["subproject_id"], "subproject_id"),
        "machine_requirements": _moved(_moved(later["machine_requirements"], keys["subproject_id"], "subproject_id"),
                                       keys["requirement_id"], "requirement_id"),
    }
    whole = {}
    for name in COPIED:
        copies[name] = spark.read.parquet(out.write(f"copies/{name}", copies[name]))
        whole[name] = stored[name].unionByName(copies[name])
        broken = I.validate_table(name, _as_text(name, whole[name])).filter(F.col("reason").isNotNull())
        if not broken.isEmpty():
            raise ValueError(f"copied rows of {name} break a rule: {broken.first().reason}")
    for name in COPIED:
        out.write(name, whole[name], layout=LAYOUT[name])

    def counted(name: str, column: str) -> DataFrame:
        return copies[name].groupBy("subproject_id").agg(F.count(F.lit(1)).alias(column))
    result = (copies["subprojects"].join(keys["subproject_id"].select(
        F.col("subproject_id").alias("source_id"), F.col("new_subproject_id").alias("subproject_id")), "subproject_id")
        .join(counted("profession_requirements", "n_professions"), "subproject_id", "left")
        .join(counted("machine_requirements", "n_machines"), "subproject_id", "left"))
    return out.write_result(result.select(
        "source_id", "subproject_id", "project_id", "start_date", "end_date",
        F.coalesce(F.size("prerequisite_ids"), F.lit(0)).cast("long").alias("n_prerequisites"),
        F.coalesce("n_professions", F.lit(0)).alias("n_professions"), F.coalesce("n_machines", F.lit(0)).alias("n_machines")))
