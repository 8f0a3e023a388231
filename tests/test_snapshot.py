"""The validated snapshot keeps its laws."""

from pyspark.sql import functions as F

from worksite.plans import integrity
from worksite.sources.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS


def test_load_snapshot_laws(spark, small_dir):
    counts = {r.table_name: r for r in integrity.load_snapshot(spark, small_dir).collect()}
    assert len(counts) == 12
    for r in counts.values():
        assert r.rows_accepted + r.rows_rejected <= r.rows_read
    snap = {t: spark.table(t) for t in PRIMARY_KEYS}
    for t, df in snap.items():
        assert df.count() == counts[t].rows_accepted
        for c in REQUIRED_COLUMNS[t]:
            assert df.filter(F.col(c).isNull()).count() == 0, (t, c)
        key = PRIMARY_KEYS[t]
        assert df.groupBy(*key).count().filter("count > 1").count() == 0, t
    refs = [("subprojects", "project_id", "projects", "project_id"),
            ("machine_reservations", "requirement_id", "machine_requirements", "requirement_id"),
            ("machine_reservations", "item_id", "machine_items", "item_id"),
            ("absences", "substitute_id", "employees", "employee_id")]
    for child, col, parent, pcol in refs:
        orphans = snap[child].filter(F.col(col).isNotNull()).join(
            snap[parent].select(F.col(pcol).alias(col)), col, "left_anti")
        assert orphans.count() == 0, (child, col)
    bad = snap["subprojects"].select("subproject_id", F.explode("prerequisite_ids").alias("p")) \
        .join(snap["subprojects"].select(F.col("subproject_id").alias("p")), "p", "left_anti")
    assert bad.count() == 0
    assert spark.sql("SELECT count(*) AS n FROM average_absence WHERE employee_id = 'All'") \
        .first().n == 1
