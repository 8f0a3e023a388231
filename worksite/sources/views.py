"""SQL access to a validated snapshot: tables and the as-of views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from worksite.sources.schemas import TABLE_NAMES


def register_views(spark: SparkSession, snapshot_dir: str, as_of: str) -> list[str]:
    """Register every snapshot table as a temp view, plus three views:
    ``on_leave`` (absences covering ``as_of``, open-ended included),
    ``missing_substitute`` (absences without a substitute) and
    ``average_absence`` (mean end - start days per employee, 0 for those
    never absent, and an overall 'All' row)."""
    names = []
    for t in TABLE_NAMES:
        spark.read.parquet(f"{snapshot_dir}/{t}").createOrReplaceTempView(t)
        names.append(t)
    spark.sql(f"""
        CREATE OR REPLACE TEMP VIEW on_leave AS
        SELECT * FROM absences
        WHERE start_date <= DATE'{as_of}' AND (end_date IS NULL OR end_date >= DATE'{as_of}')""")
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW missing_substitute AS
        SELECT * FROM absences WHERE substitute_id IS NULL""")
    spark.sql("""
        CREATE OR REPLACE TEMP VIEW average_absence AS
        WITH closed AS (
            SELECT employee_id, datediff(end_date, start_date) AS len
            FROM absences WHERE end_date IS NOT NULL AND end_date >= start_date)
        SELECT e.employee_id, coalesce(avg(c.len), 0.0) AS avg_days
        FROM (SELECT DISTINCT employee_id FROM employees) e
        LEFT JOIN closed c ON c.employee_id = e.employee_id
        GROUP BY e.employee_id
        UNION ALL
        SELECT 'All', avg(len) FROM closed""")
    return names + ["on_leave", "missing_substitute", "average_absence"]
