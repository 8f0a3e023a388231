"""Jobs that take the caller's own requests: windows, rows to insert, substitutes."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from worksite.plans import changes, machines
from worksite.session import storage_root
from worksite.sources.tables import read_table


def test_many_windows_equal_one_by_one(spark, data_root):
    windows = [("a", "2024-06-01", "2024-06-30"), ("b", "2019-01-31", "2019-02-01"), ("c", "2023-03-03", "2024-12-31"),
               ("d", "2025-05-05", "2025-05-05"), ("e", "2024-06-30", "2024-06-01"), ("f", None, "2024-06-01")]
    requests = spark.createDataFrame(windows, "request_id string, lo string, hi string").select(
        "request_id", F.col("lo").cast("date").alias("lo"), F.col("hi").cast("date").alias("hi"))
    for folder in ("sf0.001", "odd"):
        where = f"{data_root}/{folder}"
        got = sorted(map(tuple, machines.free_machines_in_windows(spark, where, requests).collect()), key=str)
        want = [(name, *r) for name, lo, hi in windows[:4] for r in machines.free_machines(spark, where, lo, hi).collect()]
        assert got == sorted(want, key=str) and got
    assert machines.free_machines_in_windows(spark, where, requests.limit(0)).count() == 0


def test_inserts_into_other_tables(spark, small_dir):
    item = read_table(spark, small_dir, "machine_items").first().item_id
    rows = [  # made-up outage reports
        (1, item, "2024-5-1", None), (2, item, "2024-05-01", "2024-05-09"), (3, -5, "2024-05-01", None),
        (4, item, "2024-13-01", None), (5, item, "2024-05-03", "2024-05-01"), (6, None, "2024-05-03", None),
        (7, item, "2024-06-01", None)]
    batch = spark.createDataFrame([(*r, dt.datetime(2024, 7, 1)) for r in rows],
                                  "seq long, item_id long, start_date string, end_date string, recorded_at timestamp")
    stored = batch.filter("seq = 7").drop("seq")
    found = changes.append_rows(spark, small_dir, batch, stored, "machine_outages").collect()
    assert {r.seq: r.reason for r in found} == {1: None, 2: "key", 3: "parent", 4: "date", 5: "rule", 6: "null", 7: "key"}


def test_chosen_substitutes_are_stored(spark, small_dir):
    from worksite.operators.feeds import current_absences
    absences = current_absences(read_table(spark, small_dir, "absences")).orderBy("employee_id", "start_date").limit(2).collect()
    known = read_table(spark, small_dir, "employees").first().employee_id
    (a, b) = absences
    choices = spark.createDataFrame([(a.employee_id, a.start_date, known), (b.employee_id, b.start_date, "nobody"),
                                     ("nobody", a.start_date, known)], "employee_id string, start_date date, substitute_id string")
    assert [tuple(r) for r in changes.assign_substitutes(spark, small_dir, choices).collect()] == [
        (a.employee_id, a.start_date, known)]
    run = max(glob.glob(f"{storage_root(spark)}/worksite/assign_substitutes/*"))
    stored = {(r.employee_id, r.start_date): r.substitute_id for r in spark.read.parquet(f"{run}/absences").collect()}
    assert stored[a.employee_id, a.start_date] == known and stored[b.employee_id, b.start_date] == b.substitute_id
    assert spark.read.parquet(f"{run}/rejected").count() == 2
