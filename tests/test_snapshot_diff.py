"""Differences between snapshots; the subprojects are made up for the test."""

import glob
import os

from worksite.plans.snapshots import snapshot_diff
from worksite.session import storage_root
from worksite.sources.schemas import RAW_SCHEMAS

OLD = [(1, "roof", "2024-1-5", "2024-02-01", 7, [2, 3]), (2, "walls", "2024-01-05", None, 7, None),
       (3, "paint", "soon", "2024-02-30", 7, [1]), (4, "lift", "2024-01-05", "2024-02-01", 7, [5]),
       (5, None, None, None, None, [])]
NEW = [(1, "roof", "2024-01-05", "2024-2-1", 7, [3, 2, 2]), (2, "walls", "2024-01-05", "2024-03-01", 8, []),
       (3, "paint", "soon ", "2024-2-30", 7, [1]), (5, "", None, None, None, None),
       (6, "yard", "2024-01-05", "2024-02-01", 7, [None])]


def _found(spark, old, new):
    tables = [{"subprojects": spark.createDataFrame(rows, RAW_SCHEMAS["subprojects"])} for rows in (old, new)]
    return {r.row_id: (r.change, r.changed_columns) for r in snapshot_diff(spark, *tables).collect()}


def test_rows_that_differ(spark):
    assert _found(spark, OLD, NEW) == {
        2: ("changed", ["end_date", "project_id"]), 3: ("changed", ["end_date", "start_date"]),
        4: ("deleted", None), 5: ("changed", ["name"]), 6: ("inserted", None)}
    run = max(glob.glob(f"{storage_root(spark)}/worksite/snapshot_diff/*"), key=lambda p: os.stat(p).st_mtime_ns)
    applied = [tuple(r) for r in spark.read.parquet(f"{run}/subprojects").collect()]
    assert len(applied) == len(NEW) and _found(spark, applied, NEW) == {}


def test_swapped_equal_and_empty_snapshots(spark):
    swap = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    there = _found(spark, OLD, NEW)
    assert _found(spark, NEW, OLD) == {k: (swap[c], cols) for k, (c, cols) in there.items()}
    assert _found(spark, OLD, OLD) == {}
    assert set(_found(spark, [], NEW).values()) == {("inserted", None)}
