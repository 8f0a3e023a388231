"""Comparing snapshots of the plan, so that later jobs need to handle only what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.operators import differences as D
from worksite.sources.schemas import DATE_COLUMNS, PRIMARY_KEYS
from worksite.sources.store import JobOutputs

SET_COLUMNS = {"subprojects": ["prerequisite_ids"], "employees": ["professions"]}


def snapshot_diff(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, change, changed_columns) for every row inserted,
    deleted or changed between two snapshots, given as tables by name.  The
    tables must have a number as their key.

    Writes ``difference/<table>`` with the new values, and ``<table>``: the
    old snapshot after the difference has been applied.
    """
    out = JobOutputs(spark, "snapshot_diff")
    found = []
    for name in old:
        keys, rules = PRIMARY_KEYS[name], (DATE_COLUMNS.get(name, []), SET_COLUMNS.get(name, []))
        if len(keys) != 1 or old[name].schema[keys[0]].dataType.typeName() != "long":
            raise ValueError(f"{name} has no number as its key")
        out.write(f"differing/{name}", D.differing_keys(old[name], new[name], keys, *rules))
        out.write(f"difference/{name}", D.describe_difference(out.read(f"differing/{name}"), old[name], new[name], keys, *rules))
        difference = out.read(f"difference/{name}")
        out.write(name, D.apply_difference(old[name], difference, keys))
        found.append(difference.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("row_id"), "change",
                                       "changed_columns"))
    return reduce(DataFrame.unionByName, found)
