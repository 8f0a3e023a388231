"""Repeated projects are whole copies under keys that nothing else has."""

import glob

from pyspark.sql import functions as F

from worksite.plans.repeats import COPIED, new_keys, repeat_projects
from worksite.session import storage_root
from worksite.sources.schemas import PRIMARY_KEYS
from worksite.sources.tables import read_table


def test_copies_keep_their_links(spark, small_dir):
    rows = repeat_projects(spark, small_dir).collect()
    run = max(glob.glob(f"{storage_root(spark)}/worksite/repeat_projects/*"))
    old = {n: spark.read.parquet(f"{run}/snapshot/{n}") for n in COPIED}
    new = {n: spark.read.parquet(f"{run}/{n}") for n in COPIED}
    for name in COPIED:
        assert new[name].count() == 2 * old[name].count()
        assert old[name].exceptAll(new[name]).isEmpty()
        assert new[name].groupBy(*PRIMARY_KEYS[name]).count().filter("count > 1").isEmpty()
    source = {r.subproject_id: r for r in old["subprojects"].collect()}
    copy = {r.subproject_id: r for r in new["subprojects"].collect()}
    key = {r.source_id: r.subproject_id for r in rows}
    assert set(key) == set(source) and not set(key.values()) & {
        r.subproject_id for r in read_table(spark, small_dir, "subprojects").collect()}
    needs = {n: {r.subproject_id: r["count"] for r in old[n].groupBy("subproject_id").count().collect()}
             for n in COPIED[2:]}
    projects = {}
    for r in rows:
        a, b = source[r.source_id], copy[r.subproject_id]
        assert [key[p] for p in a.prerequisite_ids or []] == (b.prerequisite_ids or [])
        assert (b.start_date - a.start_date).days == (r.end_date - a.end_date).days == 364
        assert projects.setdefault(a.project_id, r.project_id) == r.project_id == b.project_id
        assert (r.n_prerequisites, r.n_professions, r.n_machines) == (
            len(b.prerequisite_ids or []), *[needs[n].get(r.source_id, 0) for n in COPIED[2:]])
    assert len(set(projects.values())) == len(projects)


def test_keys_below_when_none_are_left_above(spark):
    taken = spark.createDataFrame([((1 << 63) - 2,), (5,), (9,)], "id long")
    assert {r.new_id for r in new_keys(taken.filter(F.col("id") > 5), taken, "id").collect()} == {4, 3}
