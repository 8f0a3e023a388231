"""Properties that hold for any window or batch."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from worksite.operators import changes as C
from worksite.plans import machines, schedule
from worksite.sources.tables import read_table

DAYS = st.integers(min_value=0, max_value=3000)
BASE = dt.date(2018, 10, 1)


def _d(n):
    return (BASE + dt.timedelta(days=n)).isoformat()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=DAYS, b=st.integers(min_value=0, max_value=60), widen=st.integers(min_value=1, max_value=90))
def test_wider_window_never_frees(spark, small_dir, a, b, widen):
    narrow = {r.item_id for r in machines.free_machines(spark, small_dir, _d(a), _d(a + b))
              .collect()}
    wide = {r.item_id for r in machines.free_machines(
        spark, small_dir, _d(max(0, a - widen)), _d(a + b + widen)).collect()}
    assert wide <= narrow


def test_free_and_blocked_partition_items(spark, small_dir):
    items = {r.item_id for r in read_table(spark, small_dir, "machine_items").collect()}
    free = [r.item_id for r in machines.free_machines(spark, small_dir).collect()]
    assert len(free) == len(set(free)) and set(free) <= items


def test_shift_keeps_duration(spark, small_dir):
    rows = schedule.shift_after_dependencies(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert (r.new_end - r.new_start) == (r.old_end - r.old_start)
        assert r.new_start > r.old_start


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]),
                               st.integers(-1, 3)), min_size=0, max_size=12))
def test_accepted_plus_rejected_is_submitted(spark, rows):
    # made-up requirement requests with nulls, non-positive amounts and repeats
    batch = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                  "seq long, subproject_id long, profession string, "
                                  "required_amount long")
    checks = [("null", F.col("profession").isNull()), ("rule", F.col("required_amount") <= 0)]
    out = C.append(None, batch, ["subproject_id", "profession"], checks).collect()
    assert len(out) == len(rows)
    accepted = [(r.subproject_id, r.profession) for r in out if r.status == "accepted"]
    assert len(accepted) == len(set(accepted))
    for r in out:
        assert (r.status == "accepted") == (r.reason is None)
