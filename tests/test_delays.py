"""Slack and outage delays against plain recursion, on the tables and on a made-up plan."""

from collections import defaultdict
from datetime import timedelta

import pytest

from worksite.operators import schedule as S
from worksite.plans import cases, schedule
from worksite.sources.tables import read_table


def edges_of(sub):
    waits, after = defaultdict(set), defaultdict(set)
    for r in S.dependency_edges(sub, keep_self=False).collect():
        waits[r.dependant_id].add(r.prerequisite_id)
        after[r.prerequisite_id].add(r.dependant_id)
    return waits, after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_slack_equals_recursion(spark, data_root, folder):
    sub = read_table(spark, f"{data_root}/{folder}", "subprojects")
    plan = {r.subproject_id: (r.new_start, r.new_end) for r in S.forward_schedule(sub).collect()}
    project = {r.subproject_id: r.project_id for r in sub.collect()}
    finish = {}
    for v, (_, end) in plan.items():
        finish[project[v]] = max(finish.get(project[v], end), end)
    _, after = edges_of(sub)
    memo = {}

    def latest(v):
        if v not in memo:
            memo[v] = min([finish[project[v]], *[latest(d) - (plan[d][1] - plan[d][0]) for d in after[v] if d in plan]])
        return memo[v]
    rows = schedule.subproject_slack(spark, f"{data_root}/{folder}").collect()
    assert {r.subproject_id: (r.new_end, r.latest_end, r.slack_days) for r in rows} == {
        v: (end, latest(v), (latest(v) - end).days) for v, (_, end) in plan.items()}
    assert len(rows) == len(plan) and min(r.slack_days for r in rows) == 0
    assert {project[r.subproject_id] for r in rows if r.slack_days == 0} == set(finish)


def test_delays_pass_through_cycles_and_gaps(spark):
    rows = [  # id, first and last day of May 2024, waits for
        (1, "2024-5-1", "2024-5-3", []), (2, "2024-5-3", "2024-5-9", [1]), (3, "2024-13-1", "2024-5-9", [2]),
        (4, "2024-5-9", "2024-5-10", [3, 4]), (5, "2024-5-1", "2024-5-2", [6]), (6, "2024-5-1", "2024-5-2", [5]),
        (7, "2024-5-2", "2024-5-4", [6]), (8, "2024-5-1", "2024-5-1", None)]
    sub = spark.createDataFrame([(i, a, b, 1, w) for i, a, b, w in rows],
                                "subproject_id long, start_date string, end_date string, project_id long, prerequisite_ids array<long>")
    own = spark.createDataFrame([(1, 4), (2, 9), (4, 2), (5, 3), (8, 0)], "subproject_id long, own_delay long")
    got = {r.subproject_id: (r.own_delay, (r.new_start - r.old_start).days, (r.new_end - r.old_end).days)
           for r in S.delayed_subprojects(sub, own).collect()}
    assert got == {1: (4, 0, 4), 2: (9, 4, 9), 4: (2, 9, 9), 5: (3, 3, 3), 6: (0, 3, 3), 7: (0, 3, 3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outage_delays_equal_all_ancestors(spark, data_root, folder):
    from worksite.plans import machines
    where = f"{data_root}/{folder}"
    sub = read_table(spark, where, "subprojects")
    ends = {(r.item_id, r.start_date): r.end_date for r in cases.current_outages(
        read_table(spark, where, "machine_outages")).collect()}
    own = defaultdict(int)
    for r in machines.outage_impact(spark, where).collect():
        end = ends[r.item_id, r.outage_start]
        own[r.subproject_id] = max(own[r.subproject_id], (end - r.outage_start).days if end else 0)
    passed = defaultdict(int)
    for r in schedule.transitive_prerequisites(spark, where).collect():
        passed[r.subproject_id] = max(passed[r.subproject_id], own.get(r.ancestor_id, 0))
    want = {}
    for r in S.sub_dates(sub).collect():
        delay, later = own.get(r.subproject_id, 0), passed[r.subproject_id]
        if r.start and r.end and max(delay, later) > 0:
            want[r.subproject_id] = (delay, r.start, r.end, r.start + timedelta(later), r.end + timedelta(max(delay, later)))
    rows = cases.outage_delays(spark, where).collect()
    assert {r.subproject_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 0
