"""Physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python, and scans read only the columns they need."""

import pytest

from worksite.plans import machines, reports, schedule, staff

JOBS = [machines.free_machines, machines.outage_impact, machines.machine_double_bookings,
        machines.monthly_model_utilization, staff.employee_busy_intervals,
        staff.absence_impact, staff.daily_profession_demand, staff.employee_double_bookings,
        schedule.dependency_violations, schedule.direct_dependants, reports.project_staff,
        reports.project_dossier]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scan_prunes_columns(spark, small_dir):
    plan = machines.machines_per_model(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint,model:string>" in plan
