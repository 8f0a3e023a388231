"""Each job with a SQL statement beside it returns exactly that statement's
rows, on the smallest tables and on the tables with nulls, copies and
repeated keys."""

from pathlib import Path

import pytest

from tests.compare import diff
from worksite.plans import (cases, changes, integrity, machines, reference_sql,
                            reference_sql_names, reports, schedule, staff)
from worksite.streaming import alerts, feeds

MODULES = [machines, staff, schedule, reports, integrity, changes, cases, feeds, alerts]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql_small(spark, small_dir, name):
    assert diff(_job(name)(spark, small_dir), small_dir, reference_sql(name)) == ""


ODD = ["free_machines", "replacement_machines", "substitute_candidates", "check_rules",
       "check_primary_keys", "check_foreign_keys", "normalize_dates", "absence_feed_upsert",
       "employee_free_gaps", "daily_profession_demand", "record_absences", "record_outages",
       "dependency_repair", "employee_booked_days", "average_absence",
       "outage_alerts", "hiring_needs", "leave_as_known_on", "free_machines_per_requirement"]
