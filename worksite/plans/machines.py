"""Machine jobs: availability, outages, replacement search and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksite.operators import machines as M
from worksite.operators.feeds import current_outages
from worksite.sources.tables import RawTables

# Window used when a caller does not give one.
DEFAULT_LO, DEFAULT_HI = "2024-06-01", "2024-06-30"
DEFAULT_AS_OF = "2024-06-15"
# Ongoing outages are counted up to this day in yearly reports.
OPEN_UNTIL = "2026-12-31"


def free_machines(spark: SparkSession, data_dir: str, lo: str = DEFAULT_LO,
                  hi: str = DEFAULT_HI) -> DataFrame:
    """Items neither reserved nor out of use on any day of [lo, hi]."""
    t = RawTables(spark, data_dir)
    return M.free_machines(t.machine_items, t.machine_reservations, t.machine_requirements,
                           current_outages(t.machine_outages), lo, hi)


def free_machines_in_windows(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Items free in each window of ``requests(request_id, lo, hi)``, all answered at once."""
    t = RawTables(spark, data_dir)
    return M.free_machines_in_windows(requests, t.machine_items, t.machine_reservations, t.machine_requirements,
                                      current_outages(t.machine_outages))


def free_machines_per_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine requirement, the items of its model and how many of them are free on all its days."""
    t = RawTables(spark, data_dir)
    return M.free_machines_per_requirement(t.machine_requirements, t.machine_items, t.machine_reservations,
                                           current_outages(t.machine_outages))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations and subprojects holding an item during a current outage."""
    t = RawTables(spark, data_dir)
    imp = M.outage_impact(current_outages(t.machine_outages), t.machine_reservations,
                          t.machine_requirements)
    return imp.select("item_id", "outage_start", "requirement_id", "subproject_id")


def replacement_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free same-kind replacements for every reservation hit by an outage."""
    t = RawTables(spark, data_dir)
    outages = current_outages(t.machine_outages).cache()
    imp = M.outage_impact(outages, t.machine_reservations, t.machine_requirements)
    return M.replacement_machines(imp, t.machine_items, t.machine_models,
                                  t.machine_reservations, t.machine_requirements, outages)


def machine_reservation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine reservations per subproject, zero when none."""
    t = RawTables(spark, data_dir)
    return M.machine_reservation_count(t.subprojects, t.machine_reservations,
                                       t.machine_requirements)


def model_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model text used by items or requirements is catalogued."""
    t = RawTables(spark, data_dir)
    return M.model_exists(t.machine_items, t.machine_requirements, t.machine_models)


def machines_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical machines per model, out-of-use ones included."""
    return M.machines_per_model(RawTables(spark, data_dir).machine_items)


def free_machines_by_kind(spark: SparkSession, data_dir: str, lo: str = DEFAULT_LO,
                          hi: str = DEFAULT_HI) -> DataFrame:
    """Per kind of machine: how many exist and how many are free in [lo, hi]."""
    t = RawTables(spark, data_dir)
    free = free_machines(spark, data_dir, lo, hi)
    return M.free_machines_by_kind(t.machine_items, t.machine_models, free)


def machines_out_of_use(spark: SparkSession, data_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Items out of use on ``as_of`` with their model."""
    t = RawTables(spark, data_dir)
    return M.machines_out_of_use(current_outages(t.machine_outages), t.machine_items, as_of)


def outage_days_per_model(spark: SparkSession, data_dir: str,
                          open_until: str = OPEN_UNTIL) -> DataFrame:
    """Yearly out-of-use days and affected items per model."""
    t = RawTables(spark, data_dir)
    return M.outage_days_per_model(current_outages(t.machine_outages), t.machine_items,
                                   open_until)


def monthly_model_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each model's machine-days that are reserved."""
    t = RawTables(spark, data_dir)
    return M.monthly_model_utilization(t.machine_items, t.machine_reservations,
                                       t.machine_requirements)


def top_demand_models(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k models with the most reserved machine-days."""
    return M.top_demand_models(monthly_model_utilization(spark, data_dir), k)


def machine_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units asked for against distinct items reserved, per requirement."""
    t = RawTables(spark, data_dir)
    return M.machine_shortfall(t.machine_requirements, t.machine_reservations,
                               t.machine_items)


def machine_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items reserved for two requirements with overlapping dates."""
    t = RawTables(spark, data_dir)
    return M.machine_double_bookings(t.machine_reservations, t.machine_requirements)


def requirements_outside_subproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine requirements dated outside their subproject."""
    t = RawTables(spark, data_dir)
    return M.requirements_outside_subproject(t.machine_requirements, t.subprojects)


# Planning span and shortest idle stretch reported for machines.
IDLE_SPAN_LO, IDLE_SPAN_HI, MIN_IDLE_DAYS = "2019-01-01", "2026-12-31", 7


def machine_idle_windows(spark: SparkSession, data_dir: str, span_lo: str = IDLE_SPAN_LO,
                         span_hi: str = IDLE_SPAN_HI, min_days: int = MIN_IDLE_DAYS) -> DataFrame:
    """Per machine item, the stretches of at least a week with no booking
    and no outage, for lending or servicing machines."""
    t = RawTables(spark, data_dir)
    return M.machine_idle_windows(t.machine_items, t.machine_reservations,
                                  t.machine_requirements, current_outages(t.machine_outages),
                                  span_lo, span_hi, min_days)


def daily_model_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day: units asked for, items reserved and the unfilled rest."""
    t = RawTables(spark, data_dir)
    return M.daily_model_demand(t.machine_requirements, t.machine_reservations)
