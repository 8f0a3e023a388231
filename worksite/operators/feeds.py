"""Reduce the absence and outage report feeds to their current state.

A leave or an outage is reported one or more times; later reports add an end
or a substitute.  The report with the latest ``recorded_at`` per key is the
current one.  Reduction is a grouped ``max`` over an ordering struct, so it
combines map-side before the shuffle and a hot key never gathers its raw
reports in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.functions.dates import is_invalid_date, open_end, parse_date

ABSENCE_RAW = ["employee_id", "substitute_id", "start_date", "end_date", "recorded_at"]
OUTAGE_RAW = ["item_id", "start_date", "end_date", "recorded_at"]


def parsed_absences(absences: DataFrame) -> DataFrame:
    """Raw reports with parsed dates and a flag for invalid date text."""
    return absences.select(
        *ABSENCE_RAW,
        F.col("start_date").alias("start_text"),
        parse_date("start_date").alias("start"),
        parse_date("end_date").alias("end"),
        (is_invalid_date("start_date") | F.col("start_date").isNull()
         | is_invalid_date("end_date")).alias("bad_dates"))


def parsed_outages(outages: DataFrame) -> DataFrame:
    return outages.select(
        *OUTAGE_RAW,
        F.col("start_date").alias("start_text"),
        parse_date("start_date").alias("start"),
        parse_date("end_date").alias("end"),
        (is_invalid_date("start_date") | F.col("start_date").isNull()
         | is_invalid_date("end_date")).alias("bad_dates"))


def _absence_order():
    # latest recorded_at; then later end (null = ongoing = latest);
    # then greater substitute (null least)
    return [F.col("recorded_at"), open_end("end"),
            F.col("substitute_id").isNotNull(), F.coalesce("substitute_id", F.lit(""))]


def _outage_order():
    return [F.col("recorded_at"), open_end("end")]


def current_absences(absences: DataFrame, with_report_count: bool = False) -> DataFrame:
    """Current absence per (employee_id, parsed start date).

    Reports with an invalid start or end are ignored.  Columns: employee_id,
    substitute_id, start_date, end_date (dates), recorded_at and, when asked,
    report_count (distinct valid reports of the key).
    """
    p = parsed_absences(absences).filter(~F.col("bad_dates"))
    aggs = [F.max(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_absence_order())],
                           F.col("substitute_id"), F.col("end"), F.col("recorded_at")
                           .alias("rec"))).alias("best")]
    if with_report_count:
        p = p.dropDuplicates(ABSENCE_RAW)
        aggs.append(F.count(F.lit(1)).alias("report_count"))
    out = p.groupBy("employee_id", "start").agg(*aggs)
    cols = [F.col("employee_id"), F.col("best.substitute_id").alias("substitute_id"),
            F.col("start").alias("start_date"), F.col("best.end").alias("end_date"),
            F.col("best.rec").alias("recorded_at")]
    if with_report_count:
        cols.append(F.col("report_count"))
    return out.select(*cols)


def current_outages(outages: DataFrame, with_report_count: bool = False) -> DataFrame:
    """Current outage per (item_id, parsed start date); columns item_id,
    start_date, end_date, recorded_at [, report_count]."""
    p = parsed_outages(outages).filter(~F.col("bad_dates"))
    aggs = [F.max(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_outage_order())],
                           F.col("end"), F.col("recorded_at").alias("rec"))).alias("best")]
    if with_report_count:
        p = p.dropDuplicates(OUTAGE_RAW)
        aggs.append(F.count(F.lit(1)).alias("report_count"))
    out = p.groupBy("item_id", "start").agg(*aggs)
    cols = [F.col("item_id"), F.col("start").alias("start_date"),
            F.col("best.end").alias("end_date"), F.col("best.rec").alias("recorded_at")]
    if with_report_count:
        cols.append(F.col("report_count"))
    return out.select(*cols)


def current_report_text(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Current report per raw-text key (record jobs): every column of the
    winning report, invalid dates included."""
    cols = df.columns
    best = F.max(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in cols])).alias("best")
    return df.groupBy(*key).agg(best).select(*[F.col(f"best.{c}").alias(c) for c in cols])
