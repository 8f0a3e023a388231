"""Interval predicates and interval-set operations on DataFrames.

Intervals are closed ``[start, end]`` date ranges; a null end means ongoing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksite.functions.dates import OPEN_END


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overlaps(a_start, a_end, b_start, b_end) -> Column:
    """Closed intervals share a day; a null end on either side is ongoing."""
    a_start, a_end, b_start, b_end = map(_col, (a_start, a_end, b_start, b_end))
    return ((b_end.isNull() | (a_start <= b_end))
            & (a_end.isNull() | (a_end >= b_start)))


def overlap_days(a_start, a_end, b_start, b_end) -> Column:
    """Shared days of two closed, bounded intervals (both ends included)."""
    a_start, a_end, b_start, b_end = map(_col, (a_start, a_end, b_start, b_end))
    return (F.datediff(F.least(a_end, b_end), F.greatest(a_start, b_start)) + 1
            ).cast("bigint")


def _merge_pass(df: DataFrame, part: list[str], start: str, end: str) -> DataFrame:
    """One gaps-and-islands pass: merge overlapping or touching intervals
    within each ``part`` group.  Ends must already be non-null.

    A period ends with the latest end seen before the next period starts, so
    the rows are sorted once and never gathered by period."""
    in_order = Window.partitionBy(*part).orderBy(start, end)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    last = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_rows = (df.select(*part, start, end, before.alias("_before"), last.alias("_last"))
                  .filter(F.col("_before").isNull() | (F.col(start) > F.date_add("_before", 1))))
    return first_rows.select(*part, start, F.coalesce(F.lead("_before").over(in_order), "_last").alias(end))


def merge_intervals(df: DataFrame, keys: list[str], start: str = "start_date",
                    end: str = "end_date", salt_buckets: int = 16) -> DataFrame:
    """Merge each key's intervals into maximal periods that neither overlap
    nor touch.  An ongoing interval absorbs every later one and its period
    stays ongoing (null end).  No interval may end before it starts; copies
    change nothing.

    Skew: one key may hold a large share of all rows.  The first pass merges
    within (key, salt) groups, so a hot key is spread over ``salt_buckets``
    tasks; its merged islands are disjoint and separated by free days, so at
    most one per two calendar days survives per salt.  The second pass merges
    those few rows per key.
    """
    far = F.lit(OPEN_END).cast("date")
    base = df.select(*keys, F.col(start).alias(start),
                     F.coalesce(F.col(end), far).alias(end))
    if salt_buckets and salt_buckets > 1:
        salted = base.withColumn(
            "_salt", F.pmod(F.xxhash64(*keys, start, end), F.lit(salt_buckets)))
        base = _merge_pass(salted, [*keys, "_salt"], start, end).drop("_salt")
    merged = _merge_pass(base, keys, start, end)
    return merged.withColumn(end, F.when(F.col(end) == far, F.lit(None).cast("date"))
                             .otherwise(F.col(end)))


def clip(df: DataFrame, start: str, end: str, lo: str, hi: str) -> DataFrame:
    """Clip intervals to [lo, hi] (an ongoing end becomes hi); drop those
    falling outside."""
    lo_c, hi_c = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    return (df.withColumn(start, F.greatest(F.col(start), lo_c))
            .withColumn(end, F.least(F.coalesce(F.col(end), hi_c), hi_c))
            .filter(F.col(start) <= F.col(end)))


def explode_months(start: Column | str, end: Column | str) -> Column:
    """One month-start date per calendar month the closed interval touches."""
    return F.explode(F.sequence(F.trunc(_col(start), "month"),
                                F.trunc(_col(end), "month"),
                                F.expr("INTERVAL 1 MONTH")))
