"""Strict parsing of text dates.

A valid date is ``year-month-day`` with a four-digit year, a one- or
two-digit month and day, and names a real Gregorian date.  Anything else,
surrounding white space included, is invalid.  An invalid value never becomes
an ordinary null: callers test :func:`is_invalid_date` and reject or
quarantine the row, because a null end date means "ongoing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
PADDED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Far-future stand-in for an open end when a total order is needed.
OPEN_END = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Parsed date, or null when the text is null or not a valid date."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def is_invalid_date(c: Column | str) -> Column:
    """True for non-null text that is not a valid date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def is_padded_date(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(PADDED_SHAPE) & parse_date(c).isNotNull()


def open_end(c: Column | str) -> Column:
    """Replace a null (ongoing) end by a far-future date for ordering."""
    return F.coalesce(_col(c), F.lit(OPEN_END).cast("date"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """end - start in whole days, as bigint."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(c).cast("timestamp_ntz")))
