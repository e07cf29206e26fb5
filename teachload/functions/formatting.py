"""Display formats of the reports, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year hour:minute with the Portuguese connective shown in reports.
DATE_LABEL_PATTERN = "dd/MM/yyyy"
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_metric(c: Column | str, suffix: str = "") -> Column:
    """Two decimals plus a unit, rounded half-even from the exact binary value.

    ``0.125`` gives ``0.12`` and ``2.675`` gives ``2.67``; there is no
    thousands separator, zero (either sign) prints ``0.00`` and null stays null.
    """
    c = _col(c)
    digits = F.when(c == 0, F.lit("0.00")).otherwise(F.call_function("format_number", c, F.lit("0.00")))
    return F.concat(digits, F.lit(suffix))


def period_label(year: Column | str, term: Column | str) -> Column:
    """``2025.2`` from year 2025 and term 2; null when either part is null."""
    return F.concat(_col(year).cast("string"), F.lit("."), _col(term).cast("string"))


def _utc_minutes(c: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 UTC, whatever the session time zone."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_MINUTE))


def _utc_date(c: Column | str) -> Column:
    days = F.floor(_utc_minutes(c) / 1440).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_year(c: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(_utc_date(c))


def utc_half_year(c: Column | str) -> Column:
    """Half-years since year 0 in UTC: twice the year, and one more from July on."""
    date = _utc_date(c)
    return F.year(date) * 2 + (F.month(date) > 6).cast("int")


def format_timestamp(c: Column | str) -> Column:
    """Renders an instant as ``07/03/2025 às 14:05`` on the UTC clock.

    Seconds are dropped, not rounded. The clock is computed from the instant
    itself: a wall-clock time that the session's zone skips prints all the same.
    """
    minute = F.pmod(_utc_minutes(c), F.lit(1440)).cast("int")
    hours, minutes = (F.lpad(x.cast("string"), 2, "0") for x in (F.floor(minute / 60), minute % 60))
    date = F.date_format(_utc_date(c), DATE_LABEL_PATTERN)
    return F.concat(date, F.lit(" às "), hours, F.lit(":"), minutes)
