"""Every academic period at once.

A period is a (year, term) pair that occurs together on a register row kept
by the flag filter. A row counts in its own period; a year-long row counts in
every period of its year, even with a null term. Rather than running the
single-period plan once per period, the slot rows are joined once to the
(small, size-checked, broadcast) period table: a year-long row matches every
period of its year and any other row matches its own period only. One
partial aggregate then sums the shares per (period, teacher).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.operators.allocation import (
    exclude_flagged,
    prepare_registers,
    staffed_shares,
    total_load,
    unpivot_assignees,
)
from teachload.schema import YEAR_LONG_MODALITY

PERIOD_KEYS = ("academic_year", "term")


def kept_registers(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Registers after the flag filter, with tokens and NaN made null."""
    return registers.transform(exclude_flagged, include_partial).transform(prepare_registers)


def period_table(kept: DataFrame) -> DataFrame:
    """Distinct (academic_year, term) pairs, both non-null, of the kept rows."""
    return (
        kept.select(*PERIOD_KEYS)
        .where(F.col("academic_year").isNotNull() & F.col("term").isNotNull())
        .distinct()
    )


def year_long_flag(annual_modality: str = YEAR_LONG_MODALITY):
    return F.coalesce(F.col("modality") == F.lit(annual_modality), F.lit(False))


def small_period_table(kept: DataFrame) -> DataFrame:
    """The period table for joins with all rows: one row per term of the calendar, so broadcast.

    It grows with the years covered (at most a few terms each), never with the registers.
    """
    return F.broadcast(period_table(kept))


def expand_to_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Tags each row with the periods it counts in.

    ``rows`` carries ``academic_year``, ``term`` and ``year_long``; the result
    replaces ``term`` with the period's term. Rows of a year with no period
    drop out. ``periods`` should come from :func:`small_period_table`.
    """
    p = periods.select(F.col("academic_year").alias("_y"), F.col("term").alias("_t"))
    cond = (F.col("academic_year") == F.col("_y")) & (
        F.col("year_long") | (F.col("term") == F.col("_t"))
    )
    return rows.join(p, cond, "inner").drop("term", "_y").withColumnRenamed("_t", "term")


def all_period_slots(
    registers: DataFrame, include_partial: bool = False, periods: DataFrame | None = None
) -> DataFrame:
    """One row per filled slot and period it counts in: year, term, teacher, units."""
    kept = kept_registers(registers, include_partial)
    if periods is None:
        periods = small_period_table(kept)
    slots = (
        kept.withColumn("year_long", year_long_flag())
        .where(F.col("academic_year").isNotNull())
        .transform(staffed_shares)
        .transform(unpivot_assignees, ("academic_year", "term", "year_long", "units"))
    )
    return expand_to_periods(slots, periods)


def all_period_totals(
    registers: DataFrame, include_partial: bool = False, periods: DataFrame | None = None
) -> DataFrame:
    """``academic_year, term, teacher, load_units, weekly_load`` for every period."""
    return total_load(all_period_slots(registers, include_partial, periods), keys=PERIOD_KEYS)
