"""Splitting each register's weekly classes among its teachers.

The pipeline is ``prepare_registers`` → ``select_period`` → ``exclude_flagged``
→ ``split_evenly`` → ``unpivot_assignees`` → ``total_load``. Each step is a
``DataFrame -> DataFrame`` function, so they compose with
``DataFrame.transform`` and Catalyst sees one plan: the period filter reaches
the Parquet scan, unused columns are pruned, and the per-teacher sum is
partially aggregated before the shuffle, which absorbs hot names such as a
placeholder filling a large part of all slots.

Shares are also carried in exact units of ``1 / UNITS_PER_CLASS`` of a class
(``units``); sums of units do not depend on row order, so totals are the same
whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.functions.text import blank_to_null, is_flagged, nan_to_null
from teachload.schema import (
    SLOT_COLUMNS,
    UNITS_PER_CLASS,
    YEAR_LONG_MODALITY,
)


def prepare_registers(registers: DataFrame, slots: Sequence[str] = SLOT_COLUMNS) -> DataFrame:
    """Null-token slot cells become null and NaN weekly classes become null.

    Nothing else changes: names keep their exact text and repeated rows stay.
    """
    return registers.withColumns(
        {s: blank_to_null(s) for s in slots} | {"weekly_classes": nan_to_null("weekly_classes")}
    )


def exclude_flagged(
    registers: DataFrame,
    include: bool = False,
    column: str = "partial_progression",
) -> DataFrame:
    """Drops partial-progression rows unless ``include``; null flags stay."""
    if include:
        return registers
    return registers.where(~is_flagged(column))


def in_period(year: int, term: int, annual_modality: str = YEAR_LONG_MODALITY) -> Column:
    """Rows of the year in the term, plus year-long rows of the year whatever their term."""
    return (F.col("academic_year") == F.lit(year)) & (
        (F.col("term") == F.lit(term)) | (F.col("modality") == F.lit(annual_modality))
    )


def select_period(
    registers: DataFrame, year: int, term: int, annual_modality: str = YEAR_LONG_MODALITY
) -> DataFrame:
    """Keeps the rows that count in one period. Both parts of the test reach the scan."""
    return registers.where(in_period(year, term, annual_modality))


def assignee_count(slots: Sequence[str] = SLOT_COLUMNS) -> Column:
    """Number of non-null slots; a name filling two slots counts twice."""
    return sum((F.col(s).isNotNull().cast("int") for s in slots), F.lit(0))


def count_assignees(registers: DataFrame, slots: Sequence[str] = SLOT_COLUMNS) -> DataFrame:
    return registers.withColumn("n_teachers", assignee_count(slots))


def drop_unassigned(registers: DataFrame) -> DataFrame:
    return registers.where(F.col("n_teachers") > 0)


def split_evenly(registers: DataFrame, measure: str = "weekly_classes") -> DataFrame:
    """Adds ``share`` (measure / n_teachers) and its exact form ``units``."""
    n = F.col("n_teachers")
    return registers.withColumns(
        {
            "share": F.try_divide(F.col(measure), n),
            "units": F.col(measure) * F.try_divide(F.lit(float(UNITS_PER_CLASS)), n),
        }
    )


def staffed_shares(registers: DataFrame, slots: Sequence[str] = SLOT_COLUMNS) -> DataFrame:
    """Count, drop unstaffed rows and split: one row per staffed register row."""
    return (
        registers.transform(count_assignees, slots)
        .transform(drop_unassigned)
        .transform(split_evenly)
    )


def drop_empty_slots(assignments: DataFrame) -> DataFrame:
    """Drops long rows whose slot holds no teacher."""
    return assignments.where(F.col("teacher").isNotNull())


def unpivot_assignees(
    shares: DataFrame,
    ids: Sequence[str],
    slots: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Wide to long: one row per filled slot with ``slot`` and ``teacher``."""
    return shares.unpivot(list(ids), list(slots), "slot", "teacher").transform(drop_empty_slots)


def total_load(assignments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sums shares per teacher (and optional extra keys).

    ``weekly_load`` is 0 when every share is null. ``load_units`` keeps the
    exact sum for later totals and means.
    """
    units = F.coalesce(F.sum("units"), F.lit(0.0))
    return (
        assignments.groupBy(*keys, "teacher")
        .agg(units.alias("load_units"))
        .withColumn("weekly_load", F.col("load_units") / F.lit(float(UNITS_PER_CLASS)))
    )


def period_assignments(
    registers: DataFrame,
    year: int,
    term: int,
    include_partial: bool = False,
    ids: Sequence[str] = ("file_id", "row_no", "share", "units"),
) -> DataFrame:
    """The rows of one period, one per filled slot, with share and units."""
    return (
        registers.transform(select_period, year, term)
        .transform(exclude_flagged, include_partial)
        .transform(prepare_registers)
        .transform(staffed_shares)
        .transform(unpivot_assignees, ids)
    )


def period_totals(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """``teacher, load_units, weekly_load`` for one period, before any roster lookup."""
    return period_assignments(registers, year, term, include_partial, ids=("units",)).transform(
        total_load
    )
