"""What is still to staff, and capacity against what each work regime owes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.operators.allocation import exclude_flagged
from teachload.operators.periods import (
    PERIOD_KEYS,
    all_period_totals,
    expand_to_periods,
    small_period_table,
    year_long_flag,
)
from teachload.operators.roster import enrich_with_roster
from teachload.plans.ingest import current_registers, latest_exports
from teachload.schema import SLOT_COLUMNS

#: The name typed into a slot that nobody fills yet.
PLACEHOLDER = "A DEFINIR"


def unassigned_demand(files: DataFrame, registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Per period and workbook path, the registers without a teacher and their weekly classes.

    Only current exports count. A slot is open if it is empty or holds just the
    placeholder. Rows are summed by path before year-long ones spread over the
    periods of their year.
    """
    kept = exclude_flagged(current_registers(files, registers), include_partial)
    slots = F.array(*SLOT_COLUMNS)
    open_ = F.forall(slots, lambda s: s.isNull() | (s == PLACEHOLDER))
    by_path = (
        kept.where(open_ & F.col("academic_year").isNotNull())
        .join(latest_exports(files).select("file_id", "path"), "file_id")
        .groupBy(*PERIOD_KEYS, year_long_flag().alias("year_long"), "path")
        .agg(
            F.count("*").alias("registers"),
            F.count_if(F.exists(slots, lambda s: s == PLACEHOLDER)).alias("placeholder_registers"),
            F.coalesce(F.sum("weekly_classes"), F.lit(0.0)).alias("weekly_classes"),
        )
    )
    sums = ("registers", "placeholder_registers", "weekly_classes")
    return (
        expand_to_periods(by_path, small_period_table(kept))
        .groupBy(*PERIOD_KEYS, "path")
        .agg(*(F.sum(c).alias(c) for c in sums))
    )


def regime_capacity(registers: DataFrame, roster: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each teacher's load in every period against the weekly classes their regime owes.

    The regime is that of the teacher's first staff row; of several statements
    about a regime the latest counts. Without either, ``owed`` and ``gap`` are null.
    """
    stated = baselines.where(F.col("weekly_classes").isNotNull() & ~F.isnan("weekly_classes"))
    owed = stated.groupBy("regime").agg(F.max_by("weekly_classes", "baseline_id").alias("owed"))
    loads = enrich_with_roster(all_period_totals(registers), roster, ("campus", "regime"))
    return loads.join(owed, "regime", "left").select(
        *PERIOD_KEYS, "teacher", "campus", "regime", "weekly_load", "owed",
        (F.col("weekly_load") - F.col("owed")).alias("gap"),
    )
