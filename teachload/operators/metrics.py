"""Headline numbers of a workload and of a selection of it, one aggregate each.

Each function reduces a workload (one row per teacher with ``weekly_load``
and its exact ``load_units``) to a single row, always present even for an
empty input. The selection is a boolean column built from facet lists and a
load range, so whole-workload and selection numbers come from the same pass.
``teachload.plans.capacity.capacity_summary`` computes all of them at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.operators.facets import selection_condition
from teachload.schema import DEFAULT_BASELINES, DEFAULT_COURSE_SIZES, UNITS_PER_CLASS

U = float(UNITS_PER_CLASS)


def _div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _selected(workload: DataFrame, selection: dict) -> DataFrame:
    sel = selection_condition(**selection)
    return workload.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(sel).alias("_s"),
        F.coalesce(F.sum(F.when(sel, F.col("load_units"))), F.lit(0.0)).alias("_su"),
    )


def workload_overview(workload: DataFrame) -> DataFrame:
    """``mean_load, teacher_count, is_empty`` of the whole workload."""
    n = F.col("teacher_count")
    return workload.agg(
        F.count(F.lit(1)).alias("teacher_count"), F.sum("load_units").alias("_u")
    ).select(
        _div(F.col("_u"), F.lit(U) * n).alias("mean_load"), n, (n == 0).alias("is_empty")
    )


def load_bounds(workload: DataFrame) -> DataFrame:
    """``min_load, max_load, is_uniform``: the default load range and whether it is one value."""
    return workload.agg(
        F.min("weekly_load").alias("min_load"), F.max("weekly_load").alias("max_load")
    ).withColumn("is_uniform", F.col("min_load") == F.col("max_load"))


def selection_share(workload: DataFrame, **selection) -> DataFrame:
    """``selected, selected_pct``: selected teachers and their share of all (0 when none)."""
    s, n = F.col("_s"), F.col("_n")
    return _selected(workload, selection).select(
        s.alias("selected"), F.coalesce(_div(F.lit(100.0) * s, n), F.lit(0.0)).alias("selected_pct")
    )


def selection_mean(workload: DataFrame, baseline: float = 12.0, **selection) -> DataFrame:
    """``mean_load, mean_delta`` of the selection: 0 and minus the baseline when empty."""
    mean = F.coalesce(_div(F.col("_su"), F.lit(U) * F.col("_s")), F.lit(0.0))
    return _selected(workload, selection).select(
        mean.alias("mean_load"), (mean - F.lit(float(baseline))).alias("mean_delta")
    )


def gap_totals(
    workload: DataFrame, baselines: Sequence[float] = DEFAULT_BASELINES, **selection
) -> DataFrame:
    """``gap_<b>_total, gap_<b>_mean`` per baseline over the selection (0 when empty)."""
    s, su = F.col("_s"), F.col("_su")
    cols = []
    for b in baselines:
        gap_units = su - F.lit(U * float(b)) * s
        name = f"gap_{int(b)}" if float(b).is_integer() else f"gap_{str(b).replace('.', '_')}"
        cols += [
            (gap_units / F.lit(U)).alias(f"{name}_total"),
            F.coalesce(_div(gap_units, F.lit(U) * s), F.lit(0.0)).alias(f"{name}_mean"),
        ]
    return _selected(workload, selection).select(*cols)


def course_equivalents(
    workload: DataFrame,
    baseline: float = 12.0,
    sizes: Sequence[float] = DEFAULT_COURSE_SIZES,
    **selection,
) -> DataFrame:
    """``course_size, courses``: the selection's net spare capacity in courses of each size.

    ``courses = -gap_total / size``; fractional and negative values are kept.
    """
    grid = F.array(*[F.lit(float(c)) for c in dict.fromkeys(sizes)])
    spare_units = F.lit(U * float(baseline)) * F.col("_s") - F.col("_su")
    return (
        _selected(workload, selection)
        .select(spare_units.alias("_spare"), F.explode(grid).alias("course_size"))
        .select("course_size", (F.col("_spare") / (F.lit(U) * F.col("course_size"))).alias("courses"))
    )
