"""Facet filters (campus, sector, posting), their option lists and the load range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def facet_condition(column: str, values: Sequence[str] | None) -> Column | None:
    """Exact IN-list test; ``None`` for an empty list, which filters nothing.

    An empty list keeps every row, nulls included; a non-empty list drops
    nulls, since a null equals no item.
    """
    if not values:
        return None
    return F.col(column).isin(*[str(v) for v in values])


def filter_facet(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    cond = facet_condition(column, values)
    return df if cond is None else df.where(cond)


def filter_campus(df: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return filter_facet(df, "campus", values)


def filter_sector(df: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return filter_facet(df, "sector", values)


def filter_posting(df: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return filter_facet(df, "posting", values)


def filter_load_range(df: DataFrame, lo: float, hi: float) -> DataFrame:
    """Keeps loads in ``[lo, hi]``, both ends inclusive."""
    return df.where(load_range_condition((lo, hi)))


def load_range_condition(load_range: tuple[float, float] | None) -> Column | None:
    """``lo <= weekly_load <= hi``; ``None`` (no filter) when no range is given."""
    if load_range is None:
        return None
    lo, hi = load_range
    return F.col("weekly_load").between(F.lit(float(lo)), F.lit(float(hi)))


def selection_condition(
    campuses: Sequence[str] | None = (),
    sectors: Sequence[str] | None = (),
    postings: Sequence[str] | None = (),
    load_range: tuple[float, float] | None = None,
) -> Column:
    """One boolean column: the row passes every facet and the load range."""
    parts = [
        facet_condition("campus", campuses),
        facet_condition("sector", sectors),
        facet_condition("posting", postings),
        load_range_condition(load_range),
    ]
    cond = F.lit(True)
    for part in parts:
        if part is not None:
            cond = cond & F.coalesce(part, F.lit(False))
    return cond


def select_teachers(
    workload: DataFrame,
    campuses: Sequence[str] | None = (),
    sectors: Sequence[str] | None = (),
    postings: Sequence[str] | None = (),
    load_range: tuple[float, float] | None = None,
) -> DataFrame:
    """The teachers of the workload passing every facet and the load range."""
    df = filter_posting(filter_sector(filter_campus(workload, campuses), sectors), postings)
    cond = load_range_condition(load_range)
    return df if cond is None else df.where(cond)


def options(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column, ascending by code point."""
    return (
        df.select(F.col(column).cast("string").alias(column))
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(column)
    )
