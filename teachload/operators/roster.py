"""Staff roster lookups: the first staff row per name, and the placement join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.functions.text import blank_to_null
from teachload.schema import PLACEMENT_COLUMNS

ORDER_COLUMNS = ("file_id", "row_no")


def clean_roster_names(roster: DataFrame) -> DataFrame:
    """Null-token teacher cells become null; rows without a teacher drop out."""
    return roster.withColumn("teacher", blank_to_null("teacher")).where(
        F.col("teacher").isNotNull()
    )


def first_rows(
    roster: DataFrame,
    attributes: Sequence[str] = PLACEMENT_COLUMNS,
    key: str = "teacher",
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Keeps the first whole row per key, by ``order``, nulls included.

    ``min`` over a struct whose leading fields are the order columns picks
    the earliest row as a unit, so a later row never fills a null of the
    first one. The aggregate is partial: each task keeps one row per name
    before the shuffle, so a name repeated on many sheets costs nothing extra.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(a) for a in attributes]))
    return (
        roster.groupBy(key)
        .agg(first.alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *attributes)])
    )


def placements(roster: DataFrame, attributes: Sequence[str] = PLACEMENT_COLUMNS) -> DataFrame:
    """``teacher`` plus the attributes of its first staff row."""
    return first_rows(clean_roster_names(roster), attributes).drop(*ORDER_COLUMNS)


def enrich_with_roster(
    totals: DataFrame, roster: DataFrame, attributes: Sequence[str] = PLACEMENT_COLUMNS
) -> DataFrame:
    """Left join of per-teacher totals to their first staff row, by exact name.

    Both sides hold one row per name, so the join never multiplies rows and,
    being keyed like the preceding aggregates, reuses their partitioning.
    Teachers without a staff row keep null attributes.
    """
    return totals.join(placements(roster, attributes), "teacher", "left")
