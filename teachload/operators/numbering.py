"""Numbering the rows of each key without bringing a key's rows together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A key's rows are numbered in this many parts (a power of two).
PARTS_LOG2 = 6


def number_rows(rows: DataFrame, keys: Sequence[str], priority: str, into: str = "position") -> DataFrame:
    """Numbers rows from 1 within their key, in the order of ``priority``.

    ``priority`` is a 64-bit hash, so equal ranges of it hold about as many rows. Each range is
    numbered on its own, after a count of the ranges before it: a key that holds a third of
    all rows is numbered in 64 tasks. ``rows`` is read twice and should be a stored table.
    Keys must not be null; rows with equal priority are numbered in any order.
    """
    part = F.shiftright(priority, 64 - PARTS_LOG2)
    rows = rows.withColumn("_part", part)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_part").agg(F.count("*").alias("_n")).withColumn("_start", F.sum("_n").over(earlier))
    own = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(priority))
    return (
        rows.withColumn(into, own)
        .join(starts.drop("_n"), [*keys, "_part"])
        .withColumn(into, F.col(into) + F.coalesce("_start", F.lit(0)))
        .drop("_part", "_start")
    )
