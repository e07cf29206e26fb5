"""Pairs of names within two typing errors, found without comparing all pairs.

If two texts are within ``d`` insertions, deletions and substitutions, then deleting at
most ``d`` characters from each can make them equal. So each text is filed under all the
texts that such deletions leave, and only texts that meet under one of these are
compared. It is enough to delete from the first ``PREFIX`` characters, which bounds the
entries of a long text; names up to that length meet only if they are really close.

A text has hundreds of entries. They hold hashes, and the texts join the pairs that met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERRORS, PREFIX = 2, 32

_SHORTER = "concat(substr({0}, 1, {1} - 1), substr({0}, {1} + 1))"
_ONE = _SHORTER.format("p", "i")
#: The second deletion is at or after the first, so that no pair of places comes twice.
_TWO = f"transform(filter(places, j -> j >= i AND j < length(p)), j -> {_SHORTER.format(f'({_ONE})', 'j')})"


def deletion_keys(names: DataFrame, name: str, into: str) -> DataFrame:
    """``into, key``: hashes of each text and of all that at most two deletions leave of its beginning."""
    # The names fit into a few tasks, but their entries don't.
    tasks = 4 * names.sparkSession.sparkContext.defaultParallelism
    starts = names.repartition(tasks, name).select(F.xxhash64(name).alias(into), F.substring(name, 1, PREFIX).alias("p"))
    starts = starts.withColumn("places", F.expr("sequence(1, length(p))"))
    left = F.expr(f"concat(array(p), transform(places, i -> {_ONE}), flatten(transform(places, i -> {_TWO})))")
    return starts.withColumn("left", F.explode(F.array_distinct(left))).select(into, F.xxhash64("left").alias("key"))


def near_pairs(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """``a, b, distance`` of all pairs at most two errors apart.

    Each side holds distinct texts, not null and not empty. Both are read twice and should be
    stored tables.
    """
    # Spark takes the entries for as small as the names, and would send them all to every task.
    entries = deletion_keys(right, b, "_b").hint("merge")
    met = deletion_keys(left, a, "_a").join(entries, "key").select("_a", "_b").distinct()
    texts = met.join(left.select(a, F.xxhash64(a).alias("_a")), "_a").join(right.select(b, F.xxhash64(b).alias("_b")), "_b")
    # Above the threshold the distance is -1.
    return texts.select(a, b, F.levenshtein(a, b, ERRORS).alias("distance")).where("distance >= 0")
