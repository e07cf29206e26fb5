"""Exact top-k search by inner product, term at a time.

Vectors are turned into whole numbers. A block of candidates keeps a posting
list for each dimension: the rows with a weight there, and the weights. For a
block of queries, each dimension's postings are scaled by the queries' weights
and scattered into a dense table of scores; the best of each query are picked by
partial selection and merged over all blocks. Every pair of a query and a
candidate is scored, in blocks of fixed size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if any is null, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _table(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """One of each set of rows with equal id and vector."""
    seen = pd.Series([(i, np.asarray(v).tobytes()) for i, v in zip(rows["id"], rows["v"])], rows.index, dtype=object)
    return rows[~seen.duplicated()]


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query of another."""
    block = block.sort_values("id")
    ids, weights, asked = block["id"].to_numpy(), _table(block["v"]), _table(queries["v"])
    scores = np.zeros((len(ids), len(asked)), np.int64)
    for term in range(min(weights.shape[1], asked.shape[1])):
        rows = np.flatnonzero(weights[:, term])
        wanted = np.flatnonzero(asked[:, term])
        if len(rows) == len(ids) and len(wanted) == len(asked):
            scores += weights[:, term, None] * asked[:, term]
        elif len(rows) and len(wanted):
            scores[np.ix_(rows, wanted)] += weights[rows, term, None] * asked[wanted, term]
    out = []
    for query, asked_as, own in zip(queries["id"], queries["asked"], scores.T):
        own, names = np.ascontiguousarray(own)[ids != query], ids[ids != query]
        if len(own) > k:
            least = np.partition(own, len(own) - k)[len(own) - k]
            above, level = np.flatnonzero(own > least), np.flatnonzero(own == least)
            pick = np.concatenate([above, level[: k - len(above)]])
        else:
            pick = np.arange(len(own))
        out.append(pd.DataFrame({"query_id": query, "asked": asked_as, "vec_id": names[pick], "score": own[pick]}))
    return pd.concat(out, ignore_index=True)


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    block: int = 8192,
    query_block: int = 512,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Both inputs have ``id`` (long) and ``v`` (whole numbers, see
    ``whole_numbers``); rows with a null in either take no part. A query never
    finds rows with its own id. Rows with equal id and vector count once on either
    side; a query id with several vectors gets ``k`` rows for each. Ties go to the smaller id. Missing components
    count as zero, and scores are 64-bit. An empty table on either side gives
    no rows.
    """
    candidates = candidates.select("id", "v").where("id is not null and v is not null")
    queries = queries.select("id", "v").where("id is not null and v is not null")
    wide, deep = candidates.count() // block + 1, queries.count() // query_block + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    queries = queries.withColumn("asked", F.xxhash64("v"))
    left = dealt(queries, "qb", deep, "cb", wide).groupBy("qb", "cb")
    right = dealt(candidates, "cb", wide, "qb", deep).groupBy("qb", "cb")

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "asked": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_block(_distinct(q), _distinct(c), k)

    found = left.cogroup(right).applyInPandas(search, "query_id long, asked long, vec_id long, score long")
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
