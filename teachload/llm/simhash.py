"""Near-duplicates by SimHash, found with a generalised pigeonhole search.

Fingerprints have 64 bits. If the bits are split into m parts and each part i
has a threshold t_i with sum(t_i) = limit - m + 1, then two fingerprints within
``limit`` bits are within t_i bits in some part i. Correlated bits are grouped,
since a part they fill tells fingerprints apart least and costs least to probe. A
dynamic programme picks the thresholds, -1 to leave a part out, by the number of
candidates expected from all fingerprints' bit counts. Each fingerprint is filed
under its own value of a part and under those within the threshold; those that
meet are compared in full.

Equal fingerprints are one node from the start. A key that holds more than
``BLOCK`` nodes is compared in pairs of blocks, each a task of its own, and a
block returns one link for each node that has any: no pairs are listed.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.operators.components import min_number_components
from teachload.sources.sinks import write_table

BLOCK = 2048
#: Cost of filing a fingerprint under one key, in comparisons.
FILING = 200


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle, len(words)) - 1 :]
    counts, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, 1 << 16):
        part = zip(starts[at:], last[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist()))


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id, fp``: the fingerprint of each text as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fp": values.view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).mapInPandas(run, f"id {kind}, fp long")


def bit_counts(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of any two bits set."""

    def run(batches):
        total, n = np.zeros((64, 64)), 0
        for batch in batches:
            fps = np.ascontiguousarray(batch["fp"].to_numpy(np.int64))
            bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(4097), "n": np.append(total.ravel(), n).astype(np.int64)})

    out = np.zeros(4097)
    for row in nodes.select("fp").mapInPandas(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return int(out[-1]), out[:-1].reshape(64, 64)


def correlated_parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in ``m`` parts of near equal size, correlated bits together."""
    rate = both / max(n, 1)
    share = np.diag(rate)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((rate - np.outer(share, share)) / np.outer(spread, spread))
    free, parts = set(range(64)), []
    for i in range(m):
        size = 64 // m + (i < 64 % m)
        order = sorted(free)
        part = [max(order, key=lambda b: tie[b, order].sum())]
        free.remove(part[0])
        while len(part) < size:
            bit = max(sorted(free), key=lambda b: tie[b, part].sum())
            part.append(bit)
            free.remove(bit)
        parts.append(sorted(part))
    return parts


def thresholds(n: int, both: np.ndarray, parts: list[list[int]], limit: int) -> tuple[float, list[int]]:
    """The cheapest thresholds of the parts, and their expected cost in comparisons."""
    share = np.diag(both) / max(n, 1)
    costs = []
    for part in parts:
        near = np.zeros(limit + 2)  # the chance that two fingerprints differ in so many bits
        near[0] = 1
        for bit in part:
            differ = 2 * share[bit] * (1 - share[bit])
            near[1:] = near[1:] * (1 - differ) + near[:-1] * differ
            near[0] *= 1 - differ
        keys = np.cumsum([math.comb(len(part), t) for t in range(limit + 1)])
        costs.append([0.0, *(n * n / 2 * np.cumsum(near)[: limit + 1] * keys + n * FILING * keys)])
    best = {0: (0.0, [])}
    for row in costs:
        step: dict = {}
        for (used, (cost, chosen)), t in itertools.product(best.items(), range(-1, limit + 1)):
            option = (cost + row[t + 1], [*chosen, t])
            if used + t not in step or option < step[used + t]:
                step[used + t] = option
        best = step
    return best[limit - len(parts) + 1]


def plan_search(n: int, both: np.ndarray, limit: int) -> list[tuple[list[int], int]]:
    """The parts to probe with their thresholds, for the cheapest number of parts."""
    options = []
    for m in range(1, limit + 2):
        parts = correlated_parts(n, both, m)
        cost, chosen = thresholds(n, both, parts, limit)
        options.append((cost, m, parts, chosen))
    _, _, parts, chosen = min(options)
    return [(part, t) for part, t in zip(parts, chosen) if t >= 0]


def linked(fps: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """A link to one member of its group for each fingerprint that is near another."""
    near = np.zeros(len(fps), bool)
    for at in range(0, len(fps), 256):
        close = np.bitwise_count(fps[at : at + 256, None] ^ fps) <= limit
        near[at : at + 256] = close.sum(axis=1) > 1
    links, rest = [], fps[near]
    while len(rest):
        hub, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            met = np.zeros(len(rest), bool)
            for at in range(0, len(front), 256):
                met |= (np.bitwise_count(front[at : at + 256, None] ^ rest) <= limit).any(axis=0)
            front, rest = rest[met], rest[~met]
            links += [(int(x), int(hub)) for x in front]
    return links


def near_links(nodes: DataFrame, search: list[tuple[list[int], int]], limit: int) -> DataFrame:
    """``a, b``: links that join all fingerprints within ``limit`` bits, directly or in steps."""
    keys = []
    for i, (part, t) in enumerate(search):
        mask = sum(1 << b for b in part)
        flips = [sum(1 << b for b in c) for k in range(t + 1) for c in itertools.combinations(part, k)]
        signed = [f - (1 << 64) if f >= 1 << 63 else f for f in [mask, *flips]]
        own = F.col("fp").bitwiseAND(F.lit(signed[0]))
        flip = F.explode(F.array(*(F.lit(f).cast("long") for f in signed[1:])))
        keys.append(
            nodes.select("fp", own.alias("own"), flip.alias("flip")).select(
                "fp", F.lit(i).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("key")
            )
        )
    filed = keys[0]
    for more in keys[1:]:
        filed = filed.unionByName(more)
    full = filed.groupBy("part", "key").count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    groups = (
        filed.join(full, ["part", "key"], "left")
        .select("fp", "part", "key", blocks.alias("blocks"))
        .select("fp", "part", "key", mine.alias("x"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("y"))
        .groupBy("part", "key", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def run(batches):
        for batch in batches:
            found = [x for fps in batch["fps"] for x in linked(np.array(fps, np.int64).view(np.uint64), limit)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return groups.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    limit: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, fingerprint, component_id`` of every document.

    Texts are lower-cased (A to Z) and cut into words at white space; a text with
    fewer than ``shingle`` words is one shingle, and one without words, or null,
    has fingerprint zero. Fingerprints that differ in at most ``limit`` bits link,
    and ``component_id`` is the smallest id that links lead to, the document's own
    included. Ids must be whole numbers; rows with a null id take part, and get the
    smallest other id of their component, or null if there is none.
    """
    marked = write_table(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("id").alias("least"))
    # In order of the least id, null last; never null itself, and different for each fingerprint.
    number = F.struct(F.col("least").isNull().alias("none"), F.coalesce("least", F.lit(0)).alias("id"), "fp")
    nodes = nodes.withColumn("number", number)
    n, both = bit_counts(nodes)
    links = near_links(nodes, plan_search(n, both, limit), limit) if n > 1 else None
    if links is None:
        groups = nodes.select("fp", F.col("least").alias("component_id"))
    else:
        links = write_table(links, "fingerprint_links")
        ends = links.select(F.col("a").alias("fp"), F.col("b").alias("hub")).unionByName(
            links.select(F.col("b").alias("fp"), F.col("b").alias("hub")).distinct()
        )
        hubs = nodes.select(F.col("fp").alias("hub"), "number")
        edges = ends.join(hubs, "hub").select("fp", "number").unionByName(
            ends.select("fp").distinct().join(nodes, "fp").select("fp", "number")
        )
        found = min_number_components(edges, "fp", "number")
        groups = nodes.join(found, "fp", "left").select(
            "fp", F.coalesce(F.when(~F.col("label.none"), F.col("label.id")), "least").alias("component_id")
        )
    # Both sides are read from tables, so Spark can split a fingerprint that many copies share.
    return marked.join(write_table(groups, "fingerprint_groups"), "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
