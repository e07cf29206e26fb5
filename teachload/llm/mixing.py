"""Mixing sources to target weights by minimum-cost flow.

Documents may belong to several sources. They are summed by membership pattern
(the set of sources), which leaves a small network: patterns offer their words
once for each permitted repetition, each further copy at a higher cost, and
sources take words up to their quota. The cheapest full flow says how often each
pattern is read on average. Documents are then picked whole: all of a pattern get
the full copies, and one more goes to those with the smallest seeded hashes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.sources.sinks import write_table

#: Hash values of a pattern that are weighed one by one where its selection ends.
EDGE = 512
STEP = 10


def capped_shares(
    sizes: Mapping, weights: Mapping, total: float, cap: float
) -> dict:
    """Targets that share ``total`` by weight, none above ``cap`` times its source's size.

    What a capped source can't take is shared among the others by weight again.
    """
    targets, open_, left = {}, dict(weights), total
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w > cap * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in open_.items()}
        for source in full:
            targets[source] = float(cap * sizes[source])
            left -= targets[source]
            del open_[source]
    return targets


def cheapest_flow(words: Mapping[tuple, int], quotas: Mapping, repeats: int) -> dict[tuple, int]:
    """Words to take of each pattern so that quotas fill at the least repetition cost.

    Successive cheapest paths (Bellman-Ford) over: start, patterns, sources, end.
    Copy number c of a pattern's words costs c * c a word.
    """
    arcs: list[list] = []  # to, capacity left, cost; an arc's reverse is its index xor 1
    out: dict = {"start": [], "end": []}

    def arc(a, b, capacity, cost):
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, c, w])

    for pattern, n in words.items():
        for copy in range(1, repeats + 1):
            arc("start", ("pattern", pattern), n, copy * copy)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), repeats * n, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", round(quota), 0)
    while True:
        cost, via, queue = {"start": 0}, {}, ["start"]
        while queue:
            waiting = []
            for node in queue:
                for i in out[node]:
                    to, capacity, price = arcs[i]
                    if capacity > 0 and cost[node] + price < cost.get(to, float("inf")):
                        cost[to], via[to] = cost[node] + price, i
                        waiting.append(to)
            queue = waiting
        if "end" not in via:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {
        p: sum(arcs[i ^ 1][1] for i in out["start"] if arcs[i][0] == ("pattern", p)) for p in words
    }


def fill(units: list[tuple[int, int]], need: int) -> list[int]:
    """Hashes to take, in order, so that their words come as near ``need`` as they can.

    Whatever still fits is taken; then one more, if that brings the sum nearer.
    """
    taken, rest = [], []
    for h, n in sorted(units):
        if n <= need:
            taken.append(h)
            need -= n
        else:
            rest.append((n, h))
    if rest and min(rest)[0] - need < need:
        taken.append(min(rest)[1])
    return taken


def _pick_extra(units: DataFrame, need: dict[str, int]) -> dict[str, tuple[int, list[int]]]:
    """For each pattern the bound below which hashes are taken, and single ones above it.

    The open range of hashes narrows by STEP bits at a time: sums over 2**STEP buckets
    of the open range show where the wanted words end. No more than that many
    sums, and EDGE hashes at the end, come back for a pattern.
    """
    spark = units.sparkSession
    shift, open_, out = 63, {p: (0, n) for p, n in need.items() if n > 0}, {}
    while open_:
        edge = spark.createDataFrame([(p, at) for p, (at, _) in open_.items()], "pattern string, at long")
        inside = units.join(F.broadcast(edge), "pattern").where(F.shiftright("hash", shift) == F.col("at"))
        few = {
            r["pattern"]
            for r in inside.groupBy("pattern").agg(F.approx_count_distinct("hash").alias("n")).collect()
            if r["n"] <= EDGE or shift == 0
        }
        if few:
            found: dict[str, list] = {p: [] for p in few}
            ends = inside.where(F.col("pattern").isin(list(few)))
            for r in ends.groupBy("pattern", "hash").agg(F.sum("size").alias("n")).collect():
                found[r["pattern"]].append((r["hash"], r["n"]))
            for p in few:
                at, n = open_.pop(p)
                out[p] = (at << shift, fill(found[p], n))
        if not open_:
            return out
        step = min(STEP, shift)
        shift -= step
        sums: dict[str, dict[int, int]] = {}
        for r in inside.groupBy("pattern", F.shiftright("hash", shift).alias("at")).agg(F.sum("size").alias("n")).collect():
            sums.setdefault(r["pattern"], {})[r["at"]] = r["n"]
        for p, (at, n) in list(open_.items()):
            for bucket in sorted(sums[p]):
                if sums[p][bucket] > n:
                    break
                n -= sums[p][bucket]
            else:
                bucket += 1
            open_[p] = (bucket, n)
            if bucket not in sums[p]:
                out[p] = (bucket << shift, [])
                del open_[p]
    return out


def with_copies(
    docs: DataFrame,
    sources: Column,
    size: Column,
    quotas: Callable[[dict], dict],
    key: list[Column],
    seed: int = 17,
    repeats: int = 2,
    into: str = "copies",
) -> DataFrame:
    """``docs`` with the number of times the mix reads each row, in column ``into``.

    ``sources`` is an array of source names; a row without any (null or empty)
    belongs to a nameless source of its own, ``None``. ``quotas`` gets the size of
    every source (a row counts in each of its own) and returns the words wanted
    from each. ``key`` identifies a row for the seeded choice; rows equal in it are
    taken together. A source's words miss its quota by less than one document,
    usually far less. The number of patterns must fit the driver; rows never
    come there.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(sources)))
    marked = docs.select(
        F.struct(*(c for c in docs.columns if c != into)).alias("row"),
        F.coalesce(F.to_json(names), F.lit("[]")).alias("pattern"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1).alias("hash"),
        size.cast("long").alias("size"),
    )
    units = write_table(marked.select("pattern", "hash", "size"), "mix_units")
    totals = units.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    words = {r["pattern"]: r["size"] for r in totals}
    members = {p: tuple(json.loads(p)) or (None,) for p in words}
    sizes: dict = {}
    for p, n in words.items():
        for source in members[p]:
            sizes[source] = sizes.get(source, 0) + n
    flow = cheapest_flow({members[p]: n for p, n in words.items()}, quotas(sizes), repeats)
    full = {p: flow[members[p]] // n if n else 0 for p, n in words.items()}
    extra = _pick_extra(units, {p: flow[members[p]] - full[p] * n for p, n in words.items()})
    plan = docs.sparkSession.createDataFrame(
        [(p, full[p], *extra.get(p, (0, []))) for p in words],
        "pattern string, full int, bound long, single array<long>",
    )
    more = (F.col("hash") < F.col("bound")) | F.array_contains("single", F.col("hash"))
    return marked.join(F.broadcast(plan), "pattern").select(
        "row.*", (F.col("full") + more.cast("int")).alias(into)
    )

