"""Filling many people's spare room with pieces of work, in rounds of bids.

Pieces of the same kind (``lot``) and ``size`` are alike, so people bid for numbers of
pieces, not for single ones. In a round everybody who can do better picks the set, from
what they hold and what is free, that fills their room best, and bids for the pieces they
lack. Free pieces go to bidders in a random order, the same for all lots; each bidder then
keeps the best set of what they held and won, and the rest is free again.

The first bidder of a round gets all they asked for, so each round covers more work, and
the rounds end when nobody can do better with free pieces alone. Then no free piece fits
anyone who may take it, and at least half of the best possible sum is covered: what the
best plan gives a person is either free or theirs here, and then worth no more than what
they hold, or held by somebody else, and so counted there.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.operators.numbering import number_rows
from teachload.sources.sinks import write_table

HELD = "person string, lot string, size long, n long"


def best_set(room: int, offers: list[tuple[int, int]]) -> list[int]:
    """How many pieces of each ``(size, number)`` fill the room best; exact."""
    reached = {0: None}
    for i, (size, number) in enumerate(offers):
        for total in list(reached):
            for n in range(1, min(number, (room - total) // size) + 1):
                reached.setdefault(total + n * size, (total, i, n))
        if room in reached:
            break
    picked, total = [0] * len(offers), max(reached)
    while total:
        total, i, n = reached[total]
        picked[i] = n
    return picked


def _choose(room: pd.Series, load: pd.Series, sizes: pd.Series, numbers: pd.Series) -> pd.Series:
    """Each person's best set, if it is more than the ``load`` that they hold, else null."""
    out = []
    for r, held, size, number in zip(room, load, sizes, numbers):
        picked = best_set(r, list(zip(size.tolist(), number.tolist())))
        out.append(picked if sum(s * n for s, n in zip(size.tolist(), picked)) > held else None)
    return pd.Series(out, dtype=object)


def _best_sets(people: DataFrame, held: DataFrame, more: DataFrame, seed: int) -> DataFrame:
    """``person, lot, size, held, n`` of those who do better with ``more`` (person, lot, size, more)."""
    lots = (
        held.withColumnRenamed("n", "held")
        .unionByName(more, allowMissingColumns=True)
        .groupBy("person", "lot", "size")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("held", "more")))
    )
    # In an order of their own, people with equal room and offers ask for different pieces.
    own_order = F.xxhash64(F.lit(seed), "person", "lot", "size").alias("order")
    offers = F.sort_array(F.collect_list(F.struct(own_order, "lot", "size", "held", "more"))).alias("offers")
    load = F.sum(F.col("size") * F.col("held")).alias("load")
    grouped = lots.groupBy("person").agg(offers, load).join(people, "person")
    # Python gets plain numbers only, as a batch has thousands of people with all their offers.
    # Nothing may call it twice, so it counts as not deterministic.
    choose = F.pandas_udf(_choose, "array<long>").asNondeterministic()
    number = F.transform("offers", lambda o: o["held"] + o["more"])
    picked = grouped.select("person", "offers", choose("room", "load", F.col("offers.size"), number).alias("n"))
    return (
        picked.select("person", F.explode(F.arrays_zip("offers", "n")).alias("o"))
        .select("person", "o.offers.lot", "o.offers.size", "o.offers.held", "o.n")
        .where("n > 0 or held > 0")
    )


def pack(people: DataFrame, may_take: DataFrame, pieces: DataFrame) -> DataFrame:
    """``person, lot, size, n``: how many pieces of each kind everybody takes.

    ``people`` has ``person`` and ``room``, ``may_take`` pairs of ``person`` and ``lot``, and
    ``pieces`` the ``number`` of each ``lot`` and ``size``; sizes and room are whole numbers above 0.
    """
    spark = people.sparkSession
    able = write_table(may_take.join(people, "person").select("person", "room", "lot"), "may_take")
    held = spark.createDataFrame([], HELD)
    seed = 0
    while True:
        taken = held.groupBy("lot", "size").agg(F.sum("n").alias("taken"))
        free = pieces.join(taken, ["lot", "size"], "left").select(
            "lot", "size", (F.col("number") - F.coalesce("taken", F.lit(0))).alias("free")
        )
        free = write_table(free.where("free > 0"), "free_pieces")
        load = held.groupBy("person").agg(F.sum(F.col("size") * F.col("n")).alias("load"))
        hungry = able.join(load, "person", "left").where("room > coalesce(load, 0)").drop("load")
        more = hungry.join(free, "lot").where("size <= room").select(
            "person", "lot", "size", F.least("free", F.floor(F.col("room") / F.col("size"))).alias("more")
        )
        own = held.join(more.select("person").distinct(), "person", "left_semi")
        asked = _best_sets(people, own, more, seed).where("n > held")
        units = F.explode(F.sequence(F.lit(1), (F.col("n") - F.col("held")).cast("int"))).alias("unit")
        bids = write_table(
            asked.select("person", "lot", "size", units, F.xxhash64(F.lit(seed), "person").alias("priority")), "bids"
        )
        if bids.isEmpty():
            return held
        won = (
            number_rows(bids, ["lot", "size"], "priority")
            .join(free, ["lot", "size"])
            .where("position <= free")
            .groupBy("person", "lot", "size")
            .agg(F.count("*").alias("more"))
        )
        won = write_table(won, "won_pieces")
        own = held.join(won.select("person").distinct(), "person", "left_semi")
        better = write_table(_best_sets(people, own, won, seed), "better_sets")
        kept = held.join(better.select("person").distinct(), "person", "left_anti")
        held = write_table(kept.unionByName(better.where("n > 0").drop("held")), "held_pieces")
        seed += 1


cloudpickle.register_pickle_by_value(sys.modules[__name__])
