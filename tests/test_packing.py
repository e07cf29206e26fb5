"""Filling spare room in rounds of bids, against the best of all plans on small made-up cases."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from teachload.operators import packing
from teachload.operators.numbering import number_rows
from teachload.operators.packing import best_set, pack


def best_sum(room, able, pieces):
    """The most that any plan covers, by trying every taker for every piece."""

    @cache
    def best(i, left):
        if i == len(pieces):
            return 0
        lot, size = pieces[i]
        most = best(i + 1, left)
        for p, free in enumerate(left):
            if (p, lot) in able and free >= size:
                most = max(most, size + best(i + 1, (*left[:p], free - size, *left[p + 1 :])))
        return most

    return best(0, tuple(room))


def test_choice_takes_plain_numbers():
    # The first holds 4 of 12 and can fill the rest, the second holds the best already.
    room, load = pd.Series([12, 5]), pd.Series([4, 4])
    sizes, numbers = pd.Series([np.array([4, 3]), np.array([4])]), pd.Series([np.array([3, 1]), np.array([2])])
    assert packing._choose(room, load, sizes, numbers).tolist() == [[3, 0], None]


@pytest.mark.parametrize("seed", range(4))
def test_plans_keep_their_laws(spark, seed):
    pick = random.Random(seed)
    # Four groups of people and lots that have nothing to do with each other, in one call.
    groups = []
    for _ in range(4):
        room = [pick.randrange(1, 13) for _ in range(3)]
        able = {(p, lot) for p, lot in product(range(3), "abc") if pick.random() < 0.6}
        groups.append((room, able, [(pick.choice("abc"), pick.randrange(1, 9)) for _ in range(7)]))
    people = [(f"{g}-{p}", r) for g, (room, _, _) in enumerate(groups) for p, r in enumerate(room)]
    may = [(f"{g}-{p}", f"{g}-{lot}") for g, (_, able, _) in enumerate(groups) for p, lot in able]
    number = Counter((f"{g}-{lot}", size) for g, (_, _, pieces) in enumerate(groups) for lot, size in pieces)
    held = pack(
        spark.createDataFrame(people, "person string, room long"),
        spark.createDataFrame(may, "person string, lot string"),
        spark.createDataFrame([(*k, n) for k, n in number.items()], "lot string, size long, number long"),
    ).collect()
    assert {(r.person, r.lot) for r in held} <= set(may)
    left, spare = Counter(number), Counter(dict(people))
    for r in held:
        left[r.lot, r.size] -= r.n
        spare[r.person] -= r.n * r.size
    assert min(left.values()) >= 0 and min(spare.values()) >= 0
    assert not [p for p, lot in may for (l, size), n in left.items() if l == lot and n and size <= spare[p]]
    for g, group in enumerate(groups):
        covered = sum(r.n * r.size for r in held if r.person.startswith(f"{g}-"))
        assert 2 * covered >= best_sum(*group)


def test_best_set_is_exact():
    assert best_set(12, [(7, 1), (5, 2), (6, 2)]) in ([1, 1, 0], [0, 0, 2])
    assert best_set(3, [(4, 9)]) == [0]
    assert sum(s * n for s, n in zip((5, 3), best_set(11, [(5, 9), (3, 9)]))) == 11


def test_a_key_with_most_rows_is_numbered_in_order(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("hot").alias("key"), F.xxhash64("id").alias("h")
    )
    got = number_rows(rows, ["key"], "h").orderBy("h").collect()
    assert [r.position for r in got if r.key == "hot"] == list(range(1, 4501))
    assert {r.position for r in got if r.key != "hot"} == {1}
