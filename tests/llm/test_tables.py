"""Mixing, sharding and vector search on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from teachload.llm import mixing, slots, vector_search
from teachload.sources.versions import committed_versions


def test_capped_shares_reshare_the_excess():
    sizes = {"a": 100, "b": 10, "c": 100}
    got = mixing.capped_shares(sizes, {"a": 1, "b": 2, "c": 1}, 220, 2)
    assert got == {"a": 100, "b": 20, "c": 100}
    assert mixing.capped_shares({"a": 0}, {"a": 1}, 0, 2) == {"a": 0}


def test_flow_fills_quotas_at_the_least_repetition():
    words = {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert cheapest(words, {"a": 150, "b": 150}) == {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert cheapest(words, {"a": 200, "b": 0}) == {("a",): 100, ("b",): 0, ("a", "b"): 100}
    assert sum(cheapest(words, {"a": 900, "b": 900}).values()) == 600


def cheapest(words, quotas):
    return mixing.cheapest_flow(words, quotas, 2)


def test_mix_comes_near_its_quotas_with_whole_rows(spark):
    pick = random.Random(5)
    rows = [
        (i, pick.choice([["a"], ["b"], ["a", "b"], None, [None]]) if i % 3 else ["hot"], pick.randrange(1, 200), "x")
        for i in range(30_000)
    ]
    rows += [(None, ["b"], 5, "x"), (7, ["b"], 0, "x"), (7, ["b"], 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, of array<string>, size long, copies string")
    quotas = lambda sizes: {s: n * {"hot": 1.37, "a": 0.4}.get(s, 1.0) for s, n in sizes.items()}
    mix = lambda: mixing.with_copies(df, F.col("of"), F.col("size"), quotas, [F.col("doc_id")]).collect()
    got = mix()
    assert sorted(map(str, got)) == sorted(map(str, mix())) and len(got) == len(rows)
    assert {r.copies for r in got} <= {0, 1, 2}
    hot = [r for r in got if r.of == ["hot"]]
    assert abs(sum(r.size * r.copies for r in hot) - 1.37 * sum(r.size for r in hot)) <= 200


def test_mix_of_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, of array<string>, size long")
    assert mixing.with_copies(df, F.col("of"), F.col("size"), dict, [F.col("doc_id")]).collect() == []


def test_shards_are_near_equal_and_gapless(spark):
    pick = random.Random(1)
    rows = [(i, "y" * pick.randrange(400), 1) for i in range(4000)]
    rows += [(4000 + i, "copy" * 100, 1) for i in range(2000)] + [(None, None, 1), (6, "", 1), (6, "", 1)]
    got = slots.shard_records(spark.createDataFrame(rows, "doc_id long, text string, size int"), 10).collect()
    assert len(got) == len(rows)
    load, places, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
        of_text[r.text_crc32, r.size].add(r.shard)
    assert max(load.values()) < 1.02 * min(load.values()) and sorted(load) == list(range(10))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert [len(s) for s in of_text.values() if len(s) > 1] == [10]
    empty = slots.shard_records(spark.createDataFrame([], "doc_id long, text string"), 10)
    assert empty.collect() == []


def test_rebalancing_moves_few_slots(spark):
    pick = random.Random(2)
    loads = [pick.randrange(50, 150) for _ in range(1000)]
    first = slots.rebalance(loads, [s % 10 for s in range(1000)], 10)
    grown = slots.rebalance(loads, first, 11)
    assert sum(a != b for a, b in zip(first, grown)) < 200
    assert all(b == 10 for a, b in zip(first, grown) if a != b) or max(
        sum(n for n, s in zip(loads, grown) if s == i) for i in range(11)
    ) < 1.02 * sum(loads) / 11


def test_a_later_run_edits_the_stored_map(spark):
    maps = os.path.join(tempfile.mkdtemp(prefix="slot-maps-"), "maps")
    pick = random.Random(3)
    rows = [(i, "y" * pick.randrange(400)) for i in range(3000)]
    place = lambda rows: {
        r.doc_id: r.shard for r in slots.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), 10, maps=maps).collect()
    }
    first = place(rows)
    assert place(rows) == first and [v for v, _ in committed_versions(spark, maps)] == [1]
    later = place(rows + [(3000 + i, "z" * 300) for i in range(300)] + [(9000, "q" * 9000)])
    assert sum(later[i] != shard for i, shard in first.items()) < 600
    assert [v for v, _ in committed_versions(spark, maps)] == [2]


def test_equal_texts_stay_together_up_to_a_whole_shard(spark):
    """Copies that fill 0.9 of a shard share one; empty texts are a third of all rows."""
    rows = [(i, f"{i:0100d}") for i in range(1000)] + [(1000 + i, "c" * 1000) for i in range(12)] + [(2000 + i, "") for i in range(500)]
    got = slots.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert len({r.shard for r in got if 1000 <= r.doc_id < 1012}) == 1
    assert len({r.shard for r in got if r.doc_id >= 2000}) == 1
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


@pytest.mark.parametrize("block,query_block", [(7, 3), (8192, 512)])
def test_top_k_matches_brute_force(spark, block, query_block):
    pick = random.Random(4)
    rows = [(i, [pick.choice([0.0, 0.5, -0.25, 0.1]) for _ in range(6)], "s") for i in range(60)]
    rows += [(60, None, "s"), (61, [None] * 6, "s"), (62, [math.nan] * 6, "s"), (63, [math.inf] * 6, "s"),
             (64, [], "s"), (65, [1.0, 2.0], "s"), (None, [1.0] * 6, "s")]
    df = spark.createDataFrame(rows, "id long, embedding array<float>, score string")
    whole = df.select("id", vector_search.whole_numbers(F.col("embedding")).alias("v"))
    table = {r.id: r.v for r in whole.collect() if r.v is not None and r.id is not None}
    assert set(table) == set(range(60)) | {64, 65}
    want = set()
    for q in range(0, 66, 5):
        if q in table:
            scores = [(-sum(a * b for a, b in zip(table[q], v)), i) for i, v in table.items() if i != q]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:4])}
    got = vector_search.top_k(whole, whole.where("id % 5 = 0"), 4, block, query_block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_k(whole.limit(0), whole, 4).collect() == []


def test_repeated_vectors_take_one_place(spark):
    pick = random.Random(6)
    table = {i: [pick.randrange(-9, 9) for _ in range(4)] for i in range(40)}
    rows = [*table.items(), *((i, table[i]) for i in range(0, 40, 4)), (0, [1, 2, 3, 4])]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    want = []
    for q, asked in [*((i, table[i]) for i in range(0, 40, 10)), (0, [1, 2, 3, 4])]:
        pairs = {(i, tuple(v)) for i, v in rows if i != q}
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in pairs)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    got = vector_search.top_k(df, df.where("id % 10 = 0"), 5, 7, 3).collect()
    assert sorted(map(tuple, got)) == sorted(want)
