"""Ranked search against scores of every document for every query. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from teachload.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, queries, k):
    held = [(i, c) for i, c in ((i, terms(t)) for i, t, *_ in docs) if c]
    n, words = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for i, counts in held:
            m = 100 - 75 + 75 * counts.total() * n // words
            score = 0
            for t, times in terms(text).items():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += times * w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("setting", ["usual", "narrow signatures", "small blocks"])
def test_ranking_is_exact(spark, monkeypatch, setting):
    if setting == "narrow signatures":
        monkeypatch.setattr(lexical_search, "WIDEST", 32)
    pick = random.Random(8)
    vocabulary = [pick.choice("aAbé") * pick.randrange(1, 4) + str(int(pick.expovariate(0.05))) for _ in range(400)]
    say = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choice(vocabulary) for _ in range(n))
    docs = [(i, say(pick.randrange(1, 60)), "x", 1) for i in range(700)]
    copy = say(30)
    docs += [(i, copy, "x", 1) for i in range(700, 1000)] + [(1000, None, "x", 1), (1001, "", "x", 1), (1002, "-- .", "x", 1)]
    docs += [(None, copy, "x", 1), docs[0], docs[0], (1003, say(30_000), "x", 1)]
    queries = [(i, say(pick.randrange(1, 12))) for i in range(20)]
    queries += [(20, None), (21, "..."), (22, "unheard of"), (23, copy), (23, copy), (None, copy), (24, docs[0][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string, key string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    index = lexical_search.build_index(df)
    size = 100 if setting == "small blocks" else 1 << 20
    got = lexical_search.search(df, index, asked, 7, block_bytes=size).collect()
    assert sorted(map(tuple, got), key=str) == ranked(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    index = lexical_search.build_index(docs)
    assert lexical_search.search(docs, index, some).collect() == []
    assert lexical_search.search(some.withColumnRenamed("item_id", "doc_id"), index, some.limit(0)).collect() == []
