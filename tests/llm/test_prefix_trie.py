"""The prefix trie against one that is built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from teachload.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def built_trie(rows, group, head):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {c: own.get(c - c % group, [])[: head(c)] + turns[head(c) :] for c, turns in own.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        chars = len(node[-1][1]) if node else 0
        saved[node] = (len(members[node]) - 1) * chars + sum(saved[k] for k in children[node])
    return sorted(
        (
            min(of),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(of),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(of) if len(whole[c]) == len(node)).encode()).hexdigest(),
        )
        for node, of in members.items()
    )


def trie(spark, rows, **kwargs):
    c = F.col("conv_id")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), c - c % 10, c * 7 % 4, **kwargs)
    return sorted(tuple(r) for r in found.fillna(-1, ["parent_conv_id"]).collect())


@pytest.mark.parametrize("block", [2, 4096])
def test_every_prefix_is_found(spark, block):
    pick = random.Random(3)
    rows = [
        (c, t, pick.choice(["user", None]), pick.choice(["", "a", "é", None]), "x", 1)
        for c in range(60)
        if c % 17
        for t in range(pick.randrange(1, 7))
    ]
    # Copies of one conversation, repeated and missing turn numbers, a null id and a very long text.
    rows += [(c, t, "user", "same" * t, "x", 1) for c in range(100, 150) for t in range(5)]
    rows += [(7, None, "user", "b", "x", 1), (7, None, "user", "a", "x", 1), (8, 0, None, None, "x", 1)]
    rows += [(8, 0, None, None, "x", 1), (None, 0, "user", "a", "x", 1), (201, 0, "user", "w " * 100_000, "x", 1)]
    assert trie(spark, rows, block=block) == built_trie(rows, 10, lambda c: c * 7 % 4)


def test_no_conversations_have_no_prefixes(spark):
    assert trie(spark, []) == []


def test_other_hashes_are_taken_if_prefixes_are_mixed(spark, monkeypatch):
    """With primes this small, different prefixes have equal fingerprints until a seed parts them."""
    monkeypatch.setattr(prefix_trie, "PRIMES", (11, 13, 17))
    monkeypatch.setattr(prefix_trie, "FACTORS", (2, 2, 3))
    seeds = []
    stored = prefix_trie.stored_turns
    monkeypatch.setattr(prefix_trie, "stored_turns", lambda *a: seeds.append(a[1]) or stored(*a))
    rows = [(10 * c, 0, "user", f"text {c}", "x", 1) for c in range(60)]
    assert trie(spark, rows) == built_trie(rows, 10, lambda c: c * 7 % 4)
    assert len(seeds) > 1
