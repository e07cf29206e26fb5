"""Ranked search for words over an index of bit-sliced Bloom signatures.

A document's signature has a few bits for each of its terms, and again for each
doubling of the term's frequency. Signatures of many documents are stored bit by bit:
a slice holds one bit of every document of a block, so the slices of a term, ANDed,
say for the whole block which documents may hold it, and how often at most. They never
miss one.

A search adds up the weights of the terms that each document may hold. This bound is
never below the document's score. The documents with the highest bounds are scored
exactly first; the lowest of those scores is a level that every result must reach, and
each document whose bound reaches it is scored exactly too. So the ranking is exact,
whatever the signatures overestimate.

Scores are whole numbers. With ``N`` documents that hold a term, ``L`` terms in all, a
document's ``n`` terms and a term in ``df`` documents and ``tf`` times in this one::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 25 + 75 * n * N // L
    score  = sum of weight * (10**9 * tf // (1000 * tf + 8 * m)) over the query's terms
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.sources.sinks import write_table

#: Letters and digits of ASCII and all other characters, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A signature has this many bits for each entry, and at most 2**20: beyond, bounds get looser.
BITS, WIDEST = 12, 1 << 20
#: A block's slices hold at most this many bits, and its documents' number is limited too.
BLOCK_BITS, BLOCK_DOCS = 1 << 23, 512
MIX, SHIFTS = np.uint64(0x9E3779B97F4A7C15), (4, 24, 44)
INDEX = "width int, keys binary, sizes binary, slices binary, docs long, words long, terms binary, holders array<long>"


def term_counts(text: bytes) -> Counter:
    return Counter(TERM.findall(text.lower()))


def bits_of(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """The bits that stand for each entry, one array for each of its few bits."""
    mixed = hashes * MIX
    return [((mixed >> np.uint64(s)) & np.uint64(width - 1)).astype(np.int64) for s in SHIFTS]


def _entries(counts: Counter) -> np.ndarray:
    """A hash for each term and each power of two that its frequency reaches."""
    hashes = [crc32(t) for t in counts]
    hashes += [crc32(t, level) for t, n in counts.items() if n > 1 for level in range(1, n.bit_length())]
    return np.array(hashes, np.uint64)


def _block(width: int, members: list[tuple]) -> dict:
    bits = np.zeros((width, -len(members) // 8 * -8), bool)
    for column, (_, _, entries) in enumerate(members):
        for rows in bits_of(entries, width):
            bits[rows, column] = True
    sizes = np.array([n for _, n, _ in members], np.int64)
    return {
        "width": width,
        "keys": np.array([key for key, _, _ in members], np.int64).tobytes(),
        "sizes": sizes.tobytes(),
        "slices": np.packbits(bits, axis=1).tobytes(),
        "docs": len(members),
        "words": int(sizes.sum()),
    }


def _index_batches(batches):
    """Blocks of documents with signatures of equal width, and how many hold each term."""
    columns = [c.split()[0] for c in INDEX.split(", ")]
    waiting, holders = defaultdict(list), Counter()

    def told():
        row = {"docs": 0, "words": 0, "terms": b" ".join(holders), "holders": list(holders.values())}
        holders.clear()
        return row

    def frame(row):
        return pd.DataFrame([dict.fromkeys(columns) | row]).astype({"width": "Int32"})

    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            counts = term_counts(text)
            if not counts:
                continue
            holders.update(counts.keys())
            entries = _entries(counts)
            width = min(WIDEST, max(256, 1 << (BITS * len(entries) - 1).bit_length()))
            waiting[width].append((key, counts.total(), entries))
            if len(waiting[width]) == min(BLOCK_DOCS, max(8, BLOCK_BITS // width)):
                yield frame(_block(width, waiting.pop(width)))
            if len(holders) > 200_000:
                yield frame(told())
    for width, members in waiting.items():
        yield frame(_block(width, members))
    if holders:
        yield frame(told())


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    return docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), text)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents, to be stored and searched any number of times.

    Rows are either blocks of signatures or counts of the documents that hold terms.
    """
    return _keyed(docs, id_col, text_col).select("key", "text").mapInPandas(_index_batches, INDEX)


class Queries:
    """A block of queries: their terms' weights, and bounds and scores of documents."""

    def __init__(self, texts: list[bytes], held: dict[bytes, int], docs: int, words: int) -> None:
        self.docs, self.words = docs, words
        self.counts = [term_counts(t) for t in texts]
        weight = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for t, df in held.items()}
        self.terms = sorted(t for t, w in weight.items() if w > 0)
        place = {t: i for i, t in enumerate(self.terms)}
        self.weights = [{t: n * weight[t] for t, n in counts.items() if t in place} for counts in self.counts]
        self.rows = [np.array([place[t] for t in own], np.int64) for own in self.weights]
        self.factors = [np.array(list(own.values()), np.int64) for own in self.weights]

    def damping(self, size: int) -> int:
        return 8 * (25 + 75 * size * self.docs // self.words)

    def bounds(self, block) -> np.ndarray:
        """The most that each document of a block (rows) may score for each query (columns)."""
        sizes = np.frombuffer(block.sizes, np.int64)
        slices = np.frombuffer(block.slices, np.uint8).reshape(block.width, -1)
        damping = np.array([self.damping(n) for n in sizes.tolist()], np.int64)
        gains = np.zeros((len(self.terms), len(sizes)), np.int32)
        rows, level = np.arange(len(self.terms)), 0
        was = np.ones((len(rows), len(sizes)), bool)
        while len(rows) and 1 << level <= sizes.max():
            hashes = np.array([crc32(self.terms[i], level) for i in rows.tolist()], np.uint64)
            first, *others = bits_of(hashes, block.width)
            may = slices[first]
            for other in others:
                may &= slices[other]
            some = may.any(axis=1)
            # A frequency is only believed if all smaller powers of two are there too.
            was = np.unpackbits(may[some], axis=1, count=len(sizes)).astype(bool) & was[some]
            rows = rows[some]
            most = np.minimum((2 << level) - 1, sizes)
            gain = (10**9 * most // (1000 * most + damping)).astype(np.int32)
            gains[rows] = np.where(was, gain, gains[rows])
            level += 1
        out = np.zeros((len(sizes), len(self.rows)), np.int64)
        for i, (own, factors) in enumerate(zip(self.rows, self.factors)):
            out[:, i] = factors @ gains[own].astype(np.int64)
        return out

    def score(self, query: int, counts: Counter, damping: int) -> int:
        found = ((w, counts[t]) for t, w in self.weights[query].items() if t in counts)
        return sum(w * (10**9 * tf // (1000 * tf + damping)) for w, tf in found)

    def highest_bounds(self, k: int):
        """For a task's blocks, the ``k`` documents with the highest bounds for each query."""

        def run(batches):
            keys, best = np.zeros((0, len(self.rows)), np.int64), np.zeros((0, len(self.rows)), np.int64)
            for batch in batches:
                for block in batch.itertuples():
                    own = np.frombuffer(block.keys, np.int64)
                    best = np.concatenate([best, self.bounds(block)])
                    keys = np.concatenate([keys, np.broadcast_to(own[:, None], (len(own), keys.shape[1]))])
                    if len(best) > k:
                        top = np.argpartition(best, len(best) - k, axis=0)[-k:]
                        best, keys = np.take_along_axis(best, top, 0), np.take_along_axis(keys, top, 0)
            doc, query = np.nonzero(best)
            yield pd.DataFrame({"query": query, "key": keys[doc, query], "bound": best[doc, query]})

        return run

    def within_reach(self, levels: np.ndarray):
        """Each document whose bound reaches the level of a query, with all such queries."""

        def run(batches):
            for batch in batches:
                for block in batch.itertuples():
                    reach = self.bounds(block) >= levels
                    some, keys = np.flatnonzero(reach.any(axis=1)), np.frombuffer(block.keys, np.int64)
                    if len(some):
                        near = [np.flatnonzero(reach[i]).tolist() for i in some]
                        yield pd.DataFrame({"key": keys[some], "queries": near})

        return run

    def exact_scores(self, batches):
        for batch in batches:
            out = []
            for doc_id, text, queries in zip(batch["doc_id"], batch["text"], batch["queries"]):
                counts = term_counts(text)
                damping = self.damping(counts.total())
                out += [(int(q), doc_id, self.score(q, counts, damping)) for q in queries]
            yield pd.DataFrame(out, columns=["query", "doc_id", "score"])


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(rows: DataFrame, index: DataFrame, asked: list, k: int) -> DataFrame:
    spark = index.sparkSession
    texts = [(r.text or "").encode() for r in asked]
    terms = sorted(set().union(*map(term_counts, texts)))
    totals = index.agg(F.sum("docs"), F.sum("words")).first()
    if not terms or not totals[0]:
        return spark.createDataFrame([], "query long, doc_id long, score long, rank int")
    known = index.where("terms is not null").select(
        F.inline(F.arrays_zip(F.split(F.col("terms").cast("string"), " ").alias("term"), F.col("holders").alias("n")))
    )
    # As many rows as a block of queries has terms.
    wanted = F.broadcast(spark.createDataFrame([(bytearray(t),) for t in terms], "term binary"))
    counted = known.select(F.col("term").cast("binary").alias("term"), "n").join(wanted, "term")
    held = {bytes(r[0]): r[1] for r in counted.groupBy("term").agg(F.sum("n")).collect()}
    queries = Queries(texts, held, *totals)
    blocks = index.where("width is not null").select("width", "keys", "sizes", "slices")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scored(picked: DataFrame) -> DataFrame:
        texts = rows.join(picked, "key").select("doc_id", "text", "queries")
        return texts.mapInPandas(queries.exact_scores, f"query long, doc_id {kind}, score long")

    high = blocks.mapInPandas(queries.highest_bounds(k), "query long, key long, bound long")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
    high = high.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # At most k documents for each query of the block.
    high = F.broadcast(high.groupBy("key").agg(F.collect_set("query").alias("queries")))
    reached = _best(scored(high), k).where(F.col("rank") == k).select("query", "score").collect()
    levels = np.ones(len(asked), np.int64)
    for query, score in reached:
        levels[query] = score
    near = blocks.mapInPandas(queries.within_reach(levels), "key long, queries array<long>")
    return _best(scored(near.dropDuplicates(["key"])), k)


def search(
    docs: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    ``index`` comes from ``build_index`` over the same documents, ``queries`` has ``item_id``
    and ``text``. Only scores above 0 count; ties go to the smaller document id, a null id last.
    Null and empty texts have no terms: such documents are never found, such queries find
    nothing. Repeated documents are documents of their own and each take a place; queries equal
    in id and text are one. Terms of a query count as often as they occur in it.

    Queries are taken in blocks of about ``block_bytes`` of text, and only those are sent to
    the tasks; the index stays where it is.
    """
    rows = _keyed(docs, id_col, text_col)
    asked = write_table(queries.select("item_id", "text").distinct(), "search_queries")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        names = [(i, r.item_id) for i, r in enumerate(part)]
        names = asked.sparkSession.createDataFrame(names, f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        best = _search_block(rows, index, part, k).join(F.broadcast(names), "query")
        best = write_table(best.select("item_id", "rank", "doc_id", "score"), "search_results")
        found = best if found is None else found.unionByName(best)
    return found
