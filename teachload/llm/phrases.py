"""Removal of long word passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word covered
by a window whose word sequence also starts anywhere else goes.

1. *Confirm recurring passages.* Of each window the short phrase with the least
   hash is noted; equal windows note the same phrase, so a window can only
   recur if its phrase does. Phrases noted once in the whole corpus are found
   by one count with partial sums. Windows around the others are counted by hash
   in the same way; those found more than once are the recurring passages.
2. *Compile automata.* Documents are dealt into shards of about ``shard_bytes``
   of text. A shard compiles the recurring windows of its documents, each once,
   into one Aho-Corasick automaton, so no automaton grows with the corpus.
3. *Locate.* All documents of the shard are streamed through it, and the words
   that its hits cover are cut.

What travels is always the part that occurs once, found by counts that combine
within each task first: a passage that fills a third of the corpus costs one
row a task, and no group of copies meets in one place.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.llm.hashing import WordHasher, run_hashes, sliding

PHRASE = 8


def noted_phrases(words: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Where the phrases start that are the least of some window (all, if tied)."""
    hashes = run_hashes(words, phrase)
    span = window - phrase + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least = sliding(np.minimum, hashes, span)
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return np.flatnonzero(sliding(np.maximum, around, span) == hashes)


class Shard:
    """The documents of one shard, and where their phrases recur in the corpus."""

    def __init__(self, texts, lone_phrases: np.ndarray, window: int, phrase: int) -> None:
        hasher = WordHasher()
        self.window, self.phrase = window, phrase
        self.words = [hasher(t.encode()) for t in texts]
        noted = [noted_phrases(w, window, phrase) for w in self.words]
        hashes = [run_hashes(w, phrase)[at] for w, at in zip(self.words, noted)]
        recurring = np.setdiff1d(np.concatenate([*hashes, np.zeros(0, np.uint64)]), lone_phrases)
        self.phrases = [at[np.isin(own, recurring)] for at, own in zip(noted, hashes)]

    def candidates(self, i: int) -> np.ndarray:
        """The windows of document ``i`` around a recurring phrase, by start."""
        words, at = self.words[i], self.phrases[i]
        if not len(at):
            return at
        found = np.zeros(len(words) + 1, np.int64)
        found[at + 1] = 1
        upto = np.cumsum(found)
        inner = self.window - self.phrase + 1
        last = len(words) - self.window + 1
        return np.flatnonzero(upto[inner : inner + last] > upto[:last])


class Passages:
    """An automaton of windows, given by document and start, that finds them in any document.

    A letter is one byte of the hash of ``step`` words, and the letters of a window follow each
    other without overlap; a text is read ``step`` times, each time from one word later. So the
    automaton stays small and each step of a search short. Hits are confirmed by the window's hash.
    """

    def __init__(self, window: int, documents: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.window = window
        self.step = max(s for s in range(1, 9) if window % s == 0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        hashes = [run_hashes(words, window)[starts] for words, starts in documents]
        self.known, first = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_index=True)
        is_first = np.zeros(sum(map(len, hashes)), bool)
        is_first[first] = True
        done = 0
        for words, starts in documents:
            new = starts[is_first[done : done + len(starts)]]
            done += len(starts)
            for letters in self._letters(words)[new[:, None] + np.arange(0, window, self.step)].tolist():
                self.automaton.add_word(tuple(letters))
        self.automaton.make_automaton()

    def _letters(self, words: np.ndarray) -> np.ndarray:
        return run_hashes(words, self.step) >> np.uint64(56)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Where the windows start in a document."""
        if not len(self.known) or len(words) < self.window:
            return np.zeros(0, np.int64)
        letters, before = self._letters(words), self.window // self.step - 1
        starts = np.array(
            [
                shift + self.step * (end - before)
                for shift in range(self.step)
                for end, _ in self.automaton.iter(tuple(letters[shift :: self.step].tolist()))
            ],
            np.int64,
        )
        hashes = run_hashes(words, self.window)[starts]
        near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return starts[self.known[near] == hashes]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _unsigned(values: pd.Series) -> np.ndarray:
    return values.to_numpy(np.int64).view(np.uint64)


def strip_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    shard_bytes: int = 1 << 19,
    phrase: int = PHRASE,
) -> DataFrame:
    """``id, n_words, n_removed, kept``: each document without its recurring passages.

    ``kept`` has the remaining words joined by one space. A null text has no
    words and an empty ``kept``. Repeated rows are documents of their own and so
    repeat each other. Windows are compared by 64-bit hash; one that holds a
    recurring phrase and occurs once is taken for a repeat with a probability of
    about the number of such windows over 2**64.
    """
    phrase = min(phrase, window)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1
    rows = rows.withColumn("key", F.xxhash64("id", "text")).withColumn(
        "shard", F.pmod("key", F.lit(shards))
    )

    def note(batches):
        hasher = WordHasher()
        for batch in batches:
            for shard, text in zip(batch["shard"], batch["text"]):
                words = hasher(text.encode())
                at = noted_phrases(words, window, phrase)
                hashes, n = np.unique(run_hashes(words, phrase)[at], return_counts=True)
                if len(hashes):
                    yield pd.DataFrame({"hash": _signed(hashes), "shard": shard, "n": n})

    phrases = (
        rows.select("shard", "text")
        .mapInPandas(_merged(note), "hash long, shard long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"), F.min("shard").alias("shard"))
        .where("n = 1")
        .select("shard", F.lit(False).alias("is_window"), F.lit(0).cast("long").alias("key"), "hash")
    )

    def windows(docs: pd.DataFrame, lone: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(docs["text"], _unsigned(lone["hash"]), window, phrase)
        hashes, keys, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, key in enumerate(docs["key"]):
            at = shard.candidates(i)
            if len(at):
                hashes.append(run_hashes(shard.words[i], window)[at])
                keys.append(np.full(len(at), key))
                starts.append(at)
        hashes, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        return pd.DataFrame(
            {
                "window": _signed(hashes),
                "n": n,
                "key": np.concatenate(keys)[first],
                "start": np.concatenate(starts)[first],
            }
        )

    by_shard = rows.groupBy("shard")
    lone_windows = (
        by_shard.cogroup(phrases.groupBy("shard"))
        .applyInPandas(windows, "window long, n long, key long, start long")
        .groupBy("window")
        .agg(F.sum("n").alias("n"), F.min("key").alias("key"), F.min("start").alias("start"))
        .where("n = 1")
        .select(
            F.pmod("key", F.lit(shards)).alias("shard"),
            F.lit(True).alias("is_window"),
            "key",
            F.col("start").alias("hash"),
        )
    )

    def strip(docs: pd.DataFrame, lone: pd.DataFrame) -> pd.DataFrame:
        of_window = lone["is_window"].astype(bool)
        shard = Shard(docs["text"], _unsigned(lone["hash"][~of_window]), window, phrase)
        single = {k: g.to_numpy(np.int64) for k, g in lone[of_window].groupby("key")["hash"]}
        recurring = [np.setdiff1d(shard.candidates(i), single.get(key, [])) for i, key in enumerate(docs["key"])]
        passages = Passages(window, [(w, at) for w, at in zip(shard.words, recurring) if len(at)])
        out = []
        for i, (id_, text) in enumerate(zip(docs["id"], docs["text"])):
            # A document without a recurring phrase holds no recurring window.
            at = passages.find(shard.words[i]) if len(shard.phrases[i]) else shard.phrases[i]
            n = len(shard.words[i])
            steps = np.zeros(n + 1, np.int64)
            steps[at] += 1
            steps[at + window] -= 1
            keep = np.cumsum(steps[:n]) == 0
            words = text.encode().split()
            kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k) if len(at) else b" ".join(words)
            out.append((id_, n, n - int(keep.sum()), kept.decode()))
        return pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        by_shard.cogroup(phrases.unionByName(lone_windows).groupBy("shard"))
        .applyInPandas(strip, f"id {kind}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_col)
    )


def _merged(produce, rows: int = 200_000):
    """Joins the small frames that ``produce`` yields into larger ones."""

    def run(batches):
        held, n = [], 0
        for frame in produce(batches):
            held.append(frame)
            n += len(frame)
            if n >= rows:
                yield pd.concat(held, ignore_index=True)
                held, n = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return run
