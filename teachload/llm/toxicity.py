"""Toxicity scores from a linear-chain conditional random field over words.

1. *Labelled tokens.* Labels mark whole documents. A word of a toxic document is
   labelled toxic if a sparse model of whole documents relies on it or on its
   beginning.
2. *Field.* Two tags, weights for hashed features of a word (the word, its first
   four, five and six letters) and for tag changes, fitted by gradient steps on the exact
   likelihood. Texts are cut into chains of ``CHAIN`` words; beyond a chain's
   ends all counts as clean.
3. *Scores.* Forward-backward marginals give each word's chance of being toxic.
   A logistic model of their maximum, sum and mean scores the document, and
   words above one half are returned by their place in the text.

The model is fitted on the driver from at most ``sample`` labelled documents.
Scoring runs in the tasks that read the texts, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAIN = 64
#: Chains whose messages are in memory at once while the field is fitted.
BLOCK = 2048
BUCKETS = 1 << 18
WORD = re.compile(r"[^\W_]+")
TABLE_ROWS = 400_000


def features(word: str) -> list[int]:
    """The buckets of a lower-case word's features: itself and, if it goes on, its beginnings."""
    parts = ["=" + word] + [f"{n}^{word[:n]}" for n in (4, 5, 6) if len(word) >= n + 2]
    found = [xxhash.xxh32_intdigest(p.encode()) % (BUCKETS - 1) + 1 for p in parts]
    return found + [0] * (4 - len(found))


def chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Each word's cell in a table of chains, one text after another; number of chains."""
    rows = -(-lengths // CHAIN)
    first = (np.cumsum(rows) - rows) * CHAIN
    words = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first, lengths) + words, int(rows.sum())


@dataclass
class Field:
    """Weights of the features and of entering, leaving and staying in a toxic span."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    turns: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0]))
    document: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def messages(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds from the left (with the word's own score) and from the right.

        ``scores`` has a column for each chain.
        """
        enter, leave, stay = self.turns
        ahead, back = np.empty_like(scores), np.empty_like(scores)
        left = np.full(scores.shape[1], -np.inf)
        right = np.full(scores.shape[1], leave)
        for t in range(len(scores)):
            left = scores[t] + np.logaddexp(enter, stay + left) - np.logaddexp(0, leave + left)
            ahead[t] = left
        for t in range(len(scores) - 1, -1, -1):
            back[t] = right
            odds = scores[t] + right
            right = np.logaddexp(leave, stay + odds) - np.logaddexp(0, enter + odds)
        return ahead, back

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The chance of each word to be toxic; ``scores`` holds text after text."""
        cell, n = chains(lengths)
        table = np.full(n * CHAIN, -30.0)
        table[cell] = scores
        ahead, back = self.messages(np.ascontiguousarray(table.reshape(n, CHAIN).T))
        return sigmoid((ahead + back).T.reshape(-1)[cell])

    def fit_tokens(
        self, by_word: np.ndarray, codes: np.ndarray, tags: np.ndarray, lengths: np.ndarray, steps: int
    ) -> None:
        """Gradient steps on the likelihood of ``tags``.

        ``codes`` numbers the distinct words, whose features ``by_word`` has.
        """
        cell, n = chains(lengths)
        edges = np.searchsorted(cell, np.arange(0, n + BLOCK, BLOCK) * CHAIN)
        speed, pace = np.zeros(BUCKETS), np.zeros(3)
        for _ in range(steps):
            scores = self.weights[by_word].sum(axis=1)
            of_word, change = np.zeros(len(by_word)), -0.1 * self.turns
            for i, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
                at, own = cell[start:end] - i * BLOCK * CHAIN, codes[start:end]
                miss, turned = self.shortfall(scores[own], tags[start:end], at, min(BLOCK, n - i * BLOCK))
                of_word += np.bincount(own, miss, len(by_word))
                change += turned
            slope = np.bincount(by_word.ravel(), np.repeat(of_word, by_word.shape[1]), BUCKETS)
            slope -= 0.1 * self.weights
            slope[0] = 0
            speed += slope**2
            pace += change**2
            self.weights += 0.5 * slope / np.sqrt(speed + 1e-8)
            self.turns += 0.2 * change / np.sqrt(pace + 1e-8)

    def shortfall(
        self, scores: np.ndarray, tags: np.ndarray, cell: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """``tags`` less what the field expects, for each word and for entering, leaving and staying."""
        table, truth = np.full(n * CHAIN, -30.0), np.zeros(n * CHAIN)
        table[cell], truth[cell] = scores, tags
        scores, truth = (np.ascontiguousarray(x.reshape(n, CHAIN).T) for x in (table, truth))
        clean, never = np.zeros((1, n)), np.full((1, n), -np.inf)
        before, after = np.vstack([clean, truth]), np.vstack([truth, clean])
        seen = np.array([((1 - before) * after).sum(), (before * (1 - after)).sum(), (before * after).sum()])
        ahead, back = self.messages(scores)
        odds = np.clip(np.vstack([scores + back, never]), -500, 500)
        left = np.clip(np.vstack([never, ahead]), -500, 500)
        enter, leave, stay = self.turns
        pairs = np.stack([enter + odds, leave + left, stay + left + odds])
        top = np.maximum(pairs.max(axis=0), 0)
        pairs = np.exp(pairs - top)
        expected = (pairs / (np.exp(-top) + pairs.sum(axis=0))).sum(axis=(1, 2))
        return tags - sigmoid((ahead + back).T.reshape(-1)[cell]), seen - expected

    def score(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sigmoid(summaries(marginals, lengths) @ self.document)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def summaries(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: one, the highest marginal, the log of one plus their sum, their mean."""
    out = np.zeros((len(lengths), 4))
    out[:, 0] = 1
    full = np.flatnonzero(lengths)
    if len(full):
        starts = (np.cumsum(lengths) - lengths)[full]
        total = np.add.reduceat(marginals, starts)
        out[full, 1] = np.maximum.reduceat(marginals, starts)
        out[full, 2] = np.log1p(total)
        out[full, 3] = total / lengths[full]
    return out


def words_of(text: str) -> list[str]:
    """Lower-case words, one for each word of the text as it stands.

    A few letters become two when lower-cased, which would cut a word; then each is lower-cased alone.
    """
    lower = text.lower()
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def _words(texts: list[str]) -> tuple[list[str], np.ndarray]:
    found = [words_of(t) for t in texts]
    return [w for words in found for w in words], np.array([len(w) for w in found], np.int64)


def telling_features(
    text: np.ndarray,
    codes: np.ndarray,
    by_word: np.ndarray,
    labels: np.ndarray,
    steps: int = 200,
    penalty: float = 1.0,
) -> np.ndarray:
    """The features by which a sparse model of whole documents tells toxic ones.

    Logistic regression on the features each text has, with weights of zero or
    more. The penalty leaves out features that others explain, such as the plain
    words that copies of one toxic text share.
    """
    text, codes = np.divmod(np.unique(text * len(by_word) + codes), len(by_word))
    pairs = np.unique((text[:, None] * BUCKETS + by_word[codes]).ravel())
    text, feature = pairs // BUCKETS, pairs % BUCKETS
    clean, toxic = (np.bincount(feature, labels[text] == kind, BUCKETS) for kind in (0, 1))
    # Only what is far more frequent in toxic texts, and found in many of them, can tell them.
    usable = (toxic >= max(3, 0.01 * labels.sum())) & (toxic * (labels == 0).sum() > 10 * (clean + 1) * (labels == 1).sum())
    text, feature = text[usable[feature]], feature[usable[feature]]
    weights, speed, base = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), -2.0
    for _ in range(steps):
        miss = labels - sigmoid(np.bincount(text, weights[feature], len(labels)) + base)
        slope = np.bincount(feature, miss[text], BUCKETS)
        speed += slope**2
        pace = 0.5 / np.sqrt(speed)
        weights = np.maximum(weights + pace * (slope - penalty), 0)
        weights[0] = 0
    return weights > 0.5


def train(texts: list[str], toxic: list[int], steps: int = 30) -> Field:
    """The field and the document model for texts labelled 0 or 1."""
    model, labels = Field(), np.array(toxic, float)
    number: dict[str, int] = {}
    coded = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int64) for t in texts]
    if not number or labels.min() == labels.max():
        model.document[0] = 6 * (labels.mean() - 0.5) if len(labels) else -3
        return model
    lengths, codes = np.array([len(c) for c in coded]), np.concatenate(coded)
    by_word = np.array([features(w) for w in number])
    text = np.repeat(np.arange(len(texts)), lengths)
    telling = telling_features(text, codes, by_word, labels)
    tags = telling[by_word].any(axis=1)[codes] * labels[text]
    model.fit_tokens(by_word, codes, tags, lengths, steps)
    scores = model.weights[by_word].sum(axis=1)
    rows = []
    for at in range(0, len(texts), 250):
        part, n = np.concatenate(coded[at : at + 250]), lengths[at : at + 250]
        rows.append(summaries(model.marginals(scores[part], n), n))
    rows = np.vstack(rows)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(30):  # Newton steps
        p = sigmoid(rows @ model.document)
        slope = rows.T @ (weight * (labels - p)) - 0.1 * model.document
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(4)
        model.document = model.document + np.linalg.solve(curve, slope)
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, sample: int = 4000) -> Field:
    """Fits on at most ``sample`` labelled documents, half of each kind if there are as many.

    ``labels`` has ``id_col`` and ``toxic`` (0, 1 or null); the choice depends on ids alone.
    """
    known = labels.where("toxic in (0, 1)").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit("toxicity"), id_col)
    chosen = [known.where(F.col("toxic") == t).orderBy(order, id_col).limit(sample // 2) for t in (0, 1)]
    rows = (
        docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(chosen[0].unionByName(chosen[1]), id_col)
        .orderBy(order, id_col, "text")
        .limit(sample)
        .collect()
    )
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_texts(
    docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, score, spans``: toxicity from 0 to 1, and where the toxic words are.

    ``spans`` lists each toxic word as ``start, end`` in characters. A null text
    counts as empty and gets the score of a text without words. Repeated rows
    each give a row.
    """

    def run(batches):
        table: dict[str, float] = {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                texts = part["text"].tolist()
                words, lengths = _words(texts)
                if len(table) > TABLE_ROWS:
                    table = {}
                new = list({w for w in words if w not in table})
                if new:
                    table.update(zip(new, model.weights[np.array([features(w) for w in new])].sum(axis=1).tolist()))
                scores = np.fromiter(map(table.__getitem__, words), float, len(words))
                marginals = model.marginals(scores, lengths) if words else scores
                ends = np.cumsum(lengths)
                spans = []
                for text, start, end in zip(texts, ends - lengths, ends):
                    hit = marginals[start:end] > 0.5
                    places = [m.span() for m in WORD.finditer(text)] if hit.any() else []
                    spans.append([{"start": a, "end": b} for (a, b), h in zip(places, hit) if h])
                yield pd.DataFrame({"id": part["id"], "score": model.score(marginals, lengths), "spans": spans})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInPandas(run, f"id {kind}, score double, spans array<struct<start:int,end:int>>")
        .withColumnRenamed("id", id_col)
    )
