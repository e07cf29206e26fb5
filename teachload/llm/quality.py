"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule rejects a document if one of its rates lies at or above a cutoff. The
cutoffs of all rules are tightened together, in one sequence fixed beforehand. A
labelled holdout says, for each stratum and step, how many good documents any of
the rules would reject. An exact binomial test decides whether that proves a false
rejection rate of at most ``risk``. Steps are tried from the mildest on and the
first one that fails ends the search, so there is no correction for many steps or
rules; only the error level is shared among the strata (Bonferroni). Then, with a
confidence of ``1 - error``, no stratum loses more than ``risk`` of its good
documents. A stratum with too few good labels for any proof (under 217 for four
strata, 2% risk and 5% error) rejects nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACES = " \t\n\v\f\r"
SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
#: The rates that rules look at, each from 0 to 1, and a value of each that is high for prose.
RULES = {"symbol_rate": 0.1, "repeat_rate": 0.5, "line_rate": 0.5, "capital_rate": 0.5, "top_word_rate": 0.25}
#: At step s each cutoff is s / STEPS times the rule's high value; the mildest step is GRID.
GRID, STEPS = 200, 20

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], run: int = 3) -> int:
    """How many words lie in a run of ``run`` words found twice or more in the text."""
    if len(words) < run:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = codes
    for i in range(1, run):
        runs = np.unique(runs[: len(words) - i], return_inverse=True)[1] * len(number) + codes[i:]
    _, which, n = np.unique(runs, return_inverse=True, return_counts=True)
    steps = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(n[which] > 1)
    steps[at] += 1
    steps[at + run] -= 1
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def text_counts(text: str) -> tuple:
    """The counts of FIELDS, then the rates of RULES."""
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = len(SYMBOLS.findall(text))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    top = max(Counter(words).values(), default=0)
    per = lambda n, of: min(n / of, 1.0) if of else 0.0
    return (
        len(words), chars, symbols, repeated_lines, repeated,
        per(symbols, chars), per(repeated, len(words)), per(repeated_lines, len(lines)),
        per(len(CAPITALS.findall(text)), chars), per(top - 1, len(words)),
    )


def measure(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``id, stratum``, the counts and the rates of each text. A null text has no words."""

    def run(batches):
        names = [f.split()[0] for f in FIELDS.split(", ")] + list(RULES)
        for batch in batches:
            counts = pd.DataFrame(map(text_counts, batch["text"]), columns=names)
            yield pd.concat([batch[["id", "stratum"]].reset_index(drop=True), counts], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("id"),
        F.col(stratum_col).cast("string").alias("stratum"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).mapInPandas(run, f"id {kind}, stratum string, {FIELDS}, " + ", ".join(f"{r} double" for r in RULES))


def at_most(k: int, n: int, rate: float) -> float:
    """The chance of ``k`` hits or fewer in ``n`` draws at ``rate``."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        + i * math.log(rate) + (n - i) * math.log1p(-rate)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_cutoff(rejected: list[int], n: int, risk: float, error: float) -> int | None:
    """The lowest grid step proven to reject at most ``risk`` of the good documents.

    ``rejected[s]`` of ``n`` good documents are rejected at step s.
    """
    best = None
    for step in range(GRID, 0, -1):
        if not n or rejected[step] > risk * n or at_most(rejected[step], n, risk) > error:
            break
        best = step
    return best


def rejecting_step() -> Column:
    """The mildest step at which a rule rejects a measured row; 0 if none does."""
    steps = [F.floor(F.col(rule) / high * STEPS) for rule, high in RULES.items()]
    return F.least(F.greatest(*steps), F.lit(GRID)).cast("int")


def fit_cutoffs(
    measured: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05
) -> dict[str | None, int]:
    """The certified step of each stratum that has one.

    ``labels`` has ``id, good`` (1 for a good document). All labelled documents
    count; only their numbers by stratum and step are gathered.
    """
    good = measured.join(labels.where("good = 1").select("id").distinct(), "id")
    histogram: dict = {}
    for stratum, at, n in good.groupBy("stratum", rejecting_step().alias("step")).count().collect():
        histogram.setdefault(stratum, [0] * (GRID + 1))[at] += n
    out = {}
    for stratum, counts in histogram.items():
        rejected = np.cumsum(counts[::-1])[::-1].tolist()
        step = certified_cutoff(rejected, sum(counts), risk, error / len(histogram))
        if step is not None:
            out[stratum] = step
    return out


def apply_cutoffs(measured: DataFrame, cutoffs: dict) -> DataFrame:
    """Adds ``rejected``: whether one of the row's rates reaches its stratum's cutoff."""
    rejected = F.lit(False)
    for stratum, step in cutoffs.items():
        rejected = rejected | (F.col("stratum").eqNullSafe(stratum) & (rejecting_step() >= step))
    return measured.withColumn("rejected", rejected)
