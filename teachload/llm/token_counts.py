"""Token counts of texts under a byte-level BPE tokenizer, without token ids.

The tokenizer cuts a text into pre-tokens and merges bytes only within them, so
a text's count is a sum over its pre-tokens. Each task keeps a table of the
distinct pre-tokens it has met with their number of pieces. A document becomes
the frequencies of its pre-tokens, which are joined with that table and summed.
Nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level pre-tokenizer.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct pre-tokens a task remembers before it starts a new table.
TABLE_ROWS = 400_000


def _check(config: dict) -> None:
    """Raises an error unless the tokenizer cuts texts as this module does."""
    pre = config.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
    if not plain or pre.get("add_prefix_space") or config.get("normalizer"):
        raise ValueError("only byte-level tokenizers without normaliser or prefix space are supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
        raise ValueError("added tokens that take white space or word limits are not supported")


class PieceTable:
    """Numbers of pieces by distinct pre-token."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split = regex.compile(PATTERN)
        added = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """The pre-tokens of a text with their counts, and its number of added tokens."""
        if self.added is None:
            return Counter(self.split.findall(text)), 0
        parts = self.added.split(text)
        found = Counter()
        for part in parts:
            found.update(self.split.findall(part))
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [self.frequencies(t) for t in texts]
        if len(self.pieces) > TABLE_ROWS:
            self.pieces = {}
        new = list({p for found, _ in frequencies for p in found if p not in self.pieces})
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoded = self.tokenizer.encode_batch(part, add_special_tokens=False)
            self.pieces.update(zip(part, map(len, encoded)))
        pieces = self.pieces
        return [extra + sum(n * pieces[p] for p, n in found.items()) for found, extra in frequencies]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of every whole text.

    ``tokenizer`` is the path of a tokenizer file, read once by the caller and
    shipped with the task. Strings of added tokens inside a text count as one
    token. A null text counts as empty; repeated rows each give a row.
    """
    with open(os.fspath(tokenizer), encoding="utf-8") as file:
        config = file.read()
    _check(json.loads(config))

    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = PieceTable(config)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                n = table.count(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": n})

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
        .mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
