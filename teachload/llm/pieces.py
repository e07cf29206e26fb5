"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece turns every space into a marker and merges neighbouring symbols.
When no piece of the model has a marker after another character, no merge
crosses into the next marker, and a text can be cut before each run of markers.
Each task segments every distinct marked word once and joins the ids back to
the texts by position. Nothing is shuffled, and a lost task is run again.
"""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: A run of spaces or markers with the text up to the next.
CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")
#: Distinct marked words a task remembers before it starts a new table.
TABLE_ROWS = 200_000


def load_model(path: str) -> bytes:
    """The model's bytes; raises an error if its pieces could cross white space."""
    from sentencepiece import SentencePieceProcessor

    with open(os.fspath(path), "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    names = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(MARK in name.lstrip(MARK) for name in names):
        raise ValueError("the model has pieces that cross white space")
    if "".join(processor.encode("a  b ", out_type=str)) != f"{MARK}a{MARK}{MARK}b{MARK}":
        raise ValueError("the model rewrites white space")
    return model


class ChunkTable:
    """Token ids by distinct marked word."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, as the processor's own ``encode`` gives them."""
        cut = [CHUNK.findall(" " + text) if text else [] for text in texts]
        if len(self.ids) > TABLE_ROWS:
            self.ids = {}
        new = list({chunk for chunks in cut for chunk in chunks if chunk not in self.ids})
        # The processor puts a marker before each text, which stands for the first space here.
        self.ids.update(zip(new, self.processor.encode([c[1:] for c in new], num_threads=1)))
        # An empty text would get no marker at all.
        self.ids.update((c, [self.processor.piece_to_id(MARK)]) for c in new if len(c) == 1)
        ids = self.ids
        return [[i for chunk in chunks for i in ids[chunk]] for chunks in cut]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def encode_texts(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, ids, decoded``: the token ids of every whole text, and what they decode to.

    ``model`` is the path of a SentencePiece model, read once by the caller and
    shipped with the task. There are no begin or end ids and no sampling. A null
    text counts as empty: no ids, and an empty text back. Repeated rows each give
    a row.
    """
    proto = load_model(model)

    def encode(batches):
        table = ChunkTable(proto)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                ids = table.encode(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "ids": ids, "decoded": [table.decode(x) for x in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInPandas(encode, f"id {kind}, ids array<int>, decoded string")
        .withColumnRenamed("id", id_col)
    )
