"""A pipeline that turns a table of documents into token ids for training.

Toxic documents go, then all but one of each group of near-duplicates; personal
data is replaced; sources are mixed to their target weights; the rest is encoded.
Each stage takes ``(spark, docs, source_dir)`` and is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm import mixing, pieces, queries, simhash, surrogates
from teachload.sources.sinks import write_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with a ``key`` that only rows with equal id and text share.

    Ids alone would not do: they may be null, or stand for several texts.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", key)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    rows = _keyed(docs)
    scored = queries.toxicity_scores(rows, queries.read(spark, source_dir, "labels"), key="key")
    rejected = scored.where(F.col("score") >= queries.TOXIC).select("key")
    return rows.join(rejected, "key", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    A null id comes after all others. Of repeated rows one stays.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, shingle=4, limit=4, id_col="key")
    members = rows.select("key", "doc_id").distinct().join(groups.select("key", "component_id").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    return rows.select("key", "row").dropDuplicates(["key"]).join(kept, "key", "left_semi").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    new = unused(docs, "n_replaced")
    replaced = surrogates.replace_entities(docs, queries.surrogate_key(spark), count_col=new)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix reads them, each time as a row of its own."""
    copies = unused(docs, "copies")
    mixed = mixing.with_copies(
        docs,
        F.array("source"),
        queries.word_count(),
        queries.source_quotas,
        [F.col("doc_id"), F.col("text")],
        into=copies,
    )
    times = F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies)
    return mixed.where(F.col(copies) > 0).select(F.struct(*docs.columns).alias("row"), times).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's text."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_texts(docs, model).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each result is written and read again."""
    docs = queries.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
