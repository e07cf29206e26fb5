"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, source_dir)``, reads whole tables and returns one
row for each document (or query vector). Digests stand for long results.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm import (
    lexical_search,
    mixing,
    phrases,
    pieces,
    prefix_trie,
    quality,
    simhash,
    slots,
    surrogates,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from teachload.session import source_state_path
from teachload.sources.sinks import write_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, over and over.
SOURCE_WEIGHTS = (3, 1, 2)
#: A document whose toxicity is at least this is rejected.
TOXIC = 0.7


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def word_count(text: str = "text") -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_quotas(sizes: dict) -> dict:
    """150% of all words, shared by weight, at most twice a source's own words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(order)}
    return mixing.capped_shares(sizes, weights, 1.5 * sum(sizes.values()), 2)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    rows = read(spark, source_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("content")
    )
    rows = write_table(rows, "document_sizes")
    key = [F.col("doc_id"), F.col("content")]
    copies = mixing.with_copies(rows, F.array("source"), F.col("size"), source_quotas, key)
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_quotas(sizes)
    table = spark.createDataFrame(
        [(s, n, targets[s]) for s, n in sizes.items()], "name string, source_size long, target double"
    )
    return copies.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words found elsewhere too."""
    kept = phrases.strip_repeats(read(spark, source_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(
        read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to."""
    encoded = pieces.encode_texts(
        read(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with, from the session's settings.

    Without ``spark.teachload.surrogateKey`` each run draws a new one, so that nobody can
    find an original by trying names; surrogates then agree within a run only.
    """
    return spark.conf.get("spark.teachload.surrogateKey", None) or secrets.token_hex(32)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data, and their number."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(spark))


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Scores by ``key`` from a model fitted on the labels that aren't held out."""
    known = labels.where(~_held_out())
    return toxicity.score_texts(docs, toxicity.fit(docs, known, "doc_id", "text"), id_col=key)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity score and the toxic words' places."""
    scored = toxicity_scores(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, source_dir, "documents"), shingle=4, limit=4)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality counts, and whether rules with certified cutoffs keep it."""
    measured = write_table(
        quality.measure(read(spark, source_dir, "documents"), "doc_id", "text", "lang"), "quality"
    )
    labels = read(spark, source_dir, "labels").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("good")
    )
    judged = quality.apply_cutoffs(measured, quality.fit_cutoffs(measured, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("rejected")).alias("kept"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard of 40 and a place in it for each document, shards near equal in bytes."""
    maps = source_state_path(spark, source_dir, "slot_maps", "documents")
    placed = slots.shard_records(read(spark, source_dir, "documents"), shards=40, maps=maps)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every vector whose id 50 divides."""
    vectors = read(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding")).alias("v")
    )
    return vector_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct prefix of conversations that start like the first of their hundred."""
    own = F.col("conv_id")
    head = F.crc32(own.cast("string").cast("binary")) % 6
    return prefix_trie.prefix_trie(read(spark, source_dir, "conversations"), own - own % 100, head)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page as its record in a web archive tells it; gaps in the archives are written as a table."""
    pages = warc.mark_revisits(read(spark, source_dir, "pages"), "page_id", "url", F.col("html"))
    found = write_table(warc.read_archives(warc.write_archives(pages), payloads=False), "archive_records")
    write_table(found.where("problem is not null").select("path", "start", "end", "problem"), "archive_gaps")
    return found.where("problem is null").select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, rare words counting more."""
    docs = read(spark, source_dir, "documents")
    index = write_table(lexical_search.build_index(docs), "word_index")
    return lexical_search.search(docs, index, read(spark, source_dir, "benchmark"), k=10)
