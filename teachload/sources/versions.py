"""Append-only state: tables that are written together, one batch after another.

Nothing is rewritten or deleted. A batch writes a fresh folder for each of its
tables, ``base/<table>/version=<v>/attempt=<id>``, all under one attempt id, and
then appends one record ``(version, attempt, full)`` to ``base/commits``. Readers
see recorded attempts only, so a batch counts as a whole or not at all: if any
table's write fails, none of them is visible and the next run starts over. A
batch that is replayed after its record was written has two attempts with the
same content, of which readers take one, the same for every table.

A ``full`` batch holds all that came before it. Readers begin at the last one,
so they open no more batches than lie between two of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version long, attempt string, full boolean"


def commit_batch(
    spark: SparkSession, base: str, version: int, tables: dict[str, DataFrame], full: bool = False
) -> None:
    """Writes every table of batch ``version``, then the record that makes them count."""
    attempt = uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(_folder(base, name, version, attempt))
    record = spark.createDataFrame([(int(version), attempt, bool(full))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(os.path.join(base, "commits"))


def _folder(base: str, table: str, version: int, attempt: str) -> str:
    return os.path.join(base, table, f"version={int(version)}", f"attempt={attempt}")


def committed_versions(
    spark: SparkSession, base: str, below: int | None = None
) -> list[tuple[int, str]]:
    """``(version, attempt)`` of the batches from the last full one on, in order."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(base, "commits"))
    except AnalysisException:
        return []
    if below is not None:
        commits = commits.where(F.col("version") < below)
    start = commits.where("full").agg(F.max("version")).first()[0]
    if start is not None:
        commits = commits.where(F.col("version") >= start)
    rows = commits.groupBy("version").agg(F.min("attempt").alias("attempt")).collect()
    return sorted((r["version"], r["attempt"]) for r in rows)


def read_versions(
    spark: SparkSession,
    base: str,
    table: str,
    schema: T.StructType,
    below: int | None = None,
    latest_by: tuple[str, ...] = (),
) -> DataFrame:
    """The committed rows of one table (of the batches below ``below``, if given).

    With ``latest_by``, a later batch's row replaces earlier ones with the same
    values in those columns, nulls being equal.
    """
    versions = committed_versions(spark, base, below)
    if not versions:
        return spark.createDataFrame([], schema)
    full = T.StructType(
        [*schema.fields, T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    reader = spark.read.schema(full).option("basePath", os.path.join(base, table))
    rows = reader.parquet(*(_folder(base, table, v, a) for v, a in versions))
    if latest_by:
        rest = [c for c in schema.fieldNames() if c not in latest_by]
        rows = rows.groupBy(*latest_by).agg(F.max_by(F.struct(*rest), "version").alias("_last"))
        rows = rows.select(*latest_by, "_last.*")
    return rows.select(*schema.fieldNames())
