"""Batches of append-only state: all tables or none, latest rows, bounded reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.sources.versions import commit_batch, committed_versions, read_versions

SCHEMA = T.StructType([T.StructField("teacher", T.StringType()), T.StructField("load", T.DoubleType())])


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_later_rows_replace_earlier_ones(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="versions-"), "state")
    table = lambda *r: {"loads": spark.createDataFrame(list(r), SCHEMA)}
    assert read_versions(spark, base, "loads", SCHEMA).count() == 0
    commit_batch(spark, base, 0, table(("Ana", 1.0), (None, 2.0)))
    commit_batch(spark, base, 1, table(("Ana", 3.0)))
    commit_batch(spark, base, 1, table(("Ana", 3.0)))  # a replayed batch
    assert len(rows(read_versions(spark, base, "loads", SCHEMA))) == 3
    assert rows(read_versions(spark, base, "loads", SCHEMA, latest_by=("teacher",))) == [("Ana", 3.0), (None, 2.0)]
    assert rows(read_versions(spark, base, "loads", SCHEMA, below=1)) == [("Ana", 1.0), (None, 2.0)]
    commit_batch(spark, base, 2, table(("Bia", 5.0)), full=True)
    commit_batch(spark, base, 3, table(("Cid", 6.0)))
    assert [v for v, _ in committed_versions(spark, base)] == [2, 3]
    assert rows(read_versions(spark, base, "loads", SCHEMA)) == [("Bia", 5.0), ("Cid", 6.0)]


def test_a_failed_write_leaves_no_trace(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="versions-"), "state")
    good = spark.createDataFrame([("Ana", 1.0)], SCHEMA)
    broken = good.withColumn("load", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        commit_batch(spark, base, 0, {"a": good, "b": broken})
    assert committed_versions(spark, base) == [] and read_versions(spark, base, "a", SCHEMA).count() == 0
