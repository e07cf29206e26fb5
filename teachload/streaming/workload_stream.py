"""Per-period teacher loads kept up to date while register rows stream in.

Rows may arrive in any order, including late rows of old periods. Each row
contributes:

* a *period marker* ``(year, term)`` when both are set (periods are the pairs
  that occur on kept rows), and
* one share per filled slot, keyed ``(year, term, teacher)`` for an ordinary
  row or ``(year, teacher)`` for a year-long row, which counts in every
  period of its year, including periods that appear only later.

Each micro-batch adds up its own shares per key and appends these sums to the
state table (``teachload.sources.versions``); the stream's checkpoint records which
rows were read. Nothing that earlier batches summed is read or written again, so
a batch costs as much as its rows, whatever the stream has seen before. A load is
the total of its key's sums: year-long sums are spread over their year's periods
and teachers are placed. A restart neither loses nor recounts rows, as a replayed
batch commits the same values again, and late rows of any period are accepted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from teachload.operators.periods import kept_registers, year_long_flag
from teachload.operators.allocation import assignee_count
from teachload.operators.roster import enrich_with_roster
from teachload.schema import SLOT_COLUMNS, UNITS_PER_CLASS
from teachload.sources.versions import commit_batch, read_versions

PARTIAL_KEYS = ("academic_year", "term", "year_long", "teacher")
RESULT_COLUMNS = ("academic_year", "term", "teacher", "campus", "sector", "posting", "weekly_load")

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.IntegerType()),
        T.StructField("year_long", T.BooleanType()),
        T.StructField("teacher", T.StringType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("academic_year", T.IntegerType()),
    ]
)


SUMS = "sums"


def contributions(
    registers: DataFrame, include_partial: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Period markers and slot shares of register rows (batch or streaming).

    Columns ``academic_year, term, year_long, teacher, units``; markers have
    a null teacher, year-long shares a null term. Each row yields its marker
    and shares from one array, so the stream is read once per batch. Columns
    named in ``keep`` come first.
    """
    kept = (
        kept_registers(registers, include_partial)
        .withColumn("year_long", year_long_flag())
        .where(F.col("academic_year").isNotNull())
    )
    units = F.col("weekly_classes") * F.try_divide(
        F.lit(float(UNITS_PER_CLASS)), assignee_count()
    )
    counts = F.col("year_long") | F.col("term").isNotNull()
    marker = F.struct(
        F.col("term").isNotNull().alias("keep"),
        F.col("term").alias("term"),
        F.lit(False).alias("year_long"),
        F.lit(None).cast("string").alias("teacher"),
        F.lit(None).cast("double").alias("units"),
    )
    shares = [
        F.struct(
            (counts & F.col(s).isNotNull()).alias("keep"),
            F.when(~F.col("year_long"), F.col("term")).alias("term"),
            F.col("year_long").alias("year_long"),
            F.col(s).alias("teacher"),
            units.alias("units"),
        )
        for s in SLOT_COLUMNS
    ]
    return (
        kept.select(*keep, "academic_year", F.inline(F.array(marker, *shares)))
        .where(F.col("keep"))
        .drop("keep")
    )


def period_loads(partials: DataFrame) -> DataFrame:
    """``academic_year, term, teacher, load_units, weekly_load`` from summed partials."""
    periods = partials.where(F.col("teacher").isNull()).select("academic_year", "term").distinct()
    shares = partials.where(F.col("teacher").isNotNull())
    # One row per term of the calendar.
    p = F.broadcast(periods.select(F.col("academic_year").alias("_y"), F.col("term").alias("_t")))
    cond = (F.col("academic_year") == F.col("_y")) & (
        F.col("year_long") | (F.col("term") == F.col("_t"))
    )
    return (
        shares.join(p, cond)
        .groupBy(F.col("_y").alias("academic_year"), F.col("_t").alias("term"), "teacher")
        .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("load_units"))
        .withColumn("weekly_load", F.col("load_units") / F.lit(float(UNITS_PER_CLASS)))
    )


def loads_from_partials(partials: DataFrame, roster: DataFrame) -> DataFrame:
    """Per-period teacher loads from summed partials, with roster placement."""
    return enrich_with_roster(period_loads(partials), roster).select(*RESULT_COLUMNS)


# Every this many batches all sums are committed, so a reader opens at most
# that many batches.
SNAPSHOT_EVERY = 50


def _added_up(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*PARTIAL_KEYS).agg(F.sum("units").alias("units")).select(*PARTIALS_SCHEMA.fieldNames())


def apply_updates(partials: DataFrame, batch_id: int, state_dir: str) -> None:
    """Commits the sums of one micro-batch."""
    spark = partials.sparkSession
    snapshot = batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0
    if snapshot:
        partials = partials.select(*PARTIALS_SCHEMA.fieldNames()).unionByName(_sums(spark, state_dir, batch_id))
    commit_batch(spark, state_dir, batch_id, {SUMS: _added_up(partials)}, snapshot)


def _sums(spark: SparkSession, state_dir: str, below: int | None = None) -> DataFrame:
    """The sums of all batches; a key has one for each batch that named it."""
    return read_versions(spark, state_dir, SUMS, PARTIALS_SCHEMA, below)


def _state(state_dir: str) -> str:
    """Apart from running totals that an earlier version kept in ``state_dir``: these can't be added up."""
    return os.path.join(state_dir, "batch_sums")


def start_workload_stream(
    spark: SparkSession,
    registers_stream: DataFrame,
    state_dir: str,
    include_partial: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the load stream over a streaming DataFrame of register rows."""
    state = _state(state_dir)
    writer = (
        contributions(registers_stream, include_partial)
        .writeStream.foreachBatch(lambda df, batch_id: apply_updates(df, batch_id, state))
        .option("checkpointLocation", os.path.join(state, "checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def workload_table(spark: SparkSession, roster: DataFrame, state_dir: str) -> DataFrame:
    """The loads of every period and teacher as of the last batch."""
    return loads_from_partials(_sums(spark, _state(state_dir)), roster)
