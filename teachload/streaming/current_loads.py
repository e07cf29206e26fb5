"""Teacher loads of every period, kept right while newer exports replace older ones.

The landing log is read as a file stream. A workbook that becomes the current export of
its path adds its shares to the loads; the one it replaces takes its own back. Both are
signed changes: sums of share units and numbers of rows behind them, for each workbook,
period and teacher. What a workbook takes back is what the state says it once added, so
the two cancel exactly, even if its landed rows are gone by then.

A load is the sum of all changes, and it exists as long as rows stand behind it: a
teacher whose shares add up to zero stays, one whom no current row names vanishes, and
so does a period. A batch costs as much as the workbooks that it adds or replaces.
Landings and changes of a batch are committed together (``teachload.sources.versions``),
so a stopped or repeated batch neither loses nor doubles anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from teachload.schema import WORKBOOK_FILES_SCHEMA
from teachload.sources.conform import conform_registers
from teachload.sources.versions import commit_batch, read_versions
from teachload.streaming.ingest_stream import (
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    LANDINGS,
    SNAPSHOT_EVERY,
    Reader,
    current_exports,
)
from teachload.streaming.workload_stream import PARTIAL_KEYS, PARTIALS_SCHEMA, contributions, period_loads

CHANGES = "changes"
CHANGES_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), *PARTIALS_SCHEMA.fields, T.StructField("rows", T.LongType())]
)


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    """Changes that are left after adding up; those that cancel out are gone."""
    sums = changes.groupBy(*keys, *PARTIAL_KEYS).agg(F.sum("units").alias("units"), F.sum("rows").alias("rows"))
    return sums.where("rows != 0")


def apply_exports(batch: DataFrame, batch_id: int, registers: Reader, state_dir: str) -> None:
    """Applies one batch of landing records."""
    spark = batch.sparkSession
    landings = batch.select(*LANDING_COLUMNS)
    earlier = read_versions(spark, state_dir, LANDINGS, LANDING_SCHEMA, below=batch_id)
    before, now = current_exports(earlier), current_exports(earlier.unionByName(landings))
    # One number for each workbook, which saves a shuffle of all landed rows.
    came = F.broadcast(now.join(before, ["path", "file_id"], "left_anti").select("file_id"))
    went = F.broadcast(before.join(now, ["path", "file_id"], "left_anti").select("file_id"))
    rows = conform_registers(registers().join(came, "file_id", "left_semi"))
    added = _summed(contributions(rows, keep=("file_id",)).withColumn("rows", F.lit(1)), "file_id")
    held = read_versions(spark, state_dir, CHANGES, CHANGES_SCHEMA, below=batch_id)
    taken = _summed(held.join(went, "file_id", "left_semi"), "file_id")
    taken = taken.withColumns({"units": -F.col("units"), "rows": -F.col("rows")})
    changes = added.unionByName(taken)
    snapshot = batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0
    if snapshot:
        landings, changes = earlier.unionByName(landings), _summed(held.unionByName(changes), "file_id")
    tables = {LANDINGS: landings, CHANGES: changes.select(*CHANGES_SCHEMA.fieldNames())}
    commit_batch(spark, state_dir, batch_id, tables, snapshot)


def start_current_loads(
    spark: SparkSession,
    landing_dir: str,
    registers: Reader,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream over the landing-log folder ``landing_dir``.

    ``registers`` reads the table of landed register rows, anew for each batch; a workbook's
    rows must land before its record. With ``available_now`` the stream takes what has
    landed and stops; otherwise it goes on. Start it again with the same ``state_dir`` to resume.
    """
    landings = spark.readStream.schema(WORKBOOK_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    writer = (
        landings.parquet(landing_dir)
        .writeStream.foreachBatch(lambda rows, batch_id: apply_exports(rows, batch_id, registers, state_dir))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_load_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """``academic_year, term, teacher, weekly_load`` as of the last batch."""
    loads = period_loads(_summed(read_versions(spark, state_dir, CHANGES, CHANGES_SCHEMA)))
    return loads.select("academic_year", "term", "teacher", F.round("weekly_load", 6).alias("weekly_load"))
