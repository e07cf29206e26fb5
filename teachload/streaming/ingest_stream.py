"""Continuous ingest of landed workbooks into the current register table.

The landing log (one record per landed workbook export, as in
``workbook_files``) is read as a file stream. Each micro-batch:

1. works out the current export of every path from all landings so far
   (greatest modification time, then landing time, then file id), so an export
   landing after a newer one of its path changes nothing;
2. reads the register rows (and, when asked for, the staff rows) of the exports
   that just became current from the landed tables as they are now, and conforms
   them;
3. commits the landings and those rows as one batch
   (``teachload.sources.versions``), so a landing counts as ingested only once its
   rows are in place.

The current tables are the committed rows of current exports. Now and then a
batch commits the whole state and leaves out superseded exports. With the
stream's checkpoint recording which batches completed, stopping and restarting
at any point re-reads nothing twice and loses nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from teachload.plans.ingest import EXPORT_ORDER
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.sources.conform import conform_registers, conform_roster
from teachload.sources.versions import commit_batch, committed_versions, read_versions

LANDING_COLUMNS = ("file_id", "path", "modified_at", "landed_at")


LANDING_SCHEMA = T.StructType([WORKBOOK_FILES_SCHEMA[c] for c in LANDING_COLUMNS])
LANDINGS, REGISTERS, STAFF = "landings", "registers", "staff"

#: A function that reads a landed table; called anew for each batch.
Reader = Callable[[], DataFrame]

# Every this many batches the state is committed whole, so a reader opens at
# most that many.
SNAPSHOT_EVERY = 50

# A batch has few workbooks, so their rows are dealt out in small blocks to keep tasks even.
BLOCK_ROWS = 512


def current_exports(landings: DataFrame) -> DataFrame:
    """``path, file_id`` of the current export of every path among ``landings``."""
    newest = F.max(F.struct(*[F.col(c) for c in EXPORT_ORDER]))
    return landings.groupBy("path").agg(newest.alias("_c")).select("path", "_c.file_id")


def apply_landings(
    batch: DataFrame,
    batch_id: int,
    registers: Reader | None,
    state_dir: str,
    roster: Reader | None = None,
) -> None:
    """Applies one batch of landing records (see the module notes)."""
    spark = batch.sparkSession
    landings = batch.select(*LANDING_COLUMNS)
    earlier = read_versions(spark, state_dir, LANDINGS, LANDING_SCHEMA, below=batch_id)
    everything = earlier.unionByName(landings)
    now = current_exports(everything)
    # One number for each workbook, which saves a shuffle of all landed rows.
    fresh = F.broadcast(now.join(current_exports(earlier), ["path", "file_id"], "left_anti").select("file_id"))
    snapshot = batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0
    tables = {LANDINGS: everything if snapshot else landings}
    for name, read, conform, schema in (
        (REGISTERS, registers, conform_registers, CLASS_REGISTERS_SCHEMA),
        (STAFF, roster, conform_roster, STAFF_ROSTER_SCHEMA),
    ):
        if read is None:
            continue
        rows = conform(read().join(fresh, "file_id", "left_semi"), block_rows=BLOCK_ROWS).select(*schema.fieldNames())
        if snapshot:
            kept = read_versions(spark, state_dir, name, schema, below=batch_id)
            kept = kept.join(F.broadcast(now.select("file_id")), "file_id", "left_semi")
            rows = rows.unionByName(kept.select(*schema.fieldNames())).hint("rebalance", F.col("file_id"))
        tables[name] = rows
    commit_batch(spark, state_dir, batch_id, tables, snapshot)


def upsert_landings(
    files: DataFrame,
    registers: Reader | None,
    state_dir: str,
    roster: Reader | None = None,
) -> int:
    """Applies, as one batch, every landing of ``files`` not yet ingested.

    The file ids committed in the state make a re-run a no-op, and an export
    older than the applied one of its path changes nothing. Returns the number
    of landings applied.
    """
    spark = files.sparkSession
    versions = committed_versions(spark, state_dir)
    ingested = read_versions(spark, state_dir, LANDINGS, LANDING_SCHEMA).select("file_id")
    new = files.select(*LANDING_COLUMNS).join(ingested, "file_id", "left_anti")
    count = new.count()
    if count:
        apply_landings(new, versions[-1][0] + 1 if versions else 0, registers, state_dir, roster)
    return count


def start_register_ingest(
    spark: SparkSession,
    landing_dir: str,
    registers: Reader,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    roster: Reader | None = None,
) -> StreamingQuery:
    """Starts the ingest stream over the landing-log folder ``landing_dir``.

    ``registers`` (and optionally ``roster``) are functions that read the table
    of landed rows. Each batch calls them, and so finds rows that landed after
    the stream began; a workbook's rows must land before its record. With ``available_now`` the stream processes what
    has landed and stops; otherwise it keeps polling.
    """
    landings = (
        spark.readStream.schema(WORKBOOK_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        landings.writeStream.foreachBatch(
            lambda df, batch_id: apply_landings(df, batch_id, registers, state_dir, roster)
        )
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _current_table(spark: SparkSession, state_dir: str, name: str, schema) -> DataFrame:
    landings = read_versions(spark, state_dir, LANDINGS, LANDING_SCHEMA)
    rows = read_versions(spark, state_dir, name, schema)
    ids = F.broadcast(current_exports(landings).select("file_id"))
    return rows.join(ids, "file_id", "left_semi").select(*schema.fieldNames())


def current_register_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained table: conformed register rows of each path's current export."""
    return _current_table(spark, state_dir, REGISTERS, CLASS_REGISTERS_SCHEMA)


def current_roster_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Conformed staff rows of each path's current export (when staff rows are ingested)."""
    return _current_table(spark, state_dir, STAFF, STAFF_ROSTER_SCHEMA)
