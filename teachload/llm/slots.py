"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards.
Bytes are summed per slot, and a versioned table says which shard holds each
slot. Rebalancing edits that table: it moves a few slots and leaves the rest of
the corpus where it is. Only the slot sums, one number for each slot, reach the
caller; records are placed by built-in functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.operators.numbering import number_rows
from teachload.session import work_path
from teachload.sources.sinks import write_table
from teachload.sources.versions import commit_batch, committed_versions, read_versions

SLOTS = 4096
SLOT_MAP = "slot_map"
MAP_SCHEMA = T.StructType([T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def rebalance(loads: list[int], shard_of: list[int], shards: int) -> list[int]:
    """The slot-to-shard map after moving slots from full shards to empty ones.

    Slots leave a shard, smallest last, while it holds over 0.5% more than its share
    of the bytes, and go, largest first, to the shard with the fewest. Slots of
    shards that no longer exist move as well. The rest keep their shard.
    """
    most = 1.005 * sum(loads) / shards
    held = [[] for _ in range(shards)]
    loose = []
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        (held[shard_of[slot]] if shard_of[slot] < shards else loose).append(slot)
    total = []
    for slots in held:
        bytes_ = 0
        kept = []
        for slot in slots:
            if bytes_ + loads[slot] <= most or not kept:
                kept.append(slot)
                bytes_ += loads[slot]
            else:
                loose.append(slot)
        slots[:] = kept
        total.append(bytes_)
    out = list(shard_of)
    for slot in sorted(loose, key=lambda s: (-loads[s], s)):
        shard = min(range(shards), key=lambda i: (total[i], i))
        out[slot] = shard
        total[shard] += loads[slot]
    return out


def save_map(spark: SparkSession, shard_of: list[int], maps: str) -> int:
    """Appends the slot-to-shard map to those stored in the folder ``maps``; returns its version."""
    done = committed_versions(spark, maps)
    version = done[-1][0] + 1 if done else 1
    table = spark.range(len(shard_of)).select(
        F.col("id").cast("int").alias("virtual_slot"), _lookup(shard_of, F.col("id"), "int").alias("shard")
    )
    commit_batch(spark, maps, version, {SLOT_MAP: table.coalesce(1)}, full=True)
    return version


def load_map(spark: SparkSession, maps: str) -> list[int] | None:
    """The newest map stored in the folder ``maps``, which has one row for each slot; none if it is new."""
    rows = read_versions(spark, maps, SLOT_MAP, MAP_SCHEMA).orderBy("virtual_slot").collect()
    return [row["shard"] for row in rows] or None


def _lookup(values: list[int], index: Column, kind: str) -> Column:
    return F.get(F.expr(f"array({','.join(map(str, values))})"), index.cast("int")).cast(kind)


def shard_records(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 16,
    slots: int = SLOTS,
    maps: str | None = None,
) -> DataFrame:
    """``id, size, text_crc32, shard, slot, virtual_slot``: a place for every record.

    ``size`` is the text's bytes plus ``overhead``; a null text counts as empty. Shards
    come out near equal in bytes. Records with equal texts share a virtual slot
    and so a shard, unless together they outweigh a whole one: there are fewer
    such texts than shards, and their records spread by id. ``slot`` is a
    record's place in its shard, counted from 0.

    ``maps`` is the folder of stored slot-to-shard maps. The newest one is edited, so that
    few records move, and stored as the next version if anything changed. In a new folder
    (or without one) the slots are first dealt out in turn.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    rows = write_table(rows, "record_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = [
        row["content"]
        for row in rows.groupBy("content")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") * shards > total)
        .collect()
    ]
    # Other records keep their slot whatever texts are heavy.
    spread = F.when(F.col("content").isin(heavy), F.xxhash64("id")).otherwise(F.lit(0).cast("long"))
    placed = rows.withColumn(
        "virtual_slot", F.pmod(F.xxhash64("content", spread), F.lit(slots)).cast("int")
    )
    loads, counts = [0] * slots, [0] * slots
    for row in placed.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        loads[row[0]], counts[row[0]] = row[1], row[2]
    spark = docs.sparkSession
    maps = maps or work_path(spark, "slot_maps", fresh=True)
    known = load_map(spark, maps)
    if known is None or len(known) != slots:
        known = [s % shards for s in range(slots)]
        save_map(spark, shard_of := rebalance(loads, known, shards), maps)
    elif (shard_of := rebalance(loads, known, shards)) != known:
        save_map(spark, shard_of, maps)
    before, first = [0] * slots, [0] * shards
    for slot, shard in enumerate(shard_of):
        before[slot] = first[shard]
        first[shard] += counts[slot]
    # A slot may hold a third of all records, all with the same short text.
    placed = number_rows(placed.withColumn("order", F.xxhash64("id", "content")), ["virtual_slot"], "order")
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        _lookup(shard_of, F.col("virtual_slot"), "int").alias("shard"),
        (_lookup(before, F.col("virtual_slot"), "long") + F.col("position") - 1).alias("slot"),
        "virtual_slot",
    )
