"""Workloads straight from uploaded workbooks, each with its own staff sheet.

Every workbook is a small world: its registers make its periods, and its staff
rows place its teachers. Workbooks that can't be read, or lack a sheet or a
column, give no rows and stop no other; ``rejected_workbooks`` says why.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.operators.allocation import staffed_shares, total_load, unpivot_assignees
from teachload.operators.periods import PERIOD_KEYS, kept_registers, year_long_flag
from teachload.schema import (
    CLASS_REGISTERS_SCHEMA,
    NULL_TOKENS,
    OPTIONAL_SHEET_COLUMNS,
    PLACEMENT_COLUMNS,
    STAFF_ROSTER_SCHEMA,
    STAFF_SHEET_NAME,
)
from teachload.sources import xlsx
from teachload.sources.workbooks import REGISTER_HEADERS, STAFF_HEADERS

REGISTERS, STAFF, REJECTED = "registers", "staff", "rejected"


def _kinds(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields if f.name not in ("file_id", "row_no")}


REGISTER_KINDS, STAFF_KINDS = _kinds(CLASS_REGISTERS_SCHEMA), _kinds(STAFF_ROSTER_SCHEMA)
SHEET_ROWS = (
    "upload_id long, source_file string, sheet string, reason string, row_no long, "
    + ", ".join(f"{name} {kind}" for name, kind in (REGISTER_KINDS | STAFF_KINDS).items())
)


def open_workbook(content: bytes) -> tuple[Iterator[dict], str | None]:
    """The typed rows of both sheets, read as they are asked for, or why there are none."""
    sheets, lacking = [], []
    for sheet, target, headers, kinds in (
        (REGISTERS, 0, REGISTER_HEADERS, REGISTER_KINDS),
        (STAFF, STAFF_SHEET_NAME, STAFF_HEADERS, STAFF_KINDS),
    ):
        try:
            missing, found = xlsx.iter_records(content, target, headers, kinds, frozenset(NULL_TOKENS))
        except xlsx.SheetNotFound:
            lacking.append(f"no sheet for {sheet}")
            continue
        missing = [h for h, c in headers.items() if c in missing and c not in OPTIONAL_SHEET_COLUMNS]
        if missing:
            lacking.append(f"{sheet} without {', '.join(missing)}")
        sheets.append((sheet, found))
    rows = ({"sheet": sheet, "row_no": n, **row} for sheet, found in sheets for n, row in found)
    return rows, "; ".join(lacking) or None


def rejection(content: bytes) -> str | None:
    """Why a workbook gives no rows; null if it can be read to its end."""
    try:
        rows, reason = open_workbook(content)
        if reason is None:
            deque(rows, maxlen=0)
        return reason
    except Exception as error:  # a broken file fails in any part of its decoding
        return f"unreadable: {type(error).__name__}"


def scan_uploads(uploads: DataFrame, chunk_rows: int = 20_000) -> DataFrame:
    """Register and staff rows of every workbook with their file and sheet row number.

    ``uploads`` has ``upload_id, path, content``. A row of ``sheet`` "rejected"
    stands for a workbook that gives no rows, with its ``reason``. Workbooks are dealt
    out a few to a task. Each is read through once to see that it is whole, and then
    again for its rows, of which at most ``chunk_rows`` are held at a time.
    """
    types = {"string": object, "double": float, "int": "Int64", "bigint": "Int64", "long": "Int64"}
    kinds = {name: types[kind] for name, kind in map(str.split, SHEET_ROWS.split(", "))}

    def scan(batches):
        for batch in batches:
            for upload_id, path, content in zip(batch["upload_id"], batch["path"], batch["content"]):
                reason = rejection(content or b"")
                rows = open_workbook(content)[0] if reason is None else iter([{"sheet": REJECTED, "reason": reason}])
                while chunk := list(islice(rows, chunk_rows)):
                    frame = pd.DataFrame.from_records(chunk, columns=list(kinds))
                    frame["upload_id"], frame["source_file"] = upload_id, path
                    yield frame.astype(kinds)

    tasks = min(uploads.count() // 4 + 1, 20_000)
    return uploads.select("upload_id", "path", "content").repartition(tasks).mapInPandas(scan, SHEET_ROWS)


def rejected_workbooks(scanned: DataFrame) -> DataFrame:
    """Each workbook that gave no rows, and why."""
    return scanned.where(F.col("sheet") == REJECTED).select("upload_id", "source_file", "reason")


def workload_from_workbooks(scanned: DataFrame) -> DataFrame:
    """Each workbook's teacher loads in every academic period of it.

    Shares are summed by teacher before year-long ones spread over the periods.
    """
    keys = ("upload_id", *PERIOD_KEYS)
    kept = kept_registers(scanned.where(F.col("sheet") == REGISTERS)).where("academic_year is not null")
    periods = kept.where("term is not null").select(*keys).distinct()
    sums = (
        kept.withColumn("year_long", year_long_flag())
        .transform(staffed_shares)
        .transform(unpivot_assignees, (*keys, "year_long", "units"))
        .groupBy(*keys, "year_long", "teacher")
        .agg(F.sum("units").alias("units"))
    )
    spread = (
        sums.withColumnRenamed("term", "own_term")
        .join(periods, ["upload_id", "academic_year"])
        .where(F.col("year_long") | (F.col("own_term") == F.col("term")))
    )
    first = F.min(F.struct("row_no", *PLACEMENT_COLUMNS)).alias("first")
    staff = scanned.where((F.col("sheet") == STAFF) & F.col("teacher").isNotNull())
    places = staff.groupBy("upload_id", "teacher").agg(first)
    return total_load(spread, keys=keys).join(places, ["upload_id", "teacher"], "left").select(
        *keys, "teacher", *(F.col(f"first.{c}").alias(c) for c in PLACEMENT_COLUMNS), "weekly_load"
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
