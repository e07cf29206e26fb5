"""Readers of the landed tables, with explicit schemas.

A table is a Parquet file or directory named ``<table>.parquet`` under a
source directory. The reader checks the stored columns first and fails naming
every missing required column, then reads with the declared schema so types
never depend on inference and Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from teachload.schema import (
    CLASS_REGISTERS,
    ROSTER_REQUIRED,
    SCHEMAS,
    STAFF_ROSTER,
    WORKBOOK_FILES,
)

# Columns that must be present in each table; the rest may be absent and then
# read as nulls.
REQUIRED_COLUMNS = {
    WORKBOOK_FILES: ("file_id", "path", "modified_at", "landed_at", "sheet_names"),
    CLASS_REGISTERS: tuple(f.name for f in SCHEMAS[CLASS_REGISTERS].fields),
    STAFF_ROSTER: ("file_id", "row_no") + ROSTER_REQUIRED,
}


class MissingColumnsError(ValueError):
    """A table lacks columns that the reports need."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required column(s): {', '.join(missing)}")


def table_path(source_dir: str, table: str) -> str:
    """Location of a landed table under a source directory."""
    return os.path.join(source_dir, f"{table}.parquet")


def check_columns(
    present: list[str] | tuple[str, ...], table: str, required: tuple[str, ...]
) -> None:
    """Raises :class:`MissingColumnsError` naming every required column absent."""
    have = set(present)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(table, missing)


def read_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    schema: T.StructType | None = None,
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Reads one landed table with its declared schema.

    The stored columns (from the Parquet footer, no data read) are checked
    first; then every declared column is selected and cast to its declared
    type, a no-op where the stored type already matches. An optional column
    that is absent reads as null. Catalyst still prunes unused columns and
    pushes filters into the scan.
    """
    schema = schema or SCHEMAS[table]
    required = REQUIRED_COLUMNS[table] if required is None else required
    stored = spark.read.parquet(table_path(source_dir, table))
    check_columns(stored.columns, table, required)
    present = set(stored.columns)

    def column(f: T.StructField) -> str:
        source = f"`{f.name}`" if f.name in present else "NULL"
        return f"CAST({source} AS {f.dataType.simpleString()}) AS `{f.name}`"

    return stored.selectExpr(*[column(f) for f in schema.fields])


def read_registers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CLASS_REGISTERS)


def read_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STAFF_ROSTER)


def read_workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, WORKBOOK_FILES)
