"""Scanning a directory of spreadsheet workbooks into typed tables.

Spark has no spreadsheet source, so the files are listed and read with the
``binaryFile`` source and decoded on executors by ``mapInPandas``; each
workbook is one unit of work (a zip archive cannot be split), so a directory
of many workbooks decodes in parallel. Every decoded row carries its
``source_file`` and sheet ``row_no`` (the header is row 1), which give the
"first row" order the roster lookups rely on.

Sheets are found by name and position: the staff sheet by its exact
name, the register sheet by position (the first sheet, or the first one
that is not the staff sheet when a workbook lists the staff sheet first).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.schema import (
    CLASS_REGISTERS_SCHEMA,
    NULL_TOKENS,
    OPTIONAL_SHEET_COLUMNS,
    STAFF_ROSTER_SCHEMA,
    STAFF_SHEET_NAME,
)
from teachload.sources import xlsx

# Sheet headers of the register sheet and the staff sheet, as exported, and
# the column each one lands in.
REGISTER_HEADERS = {
    "Código do Diário": "register_code",
    "Ano Letivo": "academic_year",
    "Período Letivo": "term",
    "Modalidade": "modality",
    "Progressão Parcial": "partial_progression",
    "Componente Curricular": "course",
    "Turma": "class_group",
    "Quantidade de Aulas Semanal": "weekly_classes",
    "Docente 1": "teacher_1",
    "Docente 2": "teacher_2",
    "Docente 3": "teacher_3",
    "Docente 4": "teacher_4",
    "Docente 5": "teacher_5",
    "Docente 6": "teacher_6",
}
STAFF_HEADERS = {
    "Matrícula": "registration",
    "Nome do Docente": "teacher",
    "Campus do mapa": "campus",
    "Setor atual do docente": "sector",
    "Lotação": "posting",
    "Regime": "regime",
}

REGISTER_SHEET = "registers"


def _data_schema(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in ("file_id", "row_no")]
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
        + fields
    )


def list_workbooks(spark: SparkSession, directory: str, pattern: str = "*.xlsx") -> DataFrame:
    """The binary-file listing of every workbook under ``directory`` (content read lazily)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(directory)
    )


def decode_sheets(
    files: DataFrame, sheet: int | str, header_map: dict[str, str], schema: T.StructType
) -> DataFrame:
    """Decodes one sheet of each workbook in ``files`` (columns ``path``, ``content``).

    ``sheet`` is a position, a sheet name, or ``REGISTER_SHEET`` for the
    register sheet rule. Workbooks without the sheet contribute no rows; a
    sheet lacking a header that the reports need fails naming every missing
    column; the other columns then read as null.
    """
    out_schema = _data_schema(schema)
    kinds = {f.name: f.dataType.simpleString() for f in out_schema.fields[2:]}
    target = None if sheet == REGISTER_SHEET else sheet
    decode = xlsx.make_decoder(
        target, header_map, kinds, frozenset(NULL_TOKENS), STAFF_SHEET_NAME, OPTIONAL_SHEET_COLUMNS
    )
    return files.select("path", "content").mapInPandas(decode, out_schema)


def scan_sheets(
    spark: SparkSession,
    directory: str,
    sheet: int | str,
    header_map: dict[str, str],
    schema: T.StructType,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Decodes one sheet of every workbook under ``directory`` into typed rows."""
    return decode_sheets(list_workbooks(spark, directory, pattern), sheet, header_map, schema)


def scan_registers(spark: SparkSession, directory: str) -> DataFrame:
    """Register rows of every workbook, with source file and sheet row number."""
    return scan_sheets(spark, directory, REGISTER_SHEET, REGISTER_HEADERS, CLASS_REGISTERS_SCHEMA)


def scan_roster(spark: SparkSession, directory: str) -> DataFrame:
    """Staff rows of every workbook that has the staff sheet."""
    return scan_sheets(spark, directory, STAFF_SHEET_NAME, STAFF_HEADERS, STAFF_ROSTER_SCHEMA)


def workbook_listing(spark: SparkSession, directory: str, pattern: str = "*.xlsx") -> DataFrame:
    """``path, modified_at, size_bytes`` of every workbook, from the file listing only."""
    return list_workbooks(spark, directory, pattern).selectExpr(
        "path", "modificationTime AS modified_at", "length AS size_bytes"
    )


def file_freshness(spark: SparkSession, expected_paths: list[str]) -> DataFrame:
    """``path, modified_at, status`` of each expected file, from the storage listing.

    The folders holding the expected files are listed with the ``binaryFile``
    source (only path and modification time are read, never the content);
    each expected path is ``present`` with its modification time or
    ``missing``. A folder that does not exist lists nothing.
    """
    expected = list(dict.fromkeys(expected_paths))
    wanted = spark.createDataFrame([(p, _plain(p)) for p in expected], "path string, _key string")
    listings = []
    for folder in sorted({os.path.dirname(p) or "." for p in expected}):
        try:
            listing = spark.read.format("binaryFile").load(folder)
        except AnalysisException:
            continue
        listings.append(listing.select("path", "modificationTime"))
    if not listings:
        found = spark.createDataFrame([], "_key string, modified_at timestamp")
    else:
        union = listings[0]
        for other in listings[1:]:
            union = union.unionByName(other)
        found = union.select(
            F.regexp_replace("path", "^file:(//)?", "").alias("_key"),
            F.col("modificationTime").alias("modified_at"),
        )
    return wanted.join(found, "_key", "left").select(
        "path",
        "modified_at",
        F.when(F.col("modified_at").isNotNull(), F.lit("present")).otherwise(F.lit("missing")).alias("status"),
    )


def _plain(path: str) -> str:
    """A path as the file listing shows it: local paths absolute and without scheme."""
    if path.startswith("file:"):
        return os.path.abspath("/" + path[len("file:"):].lstrip("/"))
    if "://" in path:
        return path
    return os.path.abspath(path)
