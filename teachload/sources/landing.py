"""Landing a folder of workbooks into the three landed tables.

Each workbook file not landed before becomes one ``workbook_files`` row (its
id hashes path and modification time, so a re-export is a new file and a
file already landed is skipped), plus its register rows in
``class_registers`` and, when it has the staff sheet, its staff rows in
``staff_roster``. The tables are appended under ``landed_dir`` as
``<table>.parquet`` folders, the layout every job reads. Row tables are
appended before the file log, so a run stopped half way lands its rows again
on the next run: they show up as rows landed twice, which the conformed and
current tables already drop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.schema import (
    CLASS_REGISTERS,
    CLASS_REGISTERS_SCHEMA,
    STAFF_ROSTER,
    STAFF_ROSTER_SCHEMA,
    STAFF_SHEET_NAME,
    WORKBOOK_FILES,
    WORKBOOK_FILES_SCHEMA,
)
from teachload.sources import xlsx
from teachload.sources.sinks import write_table
from teachload.sources.tables import table_path
from teachload.sources.workbooks import (
    REGISTER_HEADERS,
    REGISTER_SHEET,
    STAFF_HEADERS,
    decode_sheets,
    list_workbooks,
)


_sheet_names = F.pandas_udf(xlsx.sheet_names_series, T.ArrayType(T.StringType()))


def _landed_ids(spark: SparkSession, landed_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(landed_dir, WORKBOOK_FILES)).select("file_id")
    except AnalysisException:
        return None


def land_workbooks(
    spark: SparkSession, workbook_dir: str, landed_dir: str, pattern: str = "*.xlsx"
) -> DataFrame:
    """Lands the workbooks of ``workbook_dir`` not landed before; returns their file rows."""
    listing = list_workbooks(spark, workbook_dir, pattern).withColumn(
        "file_id", F.xxhash64("path", "modificationTime")
    )
    landed = _landed_ids(spark, landed_dir)
    ids = listing.select("path", "file_id")
    if landed is not None:
        ids = ids.join(landed, "file_id", "left_anti")
    # Ids are matched before contents are read; contents are never sorted by landed ids.
    ids = write_table(ids, "new_workbooks")
    new = listing.join(ids.select("file_id"), "file_id", "left_semi")

    def rows(sheet, headers, schema):
        decoded = decode_sheets(new, sheet, headers, schema)
        return decoded.join(ids, decoded["source_file"] == ids["path"]).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields]
        )

    registers = rows(REGISTER_SHEET, REGISTER_HEADERS, CLASS_REGISTERS_SCHEMA)
    staff = rows(STAFF_SHEET_NAME, STAFF_HEADERS, STAFF_ROSTER_SCHEMA)
    registers.write.mode("append").parquet(table_path(landed_dir, CLASS_REGISTERS))
    staff.write.mode("append").parquet(table_path(landed_dir, STAFF_ROSTER))
    files = new.select(
        "file_id",
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.current_timestamp().alias("landed_at"),
        F.col("length").alias("size_bytes"),
        _sheet_names("content").alias("sheet_names"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in WORKBOOK_FILES_SCHEMA.fields])
    target = table_path(landed_dir, WORKBOOK_FILES)
    files.write.mode("append").parquet(target)
    return spark.read.parquet(target).join(ids.select("file_id"), "file_id", "left_semi").select(
        *WORKBOOK_FILES_SCHEMA.fieldNames()
    )
