"""Schemas and fixed vocabulary of the landed workbook tables.

Three tables describe the source workbooks:

* ``workbook_files``: one row per landed workbook export (its landing log).
* ``class_registers``: one row per row of a workbook's class-register sheet,
  with up to six teacher slots.
* ``staff_roster``: one row per row of a workbook's staff sheet.

Every reader in this package applies these schemas explicitly, so a job never
depends on schema inference and a missing column fails before any work starts.
"""

from __future__ import annotations

import math

from pyspark.sql import types as T

WORKBOOK_FILES = "workbook_files"
CLASS_REGISTERS = "class_registers"
STAFF_ROSTER = "staff_roster"

# The six teacher slot columns of a register row, in sheet order.
SLOT_COLUMNS = tuple(f"teacher_{i}" for i in range(1, 7))

# Loads are summed in exact units: one class is split among at most six
# teachers, so 1/60 of a class (60 = lcm(1..6)) represents every share of a
# whole or half class exactly in binary floating point.
UNITS_PER_CLASS = math.lcm(*range(1, len(SLOT_COLUMNS) + 1))

# The modality that marks a year-long course, compared byte for byte.
YEAR_LONG_MODALITY = "Técnico Integrado"

# The normalised partial-progression flag value that marks a flagged row.
PARTIAL_FLAG_TOKEN = "SIM"

# The placeholder typed into a slot while a register awaits its teacher
# ("to be defined"); it is an ordinary name to the reports.
PLACEHOLDER_TEACHER = "A DEFINIR"

# The workbook sheet that holds the staff roster, compared exactly.
STAFF_SHEET_NAME = "Docentes"

# Spreadsheet texts that stand for an empty cell: the default missing-value
# tokens of the common spreadsheet reader, matched exactly and case-sensitively.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Capacity baselines (weekly classes per teacher) and course sizes (weekly
# classes per course) used by the capacity reports.
DEFAULT_BASELINES = (12.0, 20.0)
DEFAULT_COURSE_SIZES = (2.0, 4.0, 6.0)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
    ]
)

CLASS_REGISTERS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("register_code", T.StringType()),
        T.StructField("academic_year", T.IntegerType()),
        T.StructField("term", T.IntegerType()),
        T.StructField("modality", T.StringType()),
        T.StructField("partial_progression", T.StringType()),
        T.StructField("course", T.StringType()),
        T.StructField("class_group", T.StringType()),
        T.StructField("weekly_classes", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SLOT_COLUMNS]
)

STAFF_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("registration", T.LongType()),
        T.StructField("teacher", T.StringType()),
        T.StructField("campus", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("posting", T.StringType()),
        T.StructField("regime", T.StringType()),
    ]
)

SCHEMAS = {
    WORKBOOK_FILES: WORKBOOK_FILES_SCHEMA,
    CLASS_REGISTERS: CLASS_REGISTERS_SCHEMA,
    STAFF_ROSTER: STAFF_ROSTER_SCHEMA,
}

# Columns a staff sheet must have for the reports to place a teacher.
ROSTER_REQUIRED = ("teacher", "campus", "sector", "posting")

# Columns that no workload or capacity report reads; a sheet may lack them.
OPTIONAL_SHEET_COLUMNS = ("register_code", "class_group", "registration", "regime")

# Roster attributes the reports carry next to each teacher.
PLACEMENT_COLUMNS = ("campus", "sector", "posting")
