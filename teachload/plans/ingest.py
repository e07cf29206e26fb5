"""Landing-log reports and the current state of every workbook path.

A workbook path can land several times: each export is a new file. The
*current* export of a path is the one with the greatest modification time
(ties by landing time, then file id), whatever order they landed in. The
current tables hold only the rows of current exports, conformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions.formatting import format_timestamp, utc_year
from teachload.plans import sqlparts as sp
from teachload.plans.workload import resolve_period, workload_report
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_SHEET_NAME
from teachload.sources.conform import conform_registers, conform_roster

EXPORT_ORDER = ("modified_at", "landed_at", "file_id")
LATE_SECONDS = 7 * 24 * 3600
CONTENT_COLUMNS = tuple(
    f.name for f in CLASS_REGISTERS_SCHEMA.fields if f.name not in ("file_id", "row_no")
)


def latest_exports(files: DataFrame) -> DataFrame:
    """Per path: the current export's file id and times, and the number of exports."""
    newest = F.max(F.struct(*[F.col(c) for c in EXPORT_ORDER]))
    return (
        files.groupBy("path")
        .agg(newest.alias("_c"), F.count(F.lit(1)).alias("exports"))
        .select(
            "path",
            F.col("_c.file_id").alias("file_id"),
            F.col("_c.modified_at").alias("modified_at"),
            F.col("_c.landed_at").alias("landed_at"),
            "exports",
        )
    )


def current_file_ids(files: DataFrame) -> DataFrame:
    return latest_exports(files).select("file_id")


def current_registers(files: DataFrame, registers: DataFrame) -> DataFrame:
    """Conformed register rows of the current exports only.

    The current file ids filter the scan before the dedupe shuffle, so rows
    of superseded exports are never exchanged.
    """
    return conform_registers(registers.join(current_file_ids(files), "file_id", "left_semi"))


def current_roster(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Conformed staff rows of the current exports only."""
    return conform_roster(roster.join(current_file_ids(files), "file_id", "left_semi"))


def workload_report_current(
    files: DataFrame,
    registers: DataFrame,
    roster: DataFrame,
    year: int | None = None,
    term: int | None = None,
    include_partial: bool = False,
) -> DataFrame:
    """The workload report over the current registers and staff rows."""
    regs = current_registers(files, registers)
    y, t = resolve_period(regs, year, term, include_partial)
    return workload_report(regs, current_roster(files, roster), y, t, include_partial)


def workbook_validation(files: DataFrame, registers: DataFrame, roster: DataFrame) -> DataFrame:
    """Per landed file: its register sheet, whether it has the staff sheet, and row counts."""
    reg_rows = registers.groupBy("file_id").agg(F.count_distinct("row_no").alias("register_rows"))
    staff_rows = roster.groupBy("file_id").agg(F.count_distinct("row_no").alias("staff_rows"))
    has_staff = F.coalesce(
        F.array_contains(F.col("sheet_names"), F.lit(STAFF_SHEET_NAME)), F.lit(False)
    )
    zero = F.lit(0).cast("long")
    out = (
        files.select("file_id", "path", "sheet_names")
        .join(reg_rows, "file_id", "left")
        .join(staff_rows, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.try_element_at(F.col("sheet_names"), F.lit(1)).alias("register_sheet"),
            has_staff.alias("has_staff_sheet"),
            F.coalesce("register_rows", zero).alias("register_rows"),
            F.coalesce("staff_rows", zero).alias("staff_rows"),
        )
    )
    status = (
        F.when(~F.col("has_staff_sheet"), F.lit("no_staff_sheet"))
        .when(F.col("register_rows") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def landing_delay_report(files: DataFrame) -> DataFrame:
    """How late each file landed, and whether a newer export of its path was already there.

    A running maximum of modification time over the path's files in landing
    order (ties in landing time included) answers the second question
    without pairing files.
    """
    micros = F.unix_micros("landed_at") - F.unix_micros("modified_at")
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    landed_before = Window.partitionBy("path").orderBy("landed_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    newest_seen = F.max("modified_at").over(landed_before)
    return files.select(
        "file_id",
        "path",
        delay.alias("delay_seconds"),
        (delay > LATE_SECONDS).alias("late"),
        F.coalesce(newest_seen > F.col("modified_at"), F.lit(False)).alias("superseded_on_arrival"),
    )


def late_period_rows(files: DataFrame, registers: DataFrame) -> DataFrame:
    """Per landed file: its rows, those of years before the file was written, the oldest year."""
    by_year = registers.groupBy("file_id", "academic_year").agg(F.count(F.lit(1)).alias("n"))
    f = files.select("file_id", utc_year("modified_at").alias("file_year"))
    joined = f.join(by_year, "file_id", "left")
    return joined.groupBy("file_id", "file_year").agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("rows"),
        F.coalesce(
            F.sum(F.when(F.col("academic_year") < F.col("file_year"), F.col("n"))),
            F.lit(0).cast("long"),
        ).alias("earlier_year_rows"),
        F.min("academic_year").alias("oldest_year"),
    )


def export_pairs(files: DataFrame) -> DataFrame:
    """Consecutive exports of each path: ``path, from_file_id, to_file_id``."""
    w = Window.partitionBy("path").orderBy(*EXPORT_ORDER)
    return (
        files.select("path", F.col("file_id").alias("from_file_id"), F.lead("file_id").over(w).alias("to_file_id"))
        .where(F.col("to_file_id").isNotNull())
    )


def register_changes_between_exports(files: DataFrame, registers: DataFrame) -> DataFrame:
    """Registers added, removed, changed and unchanged between consecutive exports.

    A register's content in an export is its set of distinct rows (file id
    and row number aside). Each landed row is tagged with the pair sides its
    file plays (the ``from`` of one pair, the ``to`` of the previous one);
    grouping by pair and all content columns (nulls and NaN group together)
    marks each distinct row as present on one side or both, and a second
    aggregate per (pair, register) compares the two sets by their sizes and
    their common rows. Only the files of re-exported paths are read, there
    is no self-join, and no register's rows are gathered into a list.
    """
    pairs = export_pairs(files)
    sides = pairs.select(
        "path",
        "from_file_id",
        "to_file_id",
        F.inline(
            F.array(
                F.struct(F.col("from_file_id").alias("file_id"), F.lit(1).alias("in_from"), F.lit(0).alias("in_to")),
                F.struct(F.col("to_file_id").alias("file_id"), F.lit(0).alias("in_from"), F.lit(1).alias("in_to")),
            )
        ),
    )
    pair = ["path", "from_file_id", "to_file_id"]
    rows = (
        registers.where(F.col("register_code").isNotNull())
        .select("file_id", *CONTENT_COLUMNS)
        .join(sides, "file_id")
    )
    distinct_rows = rows.groupBy(*pair, *CONTENT_COLUMNS).agg(
        F.max("in_from").alias("f"), F.max("in_to").alias("t")
    )
    per_code = distinct_rows.groupBy(*pair, "register_code").agg(
        F.sum("f").alias("n_from"),
        F.sum("t").alias("n_to"),
        F.sum(F.col("f") * F.col("t")).alias("n_both"),
    )
    in_from, in_to = F.col("n_from") > 0, F.col("n_to") > 0
    same = (F.col("n_from") == F.col("n_to")) & (F.col("n_both") == F.col("n_from"))
    counts = per_code.groupBy(*pair).agg(
        F.count_if(in_to & ~in_from).alias("added"),
        F.count_if(in_from & ~in_to).alias("removed"),
        F.count_if(in_from & in_to & ~same).alias("changed"),
        F.count_if(in_from & in_to & same).alias("unchanged"),
    )
    zero = F.lit(0).cast("long")
    return pairs.join(counts, pair, "left").select(
        *pair,
        *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def source_freshness(
    files: DataFrame, expected_paths: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Per expected path: its latest modification time and whether it is present.

    ``expected_paths`` is a list of paths, a one-column DataFrame of them, or
    ``None`` for every landed path (then one aggregate of the landing log).
    """
    latest = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    if expected_paths is None:
        return latest.select("path", "modified_at", F.lit("present").alias("status"))
    if isinstance(expected_paths, DataFrame):
        expected = expected_paths.select(F.col(expected_paths.columns[0]).alias("path")).distinct()
    else:
        expected = files.sparkSession.createDataFrame(
            [(p,) for p in dict.fromkeys(expected_paths)], "path string"
        )
    return expected.join(latest, "path", "left").select(
        "path",
        "modified_at",
        F.when(F.col("modified_at").isNotNull(), F.lit("present"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )


def file_timestamp_labels(files: DataFrame) -> DataFrame:
    """Each file's modification time as ``dd/MM/yyyy às HH:mm`` (UTC)."""
    return files.select("file_id", format_timestamp("modified_at").alias("modified_label"))


# ---------------------------------------------------------------- SQL of the results


def _conformed_sql(table: str, schema_fields) -> str:
    cols = []
    for name, kind in schema_fields:
        if kind == "string":
            cols.append(f"{sp.blank(name)} AS {name}")
        elif kind == "double":
            cols.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}")
        else:
            cols.append(name)
    return f"SELECT DISTINCT {', '.join(cols)} FROM {table}"


def _fields(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def conform_registers_sql() -> str:
    return _conformed_sql("class_registers", _fields(CLASS_REGISTERS_SCHEMA))


def conform_roster_sql() -> str:
    from teachload.schema import STAFF_ROSTER_SCHEMA

    return _conformed_sql("staff_roster", _fields(STAFF_ROSTER_SCHEMA))


LATEST_SQL = """latest AS (
  SELECT path, arg_max(file_id, (modified_at, landed_at, file_id)) AS file_id,
         max(modified_at) AS modified_at,
         arg_max(landed_at, (modified_at, landed_at, file_id)) AS landed_at, count(*) AS exports
  FROM workbook_files GROUP BY path
)"""


def latest_exports_sql() -> str:
    return f"""WITH {LATEST_SQL}
SELECT path, file_id, modified_at, landed_at, exports FROM latest"""


def current_registers_sql() -> str:
    return f"""WITH {LATEST_SQL}
SELECT * FROM ({conform_registers_sql()}) WHERE file_id IN (SELECT file_id FROM latest)"""


def current_registers_cte() -> str:
    """``cur_registers``: what the reports over current exports read for ``class_registers``."""
    rows = f"SELECT * FROM ({conform_registers_sql()}) WHERE file_id IN (SELECT file_id FROM latest)"
    return f"{LATEST_SQL},\ncur_registers AS ({rows})"


def over_current(ctes: str) -> str:
    """SQL over ``class_registers``, made to read the current rows, which it defines first."""
    return f"{current_registers_cte()},\n" + ctes.replace("FROM class_registers", "FROM cur_registers")


def current_roster_sql() -> str:
    return f"""WITH {LATEST_SQL}
SELECT * FROM ({conform_roster_sql()}) WHERE file_id IN (SELECT file_id FROM latest)"""


def workload_report_current_sql() -> str:
    body = sp.workload_ctes()
    return f"""WITH {LATEST_SQL},
cur_registers AS (SELECT * FROM ({conform_registers_sql()}) WHERE file_id IN (SELECT file_id FROM latest)),
cur_roster AS (SELECT * FROM ({conform_roster_sql()}) WHERE file_id IN (SELECT file_id FROM latest)),
{body.replace("FROM class_registers", "FROM cur_registers").replace("FROM staff_roster", "FROM cur_roster")}
SELECT teacher, campus, sector, posting, weekly_load FROM workload ORDER BY teacher"""


def workbook_validation_sql() -> str:
    return f"""WITH r AS (SELECT file_id, count(DISTINCT row_no) AS n FROM class_registers GROUP BY file_id),
s AS (SELECT file_id, count(DISTINCT row_no) AS n FROM staff_roster GROUP BY file_id),
v AS (
  SELECT f.file_id, f.path,
         CASE WHEN len(f.sheet_names) >= 1 THEN f.sheet_names[1] END AS register_sheet,
         coalesce(list_contains(f.sheet_names, '{STAFF_SHEET_NAME}'), false) AS has_staff_sheet,
         coalesce(r.n, 0) AS register_rows, coalesce(s.n, 0) AS staff_rows
  FROM workbook_files f LEFT JOIN r USING (file_id) LEFT JOIN s USING (file_id)
)
SELECT *, CASE WHEN NOT has_staff_sheet THEN 'no_staff_sheet'
               WHEN register_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM v"""


def landing_delay_report_sql() -> str:
    return f"""WITH d AS (
  SELECT *, epoch_us(landed_at) - epoch_us(modified_at) AS us FROM workbook_files
)
SELECT file_id, path, CAST(floor(us / 1000000) AS BIGINT) AS delay_seconds,
       floor(us / 1000000) > {LATE_SECONDS} AS late,
       EXISTS (SELECT 1 FROM workbook_files o WHERE o.path = d.path
               AND o.modified_at > d.modified_at AND o.landed_at <= d.landed_at)
         AS superseded_on_arrival
FROM d"""


def late_period_rows_sql() -> str:
    return """SELECT f.file_id, CAST(year(f.modified_at AT TIME ZONE 'UTC') AS INTEGER) AS file_year,
       count(r.file_id) AS rows,
       count(r.file_id) FILTER (WHERE r.academic_year < year(f.modified_at AT TIME ZONE 'UTC'))
         AS earlier_year_rows,
       min(r.academic_year) AS oldest_year
FROM workbook_files f LEFT JOIN class_registers r ON r.file_id = f.file_id
GROUP BY f.file_id, f.modified_at"""


def register_changes_between_exports_sql() -> str:
    cols = ", ".join(CONTENT_COLUMNS)
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in CONTENT_COLUMNS)
    return f"""WITH pairs AS (
  SELECT * FROM (
    SELECT path, file_id AS from_file_id,
           lead(file_id) OVER (PARTITION BY path ORDER BY modified_at, landed_at, file_id) AS to_file_id
    FROM workbook_files)
  WHERE to_file_id IS NOT NULL
),
d AS (SELECT DISTINCT file_id, {cols} FROM class_registers WHERE register_code IS NOT NULL),
n AS (SELECT file_id, register_code, count(*) AS n FROM d GROUP BY file_id, register_code),
m AS (
  SELECT p.from_file_id, p.to_file_id, a.register_code, count(*) AS n_match
  FROM pairs p JOIN d a ON a.file_id = p.from_file_id
  JOIN d b ON b.file_id = p.to_file_id AND {same}
  GROUP BY p.from_file_id, p.to_file_id, a.register_code
),
codes AS (
  SELECT p.path, p.from_file_id, p.to_file_id, c.register_code,
         nf.n AS n_from, nt.n AS n_to, coalesce(m.n_match, 0) AS n_match
  FROM pairs p
  JOIN (SELECT file_id, register_code FROM n) c ON c.file_id IN (p.from_file_id, p.to_file_id)
  LEFT JOIN n nf ON nf.file_id = p.from_file_id AND nf.register_code = c.register_code
  LEFT JOIN n nt ON nt.file_id = p.to_file_id AND nt.register_code = c.register_code
  LEFT JOIN m ON m.from_file_id = p.from_file_id AND m.to_file_id = p.to_file_id
             AND m.register_code = c.register_code
),
k AS (SELECT DISTINCT * FROM codes),
agg AS (
  SELECT path, from_file_id, to_file_id,
         count(*) FILTER (WHERE n_from IS NULL) AS added,
         count(*) FILTER (WHERE n_to IS NULL) AS removed,
         count(*) FILTER (WHERE n_from IS NOT NULL AND n_to IS NOT NULL
                          AND NOT (n_from = n_to AND n_match = n_from)) AS changed,
         count(*) FILTER (WHERE n_from = n_to AND n_match = n_from) AS unchanged
  FROM k GROUP BY path, from_file_id, to_file_id
)
SELECT p.path, p.from_file_id, p.to_file_id, coalesce(added, 0) AS added,
       coalesce(removed, 0) AS removed, coalesce(changed, 0) AS changed,
       coalesce(unchanged, 0) AS unchanged
FROM pairs p LEFT JOIN agg USING (path, from_file_id, to_file_id)"""


def source_freshness_sql() -> str:
    """Default expected paths: every landed path."""
    return """SELECT path, max(modified_at) AS modified_at, 'present' AS status
FROM workbook_files GROUP BY path"""


def file_timestamp_labels_sql() -> str:
    return """SELECT file_id, strftime(modified_at AT TIME ZONE 'UTC', '%d/%m/%Y às %H:%M') AS modified_label
FROM workbook_files"""


CONFORM_REGISTERS_SQL = conform_registers_sql()
CONFORM_ROSTER_SQL = conform_roster_sql()
LATEST_EXPORTS_SQL = latest_exports_sql()
CURRENT_REGISTERS_SQL = current_registers_sql()
CURRENT_ROSTER_SQL = current_roster_sql()
WORKLOAD_REPORT_CURRENT_SQL = workload_report_current_sql()
WORKBOOK_VALIDATION_SQL = workbook_validation_sql()
LANDING_DELAY_REPORT_SQL = landing_delay_report_sql()
LATE_PERIOD_ROWS_SQL = late_period_rows_sql()
REGISTER_CHANGES_BETWEEN_EXPORTS_SQL = register_changes_between_exports_sql()
SOURCE_FRESHNESS_SQL = source_freshness_sql()
FILE_TIMESTAMP_LABELS_SQL = file_timestamp_labels_sql()
