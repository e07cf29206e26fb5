"""Where every register row and every weekly class went, and what is published from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.functions.text import is_flagged
from teachload.operators.allocation import assignee_count, prepare_registers
from teachload.operators.periods import (
    PERIOD_KEYS,
    expand_to_periods,
    kept_registers,
    small_period_table,
    year_long_flag,
)
from teachload.operators.roster import clean_roster_names
from teachload.plans import sqlparts as sp
from teachload.plans.history import all_period_ctes, workload_all_periods
from teachload.plans.ingest import current_file_ids, current_registers, current_registers_cte, over_current
from teachload.schema import CLASS_REGISTERS_SCHEMA, SLOT_COLUMNS, UNITS_PER_CLASS
from teachload.sources.sinks import write_table
from teachload.sources.versions import commit_batch, committed_versions, read_versions

# ---------------------------------------------------------------- row by row


def register_row_fates(files: DataFrame, registers: DataFrame) -> DataFrame:
    """Per workbook, how many landed register rows count in the reports, or why they don't.

    Each row has the first fate that fits: ``unlisted`` (no landing record), ``superseded`` (not
    the current export of its path), ``copy`` (landed before), ``partial``, ``no_period``,
    ``no_teacher``, ``no_classes`` or ``counted``. Rows add up to all landed rows.
    """
    kept = kept_registers(current_registers(files, registers))
    # One row for each academic year.
    years = F.broadcast(kept.where("term is not null").select("academic_year").distinct().withColumn("_has", F.lit(True)))
    current = current_file_ids(files).withColumn("_current", F.lit(True))
    listed = files.select("file_id").join(current, "file_id", "left").withColumn("_listed", F.lit(True))
    rows = registers.transform(prepare_registers).withColumn("_slots", assignee_count())
    rows = rows.join(listed, "file_id", "left").join(years, "academic_year", "left")
    placed = F.col("academic_year").isNotNull() & (
        F.col("term").isNotNull() | (year_long_flag() & F.col("_has").isNotNull())
    )
    fate = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("_current").isNull(), "superseded")
        .when(is_flagged("partial_progression"), "partial")
        .when(~placed, "no_period")
        .when(F.col("_slots") == 0, "no_teacher")
        .when(F.col("weekly_classes").isNull(), "no_classes")
        .otherwise("counted")
    )
    # Copies are equal, so they share a fate until the first of them is told from the rest.
    same = rows.groupBy("file_id", "row_no", fate.alias("fate"), "weekly_classes").agg(F.count("*").alias("n"))
    whole = F.col("fate").isin("unlisted", "superseded")
    first = F.struct("fate", F.when(whole, F.col("n")).otherwise(1).alias("rows"))
    rest = F.struct(F.lit("copy").alias("fate"), F.when(whole, 0).otherwise(F.col("n") - 1).alias("rows"))
    return (
        same.select("file_id", "weekly_classes", F.inline(F.array(first, rest)))
        .where("rows > 0")
        .groupBy("file_id", "fate")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.col("weekly_classes") * F.col("rows")), F.lit(0.0)).alias("weekly_classes"),
        )
    )


# ---------------------------------------------------------------- publishing

TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _schema(columns: str) -> T.StructType:
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])


LOADS, QUARANTINE, TOTALS, SOURCE = "workload", "quarantine", "totals", "source"
LOADS_SCHEMA = _schema(
    "academic_year int, term int, teacher string, campus string, sector string, posting string, weekly_load double"
)
QUARANTINE_SCHEMA = T.StructType([*CLASS_REGISTERS_SCHEMA.fields, T.StructField("reason", T.StringType())])
TOTALS_SCHEMA = _schema(
    "academic_year int, term int, registers long, register_classes double, open_classes double, "
    "teachers long, teacher_load double, unplaced long"
)
SOURCE_SCHEMA = _schema("landings long, fingerprint long")


class ControlTotalsError(ValueError):
    """Classes were lost or doubled between the registers and the loads."""


def quarantined(current: DataFrame) -> DataFrame:
    """Rows that no period can take, with the reason."""
    reason = F.when(F.col("academic_year").isNull(), "no academic year").when(
        F.col("term").isNull() & ~year_long_flag(), "no term, and not a year-long course"
    )
    return current.withColumn("reason", reason).where("reason is not null")


def control_totals(current: DataFrame, loads: DataFrame, roster: DataFrame) -> DataFrame:
    """Per period: registers and their classes, the open part, and what teachers carry."""
    kept = kept_registers(current).where("academic_year is not null").withColumn("year_long", year_long_flag())
    classes, names = F.col("weekly_classes"), ("registers", "register_classes", "open_classes")
    by_term = kept.groupBy(*PERIOD_KEYS, "year_long").agg(
        F.count("*").alias("registers"),
        F.coalesce(F.sum(classes), F.lit(0.0)).alias("register_classes"),
        F.coalesce(F.sum(F.when(assignee_count() == 0, classes)), F.lit(0.0)).alias("open_classes"),
    )
    sums = expand_to_periods(by_term, small_period_table(kept)).groupBy(*PERIOD_KEYS)
    known = clean_roster_names(roster).select("teacher").distinct().withColumn("known", F.lit(True))
    carried = loads.join(known, "teacher", "left").groupBy(*PERIOD_KEYS).agg(
        F.count("*").alias("teachers"),
        (F.sum("load_units") / F.lit(float(UNITS_PER_CLASS))).alias("teacher_load"),
        F.count_if(F.col("known").isNull()).alias("unplaced"),
    )
    totals = sums.agg(*(F.sum(c).alias(c) for c in names)).join(carried, list(PERIOD_KEYS), "left")
    return totals.fillna(0).select(*TOTALS_SCHEMA.fieldNames())


def publish_reports(
    spark: SparkSession, files: DataFrame, current: DataFrame, roster: DataFrame, published_dir: str
) -> DataFrame:
    """Publishes the workload of every period and returns its control totals.

    ``current`` and ``roster`` hold the rows of the current exports; ``current`` should be stored.
    Workload, quarantined rows and totals are written to new folders and count once all are
    there and the totals agree: a run that fails leaves the last publication as it was. A run
    that finds no new landings publishes nothing and returns the last totals.
    """
    source = files.agg(F.count("*").alias("landings"), F.bit_xor(F.xxhash64("file_id")).alias("fingerprint"))
    seen = source.first()
    done = committed_versions(spark, published_dir)
    if not done or read_published(spark, published_dir, SOURCE).first() != seen:
        # The totals, their check and the publication all read the loads.
        loads = write_table(workload_all_periods(current, roster), "loads_to_publish")
        totals = write_table(control_totals(current, loads, roster), "control_totals")
        gap = F.abs(F.col("register_classes") - F.col("open_classes") - F.col("teacher_load"))
        wrong = totals.where(gap > 1e-9 * (1 + F.abs("register_classes"))).take(1)
        if wrong:
            raise ControlTotalsError(f"classes do not add up: {wrong[0].asDict()}")
        tables = {
            LOADS: loads.select(*LOADS_SCHEMA.fieldNames()),
            QUARANTINE: quarantined(current).select(*QUARANTINE_SCHEMA.fieldNames()),
            TOTALS: totals,
            SOURCE: source,
        }
        commit_batch(spark, published_dir, done[-1][0] + 1 if done else 0, tables, full=True)
    return read_published(spark, published_dir, TOTALS)


def read_published(spark: SparkSession, published_dir: str, table: str) -> DataFrame:
    """A table of the last publication: ``workload``, ``quarantine``, ``totals`` or ``source``."""
    schemas = {LOADS: LOADS_SCHEMA, QUARANTINE: QUARANTINE_SCHEMA, TOTALS: TOTALS_SCHEMA, SOURCE: SOURCE_SCHEMA}
    return read_versions(spark, published_dir, table, schemas[table])


# ---------------------------------------------------------------- SQL of the results


def register_row_fates_sql() -> str:
    slots = ", ".join(f"{sp.blank(s)} AS {s}" for s in SLOT_COLUMNS)
    return f"""WITH {current_registers_cte()},
years AS (
  SELECT DISTINCT academic_year FROM cur_registers WHERE NOT {sp.flagged()} AND term IS NOT NULL
),
rows_ AS (
  SELECT * REPLACE (CASE WHEN isnan(weekly_classes) THEN NULL ELSE weekly_classes END AS weekly_classes, {slots}),
         row_number() OVER (PARTITION BY file_id, row_no) AS rn
  FROM class_registers
),
fates AS (
  SELECT file_id, weekly_classes, CASE
    WHEN file_id NOT IN (SELECT file_id FROM workbook_files) OR file_id IS NULL THEN 'unlisted'
    WHEN file_id NOT IN (SELECT file_id FROM latest) THEN 'superseded'
    WHEN rn > 1 THEN 'copy'
    WHEN {sp.flagged()} THEN 'partial'
    WHEN academic_year IS NULL OR (term IS NULL AND NOT (
      coalesce(modality = {sp.YEAR_LONG}, false) AND academic_year IN (SELECT academic_year FROM years
                                                                       WHERE academic_year IS NOT NULL))) THEN 'no_period'
    WHEN {sp.n_slots()} = 0 THEN 'no_teacher'
    WHEN weekly_classes IS NULL THEN 'no_classes' ELSE 'counted' END AS fate
  FROM rows_
)
SELECT file_id, fate, count(*) AS rows, coalesce(sum(weekly_classes), 0) AS weekly_classes
FROM fates GROUP BY file_id, fate"""


def publish_reports_sql() -> str:
    known = f"SELECT {sp.blank('teacher')} FROM staff_roster WHERE file_id IN (SELECT file_id FROM latest)"
    return f"""WITH {over_current(all_period_ctes())},
counted AS (
  SELECT p.academic_year, p.term, k.weekly_classes, {sp.n_slots('k.')} AS n FROM kept_yl k
  JOIN periods p ON k.academic_year = p.academic_year AND (k.yl OR k.term = p.term)
),
sums AS (
  SELECT academic_year, term, count(*) AS registers, coalesce(sum(weekly_classes), 0) AS register_classes,
         coalesce(sum(weekly_classes) FILTER (WHERE n = 0), 0) AS open_classes
  FROM counted GROUP BY academic_year, term
),
known AS (SELECT DISTINCT teacher FROM ({known}) AS t(teacher) WHERE teacher IS NOT NULL),
carried AS (
  SELECT academic_year, term, count(*) AS teachers, sum(load_units) / {sp.UNITS} AS teacher_load,
         count(*) FILTER (WHERE teacher NOT IN (SELECT teacher FROM known)) AS unplaced
  FROM totals GROUP BY academic_year, term
)
SELECT s.academic_year, s.term, s.registers, s.register_classes, s.open_classes, coalesce(c.teachers, 0) AS teachers,
       coalesce(c.teacher_load, 0) AS teacher_load, coalesce(c.unplaced, 0) AS unplaced
FROM sums s LEFT JOIN carried c ON s.academic_year = c.academic_year AND s.term = c.term"""


REGISTER_ROW_FATES_SQL = register_row_fates_sql()
PUBLISH_REPORTS_SQL = publish_reports_sql()
