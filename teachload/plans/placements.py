"""Where staff worked, and when: placements as the workbook exports state them over time.

A workbook's staff sheet states a placement as of the time the workbook was written.
Workbooks land late and out of order, so statements are ordered by that time first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions.formatting import utc_half_year
from teachload.operators.periods import PERIOD_KEYS, all_period_totals
from teachload.plans import sqlparts as sp
from teachload.plans.history import all_period_ctes
from teachload.plans.ingest import EXPORT_ORDER, current_registers, over_current
from teachload.schema import PLACEMENT_COLUMNS, STAFF_ROSTER_SCHEMA
from teachload.sources.conform import typed

HELD_COLUMNS = (*PLACEMENT_COLUMNS, "regime")


def _statements(files: DataFrame, roster: DataFrame, key: str) -> DataFrame:
    """Typed staff rows with a key, each with the times of its workbook."""
    rows = typed(roster, STAFF_ROSTER_SCHEMA).where(F.col(key).isNotNull())
    return rows.join(files.select(*EXPORT_ORDER), "file_id")


def placement_history(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Each person's placements, one version after another, with the time each held.

    A workbook states one placement for a registration number: that of its first row.
    Statements that follow each other with equal values form a version; a placement that
    returns after another one is a new version. The last version has no end.
    """
    stated = F.min(F.struct("row_no", *HELD_COLUMNS))
    statements = (
        _statements(files, roster, "registration")
        .groupBy("registration", *EXPORT_ORDER)
        .agg(stated.alias("s"))
        .withColumn("held", F.struct(*(F.col(f"s.{c}").alias(c) for c in HELD_COLUMNS)))
    )
    in_time = Window.partitionBy("registration").orderBy(*EXPORT_ORDER)
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(in_time))
    return (
        statements.withColumn("changed", changed)
        .withColumn("version", F.count_if("changed").over(in_time).cast("int"))
        .groupBy("registration", "version")
        .agg(F.first("held").alias("held"), F.min("modified_at").alias("valid_from"), F.count("*").alias("workbooks"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("registration").orderBy("version")))
        .select("registration", "version", "held.*", "valid_from", "valid_to", "workbooks")
    )


def workload_past_placement(files: DataFrame, registers: DataFrame, roster: DataFrame) -> DataFrame:
    """The loads of every period with the placement that each teacher had then.

    A period is half a year: the first half for term 1, the second for any other. Its
    placement is the last one stated by the end of that half, or the first one ever if all
    came later. Of a half-year's statements only the last is kept, before any shuffle, so
    the sorted union below has a few rows for each teacher, however many workbooks there are.
    """
    placed = F.struct(*PLACEMENT_COLUMNS, F.col("modified_at").alias("stated_at"))
    # Of several rows in one workbook the first counts, both for the last statement and for the first.
    last = F.max(F.struct(*EXPORT_ORDER, -F.col("row_no"), placed.alias("placed")))
    first = F.min(F.struct(*EXPORT_ORDER, "row_no", placed.alias("placed")))
    stated = (
        _statements(files, roster, "teacher")
        .groupBy("teacher", utc_half_year("modified_at").alias("half"))
        .agg(last.alias("last"), first.alias("first"))
        .select("teacher", "half", F.lit(0).alias("is_load"), "last.placed", F.col("first.placed").alias("earliest"))
    )
    loads = all_period_totals(current_registers(files, registers)).select(
        "teacher",
        (F.col("academic_year") * 2 + F.when(F.col("term") == 1, 0).otherwise(1)).alias("half"),
        F.lit(1).alias("is_load"),
        *PERIOD_KEYS,
        "weekly_load",
    )
    by_time = Window.partitionBy("teacher").orderBy("half", "is_load")
    so_far = F.last("placed", ignorenulls=True).over(by_time)
    ever = F.first("earliest", ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        stated.unionByName(loads, allowMissingColumns=True)
        .withColumn("then", F.coalesce(so_far, ever))
        .where("is_load = 1")
        .select(*PERIOD_KEYS, "teacher", "then.*", "weekly_load")
        .select(*PERIOD_KEYS, "teacher", *PLACEMENT_COLUMNS, "stated_at", "weekly_load")
    )


# ---------------------------------------------------------------- SQL of the results


def _statements_cte(key: str, columns: tuple[str, ...]) -> str:
    """``stated``: each workbook's first row for every value of ``key``."""
    held = ", ".join(f"{sp.blank(c)} AS {c}" for c in columns)
    name = sp.blank(key) if key == "teacher" else key
    return f"""stated AS (
  SELECT * FROM (
    SELECT {name} AS {key}, {held}, f.modified_at, f.landed_at, f.file_id,
           row_number() OVER (PARTITION BY f.file_id, {name} ORDER BY r.row_no) AS rn
    FROM staff_roster r JOIN workbook_files f ON r.file_id = f.file_id)
  WHERE rn = 1 AND {key} IS NOT NULL
)"""


def placement_history_sql() -> str:
    values = ", ".join(f"{c} := {c}" for c in HELD_COLUMNS)
    return f"""WITH {_statements_cte('registration', HELD_COLUMNS)},
packed AS (SELECT *, struct_pack({values}) AS held FROM stated),
marked AS (
  SELECT *, lag(held) OVER w IS DISTINCT FROM held AS changed FROM packed
  WINDOW w AS (PARTITION BY registration ORDER BY modified_at, landed_at, file_id)
),
numbered AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (
    PARTITION BY registration ORDER BY modified_at, landed_at, file_id) AS version FROM marked
),
versions AS (
  SELECT registration, CAST(version AS INTEGER) AS version, any_value(held) AS held,
         min(modified_at) AS valid_from, count(*) AS workbooks
  FROM numbered GROUP BY registration, version
)
SELECT registration, version, held.campus, held.sector, held.posting, held.regime, valid_from,
       lead(valid_from) OVER (PARTITION BY registration ORDER BY version) AS valid_to, workbooks
FROM versions"""


def workload_past_placement_sql() -> str:
    return f"""WITH {over_current(all_period_ctes())},
{_statements_cte('teacher', PLACEMENT_COLUMNS)},
halves AS (SELECT *, 2 * year(modified_at) + CAST(month(modified_at) > 6 AS INTEGER) AS half FROM stated),
loads AS (SELECT *, 2 * academic_year + CAST(term <> 1 AS INTEGER) AS half FROM totals),
matched AS (
  SELECT l.academic_year, l.term, l.teacher, h.campus, h.sector, h.posting, h.modified_at AS stated_at,
         l.weekly_load, row_number() OVER (
           PARTITION BY l.academic_year, l.term, l.teacher
           ORDER BY h.half <= l.half DESC NULLS LAST,
             CASE WHEN h.half <= l.half THEN -epoch_us(h.modified_at) ELSE epoch_us(h.modified_at) END,
             CASE WHEN h.half <= l.half THEN -epoch_us(h.landed_at) ELSE epoch_us(h.landed_at) END,
             CASE WHEN h.half <= l.half THEN -h.file_id ELSE h.file_id END) AS rn
  FROM loads l LEFT JOIN halves h ON l.teacher = h.teacher
)
SELECT * EXCLUDE (rn) FROM matched WHERE rn = 1"""


PLACEMENT_HISTORY_SQL = placement_history_sql()
WORKLOAD_PAST_PLACEMENT_SQL = workload_past_placement_sql()
