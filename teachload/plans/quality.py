"""Data-quality and profiling reports over the landed registers.

They show what the exact-match, exact-modality and flag rules of the reports
do with the text as typed: which flags drop rows, which modality spellings
miss the year-long rule, which names are one teacher typed several ways,
which registers carry no teacher, and which names dominate the slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.functions.text import (
    blank_to_null,
    fold_name,
    is_flagged,
    nan_to_null,
    normalize_flag,
)
from teachload.operators.allocation import (
    assignee_count,
    exclude_flagged,
    prepare_registers,
    select_period,
)
from teachload.operators.roster import clean_roster_names
from teachload.plans import sqlparts as sp
from teachload.schema import (
    NULL_TOKENS,
    PARTIAL_FLAG_TOKEN,
    PLACEHOLDER_TEACHER,
    SLOT_COLUMNS,
    YEAR_LONG_MODALITY,
)

FOLDED_YEAR_LONG = "tecnico integrado"


def _slot_array() -> Column:
    return F.array(*[F.col(s) for s in SLOT_COLUMNS])


def _named_slots() -> Column:
    return F.filter(_slot_array(), lambda x: x.isNotNull())


def slot_cells(registers: DataFrame) -> DataFrame:
    """One row per non-null slot cell (tokens made null), repeated rows included."""
    return (
        registers.transform(prepare_registers)
        .select(F.explode(_named_slots()).alias("teacher"))
    )


def flag_value_profile(registers: DataFrame) -> DataFrame:
    """Every raw flag value with its normalised form, the filter's verdict and its rows."""
    return (
        registers.groupBy(F.col("partial_progression").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "value",
            normalize_flag("value").alias("normalized"),
            is_flagged("value").alias("excluded"),
            "rows",
        )
    )


def modality_variants(registers: DataFrame) -> DataFrame:
    """Modality spellings, their rows and classes, and whether they look year-long."""
    return (
        registers.groupBy("modality")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(nan_to_null("weekly_classes")), F.lit(0.0)).alias("weekly_classes"),
        )
        .select(
            "modality",
            "rows",
            "weekly_classes",
            F.coalesce(F.col("modality") == F.lit(YEAR_LONG_MODALITY), F.lit(False)).alias(
                "is_year_long"
            ),
            F.coalesce(fold_name("modality") == F.lit(FOLDED_YEAR_LONG), F.lit(False)).alias(
                "looks_year_long"
            ),
        )
    )


def register_quality_report(registers: DataFrame) -> DataFrame:
    """Per landed file: rows, repeats, missing or odd values, token and empty slots."""
    w = F.col("weekly_classes")
    tokens = sum(
        (F.coalesce(F.col(s).isin(*NULL_TOKENS), F.lit(False)).cast("long") for s in SLOT_COLUMNS),
        F.lit(0).cast("long"),
    )
    cleaned = [blank_to_null(s) for s in SLOT_COLUMNS]
    unstaffed = F.lit(True)
    for c in cleaned:
        unstaffed = unstaffed & c.isNull()
    placeholder = F.lit(False)
    for s in SLOT_COLUMNS:
        placeholder = placeholder | F.coalesce(F.col(s) == F.lit(PLACEHOLDER_TEACHER), F.lit(False))
    return (
        registers.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row_no").alias("_distinct"),
            F.count_if(F.col("academic_year").isNull()).alias("null_year"),
            F.count_if(F.col("term").isNull()).alias("null_term"),
            F.count_if(F.col("modality").isNull()).alias("null_modality"),
            F.count_if(w.isNull() | F.isnan(w) | (w <= 0)).alias("bad_weekly"),
            F.sum(tokens).alias("token_slots"),
            F.count_if(unstaffed).alias("unstaffed"),
            F.count_if(placeholder).alias("placeholder_rows"),
        )
        .select(
            "file_id",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "null_year",
            "null_term",
            "null_modality",
            "bad_weekly",
            "token_slots",
            "unstaffed",
            "placeholder_rows",
        )
    )


def repeated_slot_registers(registers: DataFrame) -> DataFrame:
    """Rows where one exact name fills several slots, so it receives several shares.

    Everything is computed inside each row with array functions: no shuffle.
    """
    arr = _slot_array()
    names = F.array_distinct(_named_slots())
    per_name = F.transform(
        names,
        lambda n: F.struct(
            n.alias("teacher"), F.size(F.filter(arr, lambda x: x == n)).alias("slots")
        ),
    )
    return (
        registers.transform(prepare_registers)
        .select("file_id", "row_no", assignee_count().alias("n_teachers"), F.inline(per_name))
        .where(F.col("slots") >= 2)
        .select(
            "file_id",
            "row_no",
            "teacher",
            F.col("slots").cast("int").alias("slots"),
            F.col("n_teachers").cast("int").alias("n_teachers"),
        )
    )


def _period_rows(registers, year, term, include_partial) -> DataFrame:
    return (
        registers.transform(select_period, year, term)
        .transform(exclude_flagged, include_partial)
        .transform(prepare_registers)
        .withColumn("n_teachers", assignee_count())
    )


def unstaffed_registers(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Register rows of the period with no teacher, left out of every load."""
    return (
        _period_rows(registers, year, term, include_partial)
        .where(F.col("n_teachers") == 0)
        .select("file_id", "row_no", "register_code", "course", "weekly_classes")
    )


def staffing_profile(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Register rows of the period and their classes by number of teachers (0 to 6)."""
    return (
        _period_rows(registers, year, term, include_partial)
        .groupBy("n_teachers")
        .agg(
            F.count(F.lit(1)).alias("registers"),
            F.coalesce(F.sum("weekly_classes"), F.lit(0.0)).alias("weekly_classes"),
        )
        .select(F.col("n_teachers").cast("int").alias("n_teachers"), "registers", "weekly_classes")
    )


def course_load_totals(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Weekly classes per course in the period, and the part no teacher carries."""
    n = F.col("n_teachers")
    return (
        _period_rows(registers, year, term, include_partial)
        .groupBy("course")
        .agg(
            F.count(F.lit(1)).alias("registers"),
            F.count_if(n > 0).alias("staffed"),
            F.coalesce(F.sum("weekly_classes"), F.lit(0.0)).alias("weekly_classes"),
            F.coalesce(F.sum(F.when(n == 0, F.col("weekly_classes"))), F.lit(0.0)).alias(
                "unassigned_classes"
            ),
        )
    )


def teacher_course_counts(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Per teacher of the period: registers it teaches in and distinct courses."""
    return (
        _period_rows(registers, year, term, include_partial)
        .where(F.col("n_teachers") > 0)
        .select("course", F.explode(F.array_distinct(_named_slots())).alias("teacher"))
        .groupBy("teacher")
        .agg(
            F.count(F.lit(1)).alias("registers"),
            F.count_distinct("course").alias("courses"),
        )
    )


def frequent_slot_names(registers: DataFrame, support: float = 0.01) -> DataFrame:
    """Names filling at least ``support`` of all non-null slot cells, with their counts.

    Counts are exact: each task counts its names before the shuffle, so even
    a placeholder in a third of all cells moves one partial count per task.
    The total is a scalar subquery over the same counts: one value, computed
    once and used as a literal by the filter.
    """
    counts = slot_cells(registers).groupBy("teacher").agg(F.count(F.lit(1)).alias("cells_estimate"))
    total = counts.agg(F.sum("cells_estimate")).scalar()
    return counts.where(F.col("cells_estimate") >= F.lit(float(support)) * total)


def name_variant_groups(registers: DataFrame, roster: DataFrame) -> DataFrame:
    """Names typed several ways (case, spacing, accents) that exact matching splits.

    Exact texts are counted first; folding then runs once per distinct text.
    """
    cells = slot_cells(registers).groupBy("teacher").agg(F.count(F.lit(1)).alias("slot_cells"))
    staff = (
        clean_roster_names(roster)
        .groupBy("teacher")
        .agg(F.count(F.lit(1)).alias("roster_rows"))
    )
    texts = cells.join(staff, "teacher", "full").select(
        "teacher",
        F.coalesce("slot_cells", F.lit(0).cast("long")).alias("slot_cells"),
        F.coalesce("roster_rows", F.lit(0).cast("long")).alias("roster_rows"),
    )
    return (
        texts.withColumn("name_key", fold_name("teacher"))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min("teacher").alias("first_variant"),
            F.sum("slot_cells").alias("slot_cells"),
            F.sum("roster_rows").alias("roster_rows"),
        )
        .where(F.col("variants") >= 2)
    )


# ---------------------------------------------------------------- SQL of the results


def _period_rows_sql(year=None, term=None, include_partial=False) -> str:
    return f"""{sp.cleaned_registers_cte(include_partial)},
{sp.period_params_cte(year, term)},
{sp.period_rows_cte()},
counted AS (SELECT *, {sp.n_slots()} AS n_teachers FROM period_rows)"""


def flag_value_profile_sql() -> str:
    norm = f"upper(trim(partial_progression, {sp.WS}))"
    return f"""SELECT partial_progression AS value, {norm} AS normalized,
       coalesce({norm} = '{PARTIAL_FLAG_TOKEN}', false) AS excluded, count(*) AS rows
FROM class_registers GROUP BY partial_progression"""


def register_quality_report_sql() -> str:
    tokens = " + ".join(f"CAST(coalesce({s} IN ({sp.TOKENS}), false) AS BIGINT)" for s in SLOT_COLUMNS)
    unstaffed = " AND ".join(f"({sp.blank(s)}) IS NULL" for s in SLOT_COLUMNS)
    placeholder = " OR ".join(f"coalesce({s} = '{PLACEHOLDER_TEACHER}', false)" for s in SLOT_COLUMNS)
    return f"""SELECT file_id, count(*) AS rows, count(*) - count(DISTINCT row_no) AS repeated_rows,
       count(*) FILTER (WHERE academic_year IS NULL) AS null_year,
       count(*) FILTER (WHERE term IS NULL) AS null_term,
       count(*) FILTER (WHERE modality IS NULL) AS null_modality,
       count(*) FILTER (WHERE weekly_classes IS NULL OR isnan(weekly_classes) OR weekly_classes <= 0)
         AS bad_weekly,
       sum({tokens}) AS token_slots,
       count(*) FILTER (WHERE {unstaffed}) AS unstaffed,
       count(*) FILTER (WHERE {placeholder}) AS placeholder_rows
FROM class_registers GROUP BY file_id"""


def repeated_slot_registers_sql() -> str:
    cells = "\n  UNION ALL ".join(
        f"SELECT rid, file_id, row_no, n_teachers, {s} AS teacher FROM r WHERE {s} IS NOT NULL"
        for s in SLOT_COLUMNS
    )
    return f"""WITH {sp.cleaned_registers_cte(True)},
r AS (SELECT row_number() OVER () AS rid, *, {sp.n_slots()} AS n_teachers FROM kept),
c AS (
  {cells}
)
SELECT file_id, row_no, teacher, CAST(count(*) AS INTEGER) AS slots,
       CAST(n_teachers AS INTEGER) AS n_teachers
FROM c GROUP BY rid, file_id, row_no, n_teachers, teacher HAVING count(*) >= 2"""


def unstaffed_registers_sql(year=None, term=None, include_partial=False) -> str:
    return f"""WITH {_period_rows_sql(year, term, include_partial)}
SELECT file_id, row_no, register_code, course, weekly_classes FROM counted WHERE n_teachers = 0"""


def staffing_profile_sql(year=None, term=None, include_partial=False) -> str:
    return f"""WITH {_period_rows_sql(year, term, include_partial)}
SELECT CAST(n_teachers AS INTEGER) AS n_teachers, count(*) AS registers,
       coalesce(sum(weekly_classes), 0.0) AS weekly_classes
FROM counted GROUP BY n_teachers"""


def course_load_totals_sql(year=None, term=None, include_partial=False) -> str:
    return f"""WITH {_period_rows_sql(year, term, include_partial)}
SELECT course, count(*) AS registers, count(*) FILTER (WHERE n_teachers > 0) AS staffed,
       coalesce(sum(weekly_classes), 0.0) AS weekly_classes,
       coalesce(sum(weekly_classes) FILTER (WHERE n_teachers = 0), 0.0) AS unassigned_classes
FROM counted GROUP BY course"""


def teacher_course_counts_sql(year=None, term=None, include_partial=False) -> str:
    pairs = "\n  UNION ".join(
        f"SELECT rid, course, {s} AS teacher FROM r WHERE {s} IS NOT NULL" for s in SLOT_COLUMNS
    )
    return f"""WITH {_period_rows_sql(year, term, include_partial)},
r AS (SELECT row_number() OVER () AS rid, * FROM counted WHERE n_teachers > 0),
p AS (
  {pairs}
)
SELECT teacher, count(*) AS registers, count(DISTINCT course) AS courses FROM p GROUP BY teacher"""


def frequent_slot_names_sql(support: float = 0.01) -> str:
    cells = "\n  UNION ALL ".join(
        f"SELECT {s} AS teacher FROM kept WHERE {s} IS NOT NULL" for s in SLOT_COLUMNS
    )
    return f"""WITH {sp.cleaned_registers_cte(True)},
c AS (
  {cells}
),
n AS (SELECT teacher, count(*) AS cells_estimate FROM c GROUP BY teacher)
SELECT teacher, cells_estimate FROM n
WHERE cells_estimate >= {float(support)!r} * (SELECT sum(cells_estimate) FROM n)"""


FLAG_VALUE_PROFILE_SQL = flag_value_profile_sql()
REGISTER_QUALITY_REPORT_SQL = register_quality_report_sql()
REPEATED_SLOT_REGISTERS_SQL = repeated_slot_registers_sql()
UNSTAFFED_REGISTERS_SQL = unstaffed_registers_sql()
STAFFING_PROFILE_SQL = staffing_profile_sql()
COURSE_LOAD_TOTALS_SQL = course_load_totals_sql()
TEACHER_COURSE_COUNTS_SQL = teacher_course_counts_sql()
FREQUENT_SLOT_NAMES_SQL = frequent_slot_names_sql()


def modality_variants_sql() -> str:
    return f"""SELECT modality, count(*) AS rows,
       coalesce(sum(CASE WHEN isnan(weekly_classes) THEN NULL ELSE weekly_classes END), 0.0)
         AS weekly_classes,
       coalesce(modality = {sp.YEAR_LONG}, false) AS is_year_long,
       coalesce({sp.fold('modality')} = '{FOLDED_YEAR_LONG}', false) AS looks_year_long
FROM class_registers GROUP BY modality"""


def name_variant_groups_sql() -> str:
    cells = "\n  UNION ALL ".join(
        f"SELECT {s} AS teacher FROM kept WHERE {s} IS NOT NULL" for s in SLOT_COLUMNS
    )
    return f"""WITH {sp.cleaned_registers_cte(True)},
c AS (
  {cells}
),
cs AS (SELECT teacher, count(*) AS slot_cells FROM c GROUP BY teacher),
rs AS (
  SELECT teacher, count(*) AS roster_rows
  FROM (SELECT {sp.blank('teacher')} AS teacher FROM staff_roster)
  WHERE teacher IS NOT NULL GROUP BY teacher
),
t AS (
  SELECT coalesce(cs.teacher, rs.teacher) AS teacher, coalesce(slot_cells, 0) AS slot_cells,
         coalesce(roster_rows, 0) AS roster_rows
  FROM cs FULL JOIN rs ON cs.teacher = rs.teacher
)
SELECT {sp.fold('teacher')} AS name_key, count(*) AS variants, min(teacher) AS first_variant,
       sum(slot_cells) AS slot_cells, sum(roster_rows) AS roster_rows
FROM t GROUP BY 1 HAVING count(*) >= 2"""


MODALITY_VARIANTS_SQL = modality_variants_sql()
NAME_VARIANT_GROUPS_SQL = name_variant_groups_sql()
