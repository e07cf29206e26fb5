"""The workload report: weekly classes carried by each teacher in one period.

This is the flagship report. For an academic period it keeps the register
rows that count in it (the term's rows plus the year-long courses of the
year), drops partial-progression rows unless asked to keep them, splits each
row's weekly classes evenly among its filled teacher slots, sums the shares
per exact name and looks up each name's first staff row for its campus,
sector and posting.

The same module holds the period choices a user starts from (year and term
options, default period) and the intermediate reports of the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.functions.formatting import period_label
from teachload.operators.allocation import (
    exclude_flagged,
    period_assignments,
    period_totals,
    prepare_registers,
    select_period,
    staffed_shares,
)
from teachload.operators.roster import enrich_with_roster
from teachload.plans import sqlparts as sp

WORKLOAD_COLUMNS = ("teacher", "campus", "sector", "posting", "weekly_load")


# ---------------------------------------------------------------- period choices


def year_options(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Distinct non-null academic years after the flag filter, latest first."""
    return (
        registers.transform(exclude_flagged, include_partial)
        .select("academic_year")
        .where(F.col("academic_year").isNotNull())
        .distinct()
        .orderBy(F.desc("academic_year"))
    )


def term_options(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Distinct non-null terms over all years after the flag filter, largest first."""
    return (
        registers.transform(exclude_flagged, include_partial)
        .select("term")
        .where(F.col("term").isNotNull())
        .distinct()
        .orderBy(F.desc("term"))
    )


def default_period(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """One row: the latest year and the largest term, chosen independently.

    The pair need not occur together. Both are null when no value exists.
    """
    return (
        registers.transform(exclude_flagged, include_partial)
        .agg(F.max("academic_year").alias("academic_year"), F.max("term").alias("term"))
        .withColumn("period_label", period_label("academic_year", "term"))
    )


def resolve_period(
    registers: DataFrame,
    year: int | None = None,
    term: int | None = None,
    include_partial: bool = False,
) -> tuple[int | None, int | None]:
    """Fills an unset year or term with the default period.

    The one-row aggregate is the only value brought to the driver; the
    period then enters every plan as a literal, so it reaches the Parquet
    scan as a pushed filter (and prunes partitions of a table partitioned by
    academic_year).
    """
    if year is not None and term is not None:
        return year, term
    row = default_period(registers, include_partial).first()
    return (row["academic_year"] if year is None else year, row["term"] if term is None else term)


# ---------------------------------------------------------------- pipeline steps


def register_shares(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """One row per staffed register row of the period: teacher count and share."""
    return (
        registers.transform(select_period, year, term)
        .transform(exclude_flagged, include_partial)
        .transform(prepare_registers)
        .transform(staffed_shares)
        .select("file_id", "row_no", "n_teachers", "share")
    )


def teacher_assignments(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """One row per filled slot of the period: slot name, exact teacher text, share."""
    return period_assignments(
        registers, year, term, include_partial, ids=("file_id", "row_no", "share")
    ).select("file_id", "row_no", "slot", "teacher", "share")


def total_load(
    registers: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Each teacher's summed shares in the period, before any roster lookup."""
    return period_totals(registers, year, term, include_partial).select("teacher", "weekly_load")


# ---------------------------------------------------------------- the report


def period_workload(
    registers: DataFrame,
    roster: DataFrame,
    year: int,
    term: int,
    include_partial: bool = False,
) -> DataFrame:
    """Unsorted workload with the exact ``load_units`` kept for later sums."""
    totals = period_totals(registers, year, term, include_partial)
    return enrich_with_roster(totals, roster).select(*WORKLOAD_COLUMNS, "load_units")


def workload_report(
    registers: DataFrame,
    roster: DataFrame,
    year: int,
    term: int,
    include_partial: bool = False,
) -> DataFrame:
    """Teacher, campus, sector, posting and weekly load, ordered by teacher.

    The order is by code point (``Zé`` before ``bia`` before ``Élio``), which
    is Spark's default string order.
    """
    return (
        period_workload(registers, roster, year, term, include_partial)
        .select(*WORKLOAD_COLUMNS)
        .orderBy("teacher")
    )


# ---------------------------------------------------------------- SQL of the results


def workload_report_sql(
    year: int | None = None, term: int | None = None, include_partial: bool = False
) -> str:
    return f"""WITH {sp.workload_ctes(year, term, include_partial)}
SELECT teacher, campus, sector, posting, weekly_load FROM workload ORDER BY teacher"""


def total_load_sql(
    year: int | None = None, term: int | None = None, include_partial: bool = False
) -> str:
    return f"""WITH {sp.cleaned_registers_cte(include_partial)},
{sp.period_params_cte(year, term)},
{sp.period_rows_cte()},
{sp.shares_cte()},
{sp.assignments_cte()},
{sp.totals_cte()}
SELECT teacher, weekly_load FROM totals"""


def register_shares_sql(
    year: int | None = None, term: int | None = None, include_partial: bool = False
) -> str:
    return f"""WITH {sp.cleaned_registers_cte(include_partial)},
{sp.period_params_cte(year, term)},
{sp.period_rows_cte()},
{sp.shares_cte()}
SELECT file_id, row_no, n_teachers, share FROM shares"""


def teacher_assignments_sql(
    year: int | None = None, term: int | None = None, include_partial: bool = False
) -> str:
    return f"""WITH {sp.cleaned_registers_cte(include_partial)},
{sp.period_params_cte(year, term)},
{sp.period_rows_cte()},
{sp.shares_cte()},
{sp.assignments_cte()}
SELECT file_id, row_no, slot, teacher, share FROM assignments"""


def _raw_kept_sql(include_partial: bool) -> str:
    where = "" if include_partial else f"WHERE NOT {sp.flagged()}"
    return f"kept AS (SELECT * FROM class_registers {where})"


def exclude_flagged_sql(include_partial: bool = False) -> str:
    return f"WITH {_raw_kept_sql(include_partial)} SELECT * FROM kept"


def select_period_sql(year: int | None = None, term: int | None = None) -> str:
    # The rows are unchanged; the default period is taken after the flag filter.
    return f"""WITH {_raw_kept_sql(False)}, {sp.period_params_cte(year, term)}
SELECT r.* FROM class_registers r, params p
WHERE r.academic_year = p.y AND (r.term = p.t OR r.modality = {sp.YEAR_LONG})"""


def year_options_sql(include_partial: bool = False) -> str:
    return f"""WITH {_raw_kept_sql(include_partial)}
SELECT DISTINCT academic_year FROM kept WHERE academic_year IS NOT NULL
ORDER BY academic_year DESC"""


def term_options_sql(include_partial: bool = False) -> str:
    return f"""WITH {_raw_kept_sql(include_partial)}
SELECT DISTINCT term FROM kept WHERE term IS NOT NULL ORDER BY term DESC"""


def default_period_sql(include_partial: bool = False) -> str:
    return f"""WITH {_raw_kept_sql(include_partial)}
SELECT max(academic_year) AS academic_year, max(term) AS term,
       CAST(max(academic_year) AS VARCHAR) || '.' || CAST(max(term) AS VARCHAR) AS period_label
FROM kept"""


WORKLOAD_REPORT_SQL = workload_report_sql()
TOTAL_LOAD_SQL = total_load_sql()
REGISTER_SHARES_SQL = register_shares_sql()
TEACHER_ASSIGNMENTS_SQL = teacher_assignments_sql()
EXCLUDE_FLAGGED_SQL = exclude_flagged_sql()
SELECT_PERIOD_SQL = select_period_sql()
YEAR_OPTIONS_SQL = year_options_sql()
TERM_OPTIONS_SQL = term_options_sql()
DEFAULT_PERIOD_SQL = default_period_sql()
