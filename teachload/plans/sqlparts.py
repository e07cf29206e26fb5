"""Shared pieces of the SQL texts that state what the reports return.

Each report module keeps, beside its Spark code, a SQL text that computes the
same result over views named after the landed tables (``class_registers``,
``staff_roster``, ``workbook_files``), written for DuckDB. The texts are a
test of the Spark plans, not a second engine: nothing in the library runs
them. These helpers build the common-table expressions they share, with the
report parameters filled in; ``None`` for the period means the default
period (latest year, largest term, each after the flag filter).
"""

from __future__ import annotations

from teachload.functions.text import UNICODE_WHITESPACE
from teachload.schema import (
    NULL_TOKENS,
    PARTIAL_FLAG_TOKEN,
    SLOT_COLUMNS,
    UNITS_PER_CLASS,
    YEAR_LONG_MODALITY,
)

WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
UNITS = f"CAST({UNITS_PER_CLASS} AS DOUBLE)"
YEAR_LONG = "'" + YEAR_LONG_MODALITY + "'"


def sql_text_list(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def blank(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END"


def flagged(c: str = "partial_progression") -> str:
    return f"coalesce(upper(trim(CAST({c} AS VARCHAR), {WS})) = '{PARTIAL_FLAG_TOKEN}', false)"


def n_slots(prefix: str = "") -> str:
    return " + ".join(f"CAST({prefix}{s} IS NOT NULL AS INTEGER)" for s in SLOT_COLUMNS)


def cleaned_registers_cte(include_partial: bool = False) -> str:
    """``kept``: register rows with tokens and NaN made null, flagged rows dropped."""
    slots = ", ".join(f"{blank(s)} AS {s}" for s in SLOT_COLUMNS)
    where = "" if include_partial else f"WHERE NOT {flagged()}"
    return f"""kept AS (
  SELECT * REPLACE (
    CASE WHEN isnan(weekly_classes) THEN NULL ELSE weekly_classes END AS weekly_classes,
    {slots})
  FROM class_registers {where}
)"""


def period_params_cte(year: int | None = None, term: int | None = None) -> str:
    """``params(y, t)``: the chosen period, or the default one from ``kept``."""
    y = "max(academic_year)" if year is None else f"CAST({int(year)} AS INTEGER)"
    t = "max(term)" if term is None else f"CAST({int(term)} AS INTEGER)"
    source = " FROM kept" if year is None or term is None else ""
    return f"params AS (SELECT {y} AS y, {t} AS t{source})"


def period_rows_cte() -> str:
    """``period_rows``: kept rows counting in the chosen period."""
    return f"""period_rows AS (
  SELECT k.* FROM kept k, params p
  WHERE k.academic_year = p.y AND (k.term = p.t OR k.modality = {YEAR_LONG})
)"""


def shares_cte(source: str = "period_rows", name: str = "shares") -> str:
    """``shares``: staffed rows of ``source`` with n_teachers, share and units."""
    return f"""{name} AS (
  SELECT *, weekly_classes / n_teachers AS share,
         weekly_classes * ({UNITS} / n_teachers) AS units
  FROM (SELECT *, {n_slots()} AS n_teachers FROM {source})
  WHERE n_teachers > 0
)"""


def assignments_cte(source: str = "shares", extra: str = "") -> str:
    """``assignments``: one row per filled slot of ``source``."""
    cols = f"{extra}, " if extra else ""
    parts = [
        f"SELECT {cols}file_id, row_no, '{s}' AS slot, {s} AS teacher, share, units "
        f"FROM {source} WHERE {s} IS NOT NULL"
        for s in SLOT_COLUMNS
    ]
    body = "\n  UNION ALL ".join(parts)
    return f"assignments AS (\n  {body}\n)"


def totals_cte(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""totals AS (
  SELECT {k}teacher, coalesce(sum(units), 0) AS load_units,
         coalesce(sum(units), 0) / {UNITS} AS weekly_load
  FROM assignments GROUP BY {k}teacher
)"""


def first_roster_cte(attributes: str = "campus, sector, posting") -> str:
    """``first_roster``: the first staff row per exact name, nulls included."""
    return f"""first_roster AS (
  SELECT teacher, file_id, row_no, {attributes} FROM (
    SELECT *, row_number() OVER (PARTITION BY teacher ORDER BY file_id, row_no) AS rn
    FROM (SELECT * REPLACE ({blank('teacher')} AS teacher) FROM staff_roster)
    WHERE teacher IS NOT NULL)
  WHERE rn = 1
)"""


def workload_ctes(
    year: int | None = None, term: int | None = None, include_partial: bool = False
) -> str:
    """``workload``: teacher, campus, sector, posting, weekly_load, load_units."""
    return ",\n".join(
        [
            cleaned_registers_cte(include_partial),
            period_params_cte(year, term),
            period_rows_cte(),
            shares_cte(),
            assignments_cte(),
            totals_cte(),
            first_roster_cte(),
            """workload AS (
  SELECT t.teacher, f.campus, f.sector, f.posting, t.weekly_load, t.load_units
  FROM totals t LEFT JOIN first_roster f ON t.teacher = f.teacher
)""",
        ]
    )


def fold(c: str) -> str:
    """Loose name comparison: accents stripped, lower case, whitespace runs as one space.

    Matches the Spark fold on Latin text; compatibility forms (ligatures,
    full-width letters) are not decomposed here.
    """
    ws_class = "'[' || " + WS + " || ']+'"
    return f"trim(regexp_replace(lower(strip_accents({c})), {ws_class}, ' ', 'g'), ' ')"
