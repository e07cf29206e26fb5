"""Reports over every academic period at once, and comparisons between periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions.formatting import period_label
from teachload.operators.allocation import (
    exclude_flagged,
    prepare_registers,
    staffed_shares,
    unpivot_assignees,
)
from teachload.operators.periods import (
    PERIOD_KEYS,
    all_period_slots,
    all_period_totals,
    kept_registers,
    small_period_table,
    year_long_flag,
)
from teachload.operators.allocation import in_period
from teachload.operators.roster import clean_roster_names, enrich_with_roster
from teachload.plans import sqlparts as sp
from teachload.schema import DEFAULT_COURSE_SIZES, UNITS_PER_CLASS

U = float(UNITS_PER_CLASS)

ALL_PERIOD_COLUMNS = (
    "academic_year",
    "term",
    "teacher",
    "campus",
    "sector",
    "posting",
    "weekly_load",
)


def workload_all_periods(
    registers: DataFrame, roster: DataFrame, include_partial: bool = False
) -> DataFrame:
    """The workload report of every period, tagged with year and term (unsorted).

    ``load_units`` is kept for exact sums downstream.
    """
    totals = all_period_totals(registers, include_partial)
    return enrich_with_roster(totals, roster).select(*ALL_PERIOD_COLUMNS, "load_units")


def period_overview(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Head count, total, mean and bounds of load per period, ignoring facets.

    A period whose rows carry no teacher still gives a row, with a zero head
    count and total and null mean and bounds.
    """
    periods = small_period_table(kept_registers(registers, include_partial))
    totals = all_period_totals(registers, include_partial, periods)
    stats = totals.groupBy(*PERIOD_KEYS).agg(
        F.count(F.lit(1)).alias("teacher_count"),
        F.sum("load_units").alias("_u"),
        F.min("weekly_load").alias("min_load"),
        F.max("weekly_load").alias("max_load"),
    )
    n = F.coalesce(F.col("teacher_count"), F.lit(0).cast("long"))
    return periods.join(stats, list(PERIOD_KEYS), "left").select(
        *PERIOD_KEYS,
        n.alias("teacher_count"),
        (F.coalesce(F.col("_u"), F.lit(0.0)) / F.lit(U)).alias("total_load"),
        F.when(n > 0, F.col("_u") / (F.lit(U) * n)).alias("mean_load"),
        "min_load",
        "max_load",
        (F.col("min_load") == F.col("max_load")).alias("is_uniform"),
    )


def campus_capacity_all_periods(workload_all: DataFrame) -> DataFrame:
    """Head count, mean load, gaps and course equivalents per (period, campus)."""
    u, t = F.col("_u"), F.col("teachers")
    return (
        workload_all.groupBy(*PERIOD_KEYS, "campus")
        .agg(F.count(F.lit(1)).alias("teachers"), F.sum("load_units").alias("_u"))
        .select(
            *PERIOD_KEYS,
            "campus",
            "teachers",
            (u / (F.lit(U) * t)).alias("mean_load"),
            ((u - F.lit(12 * U) * t) / F.lit(U)).alias("gap_12_total"),
            ((u - F.lit(20 * U) * t) / F.lit(U)).alias("gap_20_total"),
            *[
                ((F.lit(12 * U) * t - u) / F.lit(U * c)).alias(f"courses_{int(c)}")
                for c in DEFAULT_COURSE_SIZES
            ],
        )
    )


def overload_history(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Per teacher: periods with a load, over 20, under 12, the maximum and the mean."""
    totals = all_period_totals(registers, include_partial)
    return (
        totals.groupBy("teacher")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.count_if(F.col("weekly_load") > 20).alias("periods_over_20"),
            F.count_if(F.col("weekly_load") < 12).alias("periods_under_12"),
            F.max("weekly_load").alias("max_load"),
            F.sum("load_units").alias("_u"),
        )
        .select(
            "teacher",
            "periods",
            "periods_over_20",
            "periods_under_12",
            "max_load",
            (F.col("_u") / (F.lit(U) * F.col("periods"))).alias("mean_load"),
        )
    )


def roster_coverage(
    registers: DataFrame, roster: DataFrame, include_partial: bool = False
) -> DataFrame:
    """Per period: teachers, how many match a staff row exactly, and their load."""
    totals = all_period_totals(registers, include_partial)
    names = clean_roster_names(roster).select("teacher").distinct().withColumn("_m", F.lit(True))
    matched = F.coalesce(F.col("_m"), F.lit(False))
    return (
        totals.join(names, "teacher", "left")
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.count(F.lit(1)).alias("teachers"),
            F.count_if(matched).alias("matched"),
            F.sum("load_units").alias("_u"),
            F.coalesce(F.sum(F.when(~matched, F.col("load_units"))), F.lit(0.0)).alias("_uu"),
        )
        .select(
            *PERIOD_KEYS,
            "teachers",
            "matched",
            (F.col("teachers") - F.col("matched")).alias("unmatched"),
            (F.col("_u") / F.lit(U)).alias("total_load"),
            (F.col("_uu") / F.lit(U)).alias("unmatched_load"),
        )
    )


def distinct_teachers_approx(
    registers: DataFrame, include_partial: bool = False, lg_config_k: int = 16
) -> DataFrame:
    """Approximate distinct slot names per period, from mergeable HLL sketches.

    Each task folds its names into one compact sketch per period before the
    shuffle, so no name list is ever exchanged, and the sketches could be
    stored and merged later. With 2^16 buckets the relative standard error
    is about 0.4% (a 2% bound is five standard errors away), and a sketch
    stays exact until it fills, which at these counts it does not.
    """
    periods = small_period_table(kept_registers(registers, include_partial))
    slots = all_period_slots(registers, include_partial, periods)
    sketch = F.hll_sketch_agg("teacher", lg_config_k)
    estimates = slots.groupBy(*PERIOD_KEYS).agg(
        F.hll_sketch_estimate(sketch).alias("teachers_estimate")
    )
    return periods.join(estimates, list(PERIOD_KEYS), "left").select(
        *PERIOD_KEYS,
        F.coalesce("teachers_estimate", F.lit(0).cast("long")).alias("teachers_estimate"),
    )


def period_catalog(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Every period with its label, its term rows and its year's year-long rows.

    One aggregate per (year, term), null term included, counts rows and
    year-long rows; the year's year-long total is then a window sum over
    that small result (years x terms rows), so the registers are read once.
    """
    per_term = (
        registers.transform(exclude_flagged, include_partial)
        .where(F.col("academic_year").isNotNull())
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.count(F.lit(1)).alias("term_rows"),
            F.count_if(year_long_flag()).alias("_year_long"),
        )
    )
    year_long = F.sum("_year_long").over(Window.partitionBy("academic_year"))
    return (
        per_term.withColumn("year_long_rows", year_long.cast("long"))
        .where(F.col("term").isNotNull())
        .select(
            *PERIOD_KEYS,
            period_label("academic_year", "term").alias("period_label"),
            "term_rows",
            "year_long_rows",
        )
    )


def load_change_between_periods(
    registers: DataFrame,
    period_from: tuple[int, int],
    period_to: tuple[int, int],
    include_partial: bool = False,
) -> DataFrame:
    """Each teacher's load in two periods: who gained, lost, arrived or left.

    Both periods come from one scan and one aggregate: each slot row carries
    its units into the ``from`` sum, the ``to`` sum or both.
    """
    (y1, t1), (y2, t2) = period_from, period_to
    in1 = F.coalesce(in_period(y1, t1), F.lit(False))
    in2 = F.coalesce(in_period(y2, t2), F.lit(False))
    rows = (
        registers.where(in_period(y1, t1) | in_period(y2, t2))
        .transform(exclude_flagged, include_partial)
        .transform(prepare_registers)
        .withColumns({"_in1": in1, "_in2": in2})
        .transform(staffed_shares)
        .transform(unpivot_assignees, ("_in1", "_in2", "units"))
    )
    agg = rows.groupBy("teacher").agg(
        F.count_if("_in1").alias("_n1"),
        F.count_if("_in2").alias("_n2"),
        F.coalesce(F.sum(F.when(F.col("_in1"), F.col("units"))), F.lit(0.0)).alias("_u1"),
        F.coalesce(F.sum(F.when(F.col("_in2"), F.col("units"))), F.lit(0.0)).alias("_u2"),
    )
    load_from = F.when(F.col("_n1") > 0, F.col("_u1") / F.lit(U))
    load_to = F.when(F.col("_n2") > 0, F.col("_u2") / F.lit(U))
    return agg.select(
        "teacher",
        load_from.alias("load_from"),
        load_to.alias("load_to"),
        (F.coalesce(load_to, F.lit(0.0)) - F.coalesce(load_from, F.lit(0.0))).alias("delta"),
        F.when((F.col("_n1") > 0) & (F.col("_n2") > 0), F.lit("both"))
        .when(F.col("_n2") > 0, F.lit("new"))
        .otherwise(F.lit("gone"))
        .alias("status"),
    )


def load_change_all_periods(registers: DataFrame, include_partial: bool = False) -> DataFrame:
    """Each teacher's load change from every period to the next one, in one pass.

    Periods are ordered by (year, term); each consecutive pair is compared
    like ``load_change_between_periods``. Every per-period total is tagged,
    through the small table of pairs, as the ``from`` side of the
    pair starting at its period and the ``to`` side of the pair ending there,
    and one aggregate per (pair, teacher) gives both loads.
    """
    periods = small_period_table(kept_registers(registers, include_partial))
    order = Window.orderBy("academic_year", "term")
    pairs = periods.select(
        F.col("academic_year").alias("from_year"),
        F.col("term").alias("from_term"),
        F.lead("academic_year").over(order).alias("to_year"),
        F.lead("term").over(order).alias("to_term"),
    ).where(F.col("to_year").isNotNull())
    pair = ["from_year", "from_term", "to_year", "to_term"]
    sides = pairs.select(
        *pair,
        F.inline(
            F.array(
                F.struct(F.col("from_year").alias("academic_year"), F.col("from_term").alias("term"), F.lit(True).alias("is_from")),
                F.struct(F.col("to_year").alias("academic_year"), F.col("to_term").alias("term"), F.lit(False).alias("is_from")),
            )
        ),
    )
    totals = all_period_totals(registers, include_partial, periods)
    tagged = totals.join(sides, list(PERIOD_KEYS))
    agg = tagged.groupBy(*pair, "teacher").agg(
        F.count_if("is_from").alias("_n1"),
        F.count_if(~F.col("is_from")).alias("_n2"),
        F.sum(F.when(F.col("is_from"), F.col("load_units"))).alias("_u1"),
        F.sum(F.when(~F.col("is_from"), F.col("load_units"))).alias("_u2"),
    )
    load_from = F.when(F.col("_n1") > 0, F.col("_u1") / F.lit(U))
    load_to = F.when(F.col("_n2") > 0, F.col("_u2") / F.lit(U))
    return agg.select(
        *pair,
        "teacher",
        load_from.alias("load_from"),
        load_to.alias("load_to"),
        (F.coalesce(load_to, F.lit(0.0)) - F.coalesce(load_from, F.lit(0.0))).alias("delta"),
        F.when((F.col("_n1") > 0) & (F.col("_n2") > 0), F.lit("both"))
        .when(F.col("_n2") > 0, F.lit("new"))
        .otherwise(F.lit("gone"))
        .alias("status"),
    )


# ---------------------------------------------------------------- SQL of the results


def all_period_ctes(include_partial: bool = False) -> str:
    return ",\n".join(
        [
            sp.cleaned_registers_cte(include_partial),
            """periods AS (
  SELECT DISTINCT academic_year, term FROM kept
  WHERE academic_year IS NOT NULL AND term IS NOT NULL
)""",
            f"""kept_yl AS (
  SELECT *, coalesce(modality = {sp.YEAR_LONG}, false) AS yl FROM kept
  WHERE academic_year IS NOT NULL
)""",
            sp.shares_cte("kept_yl"),
            sp.assignments_cte("shares", "academic_year, term, yl"),
            """expanded AS (
  SELECT p.academic_year, p.term, a.teacher, a.units FROM assignments a
  JOIN periods p ON a.academic_year = p.academic_year AND (a.yl OR a.term = p.term)
)""",
            f"""totals AS (
  SELECT academic_year, term, teacher, coalesce(sum(units), 0) AS load_units,
         coalesce(sum(units), 0) / {sp.UNITS} AS weekly_load
  FROM expanded GROUP BY academic_year, term, teacher
)""",
        ]
    )


def workload_all_periods_sql(include_partial: bool = False) -> str:
    return f"""WITH {all_period_ctes(include_partial)},
{sp.first_roster_cte()}
SELECT t.academic_year, t.term, t.teacher, f.campus, f.sector, f.posting, t.weekly_load
FROM totals t LEFT JOIN first_roster f ON t.teacher = f.teacher"""


def period_overview_sql(include_partial: bool = False) -> str:
    U_ = sp.UNITS
    return f"""WITH {all_period_ctes(include_partial)},
stats AS (
  SELECT academic_year, term, count(*) AS n, sum(load_units) AS u,
         min(weekly_load) AS min_load, max(weekly_load) AS max_load
  FROM totals GROUP BY academic_year, term
)
SELECT p.academic_year, p.term, coalesce(s.n, 0) AS teacher_count,
       coalesce(s.u, 0.0) / {U_} AS total_load,
       CASE WHEN coalesce(s.n, 0) > 0 THEN s.u / ({U_} * s.n) END AS mean_load,
       s.min_load, s.max_load, s.min_load = s.max_load AS is_uniform
FROM periods p LEFT JOIN stats s USING (academic_year, term)"""


def campus_capacity_all_periods_sql() -> str:
    U_ = sp.UNITS
    return f"""WITH {all_period_ctes(False)},
{sp.first_roster_cte()},
w AS (SELECT t.*, f.campus FROM totals t LEFT JOIN first_roster f ON t.teacher = f.teacher),
g AS (SELECT academic_year, term, campus, count(*) AS n, sum(load_units) AS u
      FROM w GROUP BY academic_year, term, campus)
SELECT academic_year, term, campus, n AS teachers, u / ({U_} * n) AS mean_load,
       (u - 12 * {U_} * n) / {U_} AS gap_12_total, (u - 20 * {U_} * n) / {U_} AS gap_20_total,
       (12 * {U_} * n - u) / ({U_} * 2) AS courses_2,
       (12 * {U_} * n - u) / ({U_} * 4) AS courses_4,
       (12 * {U_} * n - u) / ({U_} * 6) AS courses_6
FROM g"""


def overload_history_sql() -> str:
    return f"""WITH {all_period_ctes(False)}
SELECT teacher, count(*) AS periods,
       count(*) FILTER (WHERE weekly_load > 20) AS periods_over_20,
       count(*) FILTER (WHERE weekly_load < 12) AS periods_under_12,
       max(weekly_load) AS max_load, sum(load_units) / ({sp.UNITS} * count(*)) AS mean_load
FROM totals GROUP BY teacher"""


def roster_coverage_sql() -> str:
    U_ = sp.UNITS
    return f"""WITH {all_period_ctes(False)},
names AS (
  SELECT DISTINCT teacher FROM (SELECT {sp.blank('teacher')} AS teacher FROM staff_roster)
  WHERE teacher IS NOT NULL
),
m AS (SELECT t.*, n.teacher IS NOT NULL AS matched FROM totals t LEFT JOIN names n ON t.teacher = n.teacher)
SELECT academic_year, term, count(*) AS teachers, count(*) FILTER (WHERE matched) AS matched,
       count(*) - count(*) FILTER (WHERE matched) AS unmatched,
       sum(load_units) / {U_} AS total_load,
       coalesce(sum(load_units) FILTER (WHERE NOT matched), 0.0) / {U_} AS unmatched_load
FROM m GROUP BY academic_year, term"""


def period_catalog_sql(include_partial: bool = False) -> str:
    where = "" if include_partial else f"WHERE NOT {sp.flagged()}"
    return f"""WITH kept AS (SELECT * FROM class_registers {where}),
t AS (SELECT academic_year, term, count(*) AS term_rows FROM kept
      WHERE academic_year IS NOT NULL AND term IS NOT NULL GROUP BY academic_year, term),
y AS (SELECT academic_year, count(*) AS year_long_rows FROM kept
      WHERE academic_year IS NOT NULL AND modality = {sp.YEAR_LONG} GROUP BY academic_year)
SELECT t.academic_year, t.term,
       CAST(t.academic_year AS VARCHAR) || '.' || CAST(t.term AS VARCHAR) AS period_label,
       t.term_rows, coalesce(y.year_long_rows, 0) AS year_long_rows
FROM t LEFT JOIN y USING (academic_year)"""


def load_change_between_periods_sql(
    period_from: tuple[int, int] | None = None,
    period_to: tuple[int, int] | None = None,
    include_partial: bool = False,
) -> str:
    """Default periods: the default period and the same term a year earlier."""
    if period_to is None:
        to_y, to_t = "max(academic_year)", "max(term)"
    else:
        to_y, to_t = str(int(period_to[0])), str(int(period_to[1]))
    from_y = "p.y2 - 1" if period_from is None else str(int(period_from[0]))
    from_t = "p.t2" if period_from is None else str(int(period_from[1]))
    U_ = sp.UNITS
    yl = sp.YEAR_LONG
    return f"""WITH {sp.cleaned_registers_cte(include_partial)},
params0 AS (SELECT {to_y} AS y2, {to_t} AS t2{" FROM kept" if period_to is None else ""}),
params AS (SELECT {from_y} AS y1, {from_t} AS t1, p.y2, p.t2 FROM params0 p),
tagged AS (
  SELECT k.*, coalesce(k.academic_year = p.y1 AND (k.term = p.t1 OR k.modality = {yl}), false) AS in1,
         coalesce(k.academic_year = p.y2 AND (k.term = p.t2 OR k.modality = {yl}), false) AS in2
  FROM kept k, params p
),
period_rows AS (SELECT * FROM tagged WHERE in1 OR in2),
{sp.shares_cte()},
{sp.assignments_cte("shares", "in1, in2")},
agg AS (
  SELECT teacher, count(*) FILTER (WHERE in1) AS n1, count(*) FILTER (WHERE in2) AS n2,
         coalesce(sum(units) FILTER (WHERE in1), 0.0) AS u1,
         coalesce(sum(units) FILTER (WHERE in2), 0.0) AS u2
  FROM assignments GROUP BY teacher
)
SELECT teacher, CASE WHEN n1 > 0 THEN u1 / {U_} END AS load_from,
       CASE WHEN n2 > 0 THEN u2 / {U_} END AS load_to,
       coalesce(CASE WHEN n2 > 0 THEN u2 / {U_} END, 0.0)
         - coalesce(CASE WHEN n1 > 0 THEN u1 / {U_} END, 0.0) AS delta,
       CASE WHEN n1 > 0 AND n2 > 0 THEN 'both' WHEN n2 > 0 THEN 'new' ELSE 'gone' END AS status
FROM agg"""


WORKLOAD_ALL_PERIODS_SQL = workload_all_periods_sql()
PERIOD_OVERVIEW_SQL = period_overview_sql()
CAMPUS_CAPACITY_ALL_PERIODS_SQL = campus_capacity_all_periods_sql()
OVERLOAD_HISTORY_SQL = overload_history_sql()
ROSTER_COVERAGE_SQL = roster_coverage_sql()
PERIOD_CATALOG_SQL = period_catalog_sql()
def load_change_all_periods_sql(include_partial: bool = False) -> str:
    U_ = sp.UNITS
    return f"""WITH {all_period_ctes(include_partial)},
pairs AS (
  SELECT * FROM (
    SELECT academic_year AS from_year, term AS from_term,
           lead(academic_year) OVER (ORDER BY academic_year, term) AS to_year,
           lead(term) OVER (ORDER BY academic_year, term) AS to_term
    FROM periods)
  WHERE to_year IS NOT NULL
),
tagged AS (
  SELECT p.*, t.teacher, t.load_units, true AS is_from FROM pairs p
  JOIN totals t ON t.academic_year = p.from_year AND t.term = p.from_term
  UNION ALL
  SELECT p.*, t.teacher, t.load_units, false AS is_from FROM pairs p
  JOIN totals t ON t.academic_year = p.to_year AND t.term = p.to_term
),
agg AS (
  SELECT from_year, from_term, to_year, to_term, teacher,
         count(*) FILTER (WHERE is_from) AS n1, count(*) FILTER (WHERE NOT is_from) AS n2,
         sum(load_units) FILTER (WHERE is_from) AS u1, sum(load_units) FILTER (WHERE NOT is_from) AS u2
  FROM tagged GROUP BY from_year, from_term, to_year, to_term, teacher
)
SELECT from_year, from_term, to_year, to_term, teacher,
       CASE WHEN n1 > 0 THEN u1 / {U_} END AS load_from,
       CASE WHEN n2 > 0 THEN u2 / {U_} END AS load_to,
       coalesce(CASE WHEN n2 > 0 THEN u2 / {U_} END, 0.0)
         - coalesce(CASE WHEN n1 > 0 THEN u1 / {U_} END, 0.0) AS delta,
       CASE WHEN n1 > 0 AND n2 > 0 THEN 'both' WHEN n2 > 0 THEN 'new' ELSE 'gone' END AS status
FROM agg"""


LOAD_CHANGE_BETWEEN_PERIODS_SQL = load_change_between_periods_sql()
LOAD_CHANGE_ALL_PERIODS_SQL = load_change_all_periods_sql()
