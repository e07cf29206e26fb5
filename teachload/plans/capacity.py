"""Spare-capacity reports over a period's workload.

A *selection* is the workload's teachers that pass the facet lists (campus,
sector, posting; an empty list means no filter) and the load range. The gap
of a teacher to a baseline is ``weekly_load - baseline``: negative means
spare capacity, and overload cancels idleness in totals (never clamped).

Whole-workload numbers (head count, mean, bounds, the percentage
denominator) ignore facets and range, as the overview shows them. Sums and
means are taken over the exact ``load_units`` of each teacher, so they do
not depend on the order in which Spark combines partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.functions.formatting import format_metric
from teachload.operators.facets import (
    filter_campus,
    filter_sector,
    options,
    select_teachers,
    selection_condition,
)
from teachload.plans import sqlparts as sp
from teachload.operators.allocation import period_totals
from teachload.operators.roster import enrich_with_roster
from teachload.plans.workload import WORKLOAD_COLUMNS
from teachload.schema import DEFAULT_BASELINES, DEFAULT_COURSE_SIZES, UNITS_PER_CLASS

U = float(UNITS_PER_CLASS)


def gap_name(baseline: float) -> str:
    b = float(baseline)
    return f"gap_{int(b)}" if b.is_integer() else f"gap_{str(b).replace('.', '_')}"


def add_capacity_gaps(df: DataFrame, baselines: Sequence[float] = DEFAULT_BASELINES) -> DataFrame:
    """One signed ``gap_<b>`` column per baseline: load minus baseline."""
    return df.withColumns(
        {gap_name(b): F.col("weekly_load") - F.lit(float(b)) for b in baselines}
    )


# ---------------------------------------------------------------- option lists


def campus_options(workload: DataFrame) -> DataFrame:
    return options(workload, "campus")


def sector_options(workload: DataFrame, campuses: Sequence[str] = ()) -> DataFrame:
    return options(filter_campus(workload, campuses), "sector")


def posting_options(
    workload: DataFrame, campuses: Sequence[str] = (), sectors: Sequence[str] = ()
) -> DataFrame:
    return options(filter_sector(filter_campus(workload, campuses), sectors), "posting")


# ---------------------------------------------------------------- listings


def capacity_report(
    workload: DataFrame,
    campuses: Sequence[str] = (),
    sectors: Sequence[str] = (),
    postings: Sequence[str] = (),
    load_range: tuple[float, float] | None = None,
) -> DataFrame:
    """The selected teachers with their gaps to 12 and 20, ordered by teacher.

    Without a range the default one, the workload's own bounds, keeps every
    teacher, so no bound needs computing.
    """
    return (
        select_teachers(workload, campuses, sectors, postings, load_range)
        .select(*WORKLOAD_COLUMNS)
        .transform(add_capacity_gaps)
        .orderBy("teacher")
    )


# ---------------------------------------------------------------- headline numbers


def _div(num, den):
    return F.when(den != 0, num / den)


def capacity_summary(
    workload: DataFrame,
    campuses: Sequence[str] = (),
    sectors: Sequence[str] = (),
    postings: Sequence[str] = (),
    load_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Every headline number in one row, from one aggregate over the workload.

    The selection is a boolean column, so whole-workload and selection
    numbers come from the same pass (conditional sums), and an empty
    workload still gives its row.
    """
    sel = selection_condition(campuses, sectors, postings, load_range)
    agg = workload.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("load_units").alias("u"),
        F.min("weekly_load").alias("min_load"),
        F.max("weekly_load").alias("max_load"),
        F.count_if(sel).alias("s"),
        F.coalesce(F.sum(F.when(sel, F.col("load_units"))), F.lit(0.0)).alias("su"),
    )
    n, u, s, su = F.col("n"), F.col("u"), F.col("s"), F.col("su")
    gap12 = (su - F.lit(12 * U) * s) / F.lit(U)
    gap20 = (su - F.lit(20 * U) * s) / F.lit(U)
    sel_mean = F.coalesce(_div(su, F.lit(U) * s), F.lit(0.0))
    return agg.select(
        n.alias("teacher_count"),
        _div(u, F.lit(U) * n).alias("mean_load"),
        "min_load",
        "max_load",
        (F.col("min_load") == F.col("max_load")).alias("is_uniform"),
        s.alias("selected"),
        F.coalesce(_div(F.lit(100.0) * s, n), F.lit(0.0)).alias("selected_pct"),
        sel_mean.alias("sel_mean_load"),
        (sel_mean - F.lit(12.0)).alias("mean_delta"),
        gap12.alias("gap_12_total"),
        F.coalesce(_div(su - F.lit(12 * U) * s, F.lit(U) * s), F.lit(0.0)).alias("gap_12_mean"),
        gap20.alias("gap_20_total"),
        F.coalesce(_div(su - F.lit(20 * U) * s, F.lit(U) * s), F.lit(0.0)).alias("gap_20_mean"),
        *[
            ((F.lit(12 * U) * s - su) / F.lit(U * c)).alias(f"courses_{int(c)}")
            for c in DEFAULT_COURSE_SIZES
        ],
    )


# Units of the displayed metrics.
METRIC_UNITS = {
    "mean_load": " aulas",
    "selected_pct": "%",
    "sel_mean_load": " aulas",
    "mean_delta": " aulas",
    "gap_12_total": " aulas",
    "gap_12_mean": " aulas",
    "gap_20_total": " aulas",
    "gap_20_mean": " aulas",
    "courses_2": " Disciplinas",
    "courses_4": " Disciplinas",
    "courses_6": " Disciplinas",
}


def capacity_summary_labels(summary: DataFrame) -> DataFrame:
    """One row per displayed metric: two decimals and its unit."""
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRIC_UNITS]
    unit = F.lit(None).cast("string")
    for metric, suffix in METRIC_UNITS.items():
        unit = F.when(F.col("metric") == metric, F.lit(suffix)).otherwise(unit)
    return (
        summary.select(F.inline(F.array(*pairs)))
        .withColumn("_unit", unit)
        .select(
            "metric",
            F.when(
                F.col("value").isNotNull(),
                F.concat(format_metric("value"), F.col("_unit")),
            ).alias("label"),
        )
    )


def capacity_scenarios(
    workload: DataFrame,
    campuses: Sequence[str] = (),
    sectors: Sequence[str] = (),
    postings: Sequence[str] = (),
    load_range: tuple[float, float] | None = None,
    baselines: Sequence[float] = DEFAULT_BASELINES,
    course_sizes: Sequence[float] = DEFAULT_COURSE_SIZES,
) -> DataFrame:
    """Spare capacity of the selection for every (baseline, course size) pair.

    The selection is reduced to one row (count and exact load sum) and the
    parameter grid is generated from it, so no join is involved.
    """
    if any(float(c) <= 0 for c in course_sizes):
        raise ValueError("course sizes must be positive")
    grid = [
        F.struct(F.lit(float(b)).alias("baseline"), F.lit(float(c)).alias("course_size"))
        for b in sorted({float(x) for x in baselines})
        for c in sorted({float(x) for x in course_sizes})
    ]
    sel = select_teachers(workload, campuses, sectors, postings, load_range)
    one = sel.agg(
        F.count(F.lit(1)).alias("selected"),
        F.coalesce(F.sum("load_units"), F.lit(0.0)).alias("su"),
    )
    s, su, b, c = F.col("selected"), F.col("su"), F.col("baseline"), F.col("course_size")
    gap_units = su - F.lit(U) * b * s
    return one.select("selected", "su", F.inline(F.array(*grid))).select(
        "baseline",
        "course_size",
        "selected",
        (gap_units / F.lit(U)).alias("gap_total"),
        F.coalesce(_div(gap_units, F.lit(U) * s), F.lit(0.0)).alias("gap_mean"),
        ((F.lit(0.0) - gap_units) / (F.lit(U) * c)).alias("courses"),
    )


# ---------------------------------------------------------------- breakdowns


def capacity_by_regime(
    registers: DataFrame,
    roster: DataFrame,
    year: int,
    term: int,
    include_partial: bool = False,
) -> DataFrame:
    """Load and gaps of the period's teachers per work regime.

    The regime comes from the teacher's first staff row, like the placement;
    teachers without a staff row or a regime form the null group. Regimes
    owe different loads, so this shows where one baseline misleads.
    """
    totals = period_totals(registers, year, term, include_partial)
    w = enrich_with_roster(totals, roster, ("regime",))
    t, u = F.col("teachers"), F.col("_u")
    return (
        w.groupBy("regime")
        .agg(*_load_metrics())
        .select(
            "regime",
            "teachers",
            (u / F.lit(U)).alias("total_load"),
            (u / (F.lit(U) * t)).alias("mean_load"),
            "below_12",
            "above_20",
            ((u - F.lit(12 * U) * t) / F.lit(U)).alias("gap_12_total"),
            ((u - F.lit(20 * U) * t) / F.lit(U)).alias("gap_20_total"),
        )
    )


def _load_metrics():
    return [
        F.count(F.lit(1)).alias("teachers"),
        F.coalesce(F.sum("load_units"), F.lit(0.0)).alias("_u"),
        F.count_if(F.col("weekly_load") < 12).alias("below_12"),
        F.count_if(F.col("weekly_load") > 20).alias("above_20"),
    ]


def capacity_rollup(workload: DataFrame) -> DataFrame:
    """Load and gaps by campus, sector and posting with subtotals and a grand total.

    One ``rollup`` gives all four levels in a single aggregate (partial sums
    before the shuffle). A rollup of no rows has no grand-total row, so one
    weightless guard row (no teacher, no load) joins the input: it makes the
    grand total exist for an empty workload and is counted nowhere; groups
    it alone would create below the grand total are dropped.
    """
    spark = workload.sparkSession
    rows = workload.select(
        "campus", "sector", "posting", "weekly_load", "load_units", F.lit(1).alias("_real")
    )
    guard = spark.range(1).select(
        F.lit(None).cast("string").alias("campus"),
        F.lit(None).cast("string").alias("sector"),
        F.lit(None).cast("string").alias("posting"),
        F.lit(None).cast("double").alias("weekly_load"),
        F.lit(None).cast("double").alias("load_units"),
        F.lit(0).alias("_real"),
    )
    level = (
        (1 - F.grouping("campus")) + (1 - F.grouping("sector")) + (1 - F.grouping("posting"))
    ).cast("int")
    groups = (
        rows.unionByName(guard)
        .rollup("campus", "sector", "posting")
        .agg(
            F.sum("_real").cast("long").alias("teachers"),
            F.coalesce(F.sum("load_units"), F.lit(0.0)).alias("_u"),
            F.count_if(F.col("weekly_load") < 12).alias("below_12"),
            F.count_if(F.col("weekly_load") > 20).alias("above_20"),
            level.alias("level"),
        )
        .where((F.col("level") == 0) | (F.col("teachers") > 0))
    )
    t, u = F.col("teachers"), F.col("_u")
    return groups.select(
        "level",
        "campus",
        "sector",
        "posting",
        "teachers",
        (u / F.lit(U)).alias("total_load"),
        "below_12",
        "above_20",
        ((u - F.lit(12 * U) * t) / F.lit(U)).alias("gap_12_total"),
        ((u - F.lit(20 * U) * t) / F.lit(U)).alias("gap_20_total"),
    )


def load_histogram(workload: DataFrame, width: float = 0.5) -> DataFrame:
    """Teachers and load per half-class bucket; negative loads in negative buckets."""
    bucket = (F.floor(F.col("weekly_load") / F.lit(width)) * F.lit(width)).cast(T.DoubleType())
    return (
        workload.groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("teachers"), F.sum("load_units").alias("_u"))
        .select("bucket_start", "teachers", (F.col("_u") / F.lit(U)).alias("total_load"))
    )


def top_loaded_teachers(workload: DataFrame, k: int = 10) -> DataFrame:
    """The k most loaded teachers per campus (ties by name), null campus a group.

    The ``row_number() <= k`` filter lets Spark keep only k rows per campus in
    each task before the shuffle (a partial group limit), so a campus holding
    a large part of all teachers never lands whole on one task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("campus").orderBy(F.desc("weekly_load"), F.asc("teacher"))
    return (
        workload.select("campus", "teacher", "weekly_load")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("campus", F.col("rank").cast("int").alias("rank"), "teacher", "weekly_load")
    )


def sector_posting_workload(workload: DataFrame, campuses: Sequence[str] = ()) -> DataFrame:
    """Teachers and load by (sector, posting) within the chosen campuses."""
    return (
        filter_campus(workload, campuses)
        .groupBy("sector", "posting")
        .agg(
            F.count(F.lit(1)).alias("teachers"),
            F.sum("load_units").alias("_u"),
            F.min("weekly_load").alias("min_load"),
            F.max("weekly_load").alias("max_load"),
        )
        .select(
            "sector",
            "posting",
            "teachers",
            (F.col("_u") / F.lit(U)).alias("total_load"),
            (F.col("_u") / (F.lit(U) * F.col("teachers"))).alias("mean_load"),
            "min_load",
            "max_load",
        )
    )


def load_quantiles_approx(
    workload: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate load quantiles per campus (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per campus in each task,
    so the cost does not grow with the largest campus.
    """
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx("weekly_load", F.array(*[F.lit(p) for p in probs]), accuracy)
    return (
        workload.groupBy("campus")
        .agg(q.alias("_q"))
        .select(
            "campus",
            F.inline(
                F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("load_q"))
            ),
        )
    )


# ---------------------------------------------------------------- SQL of the results


def _with_workload(year=None, term=None, include_partial=False) -> str:
    return f"WITH {sp.workload_ctes(year, term, include_partial)}"


def selection_sql(campuses=(), sectors=(), postings=(), load_range=None) -> str:
    parts = ["TRUE"]
    for col, vals in (("campus", campuses), ("sector", sectors), ("posting", postings)):
        if vals:
            parts.append(f"coalesce({col} IN ({sp.sql_text_list(vals)}), false)")
    if load_range is not None:
        lo, hi = load_range
        parts.append(f"weekly_load BETWEEN {float(lo)!r} AND {float(hi)!r}")
    return " AND ".join(parts)


def _options_sql(column: str, where: str, **period) -> str:
    return f"""{_with_workload(**period)}
SELECT DISTINCT CAST({column} AS VARCHAR) AS {column} FROM workload
WHERE {column} IS NOT NULL AND {where} ORDER BY {column}"""


def campus_options_sql(**period) -> str:
    return _options_sql("campus", "TRUE", **period)


def sector_options_sql(campuses=(), **period) -> str:
    return _options_sql("sector", selection_sql(campuses), **period)


def posting_options_sql(campuses=(), sectors=(), **period) -> str:
    return _options_sql("posting", selection_sql(campuses, sectors), **period)


def capacity_report_sql(campuses=(), sectors=(), postings=(), load_range=None, **period) -> str:
    return f"""{_with_workload(**period)}
SELECT teacher, campus, sector, posting, weekly_load,
       weekly_load - 12.0 AS gap_12, weekly_load - 20.0 AS gap_20
FROM workload WHERE {selection_sql(campuses, sectors, postings, load_range)}
ORDER BY teacher"""


def capacity_summary_sql(campuses=(), sectors=(), postings=(), load_range=None, **period) -> str:
    sel = selection_sql(campuses, sectors, postings, load_range)
    U_ = sp.UNITS
    return f"""{_with_workload(**period)},
agg AS (
  SELECT count(*) AS n, sum(load_units) AS u, min(weekly_load) AS min_load,
         max(weekly_load) AS max_load,
         count(*) FILTER (WHERE {sel}) AS s,
         coalesce(sum(load_units) FILTER (WHERE {sel}), 0.0) AS su
  FROM workload
)
SELECT n AS teacher_count,
       CASE WHEN n <> 0 THEN u / ({U_} * n) END AS mean_load,
       min_load, max_load, min_load = max_load AS is_uniform,
       s AS selected,
       coalesce(CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * s / n END, 0.0) AS selected_pct,
       coalesce(CASE WHEN s <> 0 THEN su / ({U_} * s) END, 0.0) AS sel_mean_load,
       coalesce(CASE WHEN s <> 0 THEN su / ({U_} * s) END, 0.0) - 12.0 AS mean_delta,
       (su - 12 * {U_} * s) / {U_} AS gap_12_total,
       coalesce(CASE WHEN s <> 0 THEN (su - 12 * {U_} * s) / ({U_} * s) END, 0.0) AS gap_12_mean,
       (su - 20 * {U_} * s) / {U_} AS gap_20_total,
       coalesce(CASE WHEN s <> 0 THEN (su - 20 * {U_} * s) / ({U_} * s) END, 0.0) AS gap_20_mean,
       (12 * {U_} * s - su) / ({U_} * 2) AS courses_2,
       (12 * {U_} * s - su) / ({U_} * 4) AS courses_4,
       (12 * {U_} * s - su) / ({U_} * 6) AS courses_6
FROM agg"""


def capacity_summary_labels_sql(**params) -> str:
    summary = capacity_summary_sql(**params)
    rows = "\n  UNION ALL ".join(
        f"SELECT '{m}' AS metric, {m} AS value, '{u}' AS unit FROM summary"
        for m, u in METRIC_UNITS.items()
    )
    return f"""WITH summary AS ({summary}),
metrics AS (
  {rows}
)
SELECT metric,
       CASE WHEN value IS NULL THEN NULL
            WHEN value = 0 THEN '0.00' || unit
            ELSE printf('%.2f', value) || unit END AS label
FROM metrics"""


def capacity_scenarios_sql(
    campuses=(),
    sectors=(),
    postings=(),
    load_range=None,
    baselines=DEFAULT_BASELINES,
    course_sizes=DEFAULT_COURSE_SIZES,
    **period,
) -> str:
    sel = selection_sql(campuses, sectors, postings, load_range)
    U_ = sp.UNITS
    bl = ", ".join(f"({float(b)!r})" for b in sorted({float(x) for x in baselines}))
    cl = ", ".join(f"({float(c)!r})" for c in sorted({float(x) for x in course_sizes}))
    return f"""{_with_workload(**period)},
one AS (SELECT count(*) AS s, coalesce(sum(load_units), 0.0) AS su FROM workload WHERE {sel}),
b(baseline) AS (VALUES {bl}),
c(course_size) AS (VALUES {cl})
SELECT baseline, course_size, s AS selected,
       (su - {U_} * baseline * s) / {U_} AS gap_total,
       coalesce(CASE WHEN s <> 0 THEN (su - {U_} * baseline * s) / ({U_} * s) END, 0.0) AS gap_mean,
       (0.0 - (su - {U_} * baseline * s)) / ({U_} * course_size) AS courses
FROM one, b, c"""


def capacity_rollup_sql(**period) -> str:
    U_ = sp.UNITS
    return f"""{_with_workload(**period)},
g AS (
  SELECT CAST(3 - grouping(campus) - grouping(sector) - grouping(posting) AS INTEGER) AS level,
         campus, sector, posting, count(*) AS teachers, coalesce(sum(load_units), 0.0) AS u,
         count(*) FILTER (WHERE weekly_load < 12) AS below_12,
         count(*) FILTER (WHERE weekly_load > 20) AS above_20
  FROM workload GROUP BY ROLLUP (campus, sector, posting)
),
t AS (
  SELECT 0 AS level, NULL::VARCHAR AS campus, NULL::VARCHAR AS sector, NULL::VARCHAR AS posting,
         count(*) AS teachers, coalesce(sum(load_units), 0.0) AS u,
         count(*) FILTER (WHERE weekly_load < 12) AS below_12,
         count(*) FILTER (WHERE weekly_load > 20) AS above_20
  FROM workload
),
a AS (SELECT * FROM g WHERE level > 0 UNION ALL SELECT * FROM t)
SELECT level, campus, sector, posting, teachers, u / {U_} AS total_load, below_12, above_20,
       (u - 12 * {U_} * teachers) / {U_} AS gap_12_total,
       (u - 20 * {U_} * teachers) / {U_} AS gap_20_total
FROM a"""


def load_histogram_sql(**period) -> str:
    return f"""{_with_workload(**period)}
SELECT CAST(floor(weekly_load / 0.5) * 0.5 AS DOUBLE) AS bucket_start, count(*) AS teachers,
       sum(load_units) / {sp.UNITS} AS total_load
FROM workload GROUP BY 1"""


def top_loaded_teachers_sql(k: int = 10, **period) -> str:
    return f"""{_with_workload(**period)}
SELECT campus, CAST(rank AS INTEGER) AS rank, teacher, weekly_load FROM (
  SELECT campus, teacher, weekly_load,
         row_number() OVER (PARTITION BY campus ORDER BY weekly_load DESC, teacher ASC) AS rank
  FROM workload)
WHERE rank <= {int(k)}"""


def sector_posting_workload_sql(campuses=(), **period) -> str:
    U_ = sp.UNITS
    return f"""{_with_workload(**period)}
SELECT sector, posting, count(*) AS teachers, sum(load_units) / {U_} AS total_load,
       sum(load_units) / ({U_} * count(*)) AS mean_load,
       min(weekly_load) AS min_load, max(weekly_load) AS max_load
FROM workload WHERE {selection_sql(campuses)} GROUP BY sector, posting"""


def capacity_by_regime_sql(year=None, term=None, include_partial=False) -> str:
    U_ = sp.UNITS
    ctes = ",\n".join(
        [
            sp.cleaned_registers_cte(include_partial),
            sp.period_params_cte(year, term),
            sp.period_rows_cte(),
            sp.shares_cte(),
            sp.assignments_cte(),
            sp.totals_cte(),
            sp.first_roster_cte("regime"),
        ]
    )
    return f"""WITH {ctes},
w AS (SELECT t.*, f.regime FROM totals t LEFT JOIN first_roster f ON t.teacher = f.teacher)
SELECT regime, count(*) AS teachers, sum(load_units) / {U_} AS total_load,
       sum(load_units) / ({U_} * count(*)) AS mean_load,
       count(*) FILTER (WHERE weekly_load < 12) AS below_12,
       count(*) FILTER (WHERE weekly_load > 20) AS above_20,
       (sum(load_units) - 12 * {U_} * count(*)) / {U_} AS gap_12_total,
       (sum(load_units) - 20 * {U_} * count(*)) / {U_} AS gap_20_total
FROM w GROUP BY regime"""


CAMPUS_OPTIONS_SQL = campus_options_sql()
SECTOR_OPTIONS_SQL = sector_options_sql()
POSTING_OPTIONS_SQL = posting_options_sql()
CAPACITY_REPORT_SQL = capacity_report_sql()
CAPACITY_SUMMARY_SQL = capacity_summary_sql()
CAPACITY_SUMMARY_LABELS_SQL = capacity_summary_labels_sql()
CAPACITY_SCENARIOS_SQL = capacity_scenarios_sql()
CAPACITY_ROLLUP_SQL = capacity_rollup_sql()
LOAD_HISTOGRAM_SQL = load_histogram_sql()
TOP_LOADED_TEACHERS_SQL = top_loaded_teachers_sql()
SECTOR_POSTING_WORKLOAD_SQL = sector_posting_workload_sql()
CAPACITY_BY_REGIME_SQL = capacity_by_regime_sql()
