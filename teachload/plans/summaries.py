"""Small stored summaries of every period's workload that answer later questions.

Both kinds are written once and can be combined for any choice of periods, campuses,
sectors or postings, without reading the registers or the staff sheets again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.operators.periods import PERIOD_KEYS
from teachload.plans import sqlparts as sp
from teachload.plans.history import workload_all_periods_sql
from teachload.schema import PLACEMENT_COLUMNS

#: Size of the quantile sketches: ranks are off by about 0.2% of the loads at most.
SKETCH_K = 1600
QUANTILES = (0.25, 0.5, 0.75, 0.9)
#: By which of year and campus a group is formed, as ``grouping_id`` tells it.
LEVELS = ("year_campus", "year", "campus", "all")
#: Bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 8 * 4096


# ---------------------------------------------------------------- load distributions


def load_sketches(workload_all: DataFrame) -> DataFrame:
    """A quantile sketch and the number of the loads of each period and campus, null being one."""
    return workload_all.groupBy(*PERIOD_KEYS, "campus").agg(
        F.kll_sketch_agg_double("weekly_load", SKETCH_K).alias("sketch"), F.count("*").alias("loads")
    )


def load_distribution(sketches: DataFrame, probabilities: Sequence[float] = QUANTILES) -> DataFrame:
    """Load quantiles by year and campus, by either, and over all; from stored sketches only.

    Pass fewer rows of the store to ask about some periods or campuses. Merging keeps the
    error in its bound: a quantile's rank is within 1% of the group's loads of the one asked for.
    """
    merged = sketches.cube("academic_year", "campus").agg(
        F.grouping_id().alias("by"), F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("loads").alias("loads")
    )
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.col("by").cast("int") + 1)
    asked = [F.lit(float(p)) for p in probabilities]
    answers = [F.struct(p.alias("p"), F.kll_sketch_get_quantile_double("sketch", p).alias("load_q")) for p in asked]
    return (
        merged.where("loads > 0")
        .select(level.alias("level"), "academic_year", "campus", "loads", F.inline(F.array(*answers)))
        .select("level", "academic_year", "campus", "p", "loads", "load_q")
    )


# ---------------------------------------------------------------- facet counts


def facet_bitmaps(workload_all: DataFrame) -> DataFrame:
    """Which teachers hold each campus, sector and posting in each period, as bitmaps.

    Teachers are dealt into blocks by hash and numbered there; ``block`` and ``bucket`` say
    which teachers a bitmap is about. ``workload_all`` is read twice and should be stored.
    """
    teachers = workload_all.select("teacher").distinct()
    blocks = workload_all.agg(F.approx_count_distinct("teacher")).first()[0] // (BITMAP_BITS // 2) + 1
    teachers = teachers.withColumn("block", F.pmod(F.xxhash64("teacher"), F.lit(blocks)))
    number = F.row_number().over(Window.partitionBy("block").orderBy("teacher")).cast("long") - 1
    held = F.explode(F.create_map(*(x for c in PLACEMENT_COLUMNS for x in (F.lit(c), F.col(c)))))
    return (
        workload_all.select(*PERIOD_KEYS, "teacher", held.alias("facet", "value"))
        .where("value is not null")
        .join(teachers.withColumn("number", number), "teacher")
        .groupBy(*PERIOD_KEYS, "facet", "value", "block", F.floor(F.col("number") / BITMAP_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("number") % BITMAP_BITS).alias("teachers"))
    )


def facet_counts(
    bitmaps: DataFrame, campuses: Sequence[str] = (), sectors: Sequence[str] = (), postings: Sequence[str] = ()
) -> DataFrame:
    """How many teachers each value of each facet would leave, in every period.

    A value is counted with the lists chosen for the other two facets; an empty list
    chooses everybody. A value that leaves nobody keeps its row.
    """
    place = [*PERIOD_KEYS, "block", "bucket"]
    rows, sets = bitmaps.withColumn("sets", F.array("teachers")), F.col("sets")
    for facet, chosen in zip(PLACEMENT_COLUMNS, (campuses, sectors, postings)):
        if chosen:
            any_of = bitmaps.where((F.col("facet") == facet) & F.col("value").isin(list(chosen)))
            any_of = any_of.groupBy(*place).agg(F.bitmap_or_agg("teachers").alias("chosen"))
            nobody = F.lit(bytes(BITMAP_BITS // 8))
            both = F.when(F.col("facet") == facet, sets).otherwise(
                F.array_append("sets", F.coalesce("chosen", nobody))
            )
            rows = rows.join(any_of, place, "left").withColumn("sets", both).drop("chosen")
    if campuses or sectors or postings:
        rows = rows.select(*place, "facet", "value", F.explode("sets").alias("set"))
        rows = rows.groupBy(*place, "facet", "value").agg(F.bitmap_and_agg("set").alias("teachers"))
    return rows.groupBy(*PERIOD_KEYS, "facet", "value").agg(F.sum(F.bitmap_count("teachers")).alias("teachers"))


# ---------------------------------------------------------------- SQL of the results


def facet_counts_sql(campuses=(), sectors=(), postings=()) -> str:
    lists = dict(zip(PLACEMENT_COLUMNS, (campuses, sectors, postings)))
    parts = []
    for facet in PLACEMENT_COLUMNS:
        others = [f"coalesce({g} IN ({sp.sql_text_list(v)}), false)" for g, v in lists.items() if v and g != facet]
        kept = f"count(*) FILTER (WHERE {' AND '.join(others) or 'true'})"
        parts.append(
            f"SELECT academic_year, term, '{facet}' AS facet, {facet} AS value, {kept} AS teachers "
            f"FROM workload_all WHERE {facet} IS NOT NULL GROUP BY ALL"
        )
    return f"WITH workload_all AS ({workload_all_periods_sql()})\n" + "\nUNION ALL ".join(parts)


FACET_COUNTS_SQL = facet_counts_sql()
