"""Who could take the classes that nobody teaches yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.operators.allocation import exclude_flagged, period_totals, select_period
from teachload.operators.numbering import number_rows
from teachload.operators.packing import pack
from teachload.plans import sqlparts as sp
from teachload.plans.ingest import over_current
from teachload.schema import DEFAULT_BASELINES, PLACEHOLDER_TEACHER, SLOT_COLUMNS
from teachload.sources.conform import tasks_for
from teachload.sources.sinks import write_table

FULL_LOAD = DEFAULT_BASELINES[0]
#: Classes are counted in millionths where they must add up exactly.
MILLIONTHS = 1_000_000


def open_registers(current: DataFrame, year: int, term: int) -> DataFrame:
    """The period's registers whose slots are all empty or hold the placeholder."""
    nobody = F.forall(F.array(*SLOT_COLUMNS), lambda s: s.isNull() | (s == PLACEHOLDER_TEACHER))
    return current.transform(select_period, year, term).transform(exclude_flagged).where(nobody)


def free_teachers(current: DataFrame, year: int, term: int, full_load: float = FULL_LOAD) -> DataFrame:
    """``teacher, weekly_load`` of those who carry classes in the period, but less than a full load."""
    loads = period_totals(current, year, term).select("teacher", "weekly_load")
    return loads.where((F.col("teacher") != PLACEHOLDER_TEACHER) & (F.round("weekly_load", 6) < full_load))


def taught_courses(current: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Each pair of a course and a name that fills a slot of one of its registers, in any period.

    All courses of a name are in one task, and more registers are dealt out to more tasks, so
    the memory of a task doesn't grow with the table. The placeholder is nobody's name; it
    fills so many slots that they would be too much for one task.

    With ``among``, which has one row for each ``teacher``, other names are left out before
    repeated pairs are sought, and its columns are added.
    """
    slots = current.where(F.col("course").isNotNull()).select("course", F.explode(F.array(*SLOT_COLUMNS)).alias("teacher"))
    names = slots.where(F.col("teacher") != PLACEHOLDER_TEACHER)
    if among is not None:
        # All other names only pass by: a task keeps its part of ``among``, and sorts nothing.
        return names.join(among.hint("shuffle_hash"), "teacher").distinct()
    return names.repartition(*tasks_for(current), "teacher").distinct()


def staffing_candidates(
    current: DataFrame, year: int, term: int, k: int = 5, full_load: float = FULL_LOAD
) -> DataFrame:
    """For each course with open registers, the ``k`` free teachers with the most room who taught it.

    Teachers are ranked for every course before open courses are picked: each task passes on
    at most ``k`` of a course, so one that a large part of all teachers taught costs no more
    than others, and both sides of the last join have few rows for a course.

    The period's registers are a small part of all. They are stored, so that open courses and
    free teachers are found without reading all registers for each.
    """
    period = current.transform(select_period, year, term).transform(exclude_flagged)
    period = write_table(period.drop("file_id", "row_no", "register_code", "class_group"), "period_registers")
    opened = (
        open_registers(period, year, term)
        .where(F.col("course").isNotNull())
        .groupBy("course")
        .agg(F.coalesce(F.sum("weekly_classes"), F.lit(0.0)).alias("open_classes"))
    )
    free = write_table(free_teachers(period, year, term, full_load), "free_teachers")
    most_room = Window.partitionBy("course").orderBy(F.round("weekly_load", 6), "teacher")
    ranked = (
        taught_courses(current, free)
        .withColumn("rank", F.row_number().over(most_room))
        .where(F.col("rank") <= k)
        .withColumn("room", full_load - F.col("weekly_load"))
    )
    return opened.join(ranked, "course", "left").select(
        "course", "rank", "open_classes", "teacher", "weekly_load", "room"
    )


def staffing_plan(current: DataFrame, year: int, term: int, full_load: float = FULL_LOAD) -> DataFrame:
    """Every open register with classes, and the free teacher who takes all of them, if any.

    Teachers take registers of courses they have taught, up to a full load. No register is
    left while one of them has room for it, and at least half of the classes that the best
    plan could cover are covered. Which of several equal registers of a course a teacher
    gets does not matter, so teachers bid for numbers of them (see ``operators.packing``).
    """
    size = F.round(F.col("weekly_classes") * MILLIONTHS).cast("long")
    registers = open_registers(current, year, term).where("weekly_classes > 0").select(
        "file_id", "row_no", "course", "weekly_classes", size.alias("size")
    )
    registers = write_table(registers.withColumn("priority", F.xxhash64("file_id", "row_no")), "open_registers")
    lots = registers.withColumnRenamed("course", "lot").where(f"lot is not null and size between 1 and {full_load * MILLIONTHS}")
    room = F.round((full_load - F.round("weekly_load", 6)) * MILLIONTHS).cast("long")
    people = free_teachers(current, year, term, full_load).select(F.col("teacher").alias("person"), room.alias("room"))
    able = taught_courses(current).select(F.col("teacher").alias("person"), F.col("course").alias("lot"))
    able = able.join(lots.select("lot").distinct(), "lot", "left_semi")
    pieces = write_table(lots.groupBy("lot", "size").agg(F.count("*").alias("number")), "pieces")
    held = pack(write_table(people, "people"), able, pieces)
    units = held.select("lot", "size", "person", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("unit"))
    units = write_table(units.withColumn("priority", F.xxhash64("person", "unit")), "taken_pieces")
    takers = number_rows(units, ["lot", "size"], "priority").select("lot", "size", "position", "person")
    given = number_rows(lots, ["lot", "size"], "priority").join(takers, ["lot", "size", "position"])
    return registers.join(given.select("file_id", "row_no", "person"), ["file_id", "row_no"], "left").select(
        "file_id", "row_no", "course", "weekly_classes", F.col("person").alias("teacher")
    )


# ---------------------------------------------------------------- SQL of the results


def staffing_ctes() -> str:
    """``opened``, ``free`` and ``taught`` over the current rows of the default period."""
    nobody = " AND ".join(f"({s} IS NULL OR {s} = '{PLACEHOLDER_TEACHER}')" for s in SLOT_COLUMNS)
    taught = " UNION ".join(
        f"SELECT course, {s} AS teacher FROM cur_registers WHERE course IS NOT NULL AND {s} IS NOT NULL"
        for s in SLOT_COLUMNS
    )
    return f"""{over_current(sp.workload_ctes())},
opened AS (SELECT * FROM period_rows WHERE {nobody}),
free AS (
  SELECT teacher, weekly_load FROM totals
  WHERE teacher <> '{PLACEHOLDER_TEACHER}' AND round(weekly_load, 6) < {FULL_LOAD}
),
taught AS ({taught})"""


def staffing_candidates_sql(k: int = 5) -> str:
    return f"""WITH {staffing_ctes()},
courses AS (
  SELECT course, coalesce(sum(weekly_classes), 0) AS open_classes FROM opened
  WHERE course IS NOT NULL GROUP BY course
),
ranked AS (
  SELECT t.course, CAST(row_number() OVER (
           PARTITION BY t.course ORDER BY round(f.weekly_load, 6), t.teacher) AS INTEGER) AS rank,
         t.teacher, f.weekly_load, {FULL_LOAD} - f.weekly_load AS room
  FROM taught t JOIN free f ON t.teacher = f.teacher
)
SELECT c.course, r.rank, c.open_classes, r.teacher, r.weekly_load, r.room
FROM courses c LEFT JOIN ranked r ON c.course = r.course AND r.rank <= {k}"""


STAFFING_CANDIDATES_SQL = staffing_candidates_sql()
