"""Roster reports: first staff rows, disagreements, identities and (un)matched names.

The reports join register slot names to the staff roster by exact text. These
reports show where that rule leaves teachers unplaced or staff unused, and
which names are probably one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions.text import blank_to_null, fold_name
from teachload.operators.allocation import period_totals
from teachload.operators.components import min_number_components
from teachload.operators.near_names import near_pairs
from teachload.operators.roster import clean_roster_names, first_rows, placements
from teachload.plans import sqlparts as sp
from teachload.schema import SLOT_COLUMNS, UNITS_PER_CLASS
from teachload.sources.sinks import write_table

ROSTER_ATTRIBUTES = ("registration", "campus", "sector", "posting", "regime")


def roster_first_rows(roster: DataFrame) -> DataFrame:
    """One staff row per exact name: the first by (file_id, row_no), as a whole."""
    return first_rows(clean_roster_names(roster), ROSTER_ATTRIBUTES)


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Names whose staff rows disagree on campus, sector or posting.

    Null counts as a value of its own; texts compare exactly.
    """

    def values(c):
        return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))

    stats = (
        clean_roster_names(roster)
        .groupBy("teacher")
        .agg(
            F.count_distinct("file_id", "row_no").alias("rows"),
            values("campus").alias("campuses"),
            values("sector").alias("sectors"),
            values("posting").alias("postings"),
        )
    )
    return stats.where(
        (F.col("campuses") > 1) | (F.col("sectors") > 1) | (F.col("postings") > 1)
    )


def idle_roster_teachers(
    registers: DataFrame, roster: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Staff names with no class in the period, with their first staff row's placement."""
    totals = period_totals(registers, year, term, include_partial).select("teacher")
    return placements(roster).join(totals, "teacher", "left_anti")


def unmatched_teachers(
    registers: DataFrame, roster: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """Teachers of the period with no exact staff row, and the likely roster spelling.

    Period teachers and roster names are reduced together to one row per
    exact text (is it a teacher, is it on the roster); each distinct text is
    folded once, and a window over the fold value gives the smallest roster
    spelling of each loose name. One scan of each table, no join.
    """
    teachers = period_totals(registers, year, term, include_partial).select(
        "teacher", "weekly_load", F.lit(1).alias("_t"), F.lit(0).alias("_r")
    )
    names = clean_roster_names(roster).select(
        "teacher",
        F.lit(None).cast("double").alias("weekly_load"),
        F.lit(0).alias("_t"),
        F.lit(1).alias("_r"),
    )
    texts = (
        teachers.unionByName(names)
        .groupBy("teacher")
        .agg(F.max("_t").alias("_t"), F.max("_r").alias("_r"), F.max("weekly_load").alias("weekly_load"))
        .withColumn("_fold", fold_name("teacher"))
    )
    near = F.min(F.when(F.col("_r") == 1, F.col("teacher"))).over(Window.partitionBy("_fold"))
    return (
        texts.withColumn("near_match", near)
        .where((F.col("_t") == 1) & (F.col("_r") == 0))
        .select("teacher", "weekly_load", "near_match")
    )


def teacher_name_matches(registers: DataFrame, roster: DataFrame) -> DataFrame:
    """For each register name that is on no staff sheet, the staff member it most likely means.

    A cell may hold notes in brackets, which are left out, and several names with a slash
    between them, each of which is a ``part``. Parts and staff names are folded and compared
    up to two typing errors. ``match`` is the smallest staff text at the least distance, and
    ``candidates`` the number of folded staff names there.
    """
    known = clean_roster_names(roster).select("teacher").distinct()
    cells = registers.select(F.explode(F.array(*SLOT_COLUMNS)).alias("teacher")).distinct()
    names = cells.withColumn("teacher", blank_to_null("teacher")).where("teacher is not null")
    bare = F.regexp_replace("teacher", r"\([^)]*(?:\)|\z)", "")
    parts = (
        names.join(known, "teacher", "left_anti")
        .select("teacher", F.posexplode(F.split(bare, "/")).alias("pos", "text"))
        .withColumn("folded", fold_name("text"))
        .where("folded != ''")
        .withColumn("part", F.row_number().over(Window.partitionBy("teacher").orderBy("pos")))
    )
    staff = known.withColumn("staff", fold_name("teacher")).where("staff != ''")
    staff = write_table(staff.groupBy("staff").agg(F.min("teacher").alias("match")), "staff_names")
    parts = write_table(parts, "name_parts")
    sought = parts.select("folded").distinct().join(staff.withColumnRenamed("staff", "folded"), "folded", "left")
    sought = write_table(sought, "sought_names")
    # A part that folds to a staff name has no closer one; only the others are compared.
    same = sought.where("match is not null").select(
        "folded", F.struct(F.lit(0).alias("distance"), F.lit(1).cast("long").alias("candidates"), "match").alias("found")
    )
    closest = (
        near_pairs(sought.where("match is null").select("folded"), staff.select("staff"), "folded", "staff")
        .join(staff, "staff")
        .groupBy("folded", "distance")
        .agg(F.count("*").alias("candidates"), F.min("match").alias("match"))
        .groupBy("folded")
        .agg(F.min(F.struct("distance", "candidates", "match")).alias("found"))
        .unionByName(same)
    )
    return parts.join(closest, "folded", "left").select(
        "teacher",
        "part",
        "found.distance",
        F.coalesce("found.candidates", F.lit(0)).alias("candidates"),
        "found.match",
    )


def teacher_identity_clusters(roster: DataFrame) -> DataFrame:
    """Roster names grouped into persons through shared registration numbers."""
    edges = (
        clean_roster_names(roster)
        .where(F.col("registration").isNotNull())
        .select(F.col("teacher").alias("name"), F.col("registration").alias("number"))
    )
    labels = min_number_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("names_in_person"))
    return labels.join(sizes, "label").select(
        F.col("name").alias("teacher"), F.col("label").alias("person_id"), "names_in_person"
    )


def workload_by_person(
    registers: DataFrame, roster: DataFrame, year: int, term: int, include_partial: bool = False
) -> DataFrame:
    """The period's loads summed per person rather than per exact name.

    A person is a connected group of roster names sharing registration
    numbers (``teacher_identity_clusters``); a name without any registration is
    a person of its own, with a null ``person_id``. One row per person:
    ``person_id`` (least registration), how many of its names carry load, the
    smallest of them, and the summed load. No load is lost.
    """
    persons = teacher_identity_clusters(roster).select("teacher", "person_id")
    totals = period_totals(registers, year, term, include_partial)
    return (
        totals.join(persons, "teacher", "left")
        .groupBy("person_id", F.when(F.col("person_id").isNull(), F.col("teacher")).alias("_alone"))
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min("teacher").alias("first_name"),
            F.sum("load_units").alias("_u"),
        )
        .select(
            "person_id",
            "names",
            "first_name",
            (F.col("_u") / F.lit(float(UNITS_PER_CLASS))).alias("weekly_load"),
        )
    )


# ---------------------------------------------------------------- SQL of the results


def _clean_roster_sql() -> str:
    return f"""roster AS (
  SELECT * REPLACE ({sp.blank('teacher')} AS teacher) FROM staff_roster
)"""


def roster_first_rows_sql() -> str:
    return f"""WITH {_clean_roster_sql()}
SELECT teacher, file_id, row_no, registration, campus, sector, posting, regime FROM (
  SELECT *, row_number() OVER (PARTITION BY teacher ORDER BY file_id, row_no) AS rn
  FROM roster WHERE teacher IS NOT NULL)
WHERE rn = 1"""


def roster_conflicts_sql() -> str:
    def values(c):
        return f"count(DISTINCT {c}) + max(CAST({c} IS NULL AS BIGINT))"

    return f"""WITH {_clean_roster_sql()},
s AS (
  SELECT teacher, count(DISTINCT (file_id, row_no)) AS rows,
         {values('campus')} AS campuses, {values('sector')} AS sectors,
         {values('posting')} AS postings
  FROM roster WHERE teacher IS NOT NULL GROUP BY teacher
)
SELECT * FROM s WHERE campuses > 1 OR sectors > 1 OR postings > 1"""


def idle_roster_teachers_sql(year=None, term=None, include_partial=False) -> str:
    return f"""WITH {sp.workload_ctes(year, term, include_partial)}
SELECT f.teacher, f.campus, f.sector, f.posting FROM first_roster f
WHERE f.teacher NOT IN (SELECT teacher FROM totals)"""


def _clusters_ctes() -> str:
    """``lab(teacher, person_id)``: each linked roster name and its least registration."""
    return f"""{_clean_roster_sql()},
e AS (
  SELECT DISTINCT teacher, registration AS reg FROM roster
  WHERE teacher IS NOT NULL AND registration IS NOT NULL
),
reach(teacher, reg) AS (
  SELECT teacher, reg FROM e
  UNION
  SELECT r.teacher, e2.reg FROM reach r
  JOIN e e1 ON e1.reg = r.reg JOIN e e2 ON e2.teacher = e1.teacher
),
lab AS (SELECT teacher, min(reg) AS person_id FROM reach GROUP BY teacher)"""


def teacher_identity_clusters_sql() -> str:
    return f"""WITH RECURSIVE {_clusters_ctes()}
SELECT teacher, person_id, count(*) OVER (PARTITION BY person_id) AS names_in_person FROM lab"""


ROSTER_FIRST_ROWS_SQL = roster_first_rows_sql()
ROSTER_CONFLICTS_SQL = roster_conflicts_sql()
IDLE_ROSTER_TEACHERS_SQL = idle_roster_teachers_sql()
TEACHER_IDENTITY_CLUSTERS_SQL = teacher_identity_clusters_sql()


def unmatched_teachers_sql(year=None, term=None, include_partial=False) -> str:
    return f"""WITH {sp.workload_ctes(year, term, include_partial)},
names AS (
  SELECT DISTINCT teacher FROM (SELECT {sp.blank('teacher')} AS teacher FROM staff_roster)
  WHERE teacher IS NOT NULL
),
near AS (SELECT {sp.fold('teacher')} AS k, min(teacher) AS near_match FROM names GROUP BY 1)
SELECT t.teacher, t.weekly_load, n.near_match
FROM totals t LEFT JOIN near n ON {sp.fold('t.teacher')} = n.k
WHERE t.teacher NOT IN (SELECT teacher FROM names)"""


UNMATCHED_TEACHERS_SQL = unmatched_teachers_sql()


def workload_by_person_sql(year=None, term=None, include_partial=False) -> str:
    ctes = ",\n".join(
        [
            _clusters_ctes(),
            sp.cleaned_registers_cte(include_partial),
            sp.period_params_cte(year, term),
            sp.period_rows_cte(),
            sp.shares_cte(),
            sp.assignments_cte(),
            sp.totals_cte(),
        ]
    )
    return f"""WITH RECURSIVE {ctes}
SELECT l.person_id, count(*) AS names, min(t.teacher) AS first_name,
       sum(t.load_units) / {sp.UNITS} AS weekly_load
FROM totals t LEFT JOIN lab l ON t.teacher = l.teacher
GROUP BY l.person_id, CASE WHEN l.person_id IS NULL THEN t.teacher END"""


WORKLOAD_BY_PERSON_SQL = workload_by_person_sql()


def teacher_name_matches_sql() -> str:
    cells = " UNION ".join(f"SELECT {sp.blank(s)} AS teacher FROM class_registers" for s in SLOT_COLUMNS)
    return f"""WITH known AS (
  SELECT DISTINCT {sp.blank('teacher')} AS teacher FROM staff_roster WHERE {sp.blank('teacher')} IS NOT NULL
),
names AS (SELECT * FROM ({cells}) WHERE teacher IS NOT NULL AND teacher NOT IN (SELECT teacher FROM known)),
pieces AS (
  SELECT teacher, unnest(string_split(regexp_replace(teacher, '\\([^)]*(\\)|$)', '', 'g'), '/')) AS text,
         generate_subscripts(string_split(regexp_replace(teacher, '\\([^)]*(\\)|$)', '', 'g'), '/'), 1) AS pos
  FROM names
),
folded AS (SELECT teacher, pos, {sp.fold('text')} AS f FROM pieces),
parts AS (
  SELECT teacher, CAST(row_number() OVER (PARTITION BY teacher ORDER BY pos) AS INTEGER) AS part, f
  FROM folded WHERE f <> ''
),
staff AS (SELECT {sp.fold('teacher')} AS s, min(teacher) AS text FROM known GROUP BY 1 HAVING s <> ''),
near AS (
  SELECT p.f, s.s, s.text, levenshtein(p.f, s.s) AS d FROM (SELECT DISTINCT f FROM parts) p JOIN staff s
  ON abs(length(p.f) - length(s.s)) <= 2 WHERE levenshtein(p.f, s.s) <= 2
),
best AS (SELECT f, min(d) AS d FROM near GROUP BY f),
found AS (
  SELECT n.f, n.d, count(*) AS candidates, min(n.text) AS match FROM near n JOIN best b ON n.f = b.f AND n.d = b.d
  GROUP BY n.f, n.d
)
SELECT p.teacher, p.part, CAST(x.d AS INTEGER) AS distance, coalesce(x.candidates, 0) AS candidates, x.match
FROM parts p LEFT JOIN found x ON p.f = x.f"""


TEACHER_NAME_MATCHES_SQL = teacher_name_matches_sql()
