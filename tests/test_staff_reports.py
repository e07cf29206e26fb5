"""Placements over time, staffing candidates, likely names and published totals, worked by hand.

All names and rows are made up.
"""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile

import pytest

from teachload.operators.near_names import near_pairs
from teachload.plans import accounting, placements, roster, staffing
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.sources.sinks import write_table


def on(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def workbooks(spark, *rows):
    """``(file_id, path, modified_at, landed_at)`` of each landing."""
    return spark.createDataFrame([(*r, 1, ["Diários"]) for r in rows], WORKBOOK_FILES_SCHEMA)


def staff(spark, *rows):
    return spark.createDataFrame(rows, STAFF_ROSTER_SCHEMA)


def register(file_id, row_no, course, weekly, *teachers, year=2025, term=1, modality="Superior", flag=None):
    return (file_id, row_no, "X", year, term, modality, flag, course, "G", weekly, *teachers, *[None] * (6 - len(teachers)))


def registers(spark, *rows):
    return spark.createDataFrame(rows, CLASS_REGISTERS_SCHEMA)


def test_a_placement_that_returns_is_a_new_version(spark):
    files = workbooks(
        spark, (1, "a", on(1), on(1)), (2, "a", on(3), on(3)), (3, "b", on(2), on(9)), (4, "a", on(5), on(5)),
        (5, "c", on(5), on(5)), (6, "a", on(7), on(7)),
    )
    rows = staff(
        spark,
        (1, 2, 7, "Ana", "C1", "S", None, "DE"),
        (2, 2, 7, "Ana", "C1", "S", "N/A", "DE"),
        (3, 9, 7, "Ana B", "C1", "S", None, "DE"),  # landed last, but written between the two above
        (3, 12, 7, "Ana", "C9", "S", None, "DE"),  # not the workbook's first row for 7
        (4, 2, 7, "Ana", "C2", "S", None, "DE"),
        (5, 2, 7, "Ana", "C2", "S", None, "DE"),  # same times: file_id decides
        (6, 2, 7, "Ana", "C1", "S", None, "DE"),
        (6, 2, 7, "Ana", "C1", "S", None, "DE"),  # landed twice
        (6, 3, None, "Bia", "C1", "S", None, "DE"),
        (99, 2, 7, "Ana", "C5", "S", None, "DE"),  # no landing record
    )
    got = placements.placement_history(files, rows).orderBy("version").collect()
    naive = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in got]
    day = lambda m: on(m).replace(tzinfo=None)
    assert naive == [
        (7, 1, "C1", "S", None, "DE", day(1), day(5), 3),
        (7, 2, "C2", "S", None, "DE", day(5), day(7), 2),
        (7, 3, "C1", "S", None, "DE", day(7), None, 1),
    ]


def test_loads_have_the_placement_of_their_time(spark):
    files = workbooks(spark, (1, "a", on(3), on(3)), (2, "b", on(6, 30), on(12)), (3, "c", on(7), on(7)))
    rows = staff(
        spark,
        (1, 2, 1, "Ana", "C1", "S", "P", "DE"),
        (2, 3, 1, "Ana", None, "S", "P", "DE"),
        (2, 4, 1, "Ana", "C8", "S", "P", "DE"),
        (3, 2, 1, "Ana", "C3", "S", "P", "DE"),
        (3, 3, 2, "Bia", "C4", "S", "P", "DE"),
    )
    taught = registers(
        spark,
        *(register(1, 2 + i, "C", 4.0, "Ana", "Bia", "Cid", year=y, term=t)
          for i, (y, t) in enumerate([(2024, 2), (2025, 1), (2025, 2), (2025, 3), (2026, 1)])),
    )
    got = placements.workload_past_placement(files, taught, rows).collect()
    campus = {(r.academic_year, r.term, r.teacher): r.campus for r in got}
    ana = [campus[y, t, "Ana"] for y, t in [(2024, 2), (2025, 1), (2025, 2), (2025, 3), (2026, 1)]]
    assert ana == ["C1", None, "C3", "C3", "C3"]
    assert {v for k, v in campus.items() if k[2] == "Bia"} == {"C4"} and len(got) == 15
    assert {(r.campus, r.stated_at) for r in got if r.teacher == "Cid"} == {(None, None)}


def test_candidates_taught_the_course_and_have_room(spark):
    current = registers(
        spark,
        register(1, 2, "Redes", 4.0, "A DEFINIR"),
        register(1, 3, "Redes", None),
        register(1, 4, "Redes", 3.0, "A DEFINIR", "Ana"),
        register(1, 5, "Artes", 2.0),
        register(1, 6, "Redes", 9.0, flag="Sim"),
        register(1, 7, "Física", 6.0, "Bia"),
        register(1, 8, "Física", 12.0, "Cid"),
        register(1, 9, "Física", 1.5, "Davi"),
        register(1, 10, "Redes", 5.0, "Bia", "Cid", "Élio", year=2019, flag="Sim"),
        register(1, 11, "Redes", 5.0, "Davi", term=2),
    )
    got = staffing.staffing_candidates(current, 2025, 1, k=2).orderBy("course", "rank").collect()
    assert [tuple(r) for r in got] == [
        ("Artes", None, 2.0, None, None, None),
        ("Redes", 1, 4.0, "Ana", 1.5, 10.5),
        ("Redes", 2, 4.0, "Davi", 1.5, 10.5),
    ]


def test_names_without_room_are_left_out_before_repeated_pairs_are_sought(spark, capsys):
    rows = [register(1, 2 + i, "Redes", 4.0, *names) for i, names in enumerate(
        [("Ana", "Ana", None), ("Bia", "A DEFINIR", "Ana"), ("Ana",), (None, "Cid")])]
    free = spark.createDataFrame([("Ana", 4.0), ("A DEFINIR", 1.0), ("Davi", 2.0)], "teacher string, weekly_load double")
    got = staffing.taught_courses(registers(spark, *rows, register(1, 9, None, 4.0, "Ana")), free)
    got.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Aggregate" not in plan.split("ShuffledHashJoin")[1]
    assert [(r.course, r.teacher, r.weekly_load) for r in got.collect()] == [("Redes", "Ana", 4.0)]


def test_candidates_read_all_registers_only_twice(spark, tmp_path, capsys):
    """Once for the period, then for all that its free teachers taught."""
    stored = str(tmp_path / "current")
    registers(spark, register(1, 2, "Redes", 4.0, "Ana"), register(1, 3, "Redes", 2.0)).write.parquet(stored)
    got = staffing.staffing_candidates(spark.read.parquet(stored), 2025, 1)
    got.explain("formatted")
    assert capsys.readouterr().out.count(stored) == 1
    assert [tuple(r) for r in got.collect()] == [("Redes", 1, 2.0, "Ana", 4.0, 8.0)]


def test_names_are_matched_despite_errors_and_notes(spark):
    known = staff(spark, *((1, i, i, t, "C", "S", "P", "DE") for i, t in enumerate(
        ["Ana Souza", "ANA SOUZA", "Bruno Lima", "Bruna Lima", "N/A", "Zé"])))
    slots = ["Ana Souza", "ana  sousa (20h)", "Brun Lima/ /Zè", "Caio (licença", "A. Souzza / Bruno", "()"]
    got = roster.teacher_name_matches(registers(spark, register(1, 2, "C", 1.0, *slots)), known).collect()
    assert {(r.teacher, r.part): (r.distance, r.candidates, r.match) for r in got} == {
        ("ana  sousa (20h)", 1): (1, 1, "ANA SOUZA"),
        ("Brun Lima/ /Zè", 1): (1, 2, "Bruna Lima"),
        ("Brun Lima/ /Zè", 2): (0, 1, "Zé"),
        ("Caio (licença", 1): (None, 0, None),
        ("A. Souzza / Bruno", 1): (None, 0, None),
        ("A. Souzza / Bruno", 2): (None, 0, None),
    }


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_equal_all_pairs(spark):
    pick = random.Random(2)
    word = lambda n: "".join(pick.choice("abé") for _ in range(n))
    names = {word(n) for n in [1, 2, 3, 4, 5, 6, 7] * 12}
    # Long names that differ before, around and after the part that keys are made from.
    for _ in range(12):
        long = word(40)
        names |= {long, *(long[:i] + word(pick.randrange(3)) + long[i + pick.randrange(3) :] for i in (0, 20, 31, 38))}
    left, right = sorted(names)[::2], sorted(names)[1::2]
    frames = (spark.createDataFrame([(n,) for n in side], f"{c} string") for side, c in ((left, "a"), (right, "b")))
    want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}
    got = near_pairs(*frames, "a", "b").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_entries_of_near_names_stay_distributed(spark, capsys):
    names = write_table(spark.createDataFrame([("ana",), ("bia",)], "a string"), "few_names")
    near_pairs(names, names.withColumnRenamed("a", "b"), "a", "b").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key#" in plan and "HashJoin [key#" not in plan


def test_publication_is_whole_or_not_at_all(spark, monkeypatch):
    published = tempfile.mkdtemp(prefix="published-")
    files = workbooks(spark, (1, "a", on(1), on(1)))
    people = staff(spark, (1, 2, 1, "Ana", "C1", "S", "P", "DE"))
    current = registers(
        spark,
        register(1, 2, "C", 4.0, "Ana", "Bia"),
        register(1, 3, "C", 3.0),
        register(1, 4, "C", 3.0, "Ana", term=None),
        register(1, 5, "C", 3.0, "Ana", year=None),
    )
    publish = lambda log, rows: [tuple(r) for r in accounting.publish_reports(spark, log, rows, people, published).collect()]
    first = [(2025, 1, 2, 7.0, 3.0, 2, 4.0, 1)]
    assert publish(files, current) == first
    reasons = accounting.read_published(spark, published, "quarantine").select("row_no", "reason").collect()
    assert sorted(map(tuple, reasons)) == [(4, "no term, and not a year-long course"), (5, "no academic year")]
    # Without new landings nothing is published, whatever else changed.
    assert publish(files, current.limit(0)) == first
    more = workbooks(spark, (1, "a", on(1), on(1)), (2, "b", on(2), on(2)))
    with monkeypatch.context() as broken:
        whole = accounting.workload_all_periods
        broken.setattr(accounting, "workload_all_periods", lambda *a: whole(*a).where("teacher <> 'Ana'"))
        with pytest.raises(accounting.ControlTotalsError):
            publish(more, current)
    assert [tuple(r) for r in accounting.read_published(spark, published, "totals").collect()] == first
    assert publish(more, current.where("row_no = 2")) == [(2025, 1, 1, 4.0, 0.0, 2, 4.0, 1)]
