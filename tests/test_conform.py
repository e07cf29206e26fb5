"""How landed rows are conformed: each once, with one shuffle."""

import datetime as dt
import re
import tempfile

import pytest

from teachload.plans import ingest, placements
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.streaming import ingest_stream


def register(file_id, row_no, year, *teachers):
    return (file_id, row_no, "X", year, 1, "Superior", None, "C", "G", 4.0, *teachers, *[None] * (6 - len(teachers)))


@pytest.fixture
def rows(spark):
    rows = [register(1, 2, 2025, "Ana"), register(1, 3, None, "NaN"), register(2, 2, 2024, "Ana", "Bia")]
    return spark.createDataFrame([*rows, *rows[:2]], CLASS_REGISTERS_SCHEMA)


@pytest.fixture
def files(spark):
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f"p{i}", at, at, 1, ["D"]) for i in (1, 2)], WORKBOOK_FILES_SCHEMA)


def test_ingest_shuffles_only_new_rows(files, rows, monkeypatch, capsys):
    tables = {}
    monkeypatch.setattr(ingest_stream, "commit_batch", lambda spark, base, version, new, full: tables.update(new))
    ingest_stream.apply_landings(files, 0, lambda: rows, tempfile.mkdtemp(prefix="ingest-"))
    assert tables["registers"].count() == 3
    tables["registers"].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [file_id#" in plan and "SortMergeJoin [file_id#" not in plan
    assert "REBALANCE" not in plan
    # Ranges would have Spark read all landed rows once more to find their bounds.
    assert "rangepartitioning" not in plan


#: An exchange that follows a search for copies among whole rows.
AFTER_AGGREGATE = r"Exchange hashpartitioning\(file_id#\d+L?, row_no#"


def test_current_registers_are_not_gathered_before_their_shuffle(files, rows, capsys):
    ingest.current_registers(files, rows).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and not re.search(AFTER_AGGREGATE, plan)


def test_past_placements_do_not_gather_registers_before_their_shuffle(spark, files, rows, capsys):
    placements.workload_past_placement(files, rows, spark.createDataFrame([], STAFF_ROSTER_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and not re.search(AFTER_AGGREGATE, plan)
