"""Loads that follow re-exported workbooks, after every batch. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from teachload.operators.periods import all_period_totals
from teachload.plans.ingest import current_registers
from teachload.schema import CLASS_REGISTERS_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.streaming import current_loads


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def landed_rows(pick: random.Random, file_id: int) -> list[tuple]:
    rows = []
    for row_no in range(2, pick.randrange(2, 9)):
        slots = [pick.choice([None, "N/A", "Ana", "Bia", "Cid", "Élio"]) for _ in range(6)]
        weekly = pick.choice([None, float("nan"), 0.0, -2.0, 2.0, 2.5, 4.1])
        modality = pick.choice(["Superior", "Técnico Integrado"])
        year, term = pick.choice([None, 2024, 2025]), pick.choice([None, 1, 2])
        rows.append((file_id, row_no, "X", year, term, modality, pick.choice(["Sim", None]), "C", "G", weekly, *slots))
    return rows + rows[:1]


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_loads_equal_the_current_registers_after_every_batch(spark, monkeypatch, snapshot_every):
    monkeypatch.setattr(current_loads, "SNAPSHOT_EVERY", snapshot_every)
    pick = random.Random(snapshot_every)
    # Three paths, written and landed in different orders; some exports land after newer ones.
    files = [(i, f"{i % 3}.xlsx", at(pick.randrange(20)), at(30 + i), 1, ["Diários"]) for i in range(12)]
    registers = spark.createDataFrame([r for i in range(12) for r in landed_rows(pick, i)], CLASS_REGISTERS_SCHEMA)
    run = tempfile.mkdtemp(prefix="current-loads-")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")
    arrived = []
    for part in (files[:1], files[1:2], files[2:5], files[5:6], files[6:]):
        arrived += part
        spark.createDataFrame(part, WORKBOOK_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        current_loads.start_current_loads(spark, landing, lambda: registers, state).awaitTermination()
        log = spark.createDataFrame(arrived, WORKBOOK_FILES_SCHEMA)
        want = all_period_totals(current_registers(log, registers)).select(
            "academic_year", "term", "teacher", F.round("weekly_load", 6)
        )
        got = current_loads.current_load_table(spark, state)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_repeated_batch_counts_once(spark):
    state = tempfile.mkdtemp(prefix="repeated-batch-")
    row = (1, 2, "X", 2025, 1, "Superior", None, "C", "G", 4.0, "Ana", None, None, None, None, None)
    registers = spark.createDataFrame([row, (2, *row[1:9], 6.0, "Bia", *row[11:])], CLASS_REGISTERS_SCHEMA)
    for batch_id, file_id in ((0, 1), (1, 2), (1, 2)):
        landing = [(file_id, "a.xlsx", at(file_id), at(file_id), 1, ["Diários"])]
        batch = spark.createDataFrame(landing, WORKBOOK_FILES_SCHEMA)
        current_loads.apply_exports(batch, batch_id, lambda: registers, state)
    assert [tuple(r) for r in current_loads.current_load_table(spark, state).collect()] == [(2025, 1, "Bia", 6.0)]
