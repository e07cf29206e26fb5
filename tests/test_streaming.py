"""The streaming jobs on small made-up landings: upserts, late rows, stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from teachload.plans import history as hist
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.streaming.ingest_stream import current_register_table, start_register_ingest
from teachload.streaming.workload_stream import start_workload_stream, workload_table


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def register(file_id, row_no, code, weekly, teacher, year=2025, term=1, modality="Superior"):
    return (file_id, row_no, code, year, term, modality, "Não", "C", "G", weekly,
            teacher, None, None, None, None, None)


def test_ingest_keeps_the_newest_export_through_a_restart(spark):
    run = tempfile.mkdtemp(prefix="ingest-")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")
    # Made-up landings: path a.xlsx exported three times, b.xlsx once.
    files = [
        (1, "a.xlsx", ts(1), ts(1, 1), 10, ["Diários", "Docentes"]),
        (2, "b.xlsx", ts(2), ts(2, 1), 10, ["Diários"]),
        (3, "a.xlsx", ts(5), ts(5, 1), 10, ["Diários", "Docentes"]),
        (4, "a.xlsx", ts(3), ts(9, 1), 10, ["Diários", "Docentes"]),  # older export, lands late
    ]
    registers = spark.createDataFrame(
        [
            register(1, 2, "X", 4.0, "Ana"),
            register(2, 2, "Y", 2.0, "N/A"),
            register(2, 2, "Y", 2.0, "N/A"),  # landed twice
            register(3, 2, "X", 6.0, "Ana"),
            register(3, 3, "Z", float("nan"), "Bia"),
            register(4, 2, "X", 5.0, "Ana"),
            register(9, 2, "W", 1.0, "Cid"),  # file never landed
        ],
        CLASS_REGISTERS_SCHEMA,
    )
    schema = WORKBOOK_FILES_SCHEMA
    for part in ([files[0], files[1]], [files[2]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        start_register_ingest(spark, landing, lambda: registers, state).awaitTermination()
    spark.createDataFrame([files[3]], schema).coalesce(1).write.mode("append").parquet(landing)
    start_register_ingest(spark, landing, lambda: registers, state).awaitTermination()
    # A restart with nothing new changes nothing.
    start_register_ingest(spark, landing, lambda: registers, state).awaitTermination()

    rows = sorted(
        (r["file_id"], r["row_no"], r["weekly_classes"], r["teacher_1"])
        for r in current_register_table(spark, state).collect()
    )
    assert rows == [(2, 2, 2.0, None), (3, 2, 6.0, "Ana"), (3, 3, None, "Bia")]


def test_workload_stream_accepts_late_rows_and_restarts(spark):
    run = tempfile.mkdtemp(prefix="loads-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    yl = "Técnico Integrado"
    first = [
        register(1, 2, "A", 4.0, "Ana", 2025, 1),
        register(1, 3, "B", 3.0, "Bia", 2025, 1),
        register(1, 4, "C", 6.0, "Ana", 2025, None, yl),  # year-long, null term
    ]
    late = [
        register(1, 5, "D", 2.0, "Bia", 2025, 2),  # creates period 2025.2 afterwards
        register(1, 6, "E", 9.0, "Ana", 2024, 2),  # late row of an older year
        register(1, 7, "F", 3.0, "Ana", 2025, 1),
    ]
    roster = spark.createDataFrame(
        [(1, 2, 5, "Ana", "CAMPUS-X", "UA1", "Artes", "DE")], STAFF_ROSTER_SCHEMA
    )
    for part in (first, late):
        spark.createDataFrame(part, CLASS_REGISTERS_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(CLASS_REGISTERS_SCHEMA).parquet(source)
        start_workload_stream(spark, stream, state).awaitTermination()

    got = sorted(tuple(r) for r in workload_table(spark, roster, state).collect())
    everything = spark.createDataFrame(first + late, CLASS_REGISTERS_SCHEMA)
    want = sorted(
        tuple(r)
        for r in hist.workload_all_periods(everything, roster).drop("load_units").collect()
    )
    assert got == want
    loads = {(r[0], r[1], r[2]): r[6] for r in got}
    assert loads[(2025, 2, "Ana")] == 6.0  # the year-long row reached the later period
    assert loads[(2025, 1, "Ana")] == 13.0
    assert loads[(2024, 2, "Ana")] == 9.0


def test_contributions_mark_periods_once_per_row(spark):
    from teachload.streaming.workload_stream import contributions

    rows = spark.createDataFrame(
        [register(1, 2, "A", 6.0, "Ana", 2025, 1), register(1, 3, "B", 2.0, None, 2025, 2)],
        CLASS_REGISTERS_SCHEMA,
    )
    got = contributions(rows).orderBy("term", F.col("teacher").asc_nulls_first()).collect()
    assert [(r["term"], r["teacher"], r["units"]) for r in got] == [
        (1, None, None),
        (1, "Ana", 360.0),
        (2, None, None),
    ]


def test_batch_upsert_records_ingested_files(spark):
    from teachload.streaming.ingest_stream import current_roster_table, upsert_landings

    state = tempfile.mkdtemp(prefix="upsert-")
    files = [
        (1, "a.xlsx", ts(1), ts(1, 1), 10, ["Diários", "Docentes"]),
        (3, "a.xlsx", ts(5), ts(5, 1), 10, ["Diários", "Docentes"]),
        (4, "a.xlsx", ts(3), ts(9, 1), 10, ["Diários", "Docentes"]),  # older, lands late
    ]
    registers = spark.createDataFrame(
        [register(1, 2, "X", 4.0, "Ana"), register(3, 2, "X", 6.0, "Ana"),
         register(4, 2, "X", 5.0, "Ana")],
        CLASS_REGISTERS_SCHEMA,
    )
    # Made-up staff rows of exports 1 and 3.
    roster = spark.createDataFrame(
        [(1, 2, 7, "Ana", "C1", "S1", "P1", "DE"), (3, 2, 7, "Ana", "C2", "S1", "P1", "DE")],
        STAFF_ROSTER_SCHEMA,
    )
    schema = WORKBOOK_FILES_SCHEMA
    assert upsert_landings(spark.createDataFrame(files[:2], schema), lambda: registers, state, lambda: roster) == 2
    assert upsert_landings(spark.createDataFrame(files[:2], schema), lambda: registers, state, lambda: roster) == 0
    assert upsert_landings(spark.createDataFrame(files, schema), lambda: registers, state, lambda: roster) == 1
    rows = [(r["file_id"], r["weekly_classes"]) for r in current_register_table(spark, state).collect()]
    assert rows == [(3, 6.0)]
    staff = [(r["file_id"], r["campus"]) for r in current_roster_table(spark, state).collect()]
    assert staff == [(3, "C2")]


def test_workload_stream_snapshots_keep_the_same_result(spark, monkeypatch):
    from teachload.streaming import workload_stream as ws

    monkeypatch.setattr(ws, "SNAPSHOT_EVERY", 2)
    run = tempfile.mkdtemp(prefix="loads-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # Made-up rows arriving one file per batch, a late year-long row among them.
    parts = [
        [register(1, 2, "A", 4.0, "Ana", 2025, 1)],
        [register(1, 3, "B", 3.0, "Bia", 2024, 2)],
        [register(1, 4, "C", 6.0, "Ana", 2025, None, "Técnico Integrado")],
        [register(1, 5, "D", 2.0, "Bia", 2025, 2)],
        [register(1, 6, "E", 1.0, "Ana", 2024, 2)],
    ]
    roster = spark.createDataFrame([], STAFF_ROSTER_SCHEMA)
    for part in parts:
        spark.createDataFrame(part, CLASS_REGISTERS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(CLASS_REGISTERS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    ws.start_workload_stream(spark, stream, state).awaitTermination()
    got = sorted(tuple(r) for r in ws.workload_table(spark, roster, state).collect())
    everything = spark.createDataFrame([r for p in parts for r in p], CLASS_REGISTERS_SCHEMA)
    want = sorted(tuple(r) for r in hist.workload_all_periods(everything, roster).drop("load_units").collect())
    assert got == want


def test_a_batch_of_loads_stores_its_own_shares_only(spark):
    run = tempfile.mkdtemp(prefix="loads-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # Made-up rows: the second batch names one of the teachers again.
    for part in (
        [register(1, 2, "A", 4.0, "Ana", 2025, 1), register(1, 3, "B", 3.0, "Bia", 2025, 1)],
        [register(1, 4, "C", 2.0, "Ana", 2025, 1)],
    ):
        spark.createDataFrame(part, CLASS_REGISTERS_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(CLASS_REGISTERS_SCHEMA).parquet(source)
        start_workload_stream(spark, stream, state).awaitTermination()
    # A store of running totals would be written beside the table of sums, and again as a whole now and then.
    assert not [d for d, _, _ in os.walk(state) if d.endswith("checkpoint/state")]
    loads = workload_table(spark, spark.createDataFrame([], STAFF_ROSTER_SCHEMA), state).collect()
    assert sorted((r["teacher"], r["weekly_load"]) for r in loads) == [("Ana", 6.0), ("Bia", 3.0)]


def test_ingest_log_snapshots_keep_the_same_table(spark, monkeypatch):
    from teachload.streaming import ingest_stream as ist

    monkeypatch.setattr(ist, "SNAPSHOT_EVERY", 2)
    run = tempfile.mkdtemp(prefix="ingest-")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")
    # Made-up landings of one path, one file per batch, the newest landing third.
    files = [
        (1, "a.xlsx", ts(1), ts(1, 1), 10, ["Diários"]),
        (2, "a.xlsx", ts(2), ts(2, 1), 10, ["Diários"]),
        (5, "a.xlsx", ts(9), ts(3, 1), 10, ["Diários"]),
        (3, "a.xlsx", ts(4), ts(4, 1), 10, ["Diários"]),
        (4, "b.xlsx", ts(5), ts(5, 1), 10, ["Diários"]),
    ]
    registers = spark.createDataFrame(
        [register(i, 2, "X", float(i), "Ana") for i in range(1, 6)], CLASS_REGISTERS_SCHEMA
    )
    for f in files:
        spark.createDataFrame([f], WORKBOOK_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ist.start_register_ingest(spark, landing, lambda: registers, state).awaitTermination()
    rows = sorted((r["file_id"], r["weekly_classes"]) for r in ist.current_register_table(spark, state).collect())
    assert rows == [(4, 4.0), (5, 5.0)]


def test_landings_of_a_failed_batch_are_applied_by_the_next_run(spark):
    import pytest

    from teachload.streaming.ingest_stream import current_roster_table, upsert_landings

    state = tempfile.mkdtemp(prefix="failed-")
    files = spark.createDataFrame(
        [(1, "a.xlsx", ts(1), ts(1, 1), 10, []), (2, "b.xlsx", ts(2), ts(2, 1), 10, [])], WORKBOOK_FILES_SCHEMA
    )
    registers = spark.createDataFrame(
        [register(1, 2, "X", 4.0, "Ana"), register(2, 2, "Y", 6.0, "Bia")], CLASS_REGISTERS_SCHEMA
    )
    roster = spark.createDataFrame(
        [(1, 2, 7, "Ana", "C1", "S1", "P1", "DE"), (2, 2, 8, "Bia", "C2", "S1", "P1", "DE")], STAFF_ROSTER_SCHEMA
    )
    # The staff rows can't be written at first: an error made up for the test.
    broken = roster.withColumn("regime", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        upsert_landings(files.where("file_id = 1"), lambda: registers, state, lambda: broken)
    assert upsert_landings(files, lambda: registers, state, lambda: roster) == 2
    assert sorted(r["teacher_1"] for r in current_register_table(spark, state).collect()) == ["Ana", "Bia"]
    assert sorted(r["teacher"] for r in current_roster_table(spark, state).collect()) == ["Ana", "Bia"]


def test_running_ingest_finds_rows_that_land_later(spark):
    run = tempfile.mkdtemp(prefix="running-")
    landing, table, state = (os.path.join(run, x) for x in ("landing", "registers", "state"))

    def land(file_id, path, day, weekly):
        row = register(file_id, 2, "X", weekly, "Ana")
        spark.createDataFrame([row], CLASS_REGISTERS_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        log = spark.createDataFrame([(file_id, path, ts(day), ts(day, 1), 10, [])], WORKBOOK_FILES_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(landing)

    land(1, "a.xlsx", 1, 1.0)
    query = start_register_ingest(spark, landing, lambda: spark.read.parquet(table), state, available_now=False)
    try:
        query.processAllAvailable()
        land(2, "b.xlsx", 2, 2.0)
        land(3, "a.xlsx", 3, 3.0)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["file_id"], r["weekly_classes"]) for r in current_register_table(spark, state).collect())
    assert got == [(2, 2.0), (3, 3.0)]


def test_a_late_row_commits_only_its_own_sums(spark):
    run = tempfile.mkdtemp(prefix="late-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    parts = [[register(1, i, "A", 4.0, f"T{i}") for i in range(2, 40)], [register(1, 99, "B", 2.0, "T2")]]
    for part in parts:
        spark.createDataFrame(part, CLASS_REGISTERS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(CLASS_REGISTERS_SCHEMA).parquet(source)
        start_workload_stream(spark, stream, state).awaitTermination()
    sizes = spark.read.parquet(os.path.join(state, "batch_sums", "sums")).groupBy("version").count().orderBy("version")
    assert [r["count"] for r in sizes.collect() if r["count"]] == [39, 2]
