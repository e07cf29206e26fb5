"""Landing-log reports on small made-up landings."""

from __future__ import annotations

import datetime as dt

from teachload.plans import ingest
from teachload.schema import CLASS_REGISTERS_SCHEMA, WORKBOOK_FILES_SCHEMA

NAN = float("nan")


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def row(file_id, row_no, code, weekly, teacher):
    return (file_id, row_no, code, 2025, 1, "Superior", None, "C", "G", weekly,
            teacher, None, None, None, None, None)


def files_df(spark):
    # Made-up landings: a.xlsx exported three times (the third lands late), b.xlsx once.
    return spark.createDataFrame(
        [
            (1, "a.xlsx", ts(1), ts(1, 1), 10, ["Diários", "Docentes"]),
            (2, "a.xlsx", ts(4), ts(4, 2), 10, ["Diários"]),
            (3, "a.xlsx", ts(3), ts(20, 0), None, ["Docentes", "Diários"]),
            (9, "b.xlsx", ts(2), ts(2, 1), 10, []),
        ],
        WORKBOOK_FILES_SCHEMA,
    )


def test_export_changes_compare_sets_of_rows(spark):
    registers = spark.createDataFrame(
        [
            row(1, 2, "same", NAN, None), row(1, 3, "same", 2.0, "Ana"),
            row(1, 4, "edited", 4.0, "Bia"),
            row(1, 5, "gone", 1.0, "Cid"),
            row(1, 6, "dup", 3.0, "Davi"), row(1, 7, "dup", 3.0, "Davi"),
            row(1, 8, None, 1.0, "Eva"),  # no code: ignored
            row(3, 2, "same", 2.0, "Ana"), row(3, 3, "same", NAN, None),  # reordered copy
            row(3, 4, "edited", 5.0, "Bia"),
            row(3, 5, "dup", 3.0, "Davi"),  # one copy of the same content
            row(3, 6, "new", 2.0, "Fia"),
            row(2, 2, "same", 2.0, "Ana"),
        ],
        CLASS_REGISTERS_SCHEMA,
    )
    got = [tuple(r) for r in ingest.register_changes_between_exports(files_df(spark), registers).collect()]
    # Exports of a.xlsx by modification time: 1, then 3, then 2.
    assert sorted(got) == [
        ("a.xlsx", 1, 3, 1, 1, 1, 2),  # added new; removed gone; changed edited; same, dup
        ("a.xlsx", 3, 2, 0, 3, 1, 0),  # only "same" survives, without its NaN row
    ]


def test_latest_exports_and_landing_delays(spark):
    files = files_df(spark)
    latest = {r["path"]: (r["file_id"], r["exports"]) for r in ingest.latest_exports(files).collect()}
    assert latest == {"a.xlsx": (2, 3), "b.xlsx": (9, 1)}
    delays = {r["file_id"]: tuple(r)[2:] for r in ingest.landing_delay_report(files).collect()}
    assert delays[1] == (3600, False, False)
    assert delays[3] == (17 * 86400, True, True)  # landed after the newer export 2
    assert delays[2] == (7200, False, False)


def test_workbook_validation_statuses(spark):
    registers = spark.createDataFrame([row(1, 2, "x", 1.0, "Ana"), row(1, 2, "x", 1.0, "Ana")],
                                      CLASS_REGISTERS_SCHEMA)
    roster = spark.createDataFrame([], "file_id long, row_no long")
    got = {r["file_id"]: (r["register_sheet"], r["has_staff_sheet"], r["register_rows"], r["status"])
           for r in ingest.workbook_validation(files_df(spark), registers, roster).collect()}
    assert got == {
        1: ("Diários", True, 1, "ok"),
        2: ("Diários", False, 0, "no_staff_sheet"),
        3: ("Docentes", True, 0, "empty"),
        9: (None, False, 0, "no_staff_sheet"),
    }
