"""Open demand, regime capacity and uploaded workbooks on small made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from teachload.plans import demand, uploads
from teachload.schema import CLASS_REGISTERS_SCHEMA, STAFF_ROSTER_SCHEMA, WORKBOOK_FILES_SCHEMA
from teachload.sources import xlsx
from teachload.sources.workbooks import REGISTER_HEADERS, STAFF_HEADERS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
YEAR_LONG = "Técnico Integrado"


def register(file_id, row_no, year, term, weekly, *teachers, modality="Superior", flag="Não"):
    slots = [*teachers, *[None] * (6 - len(teachers))]
    return (file_id, row_no, "X", year, term, modality, flag, "C", "G", weekly, *slots)


def landing(file_id, path, day):
    at = dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)
    return (file_id, path, at, at, 1, ["Diários"])


def test_open_demand_counts_current_exports_in_every_period(spark):
    files = spark.createDataFrame([landing(1, "a", 1), landing(2, "a", 2), landing(3, "b", 1)], WORKBOOK_FILES_SCHEMA)
    rows = [
        register(1, 2, 2025, 1, 99.0),  # superseded export
        register(2, 2, 2025, 1, 4.0),
        register(2, 2, 2025, 1, 4.0),  # landed twice
        register(2, 3, 2025, 2, None, "A DEFINIR"),
        register(2, 4, 2025, 1, 3.0, "A DEFINIR", "Ana"),
        register(2, 5, 2025, 1, 3.0, "-"),
        register(2, 6, 2025, 1, 8.0, flag="Sim"),
        register(3, 2, 2025, None, 6.0, "N/A", modality=YEAR_LONG),
        register(3, 3, None, 1, 6.0),
    ]
    got = demand.unassigned_demand(files, spark.createDataFrame(rows, CLASS_REGISTERS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [
        (2025, 1, "a", 1, 0, 4.0), (2025, 1, "b", 1, 0, 6.0), (2025, 2, "a", 1, 1, 0.0), (2025, 2, "b", 1, 0, 6.0)
    ]


def test_regime_capacity_uses_the_latest_statement_and_first_staff_row(spark):
    registers = spark.createDataFrame(
        [register(1, i, 2025, 1, 6.0, t) for i, t in enumerate(["Ana", "Bia", "Cid"], 2)], CLASS_REGISTERS_SCHEMA
    )
    roster = spark.createDataFrame(
        [(1, 2, 1, "Ana", "C1", "S", "P", "DE"), (2, 2, 1, "Ana", "C2", "S", "P", "20h"),
         (1, 3, 2, "Bia", "C1", "S", "P", None), (2, 3, 2, "Bia", "C1", "S", "P", "DE")],
        STAFF_ROSTER_SCHEMA,
    )
    baselines = spark.createDataFrame(
        [(1, "DE", 10.0), (3, "DE", 8.0), (4, "DE", None), (5, "DE", float("nan")), (2, None, 5.0)],
        "baseline_id long, regime string, weekly_classes double",
    )
    got = sorted(map(tuple, demand.regime_capacity(registers, roster, baselines).collect()))
    assert got == [
        (2025, 1, "Ana", "C1", "DE", 6.0, 8.0, -2.0),
        (2025, 1, "Bia", "C1", None, 6.0, None, None),
        (2025, 1, "Cid", None, None, 6.0, None, None),
    ]


def workbook(**sheets) -> bytes:
    """A small workbook; cells and rows carry no references."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        package = "http://schemas.openxmlformats.org/package/2006/relationships"
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        archive.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}">{links}</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            cell = lambda v: f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else (
                f'<c t="inlineStr"><is><t>{v}</t></is></c>' if v is not None else "<c/>"
            )
            body = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
            archive.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


def test_uploads_never_mix_and_say_why_they_are_rejected(spark):
    needed = [h for h in REGISTER_HEADERS if h not in ("Código do Diário", "Turma")]
    staff = [h for h in STAFF_HEADERS if h not in ("Matrícula", "Regime")]
    rows = [
        [2025, 1, "Superior", "Não", "C", 4, "Ana", "Bia", None, None, None, None],
        [2025, None, YEAR_LONG, "Não", "C", 6, "Ana", None, None, None, None, None],
        [2025, 2, "Superior", "Sim", "C", 9, "Ana", None, None, None, None, None],
    ]
    good = workbook(Diários=[needed, *rows], Docentes=[staff, ["Ana", "C1", "S1", "P1"], ["Ana", "C2", "S2", "P2"]])
    other = workbook(Diários=[needed, rows[0]], Docentes=[staff])
    content = [good, other, good[:200], None, workbook(Diários=[needed]),
               workbook(Diários=[needed[1:]], Docentes=[staff[:3]])]
    df = spark.createDataFrame([(i, "same.xlsx", bytearray(c) if c else None) for i, c in enumerate(content)],
                               "upload_id long, path string, content binary")
    scanned = uploads.scan_uploads(df)
    got = sorted(map(tuple, uploads.workload_from_workbooks(scanned).collect()))
    assert got == [
        (0, 2025, 1, "Ana", "C1", "S1", "P1", 8.0),
        (0, 2025, 1, "Bia", None, None, None, 2.0),
        (1, 2025, 1, "Ana", None, None, None, 2.0),
        (1, 2025, 1, "Bia", None, None, None, 2.0),
    ]
    reasons = {r.upload_id: r.reason for r in uploads.rejected_workbooks(scanned).collect()}
    assert set(reasons) == {2, 3, 4, 5} and reasons[2].startswith("unreadable")
    assert reasons[4] == "no sheet for staff"
    assert reasons[5] == "registers without Ano Letivo; staff without Lotação"


def test_labels_keep_the_utc_clock_where_the_session_skips_an_hour(spark):
    from teachload.functions.formatting import format_timestamp, utc_year

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = "timestamp_seconds({})".format
        df = spark.sql(f"SELECT {at(1741487400)} AS a, {at(-1)} AS b")
        row = df.select(format_timestamp("a"), format_timestamp("b"), utc_year("b")).first()
        assert tuple(row) == ("09/03/2025 às 02:30", "31/12/1969 às 23:59", 1969)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_export_comparison_forces_no_broadcast(spark):
    from teachload.plans.ingest import register_changes_between_exports

    files = spark.createDataFrame([landing(1, "a", 1), landing(2, "a", 2)], WORKBOOK_FILES_SCHEMA)
    registers = spark.createDataFrame([register(1, 2, 2025, 1, 4.0), register(2, 2, 2025, 1, 5.0)], CLASS_REGISTERS_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = register_changes_between_exports(files, registers)
        assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in changes.collect()] == [("a", 1, 2, 0, 0, 1, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_no_load_is_lost_between_names_and_persons(spark):
    from teachload.plans.roster import workload_by_person

    registers = spark.createDataFrame(
        [register(1, i, 2025, 1, 6.0, t) for i, t in enumerate(["Ana", "ANA", "Bia", "Cid"], 2)], CLASS_REGISTERS_SCHEMA
    )
    roster = spark.createDataFrame(
        [(1, 2, 7, "Ana", "C", "S", "P", "DE"), (1, 3, 7, "ANA", "C", "S", "P", "DE"), (1, 4, None, "Bia", "C", "S", "P", "DE")],
        STAFF_ROSTER_SCHEMA,
    )
    got = sorted(map(tuple, workload_by_person(registers, roster, 2025, 1).collect()), key=str)
    assert got == [(7, 2, "ANA", 12.0), (None, 1, "Bia", 6.0), (None, 1, "Cid", 6.0)]


def test_headers_count_in_row_1_only(spark):
    """Made-up workbooks: one as it should be, one whose headers stand in row 3."""
    needed = [h for h in REGISTER_HEADERS if h not in ("Código do Diário", "Turma")]
    staff = [h for h in STAFF_HEADERS if h not in ("Matrícula", "Regime")]
    row = [2025, 1, "Superior", "Não", "C", 4, "Ana", None, None, None, None, None]
    whole = workbook(A=[needed, row], Docentes=[staff])
    low = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as old, zipfile.ZipFile(low, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            new.writestr(name, text.replace("<row>", '<row r="3">', 1) if name.endswith("s1.xml") else text)
    uploads_ = spark.createDataFrame(
        [(1, "a", whole), (2, "a", low.getvalue())], "upload_id long, path string, content binary"
    )
    scanned = uploads.scan_uploads(uploads_, chunk_rows=1)
    assert [r.upload_id for r in uploads.workload_from_workbooks(scanned).collect()] == [1]
    (rejected,) = uploads.rejected_workbooks(scanned).collect()
    assert rejected.upload_id == 2 and "registers without Ano Letivo" in rejected.reason


def test_only_plain_numbers_are_numbers():
    tokens = frozenset(["nan"])
    texts = ["4", " 2.5 ", "-.5", "1e1", "1_0", "inf", "-Infinity", "nan", "٣", "4h", ""]
    assert [xlsx._convert(t, "double", tokens) for t in texts] == [4.0, 2.5, -0.5, 10.0] + [None] * 7
