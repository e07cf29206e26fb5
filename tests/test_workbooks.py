"""The workbook decoder on hand-written spreadsheet XML, and the table readers' checks.

The archives below are written by hand part by part, so a mistake shared by
a writer and the reader cannot pass; all cell values are made up.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest

from teachload.schema import NULL_TOKENS
from teachload.sources import xlsx
from teachload.sources.tables import MissingColumnsError, read_table
from teachload.sources.workbooks import scan_registers, scan_roster

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"

REGISTER_HEADER = (
    '<row r="1">'
    '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="inlineStr"><is><t>Modalidade</t></is></c>'
    '<c r="E1" t="inlineStr"><is><t>Progressão Parcial</t></is></c>'
    '<c r="F1" t="inlineStr"><is><t>Componente Curricular</t></is></c>'
    '<c r="G1" t="inlineStr"><is><t>Turma</t></is></c>'
    '<c r="H1" t="inlineStr"><is><t>Quantidade de Aulas Semanal</t></is></c>'
    + "".join(
        f'<c r="{col}1" t="inlineStr"><is><t>Docente {i}</t></is></c>'
        for i, col in enumerate("IJKLMN", start=1)
    )
    + '<c r="O1" t="inlineStr"><is><t>Observação</t></is></c>'
    + "</row>"
)

REGISTER_SHEET = (
    f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>'
    + REGISTER_HEADER
    # shared, rich-text and inline strings; a skipped column; a formula with its cached value
    + '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>2025</v></c><c r="C2"><v>2</v></c>'
    '<c r="D2" t="inlineStr"><is><r><t>Técnico </t></r><r><t>Integrado</t></r></is></c>'
    '<c r="H2"><f>2+2</f><v>4</v></c><c r="I2" t="s"><v>4</v></c>'
    '<c r="J2" t="inlineStr"><is><t xml:space="preserve"> </t></is></c>'
    '<c r="K2" t="inlineStr"><is><t>-</t></is></c></row>'
    # error cell, a null token, an empty text
    + '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4" t="e"><v>#VALUE!</v></c>'
    '<c r="H4"><v>2.5</v></c><c r="I4" t="inlineStr"><is><t>#N/A</t></is></c>'
    '<c r="J4" t="inlineStr"><is><t></t></is></c><c r="K4" t="s"><v>5</v></c></row>'
    + "</sheetData></worksheet>"
)

SHARED = (
    f'<?xml version="1.0" encoding="UTF-8"?><sst {NS}>'
    "<si><t>Código do Diário</t></si>"
    "<si><r><t>Ano </t></r><r><t>Letivo</t></r></si>"
    "<si><t>Período Letivo</t><rPh><t>ignored</t></rPh></si>"
    "<si><t>D-1</t></si>"
    "<si><t>Ana Souza</t></si>"
    "<si><t>bia</t></si>"
    "</sst>"
)

STAFF_SHEET = (
    f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>'
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Lotação</t></is></c>'
    '<c r="B1" t="inlineStr"><is><t>Nome do Docente</t></is></c>'
    '<c r="C1" t="inlineStr"><is><t>Campus do mapa</t></is></c>'
    '<c r="D1" t="inlineStr"><is><t>Setor atual do docente</t></is></c>'
    '<c r="E1" t="inlineStr"><is><t>Matrícula</t></is></c>'
    '<c r="F1" t="inlineStr"><is><t>Regime</t></is></c></row>'
    '<row r="2"><c r="A2" t="inlineStr"><is><t>Artes</t></is></c>'
    '<c r="B2" t="s"><v>4</v></c><c r="C2" t="inlineStr"><is><t>CAMPUS-X</t></is></c>'
    '<c r="E2"><v>1234</v></c><c r="F2" t="inlineStr"><is><t>DE</t></is></c></row>'
    "</sheetData></worksheet>"
)


def workbook(sheets: list[tuple[str, str, str]], shared: str | None = SHARED) -> bytes:
    """Archive with sheets ``(name, part file, xml)`` listed in the given order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, (name, _, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{WS_TYPE}" Target="worksheets/{part}"/>'
            for i, (_, part, _) in enumerate(sheets)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PKG}>{rels}</Relationships>")
        for _, part, xml in sheets:
            z.writestr(f"xl/worksheets/{part}", xml)
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


def test_sheet_order_follows_the_workbook_list():
    content = workbook([("Diários", "sheet3.xml", REGISTER_SHEET), ("Docentes", "sheet1.xml", STAFF_SHEET)])
    assert xlsx.sheet_names(content) == ["Diários", "Docentes"]
    first = list(xlsx.iter_sheet_rows(content, 0))
    assert first[0][1][0] == "Código do Diário" and first[0][1][1] == "Ano Letivo"
    assert first[0][1][2] == "Período Letivo"
    assert [n for n, _ in first] == [1, 2, 4]


def test_cells_land_under_their_headers():
    from teachload.sources.workbooks import REGISTER_HEADERS

    content = workbook([("Diários", "sheet3.xml", REGISTER_SHEET)])
    kinds = {
        "register_code": "string", "academic_year": "int", "term": "int", "modality": "string",
        "partial_progression": "string", "course": "string", "class_group": "string",
        "weekly_classes": "double", **{f"teacher_{i}": "string" for i in range(1, 7)},
    }
    rows, missing = xlsx.decode_rows(content, 0, REGISTER_HEADERS, kinds, frozenset(NULL_TOKENS))
    assert missing == []
    (n2, r2), (n4, r4) = rows
    assert (n2, r2["register_code"], r2["academic_year"], r2["term"]) == (2, "D-1", 2025, 2)
    assert r2["modality"] == "Técnico Integrado" and r2["weekly_classes"] == 4.0
    assert (r2["teacher_1"], r2["teacher_2"], r2["teacher_3"]) == ("Ana Souza", " ", "-")
    assert r2["course"] is None and r2["teacher_4"] is None
    assert (n4, r4["academic_year"], r4["weekly_classes"]) == (4, None, 2.5)
    assert (r4["teacher_1"], r4["teacher_2"], r4["teacher_3"]) == (None, None, "bia")


def test_scan_directory_of_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    files = {
        "one.xlsx": workbook([("Diários", "sheet3.xml", REGISTER_SHEET), ("Docentes", "sheet1.xml", STAFF_SHEET)]),
        "staff-first.xlsx": workbook([("Docentes", "sheet1.xml", STAFF_SHEET), ("Planilha1", "sheet2.xml", REGISTER_SHEET)]),
        "no-staff.xlsx": workbook([("Diários", "sheet1.xml", REGISTER_SHEET)]),
    }
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    regs = scan_registers(spark, folder)
    assert regs.columns[:3] == ["source_file", "row_no", "register_code"]
    got = sorted((os.path.basename(r["source_file"]), r["row_no"], r["teacher_1"]) for r in regs.collect())
    assert got == sorted(
        (name, n, t) for name in files for n, t in ((2, "Ana Souza"), (4, None))
    )
    staff = scan_roster(spark, folder).collect()
    assert sorted(os.path.basename(r["source_file"]) for r in staff) == ["one.xlsx", "staff-first.xlsx"]
    row = staff[0]
    assert (row["teacher"], row["campus"], row["sector"], row["registration"]) == (
        "Ana Souza", "CAMPUS-X", None, 1234,
    )


def test_missing_header_names_every_column(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    broken = STAFF_SHEET.replace("Lotação", "Outra").replace("Campus do mapa", "Campus")
    with open(os.path.join(folder, "bad.xlsx"), "wb") as fh:
        fh.write(workbook([("Diários", "sheet1.xml", REGISTER_SHEET), ("Docentes", "sheet2.xml", broken)]))
    with pytest.raises(Exception, match="campus, posting"):
        scan_roster(spark, folder).collect()


def test_table_reader_names_every_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(1, 2, "Ana")], "file_id long, row_no long, teacher string").write.parquet(
        os.path.join(folder, "staff_roster.parquet")
    )
    with pytest.raises(MissingColumnsError) as err:
        read_table(spark, folder, "staff_roster")
    assert err.value.missing == ["campus", "sector", "posting"]


def test_landing_a_workbook_folder(spark):
    from teachload.plans import workload as wl
    from teachload.sources.landing import land_workbooks
    from teachload.sources.tables import read_registers, read_roster, read_workbook_files

    folder = tempfile.mkdtemp(prefix="workbooks-")
    landed = tempfile.mkdtemp(prefix="landed-")
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(workbook([("Diários", "sheet3.xml", REGISTER_SHEET), ("Docentes", "sheet1.xml", STAFF_SHEET)]))
    first = land_workbooks(spark, folder, landed).collect()
    assert [(r["sheet_names"], r["size_bytes"] > 0) for r in first] == [(["Diários", "Docentes"], True)]
    with open(os.path.join(folder, "two.xlsx"), "wb") as fh:
        fh.write(workbook([("Diários", "sheet1.xml", REGISTER_SHEET)]))
    second = land_workbooks(spark, folder, landed).collect()
    assert [os.path.basename(r["path"]) for r in second] == ["two.xlsx"]
    assert land_workbooks(spark, folder, landed).count() == 0

    files = read_workbook_files(spark, landed).collect()
    registers = read_registers(spark, landed)
    assert len(files) == 2 and registers.count() == 4
    assert read_roster(spark, landed).count() == 1
    report = wl.workload_report(registers, read_roster(spark, landed), 2025, 2).collect()
    # Both workbooks hold the same register row with three teachers: 2 x 4/3 each.
    assert [(r["teacher"], r["campus"], r["weekly_load"]) for r in report] == [
        (" ", None, 8 / 3), ("-", None, 8 / 3), ("Ana Souza", "CAMPUS-X", 8 / 3)
    ]


def test_file_freshness_from_the_storage_listing(spark):
    import datetime as dt

    from teachload.sources.workbooks import file_freshness

    folder = tempfile.mkdtemp(prefix="fresh-")
    present = os.path.join(folder, "a.xlsx")
    with open(present, "wb") as fh:
        fh.write(b"made-up bytes")
    stamp = dt.datetime(2025, 3, 7, 14, 5, tzinfo=dt.timezone.utc).timestamp()
    os.utime(present, (stamp, stamp))
    expected = [present, os.path.join(folder, "gone.xlsx"), os.path.join(folder, "no-dir", "b.xlsx")]
    rows = {r["path"]: (r["status"], r["modified_at"]) for r in file_freshness(spark, expected).collect()}
    assert rows[present][0] == "present"
    assert rows[present][1].timestamp() == stamp  # collected as local wall time
    assert rows[expected[1]] == ("missing", None) and rows[expected[2]] == ("missing", None)
