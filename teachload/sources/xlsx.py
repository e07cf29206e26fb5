"""Decoding one spreadsheet workbook (Office Open XML) into rows.

Only the standard library and pandas are used, and the module is pickled by
value, so executors decode workbooks without the package being installed
there. A
workbook is a zip archive: ``xl/workbook.xml`` lists the sheets in order,
``xl/_rels/workbook.xml.rels`` maps each sheet to its part, and
``xl/sharedStrings.xml`` holds the text that cells refer to by index.

Cell rules follow the common spreadsheet reader's defaults: the first row
holds the headers; text cells equal to a missing-value token are missing; an
error cell is missing; a formula cell gives its cached value; numbers are
floats.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class SheetNotFound(KeyError):
    """The requested sheet is not in the workbook."""


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Text of a string item: its ``t`` element or its rich-text runs, phonetic runs aside."""
    parts = []
    for child in node:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            t = child.find(f"{MAIN}t")
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        out.append((sheet.get("name"), posixpath.normpath(path)))
    return out


def shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        data = archive.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{MAIN}si")]


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return _text_of(node) if node is not None else None
    v = cell.find(f"{MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return v.text.strip() == "1"
    if kind == "e":
        return None
    return float(v.text)


def iter_sheet_rows(
    content: bytes, sheet: int | str
) -> Iterator[tuple[int, list]]:
    """``(sheet row number, cell values by column)`` of one sheet, in sheet order.

    ``sheet`` is a position (0 = first sheet in workbook order) or a name.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = sheet_parts(archive)
        if isinstance(sheet, int):
            if sheet >= len(parts):
                raise SheetNotFound(sheet)
            part = parts[sheet][1]
        else:
            found = [p for name, p in parts if name == sheet]
            if not found:
                raise SheetNotFound(sheet)
            part = found[0]
        strings = shared_strings(archive)
        with archive.open(part) as stream:
            row_no = 0
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != f"{MAIN}row":
                    continue
                # A row without a number follows the one before it.
                row_no = int(elem.get("r") or row_no + 1)
                values: dict[int, object] = {}
                next_col = 0
                for cell in elem.iter(f"{MAIN}c"):
                    ref = cell.get("r")
                    col = column_index(ref) if ref else next_col
                    values[col] = _cell_value(cell, strings)
                    next_col = col + 1
                width = max(values) + 1 if values else 0
                yield row_no, [values.get(i) for i in range(width)]
                elem.clear()


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [name for name, _ in sheet_parts(archive)]


def sheet_names_series(contents: pd.Series) -> pd.Series:
    """Sheet names of each workbook in a batch of file contents."""
    return contents.map(sheet_names)


#: A plain decimal number; texts like ``inf`` or ``1_0`` are not numbers here.
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _convert(value, kind: str, tokens: frozenset):
    if value is None:
        return None
    if isinstance(value, str):
        if value in tokens:
            return None
        if kind == "string":
            return value
        if not NUMBER.fullmatch(value):
            return None
        number = float(value)
    elif isinstance(value, bool):
        if kind == "string":
            return "True" if value else "False"
        number = float(value)
    else:
        number = value
        if kind == "string":
            return str(int(number)) if number.is_integer() else repr(number)
    if number != number:
        return None
    if kind in ("int", "bigint"):
        return int(number) if number.is_integer() else None
    return number


def iter_records(
    content: bytes,
    sheet: int | str,
    header_map: dict[str, str],
    kinds: dict[str, str],
    tokens: frozenset,
) -> tuple[list[str], Iterator[tuple[int, dict]]]:
    """Missing columns and a lazy iterator of typed ``(row number, record)`` pairs.

    ``header_map`` maps sheet headers to column names; ``kinds`` gives each
    column's type (``string``, ``int``, ``bigint`` or ``double``). Rows are
    decoded as the sheet part is streamed, never held all at once. Headers are
    read from row 1 only: without it, every column is missing.
    """
    rows = iter_sheet_rows(content, sheet)
    header = next(rows, None)
    if header is None or header[0] != 1:
        return sorted(kinds), iter(())
    positions = {}
    for i, h in enumerate(header[1]):
        name = header_map.get(h if isinstance(h, str) else None)
        if name is not None and name not in positions:
            positions[name] = i
    missing = [c for c in kinds if c not in positions]

    def records():
        for row_no, cells in rows:
            yield row_no, {
                name: _convert(cells[i] if i < len(cells) else None, kinds[name], tokens)
                for name, i in positions.items()
            }

    return missing, records()


def decode_rows(
    content: bytes,
    sheet: int | str,
    header_map: dict[str, str],
    kinds: dict[str, str],
    tokens: frozenset,
) -> tuple[list[tuple[int, dict]], list[str]]:
    """All typed rows of one sheet and its missing columns (for small sheets and tests)."""
    missing, records = iter_records(content, sheet, header_map, kinds, tokens)
    return list(records), missing


def make_decoder(
    sheet: int | str | None,
    header_map: dict[str, str],
    kinds: dict[str, str],
    tokens: frozenset,
    skip_sheet: str | None = None,
    optional: tuple[str, ...] = (),
    chunk_rows: int = 50_000,
):
    """A ``mapInPandas`` function from ``path, content`` batches to typed rows.

    ``sheet`` is a position or a name; ``None`` means the first sheet whose
    name is not ``skip_sheet``. Workbooks without the sheet yield no rows; a
    sheet lacking a mapped header raises, naming every missing column, unless
    the column is ``optional`` and so reads as null. Rows
    leave in frames of at most ``chunk_rows``.
    """
    columns = ["source_file", "row_no", *kinds]

    def pick(content: bytes):
        if sheet is not None:
            return sheet
        names = sheet_names(content)
        return next((i for i, n in enumerate(names) if n != skip_sheet), None)

    def frame(records):
        out = pd.DataFrame.from_records(records, columns=columns)
        out["row_no"] = out["row_no"].astype("int64")
        for name, kind in kinds.items():
            if kind in ("int", "bigint"):
                out[name] = out[name].astype("Int64")
            elif kind == "double":
                out[name] = out[name].astype("float64")
            else:
                out[name] = out[name].astype("object")
        return out

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target = pick(content)
                if target is None:
                    continue
                try:
                    missing, rows = iter_records(content, target, header_map, kinds, tokens)
                except SheetNotFound:
                    continue
                missing = [c for c in missing if c not in optional]
                if missing:
                    raise ValueError(f"{path}: missing required column(s): {', '.join(missing)}")
                chunk = []
                for n, r in rows:
                    chunk.append({"source_file": path, "row_no": n, **r})
                    if len(chunk) >= chunk_rows:
                        yield frame(chunk)
                        chunk = []
                if chunk:
                    yield frame(chunk)

    return decode


cloudpickle.register_pickle_by_value(sys.modules[__name__])
