"""Web archives (WARC): written with revisits for repeated payloads, read despite damage.

Archives hold one record in each gzip member. Tasks write them to a shared folder under
names that are never used twice, and only those of finished tasks are listed, so a lost
executor leaves no half archive behind in the list.

The reader checks each record: that it is whole, its member's checksum, its length and
its digests. Where a check fails it searches for the next gzip member or version line at
which a record stands that passes them all, goes on from there, and reports the bytes
between as a gap. A broken record so costs itself only, never what follows it. Archives
with plain records, as other programs write them, are read in the same way.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.session import work_path
from teachload.sources.sinks import write_table

START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: The longest start that the search may find, less one byte.
OVERLAP = 9
CHUNK = 1 << 20
END = b"\r\n\r\n"
HTTP = "application/http; msgtype=response"
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, start long, end long, problem string, record_type string, id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
COLUMNS = [c.split()[0] for c in RECORDS.split(", ")]


class Damaged(Exception):
    """No sound record starts here; the text says why."""


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(value) -> str:
    return f"<urn:record:{'' if value is None else quote(str(value))}>"


def _named(uri: str | None) -> str | None:
    return unquote(uri.removeprefix("<urn:record:").removesuffix(">")) or None if uri else None


def make_record(id_, uri, payload: bytes, refers_to, is_revisit: bool, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _name(id_),
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": _name(refers_to) if is_revisit else None,
        "WARC-Profile": SAME if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": HTTP,
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def _header(data: bytes, at: int = 0) -> tuple[dict[str, str], int]:
    """The fields of the header at ``at``, by lower-case name, and where it ends."""
    end = data.find(END, at)
    if end < 0:
        raise Damaged("the header has no end")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    if not all(":" in line for line in lines):
        raise Damaged("a header line has no colon")
    pairs = [(k.strip().lower(), v.strip()) for k, v in (line.split(":", 1) for line in lines)]
    # A record cut within its header runs on into the next record's.
    names = [k for k, _ in pairs if k.startswith("warc-") and k != "warc-concurrent-to"]
    if len(names) > len(set(names)):
        raise Damaged("the header runs into another")
    return dict(pairs), end + len(END)


def _length(fields: dict[str, str]) -> int:
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no valid length")
    return int(length)


def parse_record(data: bytes) -> dict:
    """The parts of a record that fills ``data``, after all checks."""
    if not START.match(data) or data[:4] != b"WARC":
        raise Damaged("no version line")
    fields, at = _header(data)
    end = at + _length(fields)
    if data[end:] != END:
        raise Damaged("the record is shorter or longer than it says")
    block, kind = data[at:end], fields.get("warc-type")
    stated = fields.get("warc-block-digest")
    if stated and stated.startswith("sha1:") and stated != f"sha1:{base32_sha1(block)}":
        raise Damaged("the block differs from its digest")
    digest, payload, size = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, body = _header(block)
        payload = block[body:]
        size = _length(http) if kind == "revisit" else len(payload)
    if kind == "revisit":
        payload = None
    else:
        found = base32_sha1(payload)
        if digest not in (None, found) and fields["warc-payload-digest"].startswith("sha1:"):
            raise Damaged("the payload differs from its digest")
        digest = found
    return {
        "record_type": kind,
        "id": _named(fields.get("warc-record-id")),
        "uri": fields.get("warc-target-uri"),
        "refers_to": _named(fields.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _record_at(file, at: int, size: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends."""
    head = file.read_at(min(CHUNK, size - at), at)
    if head.startswith(b"\x1f\x8b"):
        member, parts, end = zlib.decompressobj(31), [], at
        while not member.eof:
            if end == size:
                raise Damaged("the archive ends within a member")
            chunk = head if end == at else file.read_at(min(CHUNK, size - end), end)
            try:
                parts.append(member.decompress(chunk))
            except zlib.error as error:
                raise Damaged(f"the member is broken: {error}") from None
            end += len(chunk)
        return parse_record(b"".join(parts)), end - len(member.unused_data)
    if not START.match(head):
        raise Damaged("no record starts here")
    fields, body = _header(head)
    end = at + body + _length(fields) + len(END)
    # A wrong length is found without reading as much.
    if end > size or file.read_at(len(END), end - len(END)) != END:
        raise Damaged("the record is shorter or longer than it says")
    return parse_record(head[: end - at] if end - at <= len(head) else file.read_at(end - at, at)), end


def _next_start(file, at: int, size: int) -> int:
    """Where the next member or version line may start; ``size`` if nowhere."""
    while at < size:
        chunk = file.read_at(min(CHUNK, size - at), at)
        if found := START.search(chunk):
            return at + found.start()
        at += max(1, len(chunk) - OVERLAP) if at + len(chunk) < size else len(chunk)
    return size


def salvage(file, size: int):
    """``(start, end, record, problem)`` of every sound record and of every gap, in order."""
    at, gap, why = 0, None, None
    while at < size:
        try:
            record, end = _record_at(file, at, size)
        except Damaged as problem:
            if gap is None:
                gap, why = at, str(problem)
            at = _next_start(file, at + 1, size)
            continue
        if gap is not None:
            yield gap, at, {}, why
            gap = None
        yield at, end, record, None
        at = end
    if gap is not None:
        yield gap, size, {}, why


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_archives(
    records: DataFrame, folder: str | None = None, archive_bytes: int = 1 << 28, date: dt.datetime | None = None
) -> DataFrame:
    """Writes ``id, uri, payload, refers_to, is_revisit`` as records; ``path, records`` of each archive.

    ``folder`` must be one that all executors share; without it, a new one under the session's
    work folder is taken. An archive is closed once it exceeds ``archive_bytes``. A null payload is
    empty; null ids and addresses are left out.
    """
    folder = folder or work_path(records.sparkSession, "archives", fresh=True)
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name, out, n = None, None, 0
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, n = store.open_output_stream(f"{base}/{name}", compression=None), 0
                record = make_record(row.id, row.uri, row.payload or b"", row.refers_to, row.is_revisit, date)
                out.write(gzip.compress(record, 6, mtime=0))
                n += 1
                if out.tell() > archive_bytes:
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    text = [F.col(c).cast("string").alias(c) for c in ("id", "uri", "refers_to")]
    rows = records.select(*text, "payload", "is_revisit")
    return write_table(rows.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in ``path``, and every gap between sound records.

    A gap has a ``problem`` and where it starts and ends; a record has null there. Revisits have the
    size and digest of the payload that they refer to, and no payload. ``payloads=False`` leaves all
    payloads out. One task reads an archive, record by record; an empty archive gives no rows.
    """

    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                store, place = _store(path)
                with store.open_input_file(place) as file:
                    rows, held = [], 0
                    for start, end, record, problem in salvage(file, file.size()):
                        if not payloads:
                            record["payload"] = None
                        held += len(record.get("payload") or b"") + 200
                        row = dict.fromkeys(COLUMNS) | record
                        rows.append(row | {"path": path, "start": start, "end": end, "problem": problem})
                        if held > 1 << 24:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    paths = archives.select("path")
    return paths.repartition(max(1, min(paths.count(), 20_000))).mapInPandas(read, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS).astype({"payload_bytes": "Int64"})


def mark_revisits(pages: DataFrame, id_col: str, uri_col: str, payload: Column, least: int = 0) -> DataFrame:
    """Pages as records: of equal payloads that with the smallest id is kept, others refer to it.

    Payloads under ``least`` bytes are all kept. A null id comes after all others; rows equal in
    id and payload are treated alike, so if theirs is the smallest id, all are kept.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(uri_col).alias("uri"),
        F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= least)
        .groupBy("content")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Written first, so that the payloads of a very common page can be joined in several tasks.
    first = write_table(first.select("content", "first"), "repeated_payloads")
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.lit(False))
    return rows.join(first, "content", "left").select(
        "id", "uri", "payload", F.when(revisit, F.col("first")).alias("refers_to"), revisit.alias("is_revisit")
    )
