"""Web archives: round trips, and what is left of archives that were damaged on purpose."""

from __future__ import annotations

import gzip
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from teachload.llm import warc

DATE = "2024-01-01T00:00:00Z"


def pieces(compressed: bool, n: int = 12) -> list[bytes]:
    bodies = [b"", b"WARC/1.1\r\nnot a record", *(os.urandom(i * 50) + b"\r\n\r\n" for i in range(n - 2))]
    records = [warc.make_record(i, f"http://made.up/{i}", b, None, False, DATE) for i, b in enumerate(bodies)]
    return [gzip.compress(r) if compressed else r for r in records]


def read(data: bytes):
    """Ids of the sound records and the gaps between them."""
    found = list(warc.salvage(pa.BufferReader(data), len(data)))
    assert [f[0] for f in found] == [0, *(f[1] for f in found)][: len(found)]
    return [int(r["id"]) for _, _, r, why in found if why is None], [(s, e) for s, e, _, why in found if why]


@pytest.mark.parametrize("compressed", [True, False])
def test_only_the_damaged_record_is_lost(compressed):
    parts = pieces(compressed)
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    assert read(b"".join(parts)) == (list(range(12)), [])
    pick = random.Random(1)
    for i in range(12):
        rest = [j for j in range(12) if j != i]
        # No checksum covers the header of a plain record, so only its block is touched.
        body = 20 if compressed else parts[i].index(b"\r\n\r\n") + 4
        at = pick.randrange(body, len(parts[i]) - 8)
        flipped = parts[i][:at] + bytes([parts[i][at] ^ 1]) + parts[i][at + 1 :]
        assert read(b"".join([*parts[:i], flipped, *parts[i + 1 :]])) == (rest, [(starts[i], starts[i + 1])])
        at = pick.randrange(20, len(parts[i]) - 8)
        cut = b"".join([*parts[:i], parts[i][:at], *parts[i + 1 :]])
        assert read(cut) == (rest, [(starts[i], starts[i] + at)])


def test_noise_and_wrong_lengths_are_gaps(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 500)
    plain, packed = pieces(False), pieces(True)
    assert read(b"") == ([], [])
    assert read(b"\x1f\x8b\x08 noise") == ([], [(0, 9)])
    long = plain[3].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 99", 1)
    assert read(long + b"x" * 2000 + plain[4] + packed[5]) == ([4, 5], [(0, len(long) + 2000)])


def test_pages_come_back_from_their_archives(spark):
    pages = [(3, "http://a/b c\r\nX: y", "same", 1), (1, None, "same", 1), (2, "u", "", 1), (5, "u", None, 1)]
    pages += [(1, None, "same", 1), (None, "u", "same", 1), (9, "ü", "é" * 300_000, 1), (10, "u", "one", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload int")
    marked = warc.mark_revisits(df, "page_id", "url", F.col("html"))
    archives = warc.write_archives(marked, archive_bytes=1)
    assert archives.count() == len(pages)
    got = warc.read_archives(archives).drop("path").collect()
    assert all(r.problem is None for r in got)
    text = lambda r: None if r.payload is None else bytes(r.payload).decode()
    rows = [(r.id, r.record_type, r.refers_to, r.payload_bytes, text(r)) for r in got]
    want = [
        ("3", "revisit", "1", 4, None),
        ("1", "response", None, 4, "same"),
        ("1", "response", None, 4, "same"),
        (None, "revisit", "1", 4, None),
        ("2", "response", None, 0, ""),
        ("5", "revisit", "2", 0, None),
        ("9", "response", None, 600_000, "é" * 300_000),
        ("10", "response", None, 3, "one"),
    ]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert {r.payload_digest for r in got if r.payload_bytes == 4} == {warc.base32_sha1(b"same")}
    assert "http://a/b%20c%0D%0AX:%20y" in {r.uri for r in got}


def test_no_pages_need_no_archive(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(df, "page_id", "url", F.col("html")))
    assert archives.collect() == [] and warc.read_archives(archives).collect() == []
