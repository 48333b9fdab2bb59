"""Archives: exact round trip, filters taken over by the reader, other writers' files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from calibra.llm import warc


def test_pages_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 20_000
    rows = [(5, "http://a/\r\nx", "same"), (3, None, "same"), (9, "u", "same"), (3, "v", "same"), (4, "w", None), (6, "x", ""),
            (7, "y", long), (8, "z", "WARC/1.1\r\n\r\n"), (None, "n", "same"), (None, "n", "alone")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, first string")
    folder = f"{tmp_path}/archive"
    assert warc.archive_pages(pages, folder) == len(rows)
    got = warc.read_warc(spark, folder).collect()
    assert len(got) == len(rows)
    name = "<urn:page:{}>".format
    found = {(r.record_id, r.record_type, r.refers_to) for r in got}
    assert found == {
        (name(3), "response", None), (name(5), "revisit", name(3)), (name(9), "revisit", name(3)), (name(""), "response", None),
        (name(4), "response", None), (name(6), "revisit", name(4)), (name(7), "response", None), (name(8), "response", None)}
    texts = {name(k): (t or "").encode() for k, _, t in rows if k}
    for r in got:
        if r.record_id in texts:
            want = texts[r.record_id]
            assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(want).digest()).decode()
            assert int(r.payload_length) == len(want)
            assert r.payload == (None if r.record_type == "revisit" else want)


def test_filters_reach_the_reader(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "same" if i % 2 else f"t{i}") for i in range(20)], "page_id long, url string, html string")
    folder = f"{tmp_path}/archive"
    warc.archive_pages(pages, folder)
    archive = warc.read_warc(spark, folder)
    assert archive.filter("record_type = 'revisit'").count() == 9
    assert archive.filter("record_id in ('<urn:page:2>', '<urn:page:4>') and payload is not null").count() == 2
    assert warc.read_warc(spark, folder, payload=False).filter("payload is not null").count() == 0


class _Counted:
    """An inflating object that adds up what it gives out."""

    total = 0

    def __init__(self, real):
        self.real = real

    def __getattr__(self, name):
        return getattr(self.real, name)

    def decompress(self, *args):
        out = self.real.decompress(*args)
        _Counted.total += len(out)
        return out


def test_only_headers_of_unwanted_records_are_inflated(monkeypatch):
    records = [{"record_id": str(i), "target_uri": "u", "refers_to": None, "payload": b"some text " * 2000} for i in range(50)]
    archive = b"".join(map(warc._record, records))
    real = zlib.decompressobj
    monkeypatch.setattr(warc.zlib, "decompressobj", lambda bits: _Counted(real(bits)))
    for wanted, payload, n, most in ((lambda h: False, True, 0, 1024), (lambda h: True, False, 50, 1024),
                                     (lambda h: h["WARC-Record-ID"] == "7", True, 1, 1500), (lambda h: True, True, 50, 21_000)):
        _Counted.total = 0
        assert len(list(warc._inflated(io.BytesIO(archive), wanted, payload))) == n
        assert _Counted.total <= 50 * most
    assert _Counted.total > 50 * 20_000


def test_members_without_lengths_and_empty_folders(spark, tmp_path):
    block = b"some text"
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 9\r\n\r\n" + block + b"\r\n\r\n"
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(record % t) for t in (b"warcinfo", b"resource", b"metadata")))
    rows = warc.read_warc(spark, str(tmp_path)).filter("record_type <> 'resource'").collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [("warcinfo", block), ("metadata", block)]
    (tmp_path / "none").mkdir()
    assert warc.read_warc(spark, f"{tmp_path}/none").count() == 0


def test_payloads_are_measured_not_believed(spark, tmp_path):
    texts = [b"", b"some text", "é".encode() * 5000]
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Payload-Digest: sha1:WRONG\r\nX-Payload-Length: 3\r\nContent-Length: {}\r\n\r\n"
    # Made-up records whose headers don't fit their payloads.
    records = [head.format("response", len(t)).encode() + t + b"\r\n\r\n" for t in texts] + [head.format("revisit", 0).encode() + b"\r\n\r\n"]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = {(r.payload_length, r.payload_digest) for r in warc.measure_payloads(warc.read_warc(spark, str(tmp_path))).collect()}
    assert got == {("3", "sha1:WRONG")} | {
        (str(len(t)), "sha1:" + base64.b32encode(hashlib.sha1(t).digest()).decode()) for t in texts}


def test_damaged_record_is_refused(spark, tmp_path):
    record = bytearray(warc._record({"record_id": "a", "target_uri": "u", "refers_to": None, "payload": b"some text"}))
    record[-8] ^= 1  # deliberately corrupted: the first byte of the checksum
    (tmp_path / "x.warc.gz").write_bytes(record)
    with pytest.raises(Exception, match="damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()
