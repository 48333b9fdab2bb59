"""WARC archives: a writer, and a Spark data source that reads only what is asked for.

Records are gzip members of their own whose extra field ``SL`` holds the
member's compressed length, so a reader can pass over a record without
inflating it.  ``spark.read.format("warc")`` plans whole files into partitions,
takes over equality filters on header columns, inflates a record's headers
first, and the payload only if the record is wanted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from calibra.llm.files import open_store, whole_file

# Header columns and the record headers they come from.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
HEAD_STEP = 512  # bytes inflated at once while looking for the end of a record's headers
PIECE = 1 << 14
PARTITION = 128 << 20  # bytes of small files read by one task


def _member(data: bytes) -> bytes:
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    extra = b"SL" + struct.pack("<HQ", 8, len(body))
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _record(row: dict) -> bytes:
    """A response with its payload, or a revisit (``refers_to`` given) without."""
    payload = row["payload"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP + (b"" if row["refers_to"] else payload)
    headers = [
        ("WARC-Type", "revisit" if row["refers_to"] else "response"), ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", row["target_uri"] or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    if row["refers_to"]:
        headers += [("WARC-Refers-To", row["refers_to"]),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return _member(head.encode() + block + b"\r\n\r\n")


def write_warc(pages: DataFrame, folder: str, max_bytes: int = 1 << 30) -> int:
    """Write rows (record_id, target_uri, refers_to, payload binary) as archives; the number of records.

    A row with ``refers_to`` becomes a revisit record.  A file is closed once it
    has ``max_bytes``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 100) for row in batch.slice(at, 100).to_pylist())
        row, count, files = next(rows, None), 0, 0
        while row:  # names that a repeated task uses again, so it replaces what it wrote before
            files += 1
            with whole_file(folder, f"part-{TaskContext.get().partitionId():05d}-{files:05d}.warc.gz") as out:
                while row and out.tell() < max_bytes:
                    out.write(_record(row))
                    count += 1
                    row = next(rows, None)
        yield pa.RecordBatch.from_arrays([pa.array([count])], ["n"])

    # In a fixed order, so that a repeated task cuts its files at the same records.
    rows = pages.select("record_id", "target_uri", "refers_to", "payload").sortWithinPartitions("record_id", "target_uri", "payload")
    return rows.mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def _inflated(file, wanted, payload: bool = True) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of every record that ``wanted`` accepts, in a file of gzip members.

    A record is inflated little by little until its headers end.  What follows is passed over
    where the record isn't wanted, or without ``payload``, if the member states its length.
    """
    while len(fixed := file.read(10)) == 10:
        size, begin = None, file.tell() - 10
        if fixed[3] == 4:
            extra = file.read(struct.unpack("<H", file.read(2))[0])
            if extra[:2] == b"SL" and len(extra) == 12:
                size = struct.unpack("<Q", extra[4:])[0]
        start = file.tell()
        if size is None:  # another writer's member: its end shows only once it is inflated
            file.seek(begin)
        inflate = zlib.decompressobj(-15 if size is not None else 31)
        text, parts, head, keep, check = b"", [], None, False, 0
        while not inflate.eof:
            data = inflate.unconsumed_tail or file.read(PIECE)
            found = inflate.decompress(data, 0 if head is not None else HEAD_STEP)
            if not data and not found:
                raise ValueError("the archive ends within a record")
            check = zlib.crc32(found, check)
            if head is not None:
                parts += [found] if keep and payload else []
            elif b"\r\n\r\n" in (text := text + found):
                first, _, rest = text.partition(b"\r\n\r\n")
                head = dict(re.findall(r"^([^:\r\n]+): *([^\r\n]*)", first.decode("utf-8", "replace"), re.M))
                keep, parts = wanted(head), [rest]
                if size is not None and not (keep and payload):
                    break
        if size is not None and inflate.eof:  # zlib itself checks the members of other writers
            file.seek(start + size)
            if file.read(4) != struct.pack("<I", check):
                raise ValueError("a record of the archive is damaged")
        file.seek(start + size + 8 if size is not None else file.tell() - len(inflate.unused_data))
        if head and keep:
            yield head, b"".join(parts)[:int(head.get("Content-Length", 0))] if payload else b""


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload, self.tests = folder, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((HEADERS[f.attribute[0]], [f.value] if isinstance(f, EqualTo) else list(f.value)))
            else:
                yield f

    def partitions(self):
        store, path = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        out, size = [[]], 0
        for info in sorted(found, key=lambda x: x.path):
            if info.is_file and info.path.endswith(".warc.gz") and not info.base_name.startswith("."):
                if out[-1] and size + info.size > PARTITION:
                    out.append([])
                    size = 0
                out[-1].append(info.path)
                size += info.size
        return [Files(paths) for paths in out]

    def read(self, partition):
        store, _ = open_store(self.folder)
        names = [*HEADERS, "payload"]
        types = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for head, block in _inflated(file, lambda h: all(h.get(k) in values for k, values in self.tests),
                                             self.payload):
                    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    if head.get("WARC-Type") == "revisit" or not self.payload:
                        payload = None
                    rows.append(dict(zip(names, [*[head.get(h) for h in HEADERS.values()], payload])))
                    size += len(payload or b"")
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, types)


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` (``false`` leaves the column null)."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all ``.warc.gz`` files below a folder: header columns and the payload (null for revisits)."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def measure_payloads(records: DataFrame) -> DataFrame:
    """``payload_length`` and ``payload_digest`` (SHA-1) taken from the payloads; revisits, which have none, keep their headers'."""
    # Ten hex digits are eight base-32 digits.
    digits = [F.lpad(F.conv(F.substring(F.sha1("payload"), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    digest = F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    stated = F.col("record_type") == "revisit"
    return records.withColumns({
        "payload_length": F.when(stated, F.col("payload_length")).otherwise(F.octet_length("payload").cast("string")),
        "payload_digest": F.when(stated, F.col("payload_digest")).otherwise(F.concat(F.lit("sha1:"), digest))})


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit: int = 0) -> int:
    """Write every page as a record whose id names its key.

    Of pages with equal payloads of at least ``min_revisit`` bytes the smallest
    key is the response and the others revisit it; rows that repeat that key are
    responses too, and so are pages with a null key.  A null text is an empty
    payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("same"))
    first = rows.groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").select("same", "first")

    def name(x):
        return F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">"))

    revisit = (F.octet_length("payload") >= min_revisit) & (F.col("key") > F.col("first"))
    return write_warc(rows.join(first, "same", "left").select(
        name(F.col("key")).alias("record_id"), "target_uri", F.when(revisit, name(F.col("first"))).alias("refers_to"),
        "payload"), folder)
