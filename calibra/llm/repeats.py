"""Removal of long byte strings that an earlier document has too.

The texts are stored once, packed into chunks.  Three exchanges follow, and none
but the last two carries text:

1. Every window of 50 bytes has a mark, the smallest hash of the 32-byte strings
   in it; equal windows have equal marks.  Four bytes of each mark tell which
   marks occur twice.  Windows with any other mark can't repeat and are done.
2. The remaining windows go to the bucket of their anchor, the smallest hash of
   the 16-byte strings in them.  Neighbouring windows with one anchor travel as
   one short string, and the column-wise BWT construction finds a bucket's
   repeated windows.  Strings that many documents of a chunk share are settled
   there: all but those in the smallest document are repeats already, and only
   these go on.  So a passage found everywhere reaches its bucket once a chunk.
3. What was found returns to the chunks, which cut it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm.collection_bwt import SPAN, packed, repeated_windows
from calibra.session import run_folder

GRAM = 16
RUN = 40  # most windows in one short string
CHUNK = 1 << 22  # bytes of text stored together, and handled at once in a task
LAST = (1 << 63) - 1
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position on."""
    eight = packed(data, 8)
    h = eight[:-8] * ODD[0] ^ eight[8:] * ODD[1]
    h = (h ^ h >> np.uint64(32)) * ODD[2]
    return h ^ h >> np.uint64(29)


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        h = np.minimum(h[:-have], h[have:])
        have *= 2
    return np.minimum(h[:len(h) - (width - have)], h[width - have:]) if width > have else h


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one after the other."""
    ahead = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - ahead, size)


def _windows(data: np.ndarray, end: np.ndarray):
    """Hashes of all 16-byte strings, and which windows stay within their document."""
    return _hashes(data), np.arange(len(data) - SPAN + 1) + SPAN <= end[:len(data) - SPAN + 1]


def _marks(h: np.ndarray, inside: np.ndarray):
    """Distinct marks of the windows inside a document, sorted; whether each comes from several places; each window's mark."""
    double = (h[:-GRAM] * ODD[3]) ^ h[GRAM:]
    mark = _lowest((double ^ double >> np.uint64(31)) * ODD[4], SPAN - 2 * GRAM + 1)[inside]
    new = np.ones(len(mark), bool)
    new[1:] = mark[1:] != mark[:-1]
    # Lowest hashes crowd at the lower end: spread them again.
    marks, which, times = np.unique(mark[new] * ODD[6] ^ mark[new] >> np.uint64(29), return_inverse=True, return_counts=True)
    return marks, times > 1, which[np.cumsum(new) - 1]


def _edges(marks: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted marks begins, by their upper half."""
    return np.searchsorted((marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def short_strings(data: np.ndarray, doc: np.ndarray, h: np.ndarray, inside: np.ndarray):
    """Runs of wanted windows with one anchor: start, number of windows and anchor.

    ``doc`` is the number of every byte's document, ``inside`` tells which windows are wanted.
    """
    anchor = _lowest(h, SPAN - GRAM + 1)
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:len(anchor)] != doc[:len(anchor) - 1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(anchor)))
    start, size = start[inside[start]], size[inside[start]]
    parts = -(-size // RUN)
    which = np.repeat(np.arange(len(start)), parts)
    skip = RUN * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    start, size = start[which] + skip, np.minimum(size[which] - skip, RUN)
    return start, size, anchor[start]


def _whole_hash(h: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each string, from 16-byte hashes that together cover it."""
    last = start + size + SPAN - 1 - GRAM
    own = h[last] * ODD[5] ^ size.astype(np.uint64)
    for k in range(6):
        here = np.minimum(start + GRAM * k, last)
        own = (own ^ h[here]) * ODD[k]
        own ^= own >> np.uint64(31)
    return own


def _settle(data: np.ndarray, h: np.ndarray, start: np.ndarray, size: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings occur whole in a document of smaller order among these; hash matches are checked byte by byte."""
    own = _whole_hash(h, start, size)
    by = np.lexsort((order, own))
    first = np.concatenate(([True], own[by][1:] != own[by][:-1])) if len(by) else np.empty(0, bool)
    lead = np.repeat(by[first], np.diff(np.append(np.flatnonzero(first), len(by))))
    later = (order[by] > order[lead]) & (size[by] == size[lead])
    a, b = by[later], lead[later]
    n = size[a] + SPAN - 1
    unequal = np.zeros(len(a), bool)
    if len(a):
        differ = data[_ranges(start[a], n)] != data[_ranges(start[b], n)]
        unequal = np.logical_or.reduceat(differ, np.cumsum(n) - n)
    out = np.zeros(len(start), bool)
    out[a[~unequal]] = True
    return out


def _mark_rows(chunk, start, end) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(chunk, pa.int64()), pa.array(start.astype(np.int64) << 32 | end, pa.int64())], ["chunk", "mark"])


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Marks sorted by document and start, with overlapping neighbours joined."""
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], end[np.append(first[1:], len(start)) - 1] if len(first) else end


def _store(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts one after the other, some ``size`` bytes a row; a longer text has a row of its own."""
    task, number = TaskContext.get().partitionId(), 0
    keys, texts, held = [], [], 0

    def row() -> pa.RecordBatch:
        data = b"".join(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([task << 32 | number], pa.int64()), pa.array([keys], pa.list_(kind)),
             pa.array([[len(x) for x in texts]], pa.list_(pa.int64())), pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())],
            ["chunk", "keys", "lengths", "data"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if texts and held + len(text) > size:
                yield row()
                keys, texts, held, number = [], [], 0, number + 1
            keys.append(key)
            texts.append(text)
            held += len(text)
    if texts:
        yield row()


def _chunks(batches: Iterator[pa.RecordBatch]):
    """Number, keys, lengths, text and further column of every stored row."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk, keys, lengths, data, *more = (batch.column(c)[i] for c in range(batch.num_columns))
            lengths = lengths.values.to_numpy(zero_copy_only=False)
            text = pa.decompress(data.as_py(), int(lengths.sum()), "zstd", asbytes=True)
            yield chunk.as_py(), keys.values, lengths, text, *more


def _parts(lengths: np.ndarray, text: bytes, size: int):
    """Slices of a chunk that together hold each of its windows once: number, start, bytes, and their documents' numbers and ends."""
    stop = np.cumsum(lengths)
    for number, a in enumerate(range(0, len(text) - SPAN + 1, size)):
        b = min(a + size + SPAN - 1, len(text))
        first, last = np.searchsorted(stop, [a, b - 1], side="right")
        ends = np.minimum(stop[first:last + 1], b) - a
        of = np.repeat(np.arange(first, last + 1), np.diff(ends, prepend=0))
        yield number, a, np.frombuffer(text, np.uint8, b - a, a), of, stop[of] - a


def _send_marks(batches: Iterator[pa.RecordBatch], buckets: int, size: int) -> Iterator[pa.RecordBatch]:
    """31 bits of every distinct mark of a part, and one bit: found in several places of the part."""
    for chunk, _, lengths, text in _chunks(batches):
        for part, _, data, _, end in _parts(lengths, text, size):
            marks, twice, _ = _marks(*_windows(data, end))
            short = (marks.astype(np.uint32) << np.uint32(1)) | twice
            edges = _edges(marks, buckets)
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), chunk), pa.int64()),
                 pa.array(np.full(len(filled), part), pa.int32()),
                 pa.array([short[edges[k]:edges[k + 1]].tobytes() for k in filled], pa.binary())], ["bucket", "chunk", "part", "data"])


def _found_twice(table: pa.Table) -> pa.Table:
    """Per part, one bit for each of its marks in a bucket: found in several places, whichever they are."""
    sent = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["data"]]
    short = np.concatenate(sent)
    by = np.argsort(short >> np.uint32(1))
    mark = short[by] >> np.uint32(1)
    same = np.concatenate(([False], mark[1:] == mark[:-1], [False]))
    twice = np.empty(len(short), bool)
    twice[by] = same[1:] | same[:-1]
    twice |= (short & np.uint32(1)).astype(bool)
    bits = np.split(twice, np.cumsum([len(x) for x in sent])[:-1])
    return (table.select(["bucket", "chunk", "part"]).append_column("data", pa.array([np.packbits(x).tobytes() for x in bits], pa.binary()))
            .filter(pa.array([bool(x.any()) for x in bits])))


def _cut(batches: Iterator[pa.RecordBatch], mark_buckets: int, buckets: int, size: int) -> Iterator[pa.RecordBatch]:
    """Per part of a chunk: settled repeats (bucket -1 and below), and the strings for each bucket."""
    for chunk, keys, lengths, text, answers in _chunks(batches):
        order = keys.cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        twice = {(x["part"], x["bucket"]): x["data"] for x in answers.as_py() or ()}
        for part, base, data, doc, end in _parts(lengths, text, size):
            h, inside = _windows(data, end)
            marks, wanted, which = _marks(h, inside)
            edges = _edges(marks, mark_buckets)
            wanted[:] = False
            for k in np.flatnonzero(np.diff(edges)):
                if (bits := twice.get((part, k))) is not None:
                    wanted[edges[k]:edges[k + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=edges[k + 1] - edges[k])
            inside[inside] = wanted[which]
            if inside.any():
                yield from _strings(chunk, base, data, doc, order, h, inside, buckets)


def _strings(chunk: int, base: int, data, doc, order, h, inside, buckets: int) -> Iterator[pa.RecordBatch]:
    start, size, anchor = short_strings(data, doc, h, inside)
    of = doc[start]
    done = _settle(data, h, start, size, order[of])
    _, a, b = _joined(of[done], start[done] + base, start[done] + base + size[done] + SPAN - 1)
    names, rows = [], []
    if len(a):
        names.append(-1 - chunk % buckets)
        rows.append(np.concatenate(([chunk], a << 32 | b)).tobytes())
    start, size, anchor, of = start[~done], size[~done], anchor[~done], of[~done]
    bucket = (anchor % np.uint64(buckets)).astype(np.int32)
    by = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(edges)):
        mine = by[edges[k]:edges[k + 1]]
        n = size[mine] + SPAN - 1
        docs, who = np.unique(of[mine], return_inverse=True)
        parts = (np.array([len(mine), len(docs), chunk], np.int64), order[docs], start[mine] + base, who.astype(np.int32),
                 n.astype(np.uint8), data[_ranges(start[mine], n)])
        names.append(k)
        rows.append(pa.compress(b"".join(x.tobytes() for x in parts), "zstd", asbytes=True)
                    + np.int64(sum(x.nbytes for x in parts)).tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(rows, pa.binary())], ["bucket", "data"])


def _unpack(row: bytes):
    raw = pa.decompress(row[:-8], int(np.frombuffer(row[-8:], np.int64)[0]), "zstd", asbytes=True)
    n, docs, chunk = np.frombuffer(raw, np.int64, 3)
    at, out = 24, []
    for kind, count in ((np.int64, docs), (np.int64, n), (np.int32, n), (np.uint8, n)):
        out.append(np.frombuffer(raw, kind, count, at))
        at += out[-1].nbytes
    order, start, who, length = out
    return order[who], np.full(n, chunk), start, length.astype(np.int64), np.frombuffer(raw, np.uint8, offset=at)


def _in_two(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which keys occur in more than one document."""
    out = np.zeros(len(key), bool)
    if len(key):
        by = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], key[by][1:] != key[by][:-1])))
        low, high = np.minimum.reduceat(order[by], first), np.maximum.reduceat(order[by], first)
        out[by] = np.repeat(low < high, np.diff(np.append(first, len(by))))
    return out


def _may_repeat(h: np.ndarray, start: np.ndarray, length: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Strings that can have a window in common with another document's.

    A window has at least 17 bytes on one side of its anchor, so the anchor with
    the 16 bytes before it or after it must be found in both documents.  A string
    can contain its anchor more than once, and a window any of these.
    """
    n = length - GRAM + 1
    places = _ranges(start, n)
    lowest = h[places] == np.repeat(np.minimum.reduceat(h[places], np.cumsum(n) - n), n)
    anchor, of = places[lowest], np.repeat(np.arange(len(n)), n)[lowest]
    keep = np.zeros(len(length), bool)
    for side, inside in ((-GRAM, anchor - GRAM >= start[of]), (GRAM, anchor + 2 * GRAM <= (start + length)[of])):
        at, whose = anchor[inside], of[inside]
        keep[whose[_in_two((h[at] * ODD[3]) ^ h[at + side], order[whose])]] = True
    return keep


def _meet(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Repeats in one bucket."""
    if table["bucket"][0].as_py() < 0:
        for row in table["data"]:
            chunk, *_ = mark = np.frombuffer(row.as_py(), np.int64)
            yield _mark_rows(np.full(len(mark) - 1, chunk), mark[1:] >> 32, mark[1:] & 0xFFFFFFFF)
        return
    order, chunk, start, length, data = (np.concatenate(x) for x in zip(*(_unpack(row.as_py()) for row in table["data"])))
    begin, h = np.cumsum(length) - length, _hashes(data)
    done = _settle(data, h, begin, length - SPAN + 1, order)
    yield _mark_rows(chunk[done], start[done], start[done] + length[done])
    rest = np.flatnonzero(~done)
    rest = rest[_may_repeat(h, begin[rest], length[rest], order[rest])]
    data = data[_ranges(begin[rest], length[rest])]
    order, chunk, start, length = order[rest], chunk[rest], start[rest], length[rest]
    found = repeated_windows(data, length, order)
    if len(found):
        end = np.cumsum(length)
        of = np.searchsorted(end, found, side="right")
        at = found - (end - length)[of] + start[of]
        d, a, b = _joined(of, at, at + SPAN)
        yield _mark_rows(chunk[d], a, b)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for _, keys, lengths, text, marks in _chunks(batches):
        mark = np.sort(marks.values.to_numpy(zero_copy_only=False)) if marks.is_valid else np.empty(0, np.int64)
        stop = np.cumsum(lengths)
        start, end = mark >> 32, mark & 0xFFFFFFFF
        doc = np.searchsorted(stop, start, side="right")
        doc, a, b = _joined(doc, start, np.maximum.accumulate(end))
        edges = np.searchsorted(doc, np.arange(len(stop) + 1))
        spans, kept = [], []
        for i, (lo, hi) in enumerate(zip((stop - lengths).tolist(), stop.tolist())):
            x, y = a[edges[i]:edges[i + 1]].tolist(), b[edges[i]:edges[i + 1]].tolist()
            spans.append([{"start": p - lo, "end": q - lo} for p, q in zip(x, y)])
            kept.append(b"".join(text[p:q] for p, q in zip([lo, *y], [*x, hi])))
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(lengths, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """One row per document: key, ``n_bytes``, removed ``spans`` (start, end) and the ``kept`` bytes.

    Removed is every byte covered by a 50-byte string that also starts in a
    document with a smaller key, judged on the texts as given.  The key must be
    a whole number; null comes after all others.  Rows with equal keys count as
    one document and take nothing from each other.  A null text is empty.
    ``chunk`` is how many bytes of text are stored together and handled at once.
    """
    spark = docs.sparkSession
    mark_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * mark_buckets
    kind = docs.schema[key].dataType.simpleString()
    folder = f"{run_folder(spark, 'repeats')}/texts"
    (docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
     .mapInArrow(lambda x: _store(x, chunk), f"chunk long, keys array<{kind}>, lengths array<long>, data binary")
     .write.option("compression", "none").parquet(folder))
    texts = spark.read.parquet(folder)

    twice = (texts.mapInArrow(lambda x: _send_marks(x, mark_buckets, chunk), "bucket int, chunk long, part int, data binary")
             .groupBy("bucket").applyInArrow(_found_twice, "bucket int, chunk long, part int, data binary")
             .groupBy("chunk").agg(F.collect_list(F.struct("part", "bucket", "data")).alias("answers")))
    # A left join, as below: both then read the same exchange of the texts.
    strings = (texts.join(twice, "chunk", "left").select(*texts.columns, "answers")
               .mapInArrow(lambda x: _cut(x, mark_buckets, buckets, chunk), "bucket int, data binary"))

    def meet(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_meet(table)), pa.schema([("chunk", pa.int64()), ("mark", pa.int64())]))

    found = (strings.groupBy("bucket").applyInArrow(meet, "chunk long, mark long")
             .groupBy("chunk").agg(F.collect_list("mark").alias("marks")))
    cleaned = texts.join(found, "chunk", "left").select(*texts.columns, "marks").mapInArrow(
        _clean, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return cleaned.withColumnRenamed("id", key)
