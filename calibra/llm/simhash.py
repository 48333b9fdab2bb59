"""Near-duplicate documents: 64-bit SimHash fingerprints linked by covering codes.

Texts with many shingles in common get fingerprints that differ in few bits.
To find all pairs within ``max_bits`` without comparing everything, the 64 bits
are cut into parts.  Two linked fingerprints differ in at most
``max_bits // parts`` bits of some part (the part's threshold).  The codewords
of a covering code over that part serve as anchors: a fingerprint is at home at
its nearest anchor, which is no farther than the code's covering radius, and
visits every anchor within radius plus threshold.  One of the two therefore
visits the other's home, and only meetings at an anchor are compared, on all 64
bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm.components import components
from calibra.llm.text import own_name
from calibra.session import checkpointer

# Pairs compared at once inside a task.
BLOCK = 1 << 20


def fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in spans]), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at * 8:(at + (1 << 16)) * 8]
        ones += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``fp`` (the 64 bits as a signed number) of every row; texts without words get 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            fps = [fingerprint(texts[i].as_py(), shingle) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, fp long")


class CoveringCode:
    """A Hamming code on the part's first 2^r - 1 bits, every word on the others: covering radius 1."""

    radius = 1

    def __init__(self, width: int, threshold: int):
        self.coded = (1 << (width + 1).bit_length() - 1) - 1
        # Bit flips (up to radius + threshold) by the parity check value they change.
        self.flips: dict[int, list[int]] = {}
        for size in range(self.radius + threshold + 1):
            for bits in combinations(range(width), size):
                self.flips.setdefault(self._check_bits(bits), []).append(sum(1 << b for b in bits))

    def _check_bits(self, bits: tuple[int, ...]) -> int:
        out = 0
        for b in bits:
            out ^= b + 1 if b < self.coded else 0
        return out

    def anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number, anchor, and whether it is the row's home, for all anchors in reach."""
        check = np.zeros(len(words), np.int64)
        for b in range(self.coded):
            check ^= np.where(words >> b & 1, b + 1, 0)
        rows, found, home = [], [], []
        for value, flips in self.flips.items():
            mine = np.flatnonzero(check == value)
            rows.append(np.repeat(mine, len(flips)))
            found.append((words[mine][:, None] ^ np.array(flips)[None, :]).ravel())
            home.append(np.tile(np.arange(len(flips)) == 0, len(mine)))  # fewest flips come first
        return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as a-b, but one per node at most: node and smallest member."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (label[x], label[y], x, y):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def close_pairs(fps: np.ndarray, anchor: np.ndarray, home: np.ndarray, max_bits: int):
    """Links among rows sorted by anchor, residents before visitors, in blocks of bounded size."""
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    size = np.diff(np.append(first, len(anchor)))
    group = np.repeat(np.arange(len(first)), size)
    residents = np.add.reduceat(home.astype(np.int64), first)[group]
    start = first[group]
    for left in _spans(residents):
        rows = np.arange(*left)
        n = residents[rows]
        for skip in range(0, int(n.max(initial=0)), BLOCK):
            take = np.clip(n - skip, 0, BLOCK)
            a = np.repeat(rows, take)
            b = np.arange(len(a)) - np.repeat(np.cumsum(take) - take, take) + np.repeat(start[rows] + skip, take)
            apart = np.bitwise_count((fps[a] ^ fps[b]).view(np.uint64))
            near = (apart > 0) & (apart <= max_bits)
            if near.any():
                yield stars(fps[a[near]], fps[b[near]])


def _spans(cost: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about BLOCK pairs each."""
    marks = np.flatnonzero(np.diff(np.cumsum(cost) // BLOCK)) + 1
    edges = [0, *marks.tolist(), len(cost)]
    yield from zip(edges[:-1], edges[1:])


def links(nodes: DataFrame, max_bits: int = 4, parts: int = 3) -> DataFrame:
    """Links u, v that connect the distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Pairs met in one block are reduced to a star with the same components, so a
    group of near copies yields links in proportion to its members.
    """
    cuts = [64 * i // parts for i in range(parts + 1)]
    codes = [CoveringCode(b - a, max_bits // parts) for a, b in zip(cuts, cuts[1:])]

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 14):
                fps = batch.column(0).slice(at, 1 << 14).to_numpy(zero_copy_only=False)
                for i, code in enumerate(codes):
                    word = fps.view(np.uint64) >> np.uint64(cuts[i]) & np.uint64((1 << cuts[i + 1] - cuts[i]) - 1)
                    rows, anchor, home = code.anchors(word.astype(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor * parts + i), pa.array(~home), pa.array(fps[rows])], ["anchor", "visits", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"anchor": pa.array([], pa.int64()), "visits": pa.array([], pa.bool_()), "fp": pa.array([], pa.int64())})

        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows:
                fp, anchor, visits = (table[c].to_numpy() for c in ("fp", "anchor", "visits"))
                for u, v in close_pairs(fp, anchor, ~visits, max_bits):
                    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows >= 1 << 17:  # whole anchors only; the last one may go on
                anchor = held["anchor"].to_numpy()
                end = int(np.searchsorted(anchor, anchor[-1]))
                yield from found(held.slice(0, end))
                held = held.slice(end)
        yield from found(held)

    met = (nodes.select("fp").mapInArrow(replicate, "anchor long, visits boolean, fp long")
           .repartition("anchor").sortWithinPartitions("anchor", "visits"))
    return met.mapInArrow(compare, "u long, v long")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                      max_bits: int = 4, parts: int = 3) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within ``max_bits`` are linked, and ``component_id`` is the
    smallest key reachable over links.  Equal fingerprints are compared once,
    however many documents share them.  Null and empty texts have fingerprint
    zero and are linked like any other; rows with a null key are grouped too but
    never give the group its id unless no member has a key.
    """
    store = checkpointer(docs.sparkSession)
    marked = store(fingerprints(docs, key, text, shingle))
    nodes = marked.groupBy("fp").agg(F.min("id").alias("low"))
    roots = components(links(nodes, max_bits, parts))
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(ids, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """One document of every group, with all its columns: the smallest key, then the smallest text hash.

    Rows are told apart by key and text, so different texts under one key, or
    without a key, are documents of their own.  A null key comes after all others.
    """
    h = own_name(docs, "text_hash")
    hashed = docs.withColumn(h, F.xxhash64(text))
    place = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col(h).alias("hash"))
    placed = hashed.select(place.alias("place"), F.col(text).alias("text"))
    keep = group_near_copies(placed, "place", "text", shingle, max_bits).select("component_id.*").distinct()
    kept = hashed.join(keep, hashed[key].eqNullSafe(keep["key"]) & (hashed[h] == keep["hash"]), "left_semi")
    return kept.dropDuplicates([key, h]).drop(h)
