"""Token ids of a corpus in compact files, with random access.

Texts become token ids, a first pass counts every id over the whole corpus, and
a Huffman code made from these counts writes the ids in order of the documents'
keys.  A file holds, one after the other: the coded ids; then, as a footer, the
keys and lengths of its documents, the code lengths, and a checkpoint (bit
offset) for every block of ids, so a reader decodes any block by itself.
"""

from __future__ import annotations

import io
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibra.llm.files import whole_file
from calibra.llm.huffman import BLOCK, Code, code_lengths
from calibra.session import run_folder

BATCH = 1 << 18  # ids coded at once, a multiple of BLOCK
GROUP = 1 << 20  # ids decoded at once, if no document is longer
SLICE = 1 << 20  # bytes of text cut into pieces at once
LINE = 50  # words given to the tokenizer in one string
WORDS = 200 * LINE  # words encoded at once: an encoding takes some 100 bytes a token
MEMO = 400_000  # pieces whose ids a task remembers, some 200 bytes each


def _table(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE = [chr(x).encode() for x in range(0x3001) if chr(x).isspace()]
WHITE_LAST = _table(x[-1] for x in WHITE)
WHITE_BEFORE_LAST = _table(x[-2] for x in WHITE if len(x) > 1)
LETTER = _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
ACCENTED = _table(chr(x).encode()[1] for x in range(0xC0, 0x100) if chr(x).isalpha())  # after the byte C3
MARKS = _table(b" \n.,;:!?*#$%&()\"")

# Latin letters, with the space before them: byte-level vocabularies split these no further before they look for tokens.
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies spell every byte as one visible character.
HIDDEN = [*range(33), *range(127, 161), 173]
SPELLING = "".join(chr(256 + HIDDEN.index(x) if x in HIDDEN else x) for x in range(256))
SEPARATOR = b"\xff"  # never part of UTF-8


def _cuts(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text at which no token of the byte-level vocabularies reaches across.

    These are: before a space that follows no other white space, between a letter and a
    mark, and between a single line end and a letter.
    """
    at = np.flatnonzero(marks[data[1:]]) + 1
    mark, last, before = data[at], data[at - 1], data[at - 2]
    solid = ~(WHITE_LAST[last] & ((last < 128) | WHITE_BEFORE_LAST[before]))
    letter = LETTER[last] | (before == 0xC3) & ACCENTED[last]
    line = at[(mark == 10) & solid & (at + 1 < len(data))] + 1
    return np.concatenate((at[np.where(mark == 32, solid, letter)], line[LETTER[data[line]]]))


class Encoder:
    """A tokenizer that remembers the ids of pieces of text it has seen.

    Texts are cut where no token reaches across, and each different piece is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[bytes, bytes] = {}
        added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = MARKS & ~_table("".join(added).encode())
        self.plain = self.tokenizer.normalizer is None and not any(WORD.fullmatch(x) for x in added)
        self.speller = Tokenizer(self.tokenizer.model)  # for words that are spelled already, between separators
        self.speller.pre_tokenizer = CharDelimiterSplit(SPELLING[SEPARATOR[0]])
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(x) for x in vocabulary]

    def _learn(self, new: list[bytes]) -> None:
        words = [x for x in new if x.removeprefix(b" ").isalpha() or WORD.fullmatch(x.decode())] if self.plain else []
        for at in range(0, len(words), WORDS):
            self._learn_words(words[at:at + WORDS])
        rest = [x for x in new if x not in self.pieces]
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast([x.decode() for x in rest], add_special_tokens=False)):
            self.pieces[piece] = np.array(found.ids, "<u4").tobytes()

    def _learn_words(self, words: list[bytes]) -> None:
        """Encode many words at once; the widths of the tokens tell which are whose."""
        lines = [SEPARATOR.join(words[i:i + LINE]) for i in range(0, len(words), LINE)]
        found = self.speller.encode_batch_fast([charmap_decode(x, "strict", SPELLING)[0] for x in lines], add_special_tokens=False)
        ids = np.array([i for x in found for i in x.ids], "<u4")
        stops = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(x) for x in words])) + 1
        data, stops = ids.tobytes(), (4 * stops).tolist()
        self.pieces.update(zip(words, [data[a:b] for a, b in zip([0, *stops], stops)]))

    def encode(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """Ids of every text in UTF-8, with the id ``end`` after them."""
        if len(self.pieces) > MEMO:
            self.pieces.clear()
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(x) for x in texts])
        bound = np.zeros(len(data) + 1, bool)
        bound[0] = bound[ends] = True
        bound[_cuts(data, self.marks)] = True
        bounds = np.flatnonzero(bound).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        found = found.dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([x for x in pieces if x not in self.pieces])
        known = pa.array([*map(self.pieces.get, pieces), np.uint32(end).tobytes()], pa.binary())
        stops = np.searchsorted(bounds, ends)
        ids = known.take(pa.array(np.insert(found.indices.to_numpy(), stops, len(pieces))))
        starts = np.frombuffer(ids.buffers()[1], np.int32)[[0, *stops + np.arange(1, len(stops) + 1)]] // 4
        return np.split(np.frombuffer(ids.buffers()[2], np.uint32, starts[-1]), starts[1:-1])


def _parts(docs: DataFrame, key: str, count: int) -> F.Column:
    """The file a key belongs to: ranges of keys of about equal size, nulls in the first."""
    cuts = docs.agg(F.percentile_approx(key, [i / count for i in range(1, count)], F.lit(10 * count))).first()[0]
    return F.size(F.filter(F.array(*[F.lit(x) for x in sorted(set(cuts or []))]).cast("array<long>"),
                           lambda x: x < F.col(key))) if cuts else F.lit(0)


def _tokens(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(path)
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(size // SLICE, prepend=-1))
        for at, stop in zip(starts, [*starts[1:], batch.num_rows]):
            some = batch.slice(at, stop - at)
            ids = encoder.encode(some.column("text").cast(pa.binary()).to_pylist(), end)
            small = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\0" + x.tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([some.column("key"), some.column("part"), pa.array(small, pa.binary())],
                                             ["key", "part", "ids"])


def _ids(row: pa.BinaryScalar) -> np.ndarray:
    """Stored ids: 16 bits each, or 32 after a zero byte that makes the length odd."""
    data = row.as_buffer()
    return np.frombuffer(data, "<u4", offset=1) if data.size % 2 else np.frombuffer(data, "<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            found = np.bincount(np.concatenate([_ids(row) for row in batch.column(0)[at:at + 1000]]), minlength=len(total))
            found[:len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One file per part; rows come sorted by part and key."""
    code = Code(lengths)

    def rows():
        for batch in batches:
            yield from zip(batch.column("part").to_pylist(), batch.column("key").to_pylist(), batch.column("ids"))

    row = next(stream := rows(), None)
    while row:
        part, keys, sizes, starts, held, bits = row[0], [], [], [], np.zeros(0, np.uint32), 0
        name = f"part-{part:05d}.tokens"
        with whole_file(folder, name) as out:
            while row and row[0] == part:
                waiting = [held]
                while row and row[0] == part and sum(map(len, waiting)) < BATCH:
                    keys.append(row[1])
                    waiting.append(_ids(row[2]))
                    sizes.append(len(waiting[-1]))
                    row = next(stream, None)
                held = np.concatenate(waiting)
                last = not row or row[0] != part
                while len(held) >= BATCH or last and len(held):
                    data, at = code.encode(held[:BATCH])
                    out.write(data)
                    starts.append(at + bits)
                    bits += 8 * len(data)
                    held = held[BATCH:]
            footer = io.BytesIO()
            np.savez(footer, keys=np.array([k or 0 for k in keys], np.int64), null=np.array([k is None for k in keys]),
                     sizes=np.array(sizes, np.int64), starts=np.concatenate(starts), lengths=lengths)
            out.write(footer.getvalue() + np.int64(footer.tell()).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sum(sizes)])], ["file", "n"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end: int = 2, files: int | None = None) -> None:
    """Encode all texts with the tokenizer file and write them to ``folder`` in ascending order of the key.

    Each document ends with the id ``end``; a null text has only that.  Null
    keys come first; the order among equal keys is that of their ids' bytes.
    The counts brought to the driver are one number per id of the vocabulary.
    """
    spark = docs.sparkSession
    part = _parts(docs, key, files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = f"{run_folder(spark, 'tokens')}/ids"
    (docs.select(F.col(key).cast("long").alias("key"), part.cast("int").alias("part"),
                 F.coalesce(F.col(text), F.lit("")).alias("text"))
     .mapInArrow(lambda x: _tokens(x, tokenizer, end), "key long, part int, ids binary")
     .write.option("compression", "zstd").parquet(stored))
    tokens = spark.read.parquet(stored)
    counted = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for r in counted:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    written = (tokens.repartition("part").sortWithinPartitions("part", "key", "ids")
               .mapInArrow(lambda x: _write(x, folder, lengths), "file string, n long"))
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")  # one row per file
    written.withColumn("start", before).write.parquet(f"{folder}/_index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(batch.column("content"), batch.column("start").to_pylist()):
            data = np.frombuffer(content.as_buffer(), np.uint8)
            size = int(data[-8:].view(np.int64)[0])
            footer = np.load(io.BytesIO(data[-8 - size:-8].tobytes()))
            sizes, blocks, code = footer["sizes"], footer["starts"], Code(footer["lengths"])
            ends, keys, null = np.cumsum(sizes), footer["keys"], footer["null"]
            groups = np.flatnonzero(np.diff((ends - 1) // GROUP, prepend=-1))
            for a, b in zip(groups, [*groups[1:], len(sizes)]):
                begin, end = ends[a] - sizes[a], ends[b - 1]
                low, high = begin // BLOCK, -(-end // BLOCK)
                first, last = blocks[low] >> 3, (blocks[high] >> 3) + 1 if high < len(blocks) else -8 - size
                ids = code.decode(data[first:last], blocks[low:high] - 8 * first, int(end - low * BLOCK))[begin - low * BLOCK:]
                offsets = 4 * (np.append(begin, ends[a:b]) - begin)
                texts = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b], mask=null[a:b]), pa.array(start + ends[a:b] - sizes[a:b]), pa.array(sizes[a:b]), texts],
                    ["key", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids`` (little-endian, 32 bits each)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    index = spark.read.parquet(f"{folder}/_index").select("file", "start")
    return files.join(index, "file").select("content", "start").mapInArrow(
        _read, "key long, start long, n_tokens long, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
