"""Labelled molecule records from landed record-file pieces or record files.

Landed files arrive as pieces (``sdf_texts``: path, chunk, text) cut between
records.  Each piece is parsed on its own -- no file is ever assembled in
one row or one task -- so the scan is as parallel as the table:

* a carriage return before a line feed is dropped;
* the text is split at every ``$$$$`` marker (``posexplode`` keeps the
  position of each segment inside its piece);
* up to two line breaks right after a marker belong to no record: they are
  stripped from every segment but the first of a file's first piece (a
  piece with chunk > 0 starts right after its predecessor's marker);
* a segment that is empty or white space is no record.

A record is kept when it has a line ``>  <class>`` whose next line starts
with ``-1`` (label "-1") or ``1`` (label "1"); others go to the rejects with
reason ``no_class`` or ``bad_label``.  ``(text_id, pos)`` identifies each
record occurrence independently of partitioning, which makes seeded splits
reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions import records as R

c = F.col

RECORD_COLUMNS = ["name", "path", "title", "label", "record"]
REJECT_COLUMNS = ["name", "path", "title", "reason", "value"]


def piece_segments(pieces: DataFrame) -> DataFrame:
    """One row per record text of every piece: path, text_id, chunk, pos, record.

    Texts are cleaned before they become rows: later steps would each clean them again.
    """
    texts = F.transform(F.split(R.drop_cr(c("text")), R.MARKER_REGEX, -1), lambda seg, pos: F.when(
        (pos > 0) | (c("chunk") > 0), R.strip_after_marker(seg)).otherwise(seg))
    return (pieces.select("path", "text_id", "chunk", F.posexplode(texts).alias("pos", "record"))
            .filter(~R.is_blank(c("record"))))


def classify(segments: DataFrame) -> DataFrame:
    """Add name, title, label (kept records) and reject reason / value."""
    has = R.has_class(c("record"))
    raw = R.class_value(c("record"))
    label = R.prefix_label(raw)
    return segments.select(
        "*",
        R.dataset_name(c("path")).alias("name"),
        R.title(c("record")).alias("title"),
        F.when(has, label).alias("label"),
        F.when(~has, F.lit("no_class")).when(label.isNull(), F.lit("bad_label")).alias("reason"),
        F.when(has, R.rtrim_ws(raw)).alias("value"),
    )


def parsed_records(pieces: DataFrame) -> DataFrame:
    """All record occurrences, kept and rejected, with occurrence id columns."""
    return classify(piece_segments(pieces))


def kept(parsed: DataFrame, with_id: bool = False) -> DataFrame:
    cols = [*RECORD_COLUMNS, "text_id", "pos"] if with_id else RECORD_COLUMNS
    return parsed.filter(c("reason").isNull()).select(*cols)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(c("reason").isNotNull()).select(*REJECT_COLUMNS)


def records_from_pieces(pieces: DataFrame, with_id: bool = False) -> DataFrame:
    """Kept records (name, path, title, label, record) of landed pieces."""
    return kept(parsed_records(pieces), with_id)


def rejects_from_pieces(pieces: DataFrame) -> DataFrame:
    return rejected(parsed_records(pieces))


def _strip_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strip what follows a marker from every ``value`` but a file's first; ``start`` is the offset of a row's part of its file."""
    before = None
    for batch in batches:
        at = batch.schema.get_field_index("start")
        parts = list(zip(batch.column(at).to_pylist(), batch.column(batch.schema.get_field_index("path")).to_pylist()))
        first = [part[0] == 0 and part != last for part, last in zip(parts, [before, *parts])]
        before = parts[-1] if parts else before
        value = batch.schema.get_field_index("value")
        text = batch.column(value)
        stripped = pc.replace_substring_regex(text, r"\A\n{1,2}", "", max_replacements=1)
        yield batch.set_column(value, "value", pc.if_else(pa.array(first, pa.bool_()), text, stripped))


def read_record_files(spark: SparkSession, path: str, recursive: bool = False,
                      folders: str | None = None) -> DataFrame:
    """All record occurrences (kept and rejected) of record files under ``path``.

    Files are scanned with ``$$$$`` as the line separator, so a large file is
    split across many tasks.  Every segment follows a marker but a file's first, which
    the task that reads the file's beginning tells by the order of its rows.  Hive-style partition folders (``name=...``) become columns and a
    ``name`` folder wins over the file name; ``folders`` gives their types
    (``name string, seed int``), without which Spark guesses them and reads a
    name of digits as a number.  ``recursive`` reads plain nested folders instead.
    """
    reader = spark.read.option("lineSep", "$$$$")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if folders:
        reader = reader.schema(f"value string, {folders}")
    raw = (reader.text(path).select("*", c("_metadata.file_path").alias("path"), c("_metadata.file_block_start").alias("start"))
           .withColumn("value", R.drop_cr(c("value"))))
    seg = raw.mapInArrow(_strip_markers, raw.schema).withColumnRenamed("value", "record").drop("start")
    seg = seg.filter(~R.is_blank(c("record")))
    seg = seg.withColumn("text_id", F.lit(None).cast("bigint")).withColumn("pos", F.lit(None).cast("int"))
    if "name" in seg.columns:
        folder_name = seg.select(c("name").alias("folder_name"), *[x for x in seg.columns if x != "name"])
        out = classify(folder_name).withColumn("name", c("folder_name")).drop("folder_name")
    else:
        out = classify(seg)
    return out
