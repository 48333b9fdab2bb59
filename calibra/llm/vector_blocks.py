"""Vectors as whole numbers in stored blocks, with a small state file beside each block.

Clustering and codebook training go over all vectors several times, but learn only
a few bytes about each one.  The vectors are therefore packed and stored once;
what a round knows about a block lies in a file of its own in the shared folder.
A task that runs again reads the files of the round before and replaces its own by
an equal one, so a lost executor costs one block's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calibra.llm.files import open_store, whole_file

SCALE = 1024
# Components from here on are left out: their squared distances need not fit 64 bits.
TOO_LARGE = 1 << 17
BLOCK_ROWS = 1 << 16


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers below ``TOO_LARGE``."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)), F.lit(False))


def whole(components: np.ndarray) -> np.ndarray:
    """floor(1024 x) of every component."""
    return np.floor(components.astype(np.float64) * SCALE).astype(np.int64)


def store_blocks(rows: DataFrame, vector: str, keep: list[str], path: str) -> DataFrame:
    """Write the vectors (all usable and of one length) as blocks; ``keep`` columns go along as lists."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, at = [], 0, 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            numbers = whole(table.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False))
            kind = next(t for t in ("i2", "i4") if not len(numbers) or np.abs(numbers).max() <= np.iinfo(t).max)
            lists = [pa.array([table.column(i + 1).to_pylist()], pa.list_(table.schema.field(i + 1).type))
                     for i in range(len(keep))]
            return pa.RecordBatch.from_arrays(
                [pa.array([kind]), pa.array([numbers.astype(kind).tobytes()], pa.binary()), *lists], ["kind", "vectors", *keep])

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(batch.slice(at, BLOCK_ROWS))
                n += held[-1].num_rows
                if n >= BLOCK_ROWS:
                    yield block()
                    held, n = [], 0
        if n:
            yield block()

    lists = "".join(f", `{x}` array<{rows.schema[x].dataType.simpleString()}>" for x in keep)
    packed = rows.select(vector, *keep).mapInArrow(pack, f"kind string, vectors binary{lists}")
    packed.withColumn("block", F.expr("uuid()")).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def map_blocks(blocks: DataFrame, size: int, keep: list[str], schema: str,
               work: Callable[[str, np.ndarray, list[pa.Array]], dict[str, object]]) -> DataFrame:
    """``work(block, vectors, kept columns)`` of every block; it returns the columns of ``schema``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                kind, data, block = (batch.column(j)[i].as_py() for j in range(3))
                kept = [batch.column(3 + j)[i].values for j in range(len(keep))]
                out = work(block, np.frombuffer(data, kind).reshape(-1, size), kept)
                yield pa.RecordBatch.from_pydict(out, fields)

    return blocks.select("kind", "vectors", "block", *keep).mapInArrow(run, schema)


def write_state(folder: str, block: str, **arrays: np.ndarray) -> None:
    with whole_file(folder, block) as out:
        for array in arrays.values():
            np.lib.format.write_array(out, array, allow_pickle=False)


def read_state(folder: str, block: str) -> Iterator[np.ndarray]:
    """The arrays of a block's state file, in the order in which they were written."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{block}") as file:
        size = file.size()
        while file.tell() < size:
            yield np.lib.format.read_array(file, allow_pickle=False)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``, as whole numbers."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    reach = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    if a.shape[1] * reach ** 2 < 1 << 53:  # every step is a whole number that a double holds exactly
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    out = np.empty((len(a), len(b)), np.int64)
    for j, row in enumerate(b):
        out[:, j] = ((a - row) ** 2).sum(1)
    return out


def own_distances(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to row ``at`` of ``b``."""
    return ((a.astype(np.int64) - b[at]) ** 2).sum(1)


def _group_sums(at: np.ndarray, x: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the rows of ``x`` by their group number."""
    out = np.zeros((groups, x.shape[1]), np.int64)
    if len(at):
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        out[at[order][first]] = np.add.reduceat(x[order], first)
    return out


def moves(old: np.ndarray, new: np.ndarray, vectors: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups whose members changed (``old`` -1: none yet), and what that adds to their count and component sums."""
    changed = np.flatnonzero(old != new)
    x = np.column_stack([np.ones(len(changed), np.int64), vectors[changed]])
    left = old[changed] >= 0
    sums = _group_sums(new[changed], x, groups) - _group_sums(old[changed][left], x[left], groups)
    touched = np.flatnonzero(sums.any(1))
    return touched, sums[touched]


def add_up(changes: DataFrame, totals: np.ndarray) -> np.ndarray:
    """``totals`` plus the summed changes (columns ``at``, ``sums``), added up by Spark.

    The result has one row per group and one column per component, whatever the data's size.
    """
    summed = (changes.select("at", F.posexplode("sums").alias("pos", "x")).groupBy("at", "pos")
              .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect())
    totals = totals.copy()
    for row in summed:
        totals[row["at"], row["pos"]] += int(row["x"])
    return totals


def means(totals: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Every group's componentwise floor(sum / count); groups without members stay as they were."""
    out = before.copy()
    filled = totals[:, 0] > 0
    out[filled] = [[int(x) for x in row[1:] // row[0]] for row in totals[filled]]
    return out
