"""Product codes: every vector becomes a few bytes, one per part, by trained codebooks.

Codebooks are trained by exact k-means on each part.  A part is measured against all
entries only when bounds leave its entry in doubt.  A bound is kept as it was found,
with the round it was found in; all earlier codebooks are kept too.  What may have
happened since is then the distance between the entry's place now and its place in that
round, which is never more, and mostly far less, than all its single steps added up
(Newling and Fleuret, "Fast k-means with accurate bounds", 2016).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm import vector_blocks as V
from calibra.session import run_folder

# Bounds are stored in single precision: they must differ by more than its rounding.
SLACK = 1e-5
CHUNK = 1 << 12


def _displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By round: each entry's way from its place then to its place now; the longest way's entry; the longest of the others."""
    way = np.array([np.sqrt(((history[-1] - then).astype(np.float64) ** 2).sum(1)) for then in history])
    farthest = way.argmax(1)
    rest = way.copy()
    rest[np.arange(len(way)), farthest] = 0.0
    return way, farthest, rest.max(1)


def _scan(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every row (ties: the first), its distance and that of the next entry."""
    nearest, two = np.zeros(len(x), np.int64), np.full((len(x), 2), np.inf)
    for at in range(0, len(x), CHUNK):
        d = V.squared_distances(x[at:at + CHUNK], book)
        nearest[at:at + CHUNK] = d.argmin(1)
        least = np.partition(d, min(1, len(book) - 1), axis=1)[:, :2]
        two[at:at + CHUNK, :least.shape[1]] = np.sqrt(least.astype(np.float64))
    return nearest, two[:, 0], two[:, 1]


class PartState:
    """What is known about one part of a block's vectors: entry, upper and lower bound, and each bound's round."""

    def __init__(self, entry, upper, lower, upper_round, lower_round):
        self.entry, self.upper, self.lower = entry, upper, lower
        self.upper_round, self.lower_round = upper_round, lower_round

    @classmethod
    def unknown(cls, n: int) -> PartState:
        stamp = np.zeros(n, np.int16)
        return cls(np.full(n, -1, np.int32), np.full(n, np.inf, np.float32), np.zeros(n, np.float32), stamp, stamp.copy())

    def arrays(self) -> list[np.ndarray]:
        return [self.entry, self.upper, self.lower, self.upper_round, self.lower_round]

    def _in_doubt(self, rows: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
        """Those of ``rows`` for which another entry may be as near as their own."""
        way, farthest, others = _displacements(history)
        entry, then = self.entry[rows], self.lower_round[rows]
        upper = self.upper[rows] + way[self.upper_round[rows], entry]
        lower = self.lower[rows] - np.where(farthest[then] == entry, others[then], way[then, farthest[then]])
        return rows[upper * (1 + SLACK) + SLACK >= lower * (1 - SLACK)]

    def update(self, x: np.ndarray, history: list[np.ndarray]) -> int:
        """Find every row's nearest entry of the newest codebook; returns how many rows were measured against all."""
        now, book = len(history) - 1, history[-1]
        new = self.entry < 0
        rows = self._in_doubt(np.flatnonzero(~new), history)
        self.upper[rows] = np.sqrt(V.own_distances(x[rows], book, self.entry[rows]).astype(np.float64))
        self.upper_round[rows] = now
        rows = np.concatenate([np.flatnonzero(new), self._in_doubt(rows, history)])
        self.entry[rows], self.upper[rows], self.lower[rows] = _scan(x[rows], book)
        self.upper_round[rows] = self.lower_round[rows] = now
        return len(rows)


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
                   parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    The DataFrame has ``key``, the ``keep`` columns, ``codes`` (an entry number per part) and
    ``error``, the squared distance to the coded vector.  Components count as floor(1024 x), so
    all arithmetic is exact.  Codebooks start as the vectors with the smallest keys; ties go to
    the lower entry, means are rounded down, unused entries stay.  Vectors that are null or hold
    null, non-finite or outsized components are left out, and so are those of another length
    than the first key's; a length that the parts don't divide is an error.  Rows with equal or
    null keys are all kept.  With fewer vectors than ``entries`` the codebooks are shorter; an
    empty table gives an empty result and empty codebooks.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-codes")
    rows = vectors.filter(V.usable(vector)).select(
        F.col(vector).alias("v"), F.col(key).alias("key"), *[F.col(x).alias(f"keep_{i}") for i, x in enumerate(keep)])
    order = [F.col("key").asc_nulls_last(), F.col("v")]
    first = rows.orderBy(*order).limit(1).collect()
    dims = len(first[0]["v"]) if first else parts
    if dims % parts or not dims:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    rows, width = rows.filter(F.size("v") == dims), dims // parts
    start = V.whole(np.array([r["v"] for r in rows.orderBy(*order).limit(entries).collect()], np.float64).reshape(-1, dims))
    history = [[start[:, p * width:(p + 1) * width]] for p in range(parts)]
    kept = ["key", *[f"keep_{i}" for i in range(len(keep))]]
    blocks = V.store_blocks(rows, "v", kept, f"{folder}/vectors")
    k = len(start)

    def load(last: str | None, block: str, n: int) -> list[PartState]:
        if last is None:
            return [PartState.unknown(n) for _ in range(parts)]
        arrays = list(V.read_state(last, block))
        return [PartState(*arrays[i:i + 5]) for i in range(0, len(arrays), 5)]

    def step(last: str | None, here: str, history: list[list[np.ndarray]]) -> DataFrame:
        def work(block, x, _):
            states, at, sums = load(last, block, len(x)), [], []
            for p, state in enumerate(states):
                part = x[:, p * width:(p + 1) * width]
                before = state.entry.copy()
                state.update(part, history[p])
                groups, added = V.moves(before, state.entry, part, k)
                at.append(groups + p * k)
                sums.extend(added)
            arrays = [a for state in states for a in state.arrays()]
            V.write_state(here, block, **{str(i): a for i, a in enumerate(arrays)})
            return {"at": np.concatenate(at).astype(np.int32), "sums": sums}

        return V.map_blocks(blocks, dims, [], "at int, sums array<long>", work)

    last, totals = None, np.zeros((parts * k, width + 1), object)
    for i in range(rounds if k else 0):
        here = f"{folder}/round-{i}"
        totals = V.add_up(step(last, here, history), totals)
        for p in range(parts):
            history[p] = [*history[p], V.means(totals[p * k:(p + 1) * k], history[p][-1])]
        last = here

    def finish(block, x, lists):
        codes, error = np.zeros((len(x), parts), np.int32), np.zeros(len(x), np.int64)
        for p, state in enumerate(load(last, block, len(x))):
            part = x[:, p * width:(p + 1) * width]
            state.update(part, history[p])
            codes[:, p] = state.entry
            error += V.own_distances(part, history[p][-1], state.entry)
        return {**dict(zip(kept, lists)), "codes": list(codes), "error": error}

    kinds = "".join(f"{a} {rows.schema[a].dataType.simpleString()}, " for a in kept)
    V.map_blocks(blocks, dims, kept, f"{kinds}codes array<int>, error long", finish).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes").select(
        F.col("key").alias(key), *[F.col(f"keep_{i}").alias(x) for i, x in enumerate(keep)], "codes", "error")
    return coded, np.array([h[-1] for h in history])
