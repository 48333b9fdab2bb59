"""Exact k-means clustering in which a vector is looked at again only when it may have moved.

Every cluster of a block keeps a heap of its vectors by the gap between the distance to
the second nearest centroid and that to their own (Hamerly and Drake, "Accelerating
Lloyd's Algorithm for k-Means Clustering", 2015).  A gap shrinks at most by what the own
centroid and the farthest-moving other one have moved.  Instead of lowering all gaps each
round, the cluster adds its movement to an offset; entries whose gap the offset has used
up are popped and measured against all centroids, the others aren't touched.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm import vector_blocks as V
from calibra.session import run_folder

# Gaps are computed in floating point: an entry expires this much early.
SLACK = 1e-6
CHUNK = 1 << 13


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector (ties: the first) and the gap to the next one."""
    nearest, gap = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.inf)
    for at in range(0, len(vectors), CHUNK):
        d = V.squared_distances(vectors[at:at + CHUNK], centroids)
        nearest[at:at + CHUNK] = d.argmin(1)
        if len(centroids) > 1:
            two = np.sqrt(np.partition(d, 1, axis=1)[:, :2].astype(np.float64))
            gap[at:at + CHUNK] = two[:, 1] - two[:, 0] - SLACK * (1 + two[:, 1])
    return nearest, gap


def _load(folder: str | None, block: str, n: int, k: int) -> tuple[np.ndarray, list[list[tuple[float, int]]]]:
    """Every vector's cluster and every cluster's heap; at first all vectors are without a cluster."""
    if folder is None:
        return np.full(n, -1), [[] for _ in range(k)]
    cluster, sizes, gaps, rows = V.read_state(folder, block)
    ends = np.cumsum(sizes)
    return cluster.astype(np.int64), [list(zip(gaps[e - s:e].tolist(), rows[e - s:e].tolist())) for s, e in zip(sizes, ends)]


def _reassign(vectors: np.ndarray, cluster: np.ndarray, heaps: list, centroids: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Pop the vectors whose gap is used up, measure them and put them into their cluster's heap."""
    popped = np.flatnonzero(cluster < 0).tolist()
    for heap, used in zip(heaps, offset):
        while heap and heap[0][0] <= used:
            popped.append(heapq.heappop(heap)[1])
    popped = np.array(popped, np.int64)
    nearest, gap = _scan(vectors[popped], centroids)
    now = cluster.copy()
    now[popped] = nearest
    for row, j, g in zip(popped.tolist(), nearest.tolist(), (gap + offset[nearest]).tolist()):
        heapq.heappush(heaps[j], (g, row))
    return now


def _movement(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much each cluster's gaps may have shrunk: own centroid's way plus the longest way of the others."""
    way = np.sqrt(((new - old).astype(np.float64) ** 2).sum(1))
    others = np.array([np.delete(way, j).max(initial=0.0) for j in range(len(way))])
    return (way + others) * (1 + SLACK)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10,
                    dims: int = 64, seed: int = 3) -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Components count as floor(1024 x), so all arithmetic is exact and every run agrees.  The
    first centroids are the vectors with the smallest SHA-256 of ``seed:key``; ties go to the
    smaller cluster number, means are rounded down, empty clusters stay where they are.
    Vectors that are null, of another length than ``dims``, or hold null, non-finite or
    outsized components are left out; rows with equal or null keys are all kept.  With fewer
    vectors than ``clusters`` each starts one; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "clusters")
    rows = vectors.filter((F.size(vector) == dims) & V.usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = V.whole(np.array([r["v"] for r in first], np.float64).reshape(len(first), dims))
    blocks = V.store_blocks(rows, "v", ["key"], f"{folder}/vectors")
    k = len(centroids)
    totals, offset = np.zeros((k, dims + 1), object), np.zeros(k)

    def step(last: str | None, here: str, centroids: np.ndarray, offset: np.ndarray) -> DataFrame:
        def work(block, x, _):
            cluster, heaps = _load(last, block, len(x), k)
            now = _reassign(x, cluster, heaps, centroids, offset)
            entries = [e for heap in heaps for e in heap]
            V.write_state(here, block, cluster=now.astype(np.int32), sizes=np.array([len(h) for h in heaps]),
                          gaps=np.array([e[0] for e in entries], float), rows=np.array([e[1] for e in entries], np.int32))
            at, sums = V.moves(cluster, now, x, k)
            return {"at": at.astype(np.int32), "sums": list(sums)}

        return V.map_blocks(blocks, dims, [], "at int, sums array<long>", work)

    state = None
    for i in range(rounds if k else 0):
        here = f"{folder}/round-{i}"
        totals = V.add_up(step(state, here, centroids, offset), totals)
        moved = V.means(totals, centroids)
        offset = offset + _movement(centroids, moved)
        centroids, state = moved, here

    def finish(block, x, kept):
        cluster, heaps = _load(state, block, len(x), k)
        now = _reassign(x, cluster, heaps, centroids, offset)
        return {"key": kept[0], "cluster": now.astype(np.int32), "distance": V.own_distances(x, centroids, now)}

    kind = vectors.schema[key].dataType.simpleString()
    V.map_blocks(blocks, dims, ["key"], f"key {kind}, cluster int, distance long", finish).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = spark.createDataFrame([(j, sums.get(j, 0), sum(sums.values()), c.tolist()) for j, c in enumerate(centroids)],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))

