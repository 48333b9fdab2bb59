"""Clusters and product codes against plain rounds over all vectors."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from calibra.llm import clustering, vector_blocks, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error long"


def _rows(n, dims, seed=1):
    """Vectors around a few centres; some repeated, some null or not usable."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, dims))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.6, dims)).astype(np.float32).tolist(), i % 3 or None, "x", 1) for i in range(n)]
    rows += [(n + i, rows[7][1], 9, None, None) for i in range(40)]
    odd = [None, [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [0.0] * (dims + 1), [], [1e30] * dims]
    return rows + [(n + 100 + i, v, 1, "x", 1) for i, v in enumerate(odd)]


def _kept(rows, dims):
    ok = [r for r in rows if r[1] and len(r[1]) == dims and None not in r[1] and np.abs(r[1]).max() < 1e6]
    return [r[0] for r in ok], np.floor(np.array([r[1] for r in ok]) * 1024).astype(np.int64)


def _plain(x, start, rounds):
    """Every vector against every centroid, in every round."""
    centroids = start.copy()
    for last in [False] * rounds + [True]:
        d = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = d.argmin(1)
        if last:
            return nearest, d.min(1), centroids
        for j in set(nearest.tolist()):
            members = x[nearest == j]
            centroids[j] = members.sum(0) // len(members)


@pytest.mark.parametrize("block_rows", [50, 1 << 16])
def test_clusters_equal_plain_rounds(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    rows = _rows(400, 8)
    ids, x = _kept(rows, 8)
    first = sorted(range(len(ids)), key=lambda i: sha256(f"3:{ids[i]}".encode()).hexdigest())[:5]
    nearest, distance, centroids = _plain(x, x[first], 6)
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=5, rounds=6, dims=8).collect()
    assert len(found) == len(ids)
    got = {r.vec_id: r for r in found}
    for i, key in enumerate(ids):
        r = got[key]
        assert (r.cluster, r.distance, r.centroid) == (nearest[i], distance[i], centroids[nearest[i]].tolist())
        assert (r.cluster_inertia, r.inertia) == (distance[nearest == nearest[i]].sum(), distance.sum())


@pytest.mark.parametrize("block_rows", [50, 1 << 16])
def test_codes_equal_plain_rounds(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    rows = [r for r in _rows(400, 8)]
    ids, x = _kept(rows, 8)
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=("label", "error"),
                                               parts=2, entries=20, rounds=5)
    assert coded.columns == ["vec_id", "label", "error", "codes", "error"]
    parts = [_plain(x[:, s], x[:20, s], 5) for s in (slice(0, 4), slice(4, 8))]
    assert np.array_equal(books, [p[2] for p in parts])
    got = {r[0]: r for r in coded.collect()}
    labels = {r[0]: r[2] for r in rows}
    assert len(got) == len(ids)
    for i, key in enumerate(ids):
        assert got[key][1] == labels[key]
        assert got[key][3:] == ([p[0][i] for p in parts], sum(p[1][i] for p in parts))


def test_bounds_spare_most_scans():
    """Well parted groups are measured once; later rounds leave them alone."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (10, 16))
    x = centres[np.arange(2000) % 10] + rng.integers(-20, 20, (2000, 16))
    state, history = vector_codes.PartState.unknown(2000), [x[:10]]
    assert state.update(x, history) == 2000
    for _ in range(3):
        history.append(np.array([x[state.entry == j].sum(0) // (state.entry == j).sum() for j in range(10)]))
        assert state.update(x, history) == 0


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0] * 8, None, None, None), (1, [2.0] * 8, None, None, None), (None, [-3.0] * 8, 1, None, None)]
    few, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    found = clustering.cluster_vectors(few, dims=8).collect()
    assert sorted(r.cluster for r in found) == [0, 1, 2] and all(r.distance == r.inertia == 0 for r in found)
    coded, books = vector_codes.encode_vectors(few)
    assert books.shape == (4, 3, 2) and sorted(r.codes for r in coded.collect()) == [[i] * 4 for i in range(3)]
    assert clustering.cluster_vectors(none).count() == 0
    coded, books = vector_codes.encode_vectors(none)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(few, parts=3)


def test_distances_stay_exact_for_large_components():
    rng = np.random.default_rng(2)
    for top in (1000, 1 << 27):
        a, b = rng.integers(-top, top, (30, 64)), rng.integers(-top, top, (4, 64))
        want = [[sum((int(p) - int(q)) ** 2 for p, q in zip(r, s)) for s in b] for r in a]
        assert vector_blocks.squared_distances(a, b).tolist() == want
