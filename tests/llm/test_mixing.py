"""Targets by repeated resharing in plain Python, and what the mix then takes."""

from __future__ import annotations

import math
import random

import pytest

from calibra.llm import mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= 2 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def rows(seed):
    rng = random.Random(seed)
    out = []
    for source, n in (("b", 900), ("a", 60), (None, 200), ("é", 100), ("Z", 40), ("z", 3), ("none", 2)):
        for _ in range(n):
            k = 0 if source == "none" else int(rng.paretovariate(1.2) * 20) % 5000
            out.append((len(out), None if k == 0 else "w " * k, source, "x"))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_taken_words_meet_targets(spark, seed):
    data = rows(seed)
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, size string")
    got = mixing.mix(docs).select("doc_id", "source", "mix.*").collect()
    sizes, longest, taken = {}, {}, {}
    for _, text, source, _ in data:
        k = len((text or "").split())
        sizes[source] = sizes.get(source, 0) + k
        longest[source] = max(longest.get(source, 0), k)
    want = plain_targets(sizes)
    assert len(got) == len(data)
    for r in got:
        assert r.target == pytest.approx(want[r.source], rel=1e-9)
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for s in want:
        assert abs(taken[s] - want[s]) <= longest[s] + 1e-5 * want[s], s
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).select("doc_id", "mix.copies").collect()}
    assert again == {r.doc_id: r.copies for r in got}
    copies = mixing.take_copies(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in got)


def plain_rates(sizes, target):
    """Rate by size: exp(tilt * size), 2 at most, with the tilt found by halving."""
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        rate = {k: math.exp(min(tilt * k, math.log(2))) for k in sizes}
        low, high = (tilt, high) if sum(k * rate[k] for k in sizes) < target else (low, tilt)
    return rate


def test_rates_are_tilted_by_length(spark):
    data = rows(3)
    got = mixing.mix(spark.createDataFrame(data, "doc_id long, text string, source string, size string")).select("source", "mix.*").collect()
    differ = 0
    for source in {r.source for r in got if r.source_size}:
        mine = [r for r in got if r.source == source]
        want = plain_rates([r.size for r in mine], mine[0].target)
        if mine[0].target < 1.999 * mine[0].source_size:
            differ += len(set(want.values())) > 1
            assert all(r.rate == pytest.approx(want[r.size], abs=1e-5) for r in mine), source
    assert differ


def test_empty_null_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, None, None)] * 2 + [(1, "a b", "s")] * 4, schema)
    got = mixing.mix(docs).select("doc_id", "mix.*").collect()
    assert len(got) == 6 and sum(r.copies * r.size for r in got) in (12, 14)
