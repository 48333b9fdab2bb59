"""Evenness and stability of the lookup table, and placement of odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from calibra.llm import sharding


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = sharding.lookup_table(names, 10_007)
    counts = Counter(table)
    assert set(counts) == set(range(20)) and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * 10_007
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 100)


def test_every_row_is_placed_once(spark):
    rows = [(i, f"t{i}", "x", 1) for i in range(500)] + [(3, "t3", "y", 2), (None, "a", None, 3), (None, None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, at int")
    got = sharding.assign_shards(docs, 8)
    assert got.columns == ["doc_id", "text", "shard", "at", "slot", "shard_"]
    placed = got.collect()
    assert len(placed) == len(rows) and all(0 <= r.shard_ < 8 for r in placed)
    assert len({r.shard_ for r in placed if r.doc_id == 3}) == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0
