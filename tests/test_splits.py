"""Split and fold queries: exact sizes, disjoint and covering sides, repeatability."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from calibra.plans import records, splits
from frames import data_dir

SCALES = ["sf0.001", "odd"]


def _kept(spark, base):
    return Counter((r.name, r.title, r.label, r.record) for r in records.sdf_records(spark, base).collect())


def _ceil_f32(r, n):
    return math.ceil(float(np.float32(r) * np.float32(n)))


def _round_f32(r, n):
    return math.floor(float(np.float32(r) * np.float32(n)) + 0.5)


def _check_stratified(rows, kept, ratio, seeds):
    for seed in seeds:
        mine = [r for r in rows if r.seed == seed]
        assert Counter((r.name, r.title, r.label, r.record) for r in mine) == kept
        n = Counter((r.name, r.label) for r in mine)
        trn = Counter((r.name, r.label) for r in mine if r.side == "trn")
        assert {r.side for r in mine} <= {"trn", "tst"}
        for key, total in n.items():
            assert trn.get(key, 0) == _ceil_f32(ratio, total), key


@pytest.mark.parametrize("scale", SCALES)
def test_split_stratified(spark, scale):
    base = data_dir(scale)
    _check_stratified(splits.split_stratified(spark, base).collect(), _kept(spark, base), 0.2, [20])


@pytest.mark.parametrize("scale", SCALES)
def test_split_multi_seed(spark, scale):
    base = data_dir(scale)
    rows = splits.split_multi_seed(spark, base).collect()
    assert {r.seed for r in rows} == {10, 20, 30}
    _check_stratified(rows, _kept(spark, base), 0.8, [10, 20, 30])


def test_split_choice_does_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = Counter(tuple(r) for r in splits.split_stratified(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = Counter(tuple(r) for r in splits.split_stratified(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


@pytest.mark.parametrize("scale", SCALES)
def test_split_overall(spark, scale):
    base = data_dir(scale)
    rows = splits.split_overall(spark, base).collect()
    assert Counter((r.name, r.title, r.label, r.record) for r in rows) == _kept(spark, base)
    n = Counter(r.name for r in rows)
    trn = Counter(r.name for r in rows if r.side == "trn")
    for name, total in n.items():
        assert trn.get(name, 0) == _round_f32(0.8, total)


@pytest.mark.parametrize("scale", SCALES)
def test_split_exact_label_keeps_only_exact_values(spark, scale):
    base = data_dir(scale)
    rows = splits.split_exact_label(spark, base).collect()
    for r in rows:
        lines = r.record.replace("\r", "").split("\n")
        idx = [i for i, line in enumerate(lines) if line.startswith(">") and "<class>" in line]
        assert idx and lines[idx[0] + 1].strip() == r.label
    n = Counter((r.name, r.label) for r in rows)
    trn = Counter((r.name, r.label) for r in rows if r.side == "trn")
    for key, total in n.items():
        assert trn.get(key, 0) == _ceil_f32(0.2, total)


@pytest.mark.parametrize("scale", SCALES)
def test_fold_assignment_sizes(spark, scale):
    base = data_dir(scale)
    rows = splits.fold_assignment(spark, base).collect()
    train = [r for r in splits.split_multi_seed(spark, base).collect() if r.seed == 10 and r.side == "trn"]
    assert Counter((r.name, r.title, r.label) for r in rows) == Counter((r.name, r.title, r.label) for r in train)
    sizes = Counter((r.name, r.label, r.fold) for r in rows)
    for name, label in {(r.name, r.label) for r in rows}:
        counts = [sizes.get((name, label, f), 0) for f in range(5)]
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("scale", SCALES)
def test_record_files_round_trip(spark, scale):
    base = data_dir(scale)
    back = Counter((r.name, r.title, r.label, r.record) for r in splits.sdf_roundtrip(spark, base).collect())
    assert back == _kept(spark, base)


def _strip(record):
    lines = record.split("\n")
    out, removed, i = [], 0, 0
    while i < len(lines):
        if lines[i].startswith(">") and lines[i].rstrip() == ">  <cdk:Remark>":
            removed += 1
            i += 1
            while i < len(lines) and lines[i] != "":
                i += 1
            i += 1
            continue
        out.append(lines[i])
        i += 1
    return "\n".join(out), removed


@pytest.mark.parametrize("scale", SCALES)
def test_strip_remark_against_line_walk(spark, scale):
    base = data_dir(scale)
    got = Counter((r.name, r.title, r.record_out, r.removed) for r in records.sdf_strip_remark(spark, base).collect())
    want = Counter()
    for r in records.sdf_records(spark, base).collect():
        out, removed = _strip(r.record)
        want[(r.name, r.title, out, removed)] += 1
    assert got == want
    assert any(k[3] > 0 for k in want)


def test_split_job_writes_and_rereads(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "split")
    pieces = records.pieces(spark, base)
    written = splits.split_screens_job(spark, pieces, out, 0.8, [10, 20]).collect()
    assert {r.seed for r in written} == {10, 20}
    names = {f"{r.name}_{r.seed}_{side}" for r in written for side in ("trn", "tst")}

    def sets():
        return {r.set for r in spark.read.text(f"{out}/splits").select("set").distinct().collect()}

    assert sets() == names
    again = splits.split_screens_job(spark, pieces, out, 0.8, [20]).collect()
    assert {r.seed for r in again} == {20}
    assert sets() == names
    assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in written if r.seed == 20)
    # With everything in training, no test record of the run before may stay.
    whole = splits.split_screens_job(spark, pieces, out, 1.0, [20]).collect()
    assert len(whole) == len(again) and {r.side for r in whole} == {"trn"}
    left = spark.read.text(f"{out}/splits").filter("set like '%_20_tst' and value <> ''").select("value").distinct().collect()
    assert [r.value for r in left] == ["$$$$"]
    with pytest.raises(ValueError):
        splits.split_screens_job(spark, pieces, out, 1.5, [10])
    with pytest.raises(ValueError):
        splits.split_screens_job(spark, pieces, out, 0.8, [])
