"""Metric operators on hand-built p-value rows, against plain Python definitions.

The rows include p-values equal to a level, 0 and 1, NaN, null and unknown
labels, a null molecule and an exact repeat.
"""

from __future__ import annotations

import math
import random

import pytest

from calibra.functions.levels import epsilon_grid, old_epsilon_grid
from calibra.operators import metrics as M

KEY = ("QS0001", 10, 1, 3, 5, 50.0)
KEY2 = ("QS0002", 20, 0, 2, 10, 1e-4)


def _rows():
    rng = random.Random(3)
    out = [
        (*KEY[:1], "m1", "1", *KEY[1:], 0.05, 0.2),
        (*KEY[:1], "m2", "-1", *KEY[1:], 0.0, 1.0),
        (*KEY[:1], "m3", "-1", *KEY[1:], 1.0, 0.0),
        (*KEY[:1], "m4", None, *KEY[1:], 0.5, 0.5),
        (*KEY[:1], "m5", "10", *KEY[1:], 0.3, 0.7),
        (*KEY[:1], None, "1", *KEY[1:], 0.15, 0.15),
        (*KEY[:1], "m6", "1", *KEY[1:], float("nan"), 0.4),
        (*KEY[:1], "m1", "1", *KEY[1:], 0.05, 0.2),  # exact repeat of the first row
        (*KEY2[:1], "m1", " 1", *KEY2[1:], 0.25, 0.75),
    ]
    for i in range(200):
        key = KEY if i % 2 else KEY2
        lab = rng.choice(["1", "-1", "-1"])
        out.append((key[0], f"r{i}", lab, *key[1:], rng.randrange(0, 21) / 20, rng.randrange(0, 101) / 100))
    return out


SCHEMA = M.PVALUE_SCHEMA


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def clean(spark, rows):
    return M.clean_pvalues(spark.createDataFrame(rows, SCHEMA))


def _clean_py(rows):
    seen = []
    for r in rows:
        if math.isnan(r[8]) or math.isnan(r[9]):
            continue
        if r not in seen:
            seen.append(r)
    return seen


def _measures(r, e):
    label, p0, p1 = r[2], r[8], r[9]
    in0, in1 = p0 > e, p1 > e
    size = int(in0) + int(in1)
    valid = int((label == "-1" and in0) or (label == "1" and in1))
    return size, valid, size - valid, int(valid == 1 and size == 1)


def _model(r):
    return (r[0], r[3], r[4], r[5], r[6], r[7])


def test_clean_drops_nan_and_repeats(clean, rows):
    assert clean.count() == len(_clean_py(rows))


def test_region_rows_match_definitions(clean, rows):
    levels = epsilon_grid()
    got = {(r.molID, r.label, r.qhts, r.eval): (r.region, r.regionSize, r.valid, r.excess, r.singleCorrect)
           for r in M.region_rows(clean, levels).collect()}
    for r in _clean_py(rows):
        for e in levels:
            size, valid, excess, single = _measures(r, e)
            region = ",".join([x for x, inside in (("-1", r[8] > e), ("1", r[9] > e)) if inside])
            assert got[(r[1], r[2], r[0], e)] == (region, size, valid, excess, single)


@pytest.mark.parametrize("per_label", [False, True])
def test_performance_from_summary_equals_row_means(clean, rows, per_label):
    levels = epsilon_grid()
    summary = M.level_summary(clean, levels)
    got = {}
    for r in M.performance(summary, levels, per_label).collect():
        key = (r.qhts, r.splitSeed, r.heightStart, r.heightEnd, r.folds, r.cost)
        key = key + ((r.label,) if per_label else ()) + (r.eval,)
        got[key] = (r.regionSize, r.valid, r.excess, r.singleCorrect)
    groups = {}
    for r in _clean_py(rows):
        for e in levels:
            key = _model(r) + ((r[2],) if per_label else ()) + (e,)
            groups.setdefault(key, []).append(_measures(r, e))
    assert set(got) == set(groups)
    for key, ms in groups.items():
        want = tuple(round(sum(m[i] for m in ms) / len(ms), 5) for i in range(4))
        assert got[key] == pytest.approx(want, abs=1e-9)
        assert got[key][0] == pytest.approx(got[key][1] + got[key][2], abs=2e-5)


def test_validity_and_size_fall_with_level(clean):
    levels = epsilon_grid()
    perf = M.performance(M.level_summary(clean, levels), levels).orderBy("qhts", "eval").collect()
    by = {}
    for r in perf:
        by.setdefault(r.qhts, []).append(r)
    for rs in by.values():
        for a, b in zip(rs, rs[1:]):
            assert b.valid <= a.valid and b.regionSize <= a.regionSize


def test_efficiency_and_old_efficiency(clean, rows):
    summary = M.level_summary(clean, epsilon_grid())
    eff = {r.qhts: (r.fuzziness, r.sumP) for r in M.efficiency(summary).collect()}
    old = {r.qhts: (r.sumCriterion, r.unconfidenceCriterion, r.pars) for r in M.efficiency_old(summary).collect()}
    by = {}
    for r in _clean_py(rows):
        by.setdefault(r[0], []).append(r)
    for q, rs in by.items():
        fz = sum(r[9] if r[2] == "-1" else r[8] for r in rs) / len(rs)
        sp = sum(r[8] + r[9] for r in rs) / len(rs)
        un = sum(r[8] if r[2] == "1" else r[9] for r in rs) / len(rs)
        assert eff[q] == pytest.approx((round(fz, 5), round(sp, 5)), abs=1.1e-5)
        assert old[q][:2] == pytest.approx((sp, un), rel=1e-12)
    assert old["QS0002"][2] == "QS0002_20_0_2_10_1.0E-4"
    assert old["QS0001"][2] == "QS0001_10_1_3_5_50.0"


def test_signed_and_absolute_miscalibration(clean, rows):
    levels = epsilon_grid()
    summary = M.level_summary(clean, levels)
    perf = M.performance(summary, levels)
    mis = {r.qhts: r.miscalibration for r in M.miscalibration_signed(perf).collect()}
    for q in mis:
        ps = [r for r in perf.collect() if r.qhts == q]
        assert mis[q] == pytest.approx(round(sum((1 - r.valid) - r.eval for r in ps) / len(ps), 5), abs=1e-9)
    old_levels = old_epsilon_grid()
    old_summary = M.level_summary(clean, old_levels)
    valid = M.validity_old(old_summary, old_levels)
    absm = {r.qhts: r.errorRate for r in M.miscalibration_abs(valid).collect()}
    by = {}
    for r in _clean_py(rows):
        by.setdefault(r[0], []).append(r)
    for q, rs in by.items():
        want = sum(abs((1 - sum(_measures(r, e)[1] for r in rs) / len(rs)) - e) for e in old_levels)
        assert absm[q] == pytest.approx(want, rel=1e-9)


def test_summary_is_independent_of_partitioning(spark, rows):
    levels = epsilon_grid()
    a = M.performance(M.level_summary(M.clean_pvalues(spark.createDataFrame(rows, SCHEMA).repartition(1)),
                                      levels), levels)
    b = M.performance(M.level_summary(M.clean_pvalues(spark.createDataFrame(rows, SCHEMA).repartition(7)),
                                      levels), levels)
    assert sorted(a.collect()) == sorted(b.collect())


def test_quality_counts(spark, rows):
    q = {r.qhts: r for r in M.predictions_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = q["QS0001"]
    assert a.n_repeats == 1 and a.n_null_label == 1 and a.n_other_label == 1
    assert a.n_null_mol == 1 and a.n_nan == 1
    assert q["QS0002"].n_other_label == 1
