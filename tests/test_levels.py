"""Level grids and the bin of a p-value among the levels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from calibra.functions.levels import epsilon_grid, level_bin, old_epsilon_grid


def test_default_grids():
    assert epsilon_grid() == [round(0.05 * i, 2) for i in range(21)]
    assert old_epsilon_grid() == [round(0.1 * i, 1) for i in range(11)]


def test_rounded_step_stops_below_max():
    assert epsilon_grid(0.0, 1.0, 3) == [0.0, 0.3333, 0.6666, 0.9999]


@pytest.mark.parametrize("args", [(0.0, 1.0, 0), (-0.1, 1.0, 5), (0.0, 1.5, 5), (0.5, 0.5, 5),
                                  (0.6, 0.5, 5), (0.0, 0.0001, 10)])
def test_bad_level_parameters(args):
    with pytest.raises(ValueError):
        epsilon_grid(*args)


def test_bin_equals_brute_force(spark):
    levels = epsilon_grid()
    rng = random.Random(7)
    ps = [0.0, 1.0, 0.05, 0.2, 0.25, 0.9999, 1e-12, 0.05 + 1e-15, 0.05 - 1e-15]
    ps += [rng.randrange(0, 1001) / 1000 for _ in range(300)]
    ps += [rng.random() for _ in range(300)]
    ps += [k / 7 for k in range(8)]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.b for r in df.select(level_bin(F.col("p"), levels).alias("b")).collect()]
    want = [sum(1 for e in levels if e < p) for p in ps]
    assert got == want


def test_bin_on_uneven_grid_start(spark):
    levels = epsilon_grid(0.1, 0.9, 8)
    ps = [0.0, 0.1, 0.15, 0.5, 0.9, 0.95, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.b for r in df.select(level_bin(F.col("p"), levels).alias("b")).collect()]
    assert got == [sum(1 for e in levels if e < p) for p in ps]
