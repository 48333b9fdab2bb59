"""Whole jobs without SQL: the older JSON split, signature vectors and the grid job."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from calibra.plans import grid, records, splits
from frames import data_dir


def test_split_overall_json(spark):
    base = data_dir("odd")
    rows = splits.split_overall_json(spark, base).collect()
    kept = records.sdf_records(spark, base).collect()
    assert Counter(r.SDFs for r in rows) == Counter(r.record for r in kept)
    per_path = Counter(r.path[len("/landing/"):] for r in kept)
    trn = Counter(r.fileName for r in rows if r.Train)
    for name, n in per_path.items():
        assert trn.get(name, 0) == math.floor(float(np.float32(0.8) * np.float32(n)) + 0.5)
