"""Grid expansion and the text forms of model parameters."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from calibra.functions.params import model_id, pars_text
from calibra.operators import grid as G

SPEC_SCHEMA = ("spec_id bigint, qhts string, split_seeds array<int>, height_starts array<int>, "
               "height_ends array<int>, fold_counts array<int>, costs array<double>, train_ratio float, "
               "stratified boolean, cv_seed int, requested_at timestamp")


def test_expand_grid_filters_and_deduplicates(spark):
    t = datetime.datetime(2026, 3, 1)
    specs = spark.createDataFrame([
        (1, "qs0001", [10, 10, None], [0, 2, -1], [1, 2], [5, 0], [50.0, 0.0], 0.8, True, None, t),
        (2, "QS0001", [10], [0], [1], [5], [50.0], 0.8, True, 7, t),
    ], SPEC_SCHEMA)
    got = sorted(tuple(r) for r in G.expand_grid(specs).collect())
    assert got == [("QS0001", 10, 0, 1, 5, 0.0), ("QS0001", 10, 0, 1, 5, 50.0),
                   ("QS0001", 10, 0, 2, 5, 0.0), ("QS0001", 10, 0, 2, 5, 50.0),
                   ("QS0001", 10, 2, 2, 5, 0.0), ("QS0001", 10, 2, 2, 5, 50.0)]


def test_model_id_texts_use_jvm_double_text(spark):
    df = spark.createDataFrame([("QS0001", 10, 1, 3, 5, 1e-4), ("QS0002", 20, 0, 0, 45, 50.0)],
                               "qhts string, s int, hs int, he int, f int, cost double")
    cols = [F.col(x) for x in df.columns]
    got = [tuple(r) for r in df.select(model_id(*cols), pars_text(*cols)).collect()]
    assert got == [("QS0001_10-1_3_5_1.0E-4", "QS0001_10_1_3_5_1.0E-4"),
                   ("QS0002_20-0_0_45_50.0", "QS0002_20_0_0_45_50.0")]
