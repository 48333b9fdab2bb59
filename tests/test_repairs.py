"""Cases with known answers for predictor lines, merging, split sizes and feature ids."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from calibra.operators.predictor_runs import upsert
from calibra.operators.splits import round_share
from calibra.plans import splits


def line(title="m1", par="Q1_10-0_1_5_1.0", p0=0.1, p1=0.9):
    """A made-up predictor line."""
    return json.dumps({"molecule": {"cdk:Title": title, "class": "1", "par": par}, "prediction": {"pValues": {"-1": p0, "1": p1}}})


def test_overall_share_is_exact_for_large_sets(spark):
    n = spark.createDataFrame([(20_971_526,), (5,), (0,)], "n long")
    assert [r[0] for r in n.select(round_share(0.8, F.col("n"))).collect()] == [16_777_221, 4, 0]
    assert n.select(round_share(0.7, F.col("n"))).collect()[1][0] == 4


def test_only_written_records_return_and_names_stay_text(spark, tmp_path):
    # Two made-up data sets, one named by digits only.
    def pieces(name):
        record = "m\n\n\n  0  0  0  0  0  0            999 V2000\nM  END\n>  <class>\n1\n\n$$$$\n"
        return spark.createDataFrame([(1, f"/x/{name}.sdf", 0, record * 4, None)],
                                     "text_id long, path string, chunk int, text string, landed_at timestamp")
    splits.split_screens_job(spark, pieces("QS1"), str(tmp_path), 0.8, [10])
    again = splits.split_screens_job(spark, pieces("0451"), str(tmp_path), 0.8, [10]).collect()
    assert len(again) == 4 and {r.name for r in again} == {"0451"}
