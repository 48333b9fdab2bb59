"""Evaluation jobs: the written tables equal the metric queries."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from calibra.plans import evaluate, metrics
from calibra.sources.tables import read_table
from frames import data_dir


def _rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_evaluate_metrics_writes_all_tables(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "metrics")
    back = evaluate.evaluate_metrics(spark, read_table(spark, base, "pvalues"), out)
    assert _rows(back) == _rows(metrics.performance_e(spark, base))
    for name in ["efficiency", "efficiencyPerLabel", "performanceE", "performanceEPerLabel", "miscalibration",
                 "miscalibrationPerLabel"]:
        assert os.path.isdir(os.path.join(out, name))
    levels = sorted(d for d in os.listdir(os.path.join(out, "performanceE")) if d.startswith("eval="))
    assert len(levels) == 21
    eff = (spark.read.schema("qhts string, splitSeed int, heightStart int, heightEnd int, folds int, cost double, "
                             "fuzziness double, sumP double").option("header", True).csv(f"{out}/efficiency"))
    assert _rows(eff) == _rows(metrics.efficiency(spark, base))


def test_older_job_keeps_per_label_validity_apart(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "old")
    back = evaluate.evaluate_metrics_old(spark, read_table(spark, base, "pvalues"), out)
    assert _rows(back) == _rows(metrics.validity_old(spark, base))
    assert set(os.listdir(out)) >= {"efficiency", "efficiencyPerLabel", "validity", "validityPerLabel",
                                    "miscalibration", "miscalibrationPerLabel"}
    header = spark.read.text(f"{out}/miscalibrationPerLabel").first().value
    assert "errorRate" in header and "validity" not in header


def test_bad_levels_fail_before_reading(spark, tmp_path):
    with pytest.raises(ValueError):
        evaluate.evaluate_metrics(spark, None, str(tmp_path / "x"), min_eps=0.5, max_eps=0.2)
