"""Odd titles survive record files and prediction files.  All records and titles are made up."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from calibra.operators.metrics import PVALUE_SCHEMA
from calibra.plans import splits
from calibra.plans.predictions import predictions_from_runs_job
from calibra.sinks.csv import write_table_csv
from calibra.sinks.records import write_named_record_files
from calibra.sources import sdf
from calibra.sources.predictions_csv import read_predictions_csv

TITLES = ["", "a", "", "", "b", ""]


def _record(title, program="made up", label="1"):
    return f"{title}\n{program}\n\n  0  0  0  0  0  0  0  0  0  0999 V2000\nM  END\n>  <class>\n{label}\n\n"


def _pieces(spark):
    """Every record begins a piece of its own file as well as following others."""
    texts = ["$$$$\n\n".join([*(_record(t, p, lab) for p in ("made up", "") for t in TITLES for lab in ("1", "-1")), ""])]
    texts += [_record(t, p) + "$$$$\n" for t in TITLES for p in ("alone", "")]
    return spark.createDataFrame([(i, f"/x/S{i}.sdf", 0, t) for i, t in enumerate(texts)], "text_id long, path string, chunk int, text string")


def test_blank_titles_survive_record_files(spark, tmp_path):
    pieces = _pieces(spark)
    want = Counter((r.name, r.title, r.label, r.record) for r in sdf.records_from_pieces(pieces).collect())
    assert sum(n for (_, title, _, _), n in want.items() if title == "") == 16 + 8
    write_named_record_files(spark, sdf.records_from_pieces(pieces), str(tmp_path / "named"))
    back = sdf.kept(sdf.read_record_files(spark, str(tmp_path / "named"), recursive=True)).collect()
    assert Counter((r.name, r.title, r.label, r.record) for r in back) == want
    split = splits.split_screens_job(spark, pieces, str(tmp_path / "split"), 0.5, [10]).collect()
    assert Counter((r.name, r.title, r.label, r.record) for r in split) == want


def test_first_record_is_told_in_a_split_file(spark, tmp_path):
    """One file read by many tasks; only its first record keeps the line break it begins with."""
    folder = tmp_path / "big"
    folder.mkdir()
    (folder / "S.sdf").write_text("$$$$\n\n".join([*(_record("", f"p{i}") for i in range(4000)), ""]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        back = sdf.read_record_files(spark, str(folder))
        assert back.rdd.getNumPartitions() > 4
        assert Counter(r.record for r in back.collect()) == Counter(_record("", f"p{i}") for i in range(4000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


MOLECULES = ["a\nb", "", None, 'x"y', '"', "back\\", 'a\\"b', " lead", "trail ", "a,b", "a\r\nb", "qhts", "\n", "NaN", "null"]


def test_odd_molecule_ids_survive_prediction_files(spark, tmp_path):
    rows = [("Q", m, label, 1, 0, 1, 5, 1.0, p, 0.5) for m in MOLECULES for label in ("1", None, "") for p in (0.1, float("nan"))]
    table = spark.createDataFrame(rows, PVALUE_SCHEMA)
    write_table_csv(table, str(tmp_path / "p"))
    back = read_predictions_csv(spark, str(tmp_path / "p"))
    assert Counter(map(repr, back.collect())) == Counter(map(repr, table.collect()))


def test_odd_titles_in_predictor_lines(spark, tmp_path):
    """One title with a line break or without text doesn't stop the collection of all the others."""
    lines = [json.dumps({"molecule": {"cdk:Title": m, "class": "1", "par": "Q_1-0_1_5_1.0"}, "prediction": {"pValues": {"-1": 0.1, "1": 0.5}}})
             for m in MOLECULES if m is not None]
    table = spark.createDataFrame([(i, "/runs/a/out.txt", x) for i, x in enumerate(lines)], "line_id long, path string, line string")
    back = predictions_from_runs_job(spark, table, str(tmp_path)).collect()
    assert sorted(r.molID for r in back) == sorted(m for m in MOLECULES if m is not None)


def test_unparseable_value_fails_the_read(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("Q,m,1,10,0,1,5,fifty,0.1,0.2\n")
    with pytest.raises(Exception, match="no double in column cost"):
        read_predictions_csv(spark, str(tmp_path)).collect()
    (tmp_path / "bad.csv").write_text("Q,m,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_predictions_csv(spark, str(tmp_path)).collect()
