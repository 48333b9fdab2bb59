"""What keeps a task's memory and the shuffled rows in bounds, read off the plans Spark makes."""

from __future__ import annotations

import pytest
from calibra.operators import diagnosis, enrichment
from calibra.plans import diagnosis as questions
from calibra.plans import metrics as measures
from calibra.plans import records, splits
from frames import data_dir


def plan(df) -> list[str]:
    """The physical plan's nodes, the result first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("query", [
    measures.region_rows,
    measures.region_rows_old,
    measures.validity_old,
    measures.validity_old_per_label,
    measures.miscal_abs,
    measures.miscal_abs_per_label,
    questions.grid_resume,
])
def test_pvalues_are_dealt_out_before_they_are_compared(spark, query):
    nodes = plan(query(spark, data_dir("sf0.001")))
    scan = next(i for i, x in enumerate(nodes) if "FileScan" in x and "pvalues.parquet" in x)
    below = nodes[max(i for i, x in enumerate(nodes[:scan]) if "Exchange" in x):scan]
    assert "REPARTITION_BY_NUM" in below[0] and not any("Aggregate" in x for x in below)


def test_seeds_do_not_multiply_shuffled_signatures(spark):
    mols = spark.createDataFrame([("A", "m", [[1, 1], [5, 6]]), ("A", "n", [[1], [7]])], "qhts string, title string, hashes array<array<bigint>>")
    tests = spark.createDataFrame([("A", 1, "m"), ("A", 2, "n"), ("B", 3, "x")], "qhts string, splitSeed int, title string")
    overlap = diagnosis.signature_overlap(mols, tests)
    assert not any("splitSeed" in x and "sig" in x for x in plan(overlap) if "Exchange" in x)
    got = {tuple(r) for r in overlap.collect()}
    assert got == {("A", 1, 0, 1, 1, 1.0, 1.0), ("A", 1, 1, 2, 0, 0.0, 0.0), ("A", 2, 0, 1, 1, 1.0, 1.0), ("A", 2, 1, 1, 0, 0.0, 0.0)}


def test_enriched_signatures_are_never_joined_by_text(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("calibra.operators.enrichment.checkpointer", lambda _: lambda df: stored.append(df) or df)
    enrichment.activity_signatures(records.records(spark, data_dir("sf0.001")), tasks=4)
    assert sum("sig#" in x for x in plan(stored[0]) if "Exchange" in x) == 1


def test_record_texts_are_cleaned_once_and_searched_in_leaps(spark):
    nodes = "\n".join(plan(records.records(spark, data_dir("sf0.001"))))
    assert "{1,2}" not in nodes and "(^|" not in nodes and "(?:^|" not in nodes


def test_written_splits_are_not_shuffled_again(spark, tmp_path):
    back = splits.split_screens_job(spark, records.pieces(spark, data_dir("sf0.001")).limit(2), str(tmp_path / "out"))
    assert not any("Exchange hash" in x for x in plan(back))


def test_calibration_sizes_read_record_texts_once(spark):
    nodes = plan(questions.validity_by_calibration_size(spark, data_dir("sf0.001")))
    assert not any("sdf_texts.parquet" in x for x in nodes)
