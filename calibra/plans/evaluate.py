"""Whole evaluation jobs: p-value table in, all metric tables written out.

One pass de-duplicates the rows and counts them per (model, label, bin(p0),
bin(p1)); that small summary is checkpointed into the shared work folder
(surviving executor loss and cutting lineage) and every written table is
derived from it: one aggregation serves all levels instead of one Spark
job per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions.levels import OLD_RESOLUTION, RESOLUTION, check_level_params, epsilon_grid
from calibra.functions.params import MODEL_KEY, OLD_KEY
from calibra.operators import metrics as M
from calibra.operators.common import PVALUES_PER_TASK, tasks_for
from calibra.session import run_folder, work_dir
from calibra.sinks.csv import write_sorted_csv
from calibra.sources.predictions_csv import read_header_csv
from calibra.sources.tables import read_table

PERFORMANCE_E_SCHEMA = ("qhts string, splitSeed int, heightStart int, heightEnd int, folds int, cost double, "
                        "regionSize double, valid double, excess double, singleCorrect double, eval double")
VALIDITY_OLD_SCHEMA = ("pars string, qhts string, splitSeed int, hs int, he int, fold int, cost double, "
                       "eval double, validity double, numberCriterion double, mCriterion double, "
                       "excessCriterion double, singleCorrect double, incorrect double")


def _summary(spark: SparkSession, pvalues: DataFrame, levels: list[float]) -> DataFrame:
    work_dir(spark)
    return M.level_summary(M.clean_pvalues(pvalues, tasks_for(pvalues, PVALUES_PER_TASK)), levels).checkpoint(eager=True)


def evaluate_metrics(spark: SparkSession, pvalues: DataFrame, out: str, min_eps: float = 0.0,
                     max_eps: float = 1.0, n: int = 20) -> DataFrame:
    """Write efficiency, performance and miscalibration tables (gzip CSV) under ``out``.

    performanceE and performanceEPerLabel get one folder per level (``eval=``).
    Returns the performanceE rows as read back from the written files.
    """
    check_level_params(min_eps, max_eps, n, RESOLUTION)
    levels = epsilon_grid(min_eps, max_eps, n, RESOLUTION)
    summary = _summary(spark, pvalues, levels)
    # The level tables (one row per model [and label] and level) feed two
    # writes each; they are kept in memory for the length of this job only.
    perf = M.performance(summary, levels).cache()
    perf_l = M.performance(summary, levels, per_label=True).cache()
    try:
        write_sorted_csv(M.efficiency(summary), f"{out}/efficiency", MODEL_KEY)
        write_sorted_csv(M.efficiency(summary, per_label=True), f"{out}/efficiencyPerLabel",
                         [*MODEL_KEY, "label"])
        write_sorted_csv(perf, f"{out}/performanceE", MODEL_KEY, partition_by=["eval"])
        write_sorted_csv(perf_l, f"{out}/performanceEPerLabel", [*MODEL_KEY, "label"], partition_by=["eval"])
        write_sorted_csv(M.miscalibration_signed(perf), f"{out}/miscalibration", MODEL_KEY)
        write_sorted_csv(M.miscalibration_signed(perf_l, per_label=True), f"{out}/miscalibrationPerLabel",
                         [*MODEL_KEY, "label"])
    finally:
        perf.unpersist()
        perf_l.unpersist()
    back = spark.read.schema(PERFORMANCE_E_SCHEMA).option("header", True).csv(f"{out}/performanceE")
    return back.select(*MODEL_KEY, "eval", "regionSize", "valid", "excess", "singleCorrect")


def evaluate_metrics_old(spark: SparkSession, pvalues: DataFrame, out: str, min_eps: float = 0.0,
                         max_eps: float = 1.0, n: int = 10) -> DataFrame:
    """Write the older six tables as plain header CSV under ``out``, replacing earlier output.

    Per-label validity goes to ``validityPerLabel`` (never over
    ``miscalibrationPerLabel``).  Returns the validity rows read back.
    """
    check_level_params(min_eps, max_eps, n, OLD_RESOLUTION)
    levels = epsilon_grid(min_eps, max_eps, n, OLD_RESOLUTION)
    summary = _summary(spark, pvalues, levels)
    valid = M.validity_old(summary, levels).cache()
    valid_l = M.validity_old(summary, levels, per_label=True).cache()
    try:
        write_sorted_csv(M.efficiency_old(summary), f"{out}/efficiency", OLD_KEY, gzip=False)
        write_sorted_csv(M.efficiency_old(summary, per_label=True), f"{out}/efficiencyPerLabel",
                         [*OLD_KEY, "label"], gzip=False)
        write_sorted_csv(valid, f"{out}/validity", [*OLD_KEY, "eval"], gzip=False)
        write_sorted_csv(valid_l, f"{out}/validityPerLabel", [*OLD_KEY, "label", "eval"], gzip=False)
        write_sorted_csv(M.miscalibration_abs(valid), f"{out}/miscalibration", OLD_KEY, gzip=False)
        write_sorted_csv(M.miscalibration_abs(valid_l, per_label=True), f"{out}/miscalibrationPerLabel",
                         [*OLD_KEY, "label"], gzip=False)
    finally:
        valid.unpersist()
        valid_l.unpersist()
    return read_header_csv(spark, f"{out}/validity", VALIDITY_OLD_SCHEMA)


def evaluate_metrics_query(spark: SparkSession, base: str) -> DataFrame:
    """The evaluation job on ``pvalues`` of ``base`` with levels 0 .. 1 in 20 steps."""
    return evaluate_metrics(spark, read_table(spark, base, "pvalues"), run_folder(spark, "evaluate_metrics"))


def evaluate_metrics_old_query(spark: SparkSession, base: str) -> DataFrame:
    """The older evaluation job on ``pvalues`` of ``base`` with levels 0 .. 1 in 10 steps."""
    return evaluate_metrics_old(spark, read_table(spark, base, "pvalues"),
                                run_folder(spark, "evaluate_metrics_old"))


__all__ = ["evaluate_metrics", "evaluate_metrics_old", "evaluate_metrics_query",
           "evaluate_metrics_old_query", "F"]
