"""Metric queries over the p-value table of a base folder.

Each function takes a session and the folder holding ``pvalues.parquet``
and returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over a view ``pvalues``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.functions.levels import epsilon_grid, old_epsilon_grid
from calibra.operators import metrics as M
from calibra.operators.common import PVALUES_PER_TASK, tasks_for
from calibra.sources.tables import read_table


def _clean(spark: SparkSession, base: str) -> DataFrame:
    pvalues = read_table(spark, base, "pvalues")
    return M.clean_pvalues(pvalues, tasks_for(pvalues, PVALUES_PER_TASK))


def _summary(spark: SparkSession, base: str, levels: list[float]) -> DataFrame:
    return M.level_summary(_clean(spark, base), levels)


def region_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each p-value row's region and row measures at the 21 levels 0.0 .. 1.0."""
    return M.region_rows(_clean(spark, base), epsilon_grid())


def performance_e(spark: SparkSession, base: str) -> DataFrame:
    """Mean region size, validity, excess and correct singletons per model and level."""
    levels = epsilon_grid()
    return M.performance(_summary(spark, base, levels), levels)


def performance_e_per_label(spark: SparkSession, base: str) -> DataFrame:
    """The level measures per model, true class and level."""
    levels = epsilon_grid()
    return M.performance(_summary(spark, base, levels), levels, per_label=True)


def efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Mean fuzziness and mean p0 + p1 per model."""
    return M.efficiency(_summary(spark, base, epsilon_grid()))


def efficiency_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Mean fuzziness and mean p0 + p1 per model and true class."""
    return M.efficiency(_summary(spark, base, epsilon_grid()), per_label=True)


def miscal_signed(spark: SparkSession, base: str) -> DataFrame:
    """Mean over levels of error rate minus level, per model."""
    levels = epsilon_grid()
    return M.miscalibration_signed(M.performance(_summary(spark, base, levels), levels))


def miscal_signed_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Mean over levels of error rate minus level, per model and true class."""
    levels = epsilon_grid()
    return M.miscalibration_signed(M.performance(_summary(spark, base, levels), levels, True), True)


def validity_gap_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Worst excess of error rate over level per model and class."""
    levels = epsilon_grid()
    return M.validity_gap(M.performance(_summary(spark, base, levels), levels, per_label=True))


def best_models(spark: SparkSession, base: str) -> DataFrame:
    """The three most efficient models per screen, with their signed miscalibration."""
    levels = epsilon_grid()
    summary = _summary(spark, base, levels)
    return M.best_models(M.efficiency(summary),
                         M.miscalibration_signed(M.performance(summary, levels)))


def pvalue_bins(spark: SparkSession, base: str) -> DataFrame:
    """Counts per model by level bin of the true-class and other-class p-value."""
    return M.pvalue_bins(_summary(spark, base, epsilon_grid()))


def predictions_quality(spark: SparkSession, base: str) -> DataFrame:
    """Row, repeat, label, molecule, NaN and range checks per model, over all rows."""
    return M.predictions_quality(read_table(spark, base, "pvalues"))


def region_rows_old(spark: SparkSession, base: str) -> DataFrame:
    """Older row measures at the 11 levels 0.0 .. 1.0."""
    return M.region_rows_old(_clean(spark, base), old_epsilon_grid())


def efficiency_old(spark: SparkSession, base: str) -> DataFrame:
    """Older level-free criteria per model (unrounded)."""
    return M.efficiency_old(_summary(spark, base, old_epsilon_grid()))


def efficiency_old_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Older level-free criteria per model and true class (unrounded)."""
    return M.efficiency_old(_summary(spark, base, old_epsilon_grid()), per_label=True)


def validity_old(spark: SparkSession, base: str) -> DataFrame:
    """Older level-dependent criteria per model and level (unrounded)."""
    levels = old_epsilon_grid()
    return M.validity_old(_summary(spark, base, levels), levels)


def validity_old_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Older level-dependent criteria per model, true class and level."""
    levels = old_epsilon_grid()
    return M.validity_old(_summary(spark, base, levels), levels, per_label=True)


def miscal_abs(spark: SparkSession, base: str) -> DataFrame:
    """Summed absolute miscalibration over the old levels, per model."""
    levels = old_epsilon_grid()
    return M.miscalibration_abs(M.validity_old(_summary(spark, base, levels), levels))


def miscal_abs_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Summed absolute miscalibration over the old levels, per model and class."""
    levels = old_epsilon_grid()
    return M.miscalibration_abs(M.validity_old(_summary(spark, base, levels), levels, True), True)


# --------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect, view ``pvalues``)
# --------------------------------------------------------------------------

_KEY = "qhts, splitSeed, heightStart, heightEnd, folds, cost"
# NaN test by text: DuckDB's isnan() on Parquet-backed views can miss NaN values.
_NAN0 = "lower(CAST(p0 AS VARCHAR)) LIKE '%nan'"
_NAN1 = "lower(CAST(p1 AS VARCHAR)) LIKE '%nan'"
_NAN = f"{_NAN0} OR {_NAN1}"


def clean_cte() -> str:
    return ("clean AS (SELECT DISTINCT qhts, molID, label, splitSeed, heightStart, heightEnd, folds, "
            "cost, p0, p1 FROM pvalues WHERE NOT (" + _NAN + "))")


def _levels_cte(count: int, step: int, resolution: int) -> str:
    return (f"lv AS (SELECT CAST(k * {step} AS DOUBLE) / {resolution} AS eval "
            f"FROM range(0, {count}) t(k))")


def _measures_cte(with_label_text: bool = True) -> str:
    return ("m AS (SELECT clean.*, lv.eval, CAST(p0 > lv.eval AS INT) AS in0, CAST(p1 > lv.eval AS INT) AS in1, "
            "CASE WHEN label = '-1' THEN CAST(p0 > lv.eval AS INT) WHEN label = '1' THEN CAST(p1 > lv.eval AS INT) "
            "ELSE 0 END AS ok FROM clean, lv)")


_NEW = f"WITH {clean_cte()}, {_levels_cte(21, 500, 10000)}, {_measures_cte()}"
_OLD = f"WITH {clean_cte()}, {_levels_cte(11, 1000000, 10000000)}, {_measures_cte()}"

_PERF_AGG = ("round(avg(in0 + in1), 5) AS regionSize, round(avg(ok), 5) AS valid, "
             "round(avg(in0 + in1 - ok), 5) AS excess, "
             "round(avg(CASE WHEN ok = 1 AND in0 + in1 = 1 THEN 1 ELSE 0 END), 5) AS singleCorrect")

PERFORMANCE_E_SQL = f"{_NEW} SELECT {_KEY}, eval, {_PERF_AGG} FROM m GROUP BY ALL"
PERFORMANCE_E_PER_LABEL_SQL = f"{_NEW} SELECT {_KEY}, label, eval, {_PERF_AGG} FROM m GROUP BY ALL"

_EFF_AGG = ("round(avg(CASE WHEN label = '-1' THEN p1 ELSE p0 END), 5) AS fuzziness, "
            "round(avg(p0 + p1), 5) AS sumP")
EFFICIENCY_SQL = f"WITH {clean_cte()} SELECT {_KEY}, {_EFF_AGG} FROM clean GROUP BY ALL"
EFFICIENCY_PER_LABEL_SQL = f"WITH {clean_cte()} SELECT {_KEY}, label, {_EFF_AGG} FROM clean GROUP BY ALL"

MISCAL_SIGNED_SQL = (f"WITH p AS ({PERFORMANCE_E_SQL}) SELECT {_KEY}, "
                     "round(avg((1 - valid) - eval), 5) AS miscalibration FROM p GROUP BY ALL")
MISCAL_SIGNED_PER_LABEL_SQL = (f"WITH p AS ({PERFORMANCE_E_PER_LABEL_SQL}) SELECT {_KEY}, label, "
                               "round(avg((1 - valid) - eval), 5) AS miscalibration FROM p GROUP BY ALL")

VALIDITY_GAP_PER_LABEL_SQL = (
    f"WITH p AS ({PERFORMANCE_E_PER_LABEL_SQL}), g AS (SELECT *, (1 - valid) - eval AS gap FROM p) "
    f"SELECT {_KEY}, label, max(gap) AS worst_gap, arg_min(eval, struct_pack(ng := -gap, e := eval)) AS worst_eval, "
    "CAST(sum(CASE WHEN gap > 0 THEN 1 ELSE 0 END) AS INT) AS n_levels_over FROM g GROUP BY ALL")

BEST_MODELS_SQL = (
    f"WITH e AS ({EFFICIENCY_SQL}), mc AS ({MISCAL_SIGNED_SQL}), "
    f"r AS (SELECT e.*, mc.miscalibration, row_number() OVER (PARTITION BY e.qhts ORDER BY fuzziness, sumP, "
    "e.splitSeed, e.heightStart, e.heightEnd, e.folds, e.cost) AS rank "
    f"FROM e LEFT JOIN mc USING ({_KEY})) "
    f"SELECT {_KEY}, CAST(rank AS INT) AS rank, fuzziness, sumP, miscalibration FROM r WHERE rank <= 3")

PVALUE_BINS_SQL = (
    f"WITH {clean_cte()}, lv AS (SELECT list(CAST(k * 500 AS DOUBLE) / 10000) AS l FROM range(0, 21) t(k)), "
    "b AS (SELECT clean.*, CASE WHEN label = '1' THEN p1 ELSE p0 END AS pt, "
    "CASE WHEN label = '1' THEN p0 ELSE p1 END AS po, lv.l FROM clean, lv WHERE label IN ('1', '-1')) "
    f"SELECT {_KEY}, CAST(len(list_filter(l, lambda e: e < pt)) AS INT) AS bin_true, "
    "CAST(len(list_filter(l, lambda e: e < po)) AS INT) AS bin_other, count(*) AS n FROM b GROUP BY ALL")

PREDICTIONS_QUALITY_SQL = (
    f"WITH d AS (SELECT {_KEY}, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM pvalues) GROUP BY ALL), "
    f"a AS (SELECT {_KEY}, count(*) AS n_rows, count(DISTINCT molID) AS n_mols, "
    "count(*) FILTER (WHERE label IS NULL) AS n_null_label, "
    "count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN ('1', '-1')) AS n_other_label, "
    "count(*) FILTER (WHERE molID IS NULL) AS n_null_mol, "
    f"count(*) FILTER (WHERE {_NAN}) AS n_nan, "
    f"count(*) FILTER (WHERE (NOT ({_NAN0}) AND (p0 < 0 OR p0 > 1)) OR (NOT ({_NAN1}) AND (p1 < 0 OR p1 > 1))) "
    "AS n_out_of_range FROM pvalues GROUP BY ALL) "
    f"SELECT {_KEY}, n_rows, n_rows - n_distinct AS n_repeats, n_mols, n_null_label, n_other_label, "
    f"n_null_mol, n_nan, n_out_of_range FROM a JOIN d USING ({_KEY})")

REGION_ROWS_SQL = (
    f"{_NEW} SELECT {_KEY}, molID, label, eval, "
    "concat_ws(',', CASE WHEN in0 = 1 THEN '-1' END, CASE WHEN in1 = 1 THEN '1' END) AS region, "
    "in0 + in1 AS regionSize, ok AS valid, in0 + in1 - ok AS excess, "
    "CASE WHEN ok = 1 AND in0 + in1 = 1 THEN 1 ELSE 0 END AS singleCorrect, "
    "CASE WHEN label = '-1' THEN p1 ELSE p0 END AS fuzziness, p0 + p1 AS sumP FROM m")

_PARS = "qhts || '_' || splitSeed || '_' || heightStart || '_' || heightEnd || '_' || folds || '_' || {cost}"


def _pars_sql() -> str:
    from calibra.functions.params import cost_text_sql
    return _PARS.format(cost=cost_text_sql("cost"))


_OLD_KEY_SEL = f"{_pars_sql()} AS pars, qhts, splitSeed, heightStart AS hs, heightEnd AS he, folds AS fold, cost"

REGION_ROWS_OLD_SQL = (
    f"{_OLD} SELECT {_pars_sql()} AS pars, molID, label, eval, "
    "concat_ws(',', CASE WHEN in0 = 1 THEN '-1' END, CASE WHEN in1 = 1 THEN '1' END) AS region, "
    "in0 + in1 AS regionSize, ok AS correct, in0 + in1 - ok AS excess, "
    "CASE WHEN in0 + in1 - ok <> 0 THEN 1 ELSE 0 END AS mvalue, "
    "CASE WHEN ok = 1 AND in0 + in1 = 1 THEN 1 ELSE 0 END AS singleCorrect, 1 - ok AS incorrect, "
    "CASE WHEN label = '1' THEN p0 ELSE p1 END AS unconfidence, "
    "CASE WHEN label = '1' THEN p0 ELSE p1 END AS fuzziness, p0 + p1 AS sumP FROM m")

_OLD_VALID_AGG = ("avg(ok) AS validity, avg(in0 + in1) AS numberCriterion, "
                  "avg(CASE WHEN in0 + in1 - ok <> 0 THEN 1 ELSE 0 END) AS mCriterion, "
                  "avg(in0 + in1 - ok) AS excessCriterion, "
                  "avg(CASE WHEN ok = 1 AND in0 + in1 = 1 THEN 1 ELSE 0 END) AS singleCorrect, "
                  "avg(1 - ok) AS incorrect")
VALIDITY_OLD_SQL = f"{_OLD} SELECT {_OLD_KEY_SEL}, eval, {_OLD_VALID_AGG} FROM m GROUP BY ALL"
VALIDITY_OLD_PER_LABEL_SQL = f"{_OLD} SELECT {_OLD_KEY_SEL}, label, eval, {_OLD_VALID_AGG} FROM m GROUP BY ALL"

_OLD_EFF_AGG = ("avg(p0 + p1) AS sumCriterion, avg(CASE WHEN label = '1' THEN p0 ELSE p1 END) AS unconfidenceCriterion, "
                "avg(CASE WHEN label = '1' THEN p0 ELSE p1 END) AS fuzzinessCriterion")
EFFICIENCY_OLD_SQL = f"WITH {clean_cte()} SELECT {_OLD_KEY_SEL}, {_OLD_EFF_AGG} FROM clean GROUP BY ALL"
EFFICIENCY_OLD_PER_LABEL_SQL = f"WITH {clean_cte()} SELECT {_OLD_KEY_SEL}, label, {_OLD_EFF_AGG} FROM clean GROUP BY ALL"

MISCAL_ABS_SQL = (f"WITH v AS ({VALIDITY_OLD_SQL}) SELECT pars, qhts, splitSeed, hs, he, fold, cost, "
                  "sum(abs((1 - validity) - eval)) AS errorRate FROM v GROUP BY ALL")
MISCAL_ABS_PER_LABEL_SQL = (f"WITH v AS ({VALIDITY_OLD_PER_LABEL_SQL}) SELECT pars, qhts, splitSeed, hs, he, fold, "
                            "cost, label, sum(abs((1 - validity) - eval)) AS errorRate FROM v GROUP BY ALL")
