"""Conformal p-value queries over ``fold_margins`` of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions.levels import epsilon_grid
from calibra.operators import conformal as CP
from calibra.operators import metrics as M
from calibra.plans.metrics import PERFORMANCE_E_SQL
from calibra.sources.tables import read_table

c = F.col


def margins(spark: SparkSession, base: str) -> DataFrame:
    return CP.clean_margins(read_table(spark, base, "fold_margins"))


def nonconformity_scores(spark: SparkSession, base: str) -> DataFrame:
    """alpha = -y * margin for both hypothesised classes of every row."""
    return CP.nonconformity(margins(spark, base))


def pvalues_per_fold(spark: SparkSession, base: str) -> DataFrame:
    """Class-conditional p-value of every test molecule under every fold model."""
    return CP.per_fold(margins(spark, base))


def pvalues_median(spark: SparkSession, base: str) -> DataFrame:
    """Per-fold p-values combined by the median over folds."""
    return CP.combine_median(CP.fold_counts(margins(spark, base)))


def pvalues_pooled(spark: SparkSession, base: str) -> DataFrame:
    """Fold counts pooled into one smoothed cross-conformal p-value per class."""
    return CP.combine_pooled(CP.fold_counts(margins(spark, base)))


def fold_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Calibration class counts per fold; starved folds flagged."""
    return CP.fold_class_counts(margins_all(spark, base))


def margins_all(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated rows, NaN margins kept (they still name a calibration molecule)."""
    return read_table(spark, base, "fold_margins").select(*CP.MARGIN_COLUMNS).dropDuplicates()


def margin_performance_e(spark: SparkSession, base: str) -> DataFrame:
    """performance_e over the median-combined p-values of the fold models."""
    med = CP.combine_median(CP.fold_counts(margins(spark, base)))
    pv = med.filter(c("p0").isNotNull() & c("p1").isNotNull()).select(*M.PVALUE_COLUMNS)
    levels = epsilon_grid()
    return M.performance(M.level_summary(M.clean_pvalues(pv), levels), levels)


_KEY = "qhts, splitSeed, heightStart, heightEnd, folds, cost"
_CLEAN = ("m AS (SELECT DISTINCT qhts, splitSeed, heightStart, heightEnd, folds, cost, fold, molID, label, role, margin "
          "FROM fold_margins WHERE lower(CAST(margin AS VARCHAR)) NOT LIKE '%nan'), "
          "sc AS (SELECT m.*, cls, CASE WHEN cls = '1' THEN -margin ELSE margin END AS alpha "
          "FROM m, (SELECT unnest(['-1', '1']) AS cls))")
NONCONFORMITY_SCORES_SQL = (f"WITH {_CLEAN} SELECT {_KEY}, fold, molID, label, role, cls, alpha FROM sc")
_PER_FOLD = (
    f"{_CLEAN}, cal AS (SELECT * FROM sc WHERE role = 'cal' AND label = cls), "
    "t AS (SELECT * FROM sc WHERE role = 'tst'), "
    f"pf AS (SELECT t.{_KEY.replace(', ', ', t.')}, t.fold, t.molID, t.label, t.cls, "
    "(SELECT count(*) FROM cal WHERE cal.qhts = t.qhts AND cal.splitSeed = t.splitSeed AND cal.heightStart = t.heightStart "
    "AND cal.heightEnd = t.heightEnd AND cal.folds = t.folds AND cal.cost = t.cost AND cal.fold = t.fold "
    "AND cal.cls = t.cls AND cal.alpha >= t.alpha) AS n_ge, "
    "(SELECT count(*) FROM cal WHERE cal.qhts = t.qhts AND cal.splitSeed = t.splitSeed AND cal.heightStart = t.heightStart "
    "AND cal.heightEnd = t.heightEnd AND cal.folds = t.folds AND cal.cost = t.cost AND cal.fold = t.fold "
    "AND cal.cls = t.cls) AS n_cal FROM t)")
PVALUES_PER_FOLD_SQL = (f"WITH {_PER_FOLD} SELECT {_KEY}, fold, molID, label, cls, "
                        "CASE WHEN n_cal > 0 THEN n_ge / n_cal END AS p, n_cal FROM pf")
PVALUES_MEDIAN_SQL = (
    f"WITH {_PER_FOLD}, q AS (SELECT *, CASE WHEN n_cal > 0 THEN n_ge / n_cal END AS p FROM pf), "
    "u AS (SELECT *, count(p) OVER (PARTITION BY qhts, splitSeed, heightStart, heightEnd, folds, cost, molID, fold) AS k "
    "FROM q) "
    f"SELECT {_KEY}, molID, any_value(label) AS label, median(p) FILTER (WHERE cls = '-1') AS p0, "
    "median(p) FILTER (WHERE cls = '1') AS p1, "
    "CAST(count(DISTINCT fold) FILTER (WHERE k = 2) AS INT) AS n_folds_used FROM u GROUP BY ALL")
PVALUES_POOLED_SQL = (
    f"WITH {_PER_FOLD}, u AS (SELECT *, count(*) FILTER (WHERE n_cal > 0) OVER (PARTITION BY qhts, splitSeed, "
    "heightStart, heightEnd, folds, cost, molID, fold) AS k FROM pf) "
    f"SELECT {_KEY}, molID, any_value(label) AS label, "
    "(coalesce(sum(n_ge) FILTER (WHERE cls = '-1' AND n_cal > 0), 0) + 1) / "
    "(coalesce(sum(n_cal) FILTER (WHERE cls = '-1' AND n_cal > 0), 0) + 1) AS p0, "
    "(coalesce(sum(n_ge) FILTER (WHERE cls = '1' AND n_cal > 0), 0) + 1) / "
    "(coalesce(sum(n_cal) FILTER (WHERE cls = '1' AND n_cal > 0), 0) + 1) AS p1, "
    "CAST(count(DISTINCT fold) FILTER (WHERE k = 2) AS INT) AS n_folds_used FROM u GROUP BY ALL")
FOLD_CLASS_COUNTS_SQL = (
    "WITH m AS (SELECT DISTINCT * FROM fold_margins WHERE role = 'cal'), "
    f"f AS (SELECT DISTINCT {_KEY}, unnest(range(0, folds)) AS fold FROM fold_margins), "
    f"k AS (SELECT {_KEY}, fold, count(DISTINCT molID) FILTER (WHERE label = '1') AS n_pos, "
    "count(DISTINCT molID) FILTER (WHERE label = '-1') AS n_neg FROM m GROUP BY ALL) "
    f"SELECT {_KEY}, CAST(fold AS INT) AS fold, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, "
    f"coalesce(n_pos, 0) = 0 OR coalesce(n_neg, 0) = 0 AS starved FROM f LEFT JOIN k USING ({_KEY}, fold)")
MARGIN_PERFORMANCE_E_SQL = (
    "WITH pvalues AS (SELECT qhts, molID, label, splitSeed, heightStart, heightEnd, folds, cost, p0, p1 "
    f"FROM ({PVALUES_MEDIAN_SQL}) WHERE p0 IS NOT NULL AND p1 IS NOT NULL) "
    f"SELECT * FROM ({PERFORMANCE_E_SQL})")
