"""Validity, efficiency and miscalibration of conformal predictors.

Input is a p-value table with one row per (model, test molecule):
``qhts, molID, label, splitSeed, heightStart, heightEnd, folds, cost, p0, p1``.

Every level-dependent measure at level e only depends on whether p0 > e and
p1 > e, i.e. on the *bin* of each p-value among the levels.  So the heavy
pass over the rows is one grouped count per (model, label, bin(p0), bin(p1))
with the sums of p0 and p1 alongside (``level_summary``); that table is at
most models x labels x (levels+1)^2 rows whatever the data size, the
aggregation is partial on the map side (no skew on hot models), and all
metric tables are derived from it.  ``region_rows`` is the row-level form of
the same definitions and is kept as the definition the summary is tested
against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibra.functions.levels import level_bin, levels_array
from calibra.functions.params import MODEL_KEY, OLD_KEY, with_old_key
from calibra.functions.regions import (fuzziness, fuzziness_old, in_region, region_size,
                                       region_text, valid_flag)

PVALUE_COLUMNS = ["qhts", "molID", "label", "splitSeed", "heightStart", "heightEnd", "folds",
                  "cost", "p0", "p1"]
# Equal rows meet by these. Doubles are left out, as 0.0 and -0.0 are equal but may be dealt apart.
DEALT_BY = PVALUE_COLUMNS[:-3]
PVALUE_SCHEMA = ("qhts string, molID string, label string, splitSeed int, heightStart int, "
                 "heightEnd int, folds int, cost double, p0 double, p1 double")

c = F.col


def clean_pvalues(pvalues: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows identical in all columns count once; rows with a NaN p-value are left out.

    NaN rows are dropped before the de-duplication so they never reach the shuffle.  Repeats are
    few, so rows are dealt out as they are, to ``tasks`` tasks if given: looking for repeats within each piece of a large file
    first would hold all its rows in memory and hardly shorten it.
    """
    return (pvalues.select(*PVALUE_COLUMNS)
            .filter(~F.isnan("p0") & ~F.isnan("p1"))
            .repartition(*([tasks] if tasks else []), *DEALT_BY).dropDuplicates())


# --------------------------------------------------------------------------
# row level
# --------------------------------------------------------------------------

def region_rows(clean: DataFrame, levels: list[float]) -> DataFrame:
    """One row per p-value row and level with its region and row measures."""
    x = clean.select(*PVALUE_COLUMNS, F.explode(levels_array(levels)).alias("eval"))
    in0 = in_region(c("p0"), c("eval"))
    in1 = in_region(c("p1"), c("eval"))
    rs = region_size(in0, in1)
    valid = valid_flag(c("label"), in0, in1)
    return x.select(
        *MODEL_KEY, "molID", "label", "eval",
        region_text(in0, in1).alias("region"),
        rs.alias("regionSize"),
        valid.alias("valid"),
        (rs - valid).alias("excess"),
        ((valid == 1) & (rs == 1)).cast("int").alias("singleCorrect"),
        fuzziness(c("label"), c("p0"), c("p1")).alias("fuzziness"),
        (c("p0") + c("p1")).alias("sumP"),
    )


def region_rows_old(clean: DataFrame, levels: list[float]) -> DataFrame:
    """Older row measures: correct, mvalue, incorrect, unconfidence, keyed by pars."""
    x = with_old_key(clean.select(*PVALUE_COLUMNS, F.explode(levels_array(levels)).alias("eval")))
    in0 = in_region(c("p0"), c("eval"))
    in1 = in_region(c("p1"), c("eval"))
    rs = region_size(in0, in1)
    correct = valid_flag(c("label"), in0, in1)
    excess = rs - correct
    unconf = fuzziness_old(c("label"), c("p0"), c("p1"))
    return x.select(
        "pars", "molID", "label", "eval",
        region_text(in0, in1).alias("region"),
        rs.alias("regionSize"),
        correct.alias("correct"),
        excess.alias("excess"),
        (excess != 0).cast("int").alias("mvalue"),
        ((correct == 1) & (rs == 1)).cast("int").alias("singleCorrect"),
        (F.lit(1) - correct).alias("incorrect"),
        unconf.alias("unconfidence"),
        unconf.alias("fuzziness"),
        (c("p0") + c("p1")).alias("sumP"),
    )


# --------------------------------------------------------------------------
# the summary every metric is derived from
# --------------------------------------------------------------------------

def level_summary(clean: DataFrame, levels: list[float]) -> DataFrame:
    """Count rows per (model, label, bin(p0), bin(p1)) with sums of p0 and p1."""
    return (clean
            .groupBy(*MODEL_KEY, "label",
                     level_bin(c("p0"), levels).alias("b0"),
                     level_bin(c("p1"), levels).alias("b1"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("p0").alias("s0"), F.sum("p1").alias("s1")))


def _expand_levels(summary: DataFrame, levels: list[float]) -> DataFrame:
    """Summary rows times levels with the four level measures (still weighted by n)."""
    x = summary.select("*", F.posexplode(levels_array(levels)).alias("i", "eval"))
    in0 = c("b0") > c("i")
    in1 = c("b1") > c("i")
    rs = region_size(in0, in1)
    valid = valid_flag(c("label"), in0, in1)
    return x.select(*MODEL_KEY, "label", "eval", "n",
                    rs.alias("rs"), valid.alias("ok"), (rs - valid).alias("ex"),
                    ((valid == 1) & (rs == 1)).cast("int").alias("sc"))


def _mean(col: str):
    return F.sum(c("n") * c(col)) / F.sum("n")


def performance(summary: DataFrame, levels: list[float], per_label: bool = False) -> DataFrame:
    """Mean regionSize, valid, excess, singleCorrect per model[, label] and level, 5 decimals."""
    keys = [*MODEL_KEY, "label", "eval"] if per_label else [*MODEL_KEY, "eval"]
    return (_expand_levels(summary, levels)
            .groupBy(*keys)
            .agg(F.round(_mean("rs"), 5).alias("regionSize"),
                 F.round(_mean("ok"), 5).alias("valid"),
                 F.round(_mean("ex"), 5).alias("excess"),
                 F.round(_mean("sc"), 5).alias("singleCorrect")))


def efficiency(summary: DataFrame, per_label: bool = False) -> DataFrame:
    """Mean fuzziness and mean p0 + p1 per model[, label], 5 decimals."""
    keys = [*MODEL_KEY, "label"] if per_label else MODEL_KEY
    fuzz_sum = F.when(c("label") == "-1", c("s1")).otherwise(c("s0"))
    return (summary.groupBy(*keys)
            .agg(F.round(F.sum(fuzz_sum) / F.sum("n"), 5).alias("fuzziness"),
                 F.round(F.sum(c("s0") + c("s1")) / F.sum("n"), 5).alias("sumP")))


def miscalibration_signed(perf: DataFrame, per_label: bool = False) -> DataFrame:
    """Mean over levels of (1 - valid) - eval; negative means conservative."""
    keys = [*MODEL_KEY, "label"] if per_label else MODEL_KEY
    return (perf.groupBy(*keys)
            .agg(F.round(F.avg((F.lit(1.0) - c("valid")) - c("eval")), 5).alias("miscalibration")))


def validity_gap(perf_per_label: DataFrame) -> DataFrame:
    """Worst excess of error rate over level per model and label, its level, and levels over."""
    gap = (F.lit(1.0) - c("valid")) - c("eval")
    worst = F.max(F.struct(gap.alias("g"), (-c("eval")).alias("neg_eval")))
    return (perf_per_label.groupBy(*MODEL_KEY, "label")
            .agg(worst.alias("w"), F.sum(F.when(gap > 0, 1).otherwise(0)).cast("int").alias("n_levels_over"))
            .select(*MODEL_KEY, "label", c("w.g").alias("worst_gap"),
                    (F.lit(0.0) - c("w.neg_eval")).alias("worst_eval"), "n_levels_over"))


def best_models(eff: DataFrame, miscal: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most efficient models per screen with their miscalibration.

    One window per screen over its models only (the grid size, not the data).
    """
    w = Window.partitionBy("qhts").orderBy("fuzziness", "sumP", "splitSeed", "heightStart",
                                           "heightEnd", "folds", "cost")
    return (eff.join(miscal, MODEL_KEY, "left")
            .withColumn("rank", F.row_number().over(w))
            .filter(c("rank") <= top)
            .select(*MODEL_KEY, "rank", "fuzziness", "sumP", "miscalibration"))


def pvalue_bins(summary: DataFrame) -> DataFrame:
    """Rows per model by bin of the true-class and other-class p-value (labels -1, 1)."""
    pos = c("label") == "1"
    return (summary.filter(c("label").isin("1", "-1"))
            .groupBy(*MODEL_KEY,
                     F.when(pos, c("b1")).otherwise(c("b0")).alias("bin_true"),
                     F.when(pos, c("b0")).otherwise(c("b1")).alias("bin_other"))
            .agg(F.sum("n").alias("n")))


def predictions_quality(pvalues: DataFrame) -> DataFrame:
    """Per model: rows, repeats, molecules, null / other labels, NaN and out-of-range p-values.

    First group by the whole row (counting repeats), then by model; both
    aggregations combine on the map side.
    """
    rows = (pvalues.select(*PVALUE_COLUMNS).groupBy(*PVALUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("m")))
    nan = F.isnan("p0") | F.isnan("p1")
    out = (((~F.isnan("p0")) & ((c("p0") < 0) | (c("p0") > 1)))
           | ((~F.isnan("p1")) & ((c("p1") < 0) | (c("p1") > 1))))

    def weighted(cond):
        return F.sum(F.when(cond, c("m")).otherwise(0))

    return (rows.groupBy(*MODEL_KEY)
            .agg(F.sum("m").alias("n_rows"),
                 (F.sum("m") - F.count(F.lit(1))).alias("n_repeats"),
                 F.countDistinct("molID").alias("n_mols"),
                 weighted(c("label").isNull()).alias("n_null_label"),
                 weighted(c("label").isNotNull() & ~c("label").isin("1", "-1")).alias("n_other_label"),
                 weighted(c("molID").isNull()).alias("n_null_mol"),
                 weighted(nan).alias("n_nan"),
                 weighted(out).alias("n_out_of_range")))


# --------------------------------------------------------------------------
# older criteria (unrounded, keyed by the parameter string)
# --------------------------------------------------------------------------

def validity_old(summary: DataFrame, levels: list[float], per_label: bool = False) -> DataFrame:
    """Unrounded means of correct, regionSize, mvalue, excess, singleCorrect, incorrect."""
    x = _expand_levels(summary, levels).withColumn("mv", (c("ex") != 0).cast("int")) \
        .withColumn("inc", F.lit(1) - c("ok"))
    keys = [*MODEL_KEY, "label", "eval"] if per_label else [*MODEL_KEY, "eval"]
    agg = (x.groupBy(*keys)
           .agg(_mean("ok").alias("validity"), _mean("rs").alias("numberCriterion"),
                _mean("mv").alias("mCriterion"), _mean("ex").alias("excessCriterion"),
                _mean("sc").alias("singleCorrect"), _mean("inc").alias("incorrect")))
    out_keys = [*OLD_KEY, "label", "eval"] if per_label else [*OLD_KEY, "eval"]
    return with_old_key(agg).select(*out_keys, "validity", "numberCriterion", "mCriterion",
                                    "excessCriterion", "singleCorrect", "incorrect")


def efficiency_old(summary: DataFrame, per_label: bool = False) -> DataFrame:
    """Unrounded means of p0 + p1 and of the older fuzziness (= unconfidence)."""
    unconf_sum = F.when(c("label") == "1", c("s0")).otherwise(c("s1"))
    keys = [*MODEL_KEY, "label"] if per_label else MODEL_KEY
    agg = (summary.groupBy(*keys)
           .agg((F.sum(c("s0") + c("s1")) / F.sum("n")).alias("sumCriterion"),
                (F.sum(unconf_sum) / F.sum("n")).alias("unconfidenceCriterion")))
    out_keys = [*OLD_KEY, "label"] if per_label else OLD_KEY
    return (with_old_key(agg)
            .withColumn("fuzzinessCriterion", c("unconfidenceCriterion"))
            .select(*out_keys, "sumCriterion", "unconfidenceCriterion", "fuzzinessCriterion"))


def miscalibration_abs(valid_old: DataFrame, per_label: bool = False) -> DataFrame:
    """Sum over levels of |(1 - validity) - eval| per old key[, label]."""
    keys = [*OLD_KEY, "label"] if per_label else OLD_KEY
    return (valid_old.groupBy(*keys)
            .agg(F.sum(F.abs((F.lit(1.0) - c("validity")) - c("eval"))).alias("errorRate")))
