"""Model keys and the text forms of model parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model key, in the column order of every p-value and metric table.
MODEL_KEY = ["qhts", "splitSeed", "heightStart", "heightEnd", "folds", "cost"]
# Older key: parameter string first, then short column names.
OLD_KEY = ["pars", "qhts", "splitSeed", "hs", "he", "fold", "cost"]

# Packed model parameters NAME_SEED-HS_HE_FOLDS_COST as written by the
# predictor; NAME has no "_" or "-", the cost is any decimal number.
PAR_PATTERN = r"^([^_\-]+)_([0-9]+)-([0-9]+)_([0-9]+)_([0-9]+)_([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)$"


def cost_text(cost: Column) -> Column:
    """A JVM double's text (50.0, 1.0E-4), which Spark's cast produces."""
    return cost.cast("string")


def model_id(qhts, seed, hs, he, folds, cost) -> Column:
    """NAME_seed-hs_he_folds_cost, the id used in run and file names."""
    return F.concat(qhts, F.lit("_"), seed.cast("string"), F.lit("-"), hs.cast("string"), F.lit("_"),
                    he.cast("string"), F.lit("_"), folds.cast("string"), F.lit("_"), cost_text(cost))


def pars_text(qhts, seed, hs, he, folds, cost) -> Column:
    """NAME_seed_hs_he_folds_cost, the older parameter string."""
    return F.concat(qhts, F.lit("_"), seed.cast("string"), F.lit("_"), hs.cast("string"), F.lit("_"),
                    he.cast("string"), F.lit("_"), folds.cast("string"), F.lit("_"), cost_text(cost))


def with_old_key(df, keep_new: bool = False):
    """Add the older key columns (pars, hs, he, fold) from the model key."""
    c = F.col
    out = (df.withColumn("pars", pars_text(c("qhts"), c("splitSeed"), c("heightStart"), c("heightEnd"),
                                           c("folds"), c("cost")))
             .withColumn("hs", c("heightStart")).withColumn("he", c("heightEnd"))
             .withColumn("fold", c("folds")))
    if not keep_new:
        out = out.drop("heightStart", "heightEnd", "folds")
    return out


def cost_text_sql(col: str = "cost") -> str:
    """DuckDB expression for the JVM double text of ``col`` (for SQL checks)."""
    m = f"({col} / pow(10, floor(log10(abs({col})))))"
    e = f"cast(floor(log10(abs({col}))) as bigint)"
    mant = f"(case when {m} = trunc({m}) then cast(cast({m} as bigint) as varchar) || '.0' else cast({m} as varchar) end)"
    return (f"(case when {col} = 0 then '0.0' "
            f"when abs({col}) >= 1e-3 and abs({col}) < 1e7 then "
            f"(case when {col} = trunc({col}) then cast(cast({col} as bigint) as varchar) || '.0' "
            f"else cast({col} as varchar) end) "
            f"else {mant} || 'E' || cast({e} as varchar) end)")
