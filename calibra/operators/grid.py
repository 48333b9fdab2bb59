"""Model grids: requests expanded to distinct models, ids, counts, training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.functions.params import MODEL_KEY, model_id, pars_text
from calibra.operators.common import broadcast_if_small
from calibra.operators.splits import split_by_class

c = F.col


def expand_grid(specs: DataFrame) -> DataFrame:
    """Every combination of seeds x height starts x height ends x folds x costs.

    Null list elements are skipped; kept are 0 <= heightStart <= heightEnd,
    folds >= 1 and cost >= 0; qhts is upper-cased and a model requested twice
    appears once.  Requests are few (the grid does not grow with the data).
    """
    x = specs.select(F.upper("qhts").alias("qhts"), "split_seeds", "height_starts", "height_ends",
                     "fold_counts", "costs")
    for src, dst in [("split_seeds", "splitSeed"), ("height_starts", "heightStart"),
                     ("height_ends", "heightEnd"), ("fold_counts", "folds"), ("costs", "cost")]:
        x = x.withColumn(dst, F.explode(src)).drop(src).filter(c(dst).isNotNull())
    return (x.filter((c("heightStart") >= 0) & (c("heightStart") <= c("heightEnd")) & (c("folds") >= 1)
                     & (c("cost") >= 0))
            .select(*MODEL_KEY).distinct())


def model_ids(grid: DataFrame) -> DataFrame:
    k = [c(x) for x in MODEL_KEY]
    return grid.select(*MODEL_KEY, model_id(*k).alias("model_id"), pars_text(*k).alias("pars"))


def model_count(grid: DataFrame) -> DataFrame:
    return grid.groupBy("qhts").agg(F.count(F.lit(1)).alias("n_models"))


def model_records(grid: DataFrame, records: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Split records of every model's data set and seed (name in upper case = qhts).

    Records are copied once per distinct (qhts, seed) of the grid -- not once
    per model -- and split per (name, label, seed); the result carries
    ``qhts`` and ``seed`` for the join to the models.
    """
    pairs = broadcast_if_small(grid.select("qhts", c("splitSeed").alias("seed")).distinct())
    recs = records.withColumn("qhts", F.upper("name")).join(pairs, "qhts")
    return split_by_class(recs, ratio)


def training_set_counts(grid: DataFrame, split: DataFrame) -> DataFrame:
    """Per model, side and label: records of its data set and seed.

    The split is first counted per (qhts, seed, side, label), then joined to
    the models, so no record row is multiplied by the number of models.
    """
    counts = split.groupBy("qhts", "seed", "side", "label").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, (grid.qhts == counts.qhts) & (grid.splitSeed == counts.seed))
            .select(*[grid[k] for k in MODEL_KEY], "side", "label", "n"))
