"""Grid queries over ``grid_specs`` (and the landed records) of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions.params import MODEL_KEY
from calibra.operators import grid as G
from calibra.plans.records import records
from calibra.sources.tables import read_table


def grid(spark: SparkSession, base: str) -> DataFrame:
    return G.expand_grid(read_table(spark, base, "grid_specs"))


def param_grid(spark: SparkSession, base: str) -> DataFrame:
    """Distinct models requested by all grid requests."""
    return grid(spark, base)


def model_ids(spark: SparkSession, base: str) -> DataFrame:
    """Packed model id and old-style parameter string of every grid model."""
    return G.model_ids(grid(spark, base))


def model_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct models per screen: the training tasks to schedule."""
    return G.model_count(grid(spark, base))


def model_training_sets(spark: SparkSession, base: str) -> DataFrame:
    """Records per model, side and label after the model's seeded 0.8 split."""
    g = grid(spark, base)
    return G.training_set_counts(g, G.model_records(g, records(spark, base, with_id=True)))


# Calibration molecules per class and fold advised for cross-conformal models.
ADVISED_PER_FOLD = 100


def calibration_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per grid model and class: training records and what each fold's calibration set will hold.

    Training records of a data set and class are dealt round-robin into the
    folds, so a fold holds floor(n / folds) or one more per data set; the
    first folds are filled first, so folds beyond the largest data set's n
    hold none of the class.  Counted per (screen, seed, data set, class)
    before meeting the grid, so no record row is copied per model.
    """
    g = grid(spark, base)
    split = G.model_records(g, records(spark, base, with_id=True))
    per_name = (split.filter(F.col("side") == "trn")
                .groupBy("qhts", F.col("seed").alias("splitSeed"), "name", "label")
                .agg(F.count(F.lit(1)).alias("n")))
    joined = g.join(per_name, ["qhts", "splitSeed"])
    n, folds = F.col("n"), F.col("folds")
    return (joined.groupBy(*MODEL_KEY, "label")
            .agg(F.sum("n").alias("n_train"),
                 F.sum(F.floor(n / folds)).alias("min_per_fold"),
                 F.sum(F.ceil(n / folds)).alias("max_per_fold"),
                 F.max("n").alias("largest"))
            .select(*MODEL_KEY, "label", "n_train", "min_per_fold", "max_per_fold",
                    (F.col("folds") - F.least(F.col("folds"), F.col("largest"))).cast("int").alias("starved_folds"),
                    (F.col("min_per_fold") < ADVISED_PER_FOLD).alias("below_advice")))


_GRID = (
    "WITH e AS (SELECT upper(qhts) AS qhts, unnest(split_seeds) AS splitSeed, spec_id FROM grid_specs), "
    "g AS (SELECT DISTINCT e.qhts, e.splitSeed, hs.x AS heightStart, he.x AS heightEnd, f.x AS folds, c.x AS cost "
    "FROM e JOIN grid_specs s USING (spec_id), unnest(s.height_starts) hs(x), unnest(s.height_ends) he(x), "
    "unnest(s.fold_counts) f(x), unnest(s.costs) c(x) "
    "WHERE e.splitSeed IS NOT NULL AND hs.x IS NOT NULL AND he.x IS NOT NULL AND f.x IS NOT NULL AND c.x IS NOT NULL "
    "AND hs.x >= 0 AND hs.x <= he.x AND f.x >= 1 AND c.x >= 0)")

PARAM_GRID_SQL = f"{_GRID} SELECT * FROM g"
MODEL_COUNT_SQL = f"{_GRID} SELECT qhts, count(*) AS n_models FROM g GROUP BY qhts"


def _model_ids_sql() -> str:
    from calibra.functions.params import cost_text_sql
    ct = cost_text_sql("cost")
    return (f"{_GRID} SELECT *, qhts || '_' || splitSeed || '-' || heightStart || '_' || heightEnd || '_' || folds "
            f"|| '_' || {ct} AS model_id, qhts || '_' || splitSeed || '_' || heightStart || '_' || heightEnd || '_' "
            f"|| folds || '_' || {ct} AS pars FROM g")


MODEL_IDS_SQL = _model_ids_sql()


def _training_sets_sql() -> str:
    from calibra.plans.records import _SEGMENTS
    return (f"{_GRID}, {_SEGMENTS}, cnt AS (SELECT upper(name) AS qhts, name, label, count(*) AS m FROM k GROUP BY ALL), "
            "sz AS (SELECT qhts, label, CAST(ceil(CAST(0.8 AS FLOAT) * CAST(m AS FLOAT)) AS BIGINT) AS trn, m FROM cnt), "
            "u AS (SELECT qhts, label, 'trn' AS side, trn AS n FROM sz UNION ALL "
            "SELECT qhts, label, 'tst', m - trn FROM sz), "
            "t AS (SELECT qhts, label, side, sum(n) AS n FROM u GROUP BY ALL HAVING sum(n) > 0) "
            "SELECT g.*, t.side, t.label, t.n FROM g JOIN t USING (qhts)")


MODEL_TRAINING_SETS_SQL = _training_sets_sql()


def _calibration_sizes_sql() -> str:
    from calibra.plans.records import _SEGMENTS
    return (f"{_GRID}, {_SEGMENTS}, cnt AS (SELECT upper(name) AS qhts, name, label, count(*) AS m FROM k GROUP BY ALL), "
            "sz AS (SELECT qhts, name, label, CAST(ceil(CAST(0.8 AS FLOAT) * CAST(m AS FLOAT)) AS BIGINT) AS n "
            "FROM cnt), "
            "j AS (SELECT g.*, sz.label, sz.n FROM g JOIN sz USING (qhts) WHERE sz.n > 0) "
            "SELECT qhts, splitSeed, heightStart, heightEnd, folds, cost, label, sum(n) AS n_train, "
            "sum(n // folds) AS min_per_fold, sum((n + folds - 1) // folds) AS max_per_fold, "
            "CAST(folds - least(folds, max(n)) AS INT) AS starved_folds, sum(n // folds) < 100 AS below_advice "
            "FROM j GROUP BY qhts, splitSeed, heightStart, heightEnd, folds, cost, label")


CALIBRATION_SIZES_SQL = _calibration_sizes_sql()
