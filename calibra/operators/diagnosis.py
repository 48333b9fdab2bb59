"""What a finished or half-finished grid tells about its models, parameters, molecules and signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibra.functions.levels import levels_array
from calibra.functions.params import MODEL_KEY
from calibra.operators import metrics as M
from calibra.session import checkpointer

c = F.col

PARAMETERS = ["heightStart", "heightEnd", "folds", "cost"]
# Standard deviations below this come from rounding alone.
NO_SPREAD = 1e-9


def model_measures(summary: DataFrame, levels: list[float]) -> DataFrame:
    """Per model the unrounded mean fuzziness, sum of p-values and signed miscalibration, from a level summary."""
    other = F.when(c("label") == "-1", c("s1")).otherwise(c("s0"))
    means = summary.groupBy(*MODEL_KEY).agg((F.sum(other) / F.sum("n")).alias("fuzziness"),
                                            (F.sum(c("s0") + c("s1")) / F.sum("n")).alias("sumP"))
    off = M.performance(summary, levels).groupBy(*MODEL_KEY).agg(F.avg((1 - c("valid")) - c("eval")).alias("miscalibration"))
    return means.join(off, MODEL_KEY)


def parameter_effects(measures: DataFrame) -> DataFrame:
    """Plain means of the models' measures per data set, parameter and value; a model counts under each of its parameters."""
    values = F.array(*[F.struct(F.lit(p).alias("parameter"), c(p).cast("double").alias("value")) for p in PARAMETERS])
    return (measures.select("qhts", "fuzziness", "sumP", "miscalibration", F.inline(values))
            .groupBy("qhts", "parameter", "value")
            .agg(F.count("*").alias("n_models"), *[F.avg(x).alias(x) for x in ("fuzziness", "sumP", "miscalibration")]))


def seed_stability(measures: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each setting's measures over its split seeds (null for one seed)."""
    def spread(x: str):
        sd = F.stddev_samp(x)
        return F.when(sd < NO_SPREAD, 0.0).otherwise(sd).alias(f"{x}_sd")

    return (measures.groupBy("qhts", *PARAMETERS)
            .agg(F.count("*").alias("n_seeds"), F.avg("fuzziness").alias("fuzziness"), spread("fuzziness"),
                 F.avg("miscalibration").alias("miscalibration"), spread("miscalibration")))


def true_pvalue_distribution(bins: DataFrame, levels: list[float]) -> DataFrame:
    """Share of true-class p-values at or below each level, per model and class, and how far it lies above the level.

    ``bins`` has one row per model, class and level bin with its count ``n`` (bin = levels
    strictly below the p-value), so the distribution is a running sum over a few bins.
    """
    key = [*MODEL_KEY, "label"]
    x = bins.select(*key, "bin", "n", F.posexplode(levels_array(levels)).alias("i", "eval"))
    share = F.sum(F.when(c("bin") <= c("i"), c("n")).otherwise(0)) / F.sum("n")
    return x.groupBy(*key, "eval").agg(F.sum("n").alias("n"), share.alias("share")).withColumn("gap", c("share") - c("eval"))


def true_pvalue_bins(summary: DataFrame) -> DataFrame:
    """Rows per model, class and level bin of the true-class p-value, for the classes "1" and "-1"."""
    return (summary.filter(c("label").isin("1", "-1"))
            .groupBy(*MODEL_KEY, "label", F.when(c("label") == "1", c("b1")).otherwise(c("b0")).alias("bin"))
            .agg(F.sum("n").alias("n")))


def validity_by_calibration_size(distribution: DataFrame, records: DataFrame, tests: DataFrame, level: float = 0.2) -> DataFrame:
    """Error rate and miscalibration by class and size of the calibration sets, in powers of ten.

    ``distribution`` comes from true_pvalue_distribution, ``records`` has qhts, label and
    title, and ``tests`` the distinct qhts, splitSeed and title of test molecules; the others
    are training, dealt evenly to the folds.
    """
    models = distribution.groupBy(*MODEL_KEY, "label").agg(
        F.first("n").alias("n"), F.avg("gap").alias("gap"),
        F.max(F.when(c("eval") == level, F.round(c("share") * c("n")))).alias("errors"))
    # Stored, as they serve two counts and reading record texts is much of the work.
    titles = checkpointer(records.sparkSession)(records.select("qhts", "label", "title").distinct())
    known = titles.groupBy("qhts", "label").agg(F.count("*").alias("known"))
    tested = titles.join(tests, ["qhts", "title"]).groupBy("qhts", "splitSeed", "label").agg(F.count("*").alias("tested"))
    training = F.coalesce("known", F.lit(0)) - F.coalesce("tested", F.lit(0))
    size = F.when(c("folds") >= 1, F.floor(training / c("folds"))).otherwise(0).cast("long")
    size_from = F.when(c("size") == 0, 0).otherwise(F.rpad(F.lit("1"), F.length(c("size").cast("string")), "0").cast("long"))
    off = F.avg("gap")
    return (models.join(known, ["qhts", "label"], "left").join(tested, ["qhts", "splitSeed", "label"], "left")
            .withColumn("size", size).groupBy("label", size_from.cast("long").alias("size_from"))
            .agg(F.count("*").alias("n_models"), F.sum("n").alias("n_rows"), (F.sum("errors") / F.sum("n")).alias("error"),
                 F.when(F.abs(off) < NO_SPREAD, 0.0).otherwise(off).alias("miscalibration")))


def suspect_labels(clean: DataFrame, level: float = 0.2) -> DataFrame:
    """Per molecule and recorded class, the models whose region at ``level`` holds only the other class."""
    own = F.when(c("label") == "1", c("p1")).otherwise(c("p0"))
    other = F.when(c("label") == "1", c("p0")).otherwise(c("p1"))
    contradicted = ((own <= level) & (other > level)).cast("long")
    return (clean.filter(c("label").isin("1", "-1") & c("molID").isNotNull())
            .groupBy("qhts", "molID", "label").agg(F.count("*").alias("n_rows"), F.sum(contradicted).alias("n_contradicted"))
            .withColumn("share", c("n_contradicted") / c("n_rows")))


def grid_progress(grid: DataFrame, pvalues: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per requested model its predicted molecules, those its split has, and whether it is done, partial or missing.

    A molecule is predicted by a row without NaN.  All models of a data set and seed share their
    test molecules, so those of all of them together are expected of each.  Rows are dealt out by
    molecule once, to ``tasks`` tasks if given, which serves both counts.
    """
    good = (~F.isnan("p0") & ~F.isnan("p1")).cast("int")
    rows = (pvalues.filter(c("molID").isNotNull()).select(*MODEL_KEY, "molID", good.alias("good"))
            .withColumn("qhts", F.upper("qhts"))
            .repartition(*([tasks] if tasks else []), "qhts", "splitSeed", "molID")
            .groupBy(*MODEL_KEY, "molID").agg(F.max("good").alias("good")))
    predicted = rows.groupBy(*MODEL_KEY).agg(F.sum("good").alias("n_predicted"))
    expected = rows.select("qhts", "splitSeed", "molID").distinct().groupBy("qhts", "splitSeed").agg(F.count("*").alias("n_expected"))
    status = F.when(c("n_predicted") == 0, "missing").when(c("n_predicted") == c("n_expected"), "done").otherwise("partial")
    return (grid.join(predicted, MODEL_KEY, "left").join(expected, ["qhts", "splitSeed"], "left")
            .select(*MODEL_KEY, F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
                    F.coalesce("n_expected", F.lit(0)).alias("n_expected"))
            .withColumn("status", status))


def signature_overlap(molecules: DataFrame, tests: DataFrame) -> DataFrame:
    """Per data set, seed and height, how many signatures and atoms of test molecules also occur in training.

    ``molecules`` has qhts, title and ``hashes`` (per height a number for every atom), ``tests``
    the distinct qhts, splitSeed and title of test molecules; a data set's others are training.
    """
    seeds = sorted(r[0] for r in tests.select("splitSeed").distinct().collect())  # a grid has a few
    split = tests.groupBy("qhts").agg(F.collect_set("splitSeed").alias("seeds"))
    tested = tests.groupBy("qhts", "title").agg(F.collect_set("splitSeed").alias("tested"))
    sigs = (molecules.join(F.broadcast(split), "qhts").join(tested, ["qhts", "title"], "left")
            .select("qhts", "seeds", F.coalesce("tested", F.array().cast("array<int>")).alias("tested"),
                    F.posexplode("hashes").alias("height", "atoms"))
            .select("qhts", "seeds", "tested", "height", F.explode("atoms").alias("sig")))
    # One row per signature with two columns per seed: a row per seed would shuffle each signature as often.
    counts = [x for i, seed in enumerate(seeds) for x in (
        F.sum(F.array_contains("tested", seed).cast("long")).alias(f"atoms{i}"),
        F.max(F.array_contains("seeds", seed) & ~F.array_contains("tested", seed)).alias(f"known{i}"))]
    by_seed = F.array(*[F.struct(F.lit(seed).alias("splitSeed"), c(f"atoms{i}").alias("atoms"), c(f"known{i}").alias("known"))
                        for i, seed in enumerate(seeds)]).cast("array<struct<splitSeed: int, atoms: bigint, known: boolean>>")
    found = (sigs.groupBy("qhts", "height", "sig").agg(*counts)
             .select("qhts", "height", F.inline(by_seed)).filter(c("atoms") > 0))
    shared = c("known").cast("long")
    return (found.groupBy("qhts", "splitSeed", "height")
            .agg(F.count("*").alias("n_sigs"), F.sum(shared).alias("n_shared"),
                 F.avg(shared).alias("share"), (F.sum(shared * c("atoms")) / F.sum("atoms")).alias("atom_share")))


def setting_scores(pvalues: DataFrame, level: float = 0.2) -> DataFrame:
    """Per data set and setting over all its seeds: efficiency, error rate by class, and the most efficient setting.

    The setting with the lowest fuzziness is chosen, ties by the lowest parameters.  Null
    p-values count for nothing.
    """
    pos = c("label") == "1"
    scores = pvalues.groupBy("qhts", *PARAMETERS).agg(
        F.count("*").alias("n"), F.avg(F.when(pos, c("p0")).otherwise(c("p1"))).alias("fuzziness"),
        F.avg(F.when(pos, (c("p1") <= level).cast("double"))).alias("err_pos"),
        F.avg(F.when(c("label") == "-1", (c("p0") <= level).cast("double"))).alias("err_neg"))
    best = Window.partitionBy("qhts").orderBy(F.asc_nulls_last("fuzziness"), *PARAMETERS)
    return scores.withColumn("chosen", F.row_number().over(best) == 1)
