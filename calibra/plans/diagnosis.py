"""Questions about a grid's results, over the tables of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions.levels import epsilon_grid
from calibra.operators import diagnosis as D
from calibra.operators import metrics as M
from calibra.operators import molecules as MO
from calibra.operators.common import PVALUES_PER_TASK, tasks_for
from calibra.plans.grid import PARAM_GRID_SQL, grid
from calibra.plans.metrics import MISCAL_SIGNED_SQL, clean_cte
from calibra.plans.records import SDF_RECORDS_SQL, records, signature_sql
from calibra.session import checkpointer
from calibra.sources.tables import read_table

c = F.col


def _clean(spark: SparkSession, base: str) -> DataFrame:
    pvalues = read_table(spark, base, "pvalues")
    return M.clean_pvalues(pvalues, tasks_for(pvalues, PVALUES_PER_TASK))


def _measures(spark: SparkSession, base: str) -> DataFrame:
    # Both halves of the measures read the summary; it is small, the rows behind it are not.
    levels = epsilon_grid()
    return D.model_measures(checkpointer(spark)(M.level_summary(_clean(spark, base), levels)), levels)


def parameter_effects(spark: SparkSession, base: str) -> DataFrame:
    """How heights, folds and cost each go with efficiency and validity, per screen."""
    return D.parameter_effects(_measures(spark, base))


def seed_stability(spark: SparkSession, base: str) -> DataFrame:
    """Efficiency and validity of each setting over its split seeds, with their spread."""
    return D.seed_stability(_measures(spark, base))


def pvalue_uniformity(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of true-class p-values per model and class against the uniform one."""
    levels = epsilon_grid()
    return D.true_pvalue_distribution(D.true_pvalue_bins(M.level_summary(_clean(spark, base), levels)), levels)


def validity_by_calibration_size(spark: SparkSession, base: str) -> DataFrame:
    """Whether models with few calibration molecules a fold and class are less valid."""
    levels = epsilon_grid()
    distribution = D.true_pvalue_distribution(D.true_pvalue_bins(M.level_summary(_clean(spark, base), levels)), levels)
    tests = read_table(spark, base, "pvalues").select("qhts", "splitSeed", c("molID").alias("title")).distinct()
    return D.validity_by_calibration_size(distribution, records(spark, base).withColumn("qhts", F.upper("name")), tests)


def suspect_labels(spark: SparkSession, base: str) -> DataFrame:
    """Molecules whose recorded class many models contradict with confidence."""
    return D.suspect_labels(_clean(spark, base))


def grid_resume(spark: SparkSession, base: str) -> DataFrame:
    """Requested models that are finished, partly predicted or missing."""
    pvalues = read_table(spark, base, "pvalues")
    return D.grid_progress(grid(spark, base), pvalues, tasks_for(pvalues, PVALUES_PER_TASK))


def signature_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of the test molecules' signatures of heights 0 to 4 training has seen."""
    hashed = MO.neighbourhood_hashes(records(spark, base).withColumn("digest", F.md5("record")), 4)
    # Dealt out by what the test molecules are joined on, so that hashes are shuffled once.
    molecules = (hashed.select(F.upper("name").alias("qhts"), "name", "title", "digest", "hashes")
                 .repartition("qhts", "title").groupBy("qhts", "name", "title")
                 .agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.first("hashes").alias("hashes"))
                 .filter((c("low") == c("high")) & c("hashes").isNotNull())
                 .select("qhts", "title", "hashes"))
    tests = (read_table(spark, base, "pvalues").filter(c("molID").isNotNull())
             .select(F.upper("qhts").alias("qhts"), "splitSeed", c("molID").alias("title")).distinct())
    return D.signature_overlap(molecules, tests)


# --------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect)
# --------------------------------------------------------------------------

_KEY = "qhts, splitSeed, heightStart, heightEnd, folds, cost"
_MEASURES = (
    f"e AS (SELECT {_KEY}, avg(CASE WHEN label = '-1' THEN p1 ELSE p0 END) AS fuzziness, avg(p0 + p1) AS sumP FROM clean GROUP BY ALL), "
    f"s AS ({MISCAL_SIGNED_SQL.replace('round(avg((1 - valid) - eval), 5)', 'avg((1 - valid) - eval)')}), "
    f"m AS (SELECT * FROM e JOIN s USING ({_KEY}))")

PARAMETER_EFFECTS_SQL = (
    f"WITH {clean_cte()}, {_MEASURES}, u AS (" + " UNION ALL ".join(
        f"SELECT qhts, '{p}' AS parameter, CAST({p} AS DOUBLE) AS value, fuzziness, sumP, miscalibration FROM m" for p in D.PARAMETERS)
    + ") SELECT qhts, parameter, value, count(*) AS n_models, avg(fuzziness) AS fuzziness, avg(sumP) AS sumP, "
      "avg(miscalibration) AS miscalibration FROM u GROUP BY ALL")

SEED_STABILITY_SQL = (
    f"WITH {clean_cte()}, {_MEASURES} SELECT qhts, heightStart, heightEnd, folds, cost, count(*) AS n_seeds, "
    "avg(fuzziness) AS fuzziness, CASE WHEN stddev_samp(fuzziness) < 1e-9 THEN 0 ELSE stddev_samp(fuzziness) END AS fuzziness_sd, "
    "avg(miscalibration) AS miscalibration, "
    "CASE WHEN stddev_samp(miscalibration) < 1e-9 THEN 0 ELSE stddev_samp(miscalibration) END AS miscalibration_sd FROM m GROUP BY ALL")

_TRUE = "CASE WHEN label = '1' THEN p1 ELSE p0 END"
_OTHER = "CASE WHEN label = '1' THEN p0 ELSE p1 END"

PVALUE_UNIFORMITY_SQL = (
    f"WITH {clean_cte()}, lv AS (SELECT CAST(k * 500 AS DOUBLE) / 10000 AS eval FROM range(0, 21) t(k)), "
    f"d AS (SELECT {_KEY}, label, eval, count(*) AS n, avg(CAST({_TRUE} <= eval AS INT)) AS share "
    "FROM clean, lv WHERE label IN ('1', '-1') GROUP BY ALL) SELECT *, share - eval AS gap FROM d")

SUSPECT_LABELS_SQL = (
    f"WITH {clean_cte()}, d AS (SELECT qhts, molID, label, count(*) AS n_rows, "
    f"CAST(sum(CAST({_TRUE} <= 0.2 AND {_OTHER} > 0.2 AS INT)) AS BIGINT) AS n_contradicted "
    "FROM clean WHERE label IN ('1', '-1') AND molID IS NOT NULL GROUP BY ALL) SELECT *, n_contradicted / n_rows AS share FROM d")

GRID_RESUME_SQL = (
    f"WITH g AS ({PARAM_GRID_SQL}), v AS (SELECT upper(qhts) AS q, * FROM pvalues), "
    "a AS (SELECT g.*, count(DISTINCT molID) FILTER (WHERE lower(CAST(p0 AS VARCHAR)) NOT LIKE '%nan' "
    "AND lower(CAST(p1 AS VARCHAR)) NOT LIKE '%nan') AS n_predicted FROM g LEFT JOIN v ON g.qhts = v.q "
    + "".join(f"AND g.{x} = v.{x} " for x in ("splitSeed", *D.PARAMETERS)) + "GROUP BY ALL), "
    "x AS (SELECT q, splitSeed, count(DISTINCT molID) AS n FROM v GROUP BY ALL) "
    f"SELECT {', '.join('a.' + x.strip() for x in _KEY.split(','))}, n_predicted, coalesce(n, 0) AS n_expected, "
    "CASE WHEN n_predicted = 0 THEN 'missing' WHEN n_predicted = n THEN 'done' ELSE 'partial' END AS status "
    "FROM a LEFT JOIN x ON a.qhts = x.q AND a.splitSeed = x.splitSeed")

SIGNATURE_OVERLAP_SQL = (
    f"WITH sc AS ({signature_sql(4)}), t AS (SELECT DISTINCT upper(qhts) AS qhts, splitSeed, molID FROM pvalues WHERE molID IS NOT NULL), "
    "sd AS (SELECT DISTINCT qhts, splitSeed FROM t), "
    "f AS (SELECT sd.qhts, sd.splitSeed, height, sig, sum(n) FILTER (WHERE t.molID IS NOT NULL) AS atoms, "
    "max(CAST(t.molID IS NULL AS INT)) AS known FROM sc JOIN sd ON upper(sc.name) = sd.qhts "
    "LEFT JOIN t ON t.qhts = sd.qhts AND t.splitSeed = sd.splitSeed AND t.molID = sc.title GROUP BY ALL) "
    "SELECT qhts, splitSeed, height, count(*) AS n_sigs, CAST(sum(known) AS BIGINT) AS n_shared, avg(known) AS share, "
    "sum(known * atoms) / sum(atoms) AS atom_share FROM f WHERE atoms > 0 GROUP BY ALL")
VALIDITY_BY_CALIBRATION_SIZE_SQL = (
    f"WITH u AS ({PVALUE_UNIFORMITY_SQL}), "
    f"m AS (SELECT {_KEY}, label, max(n) AS n, avg(gap) AS gap, max(CASE WHEN eval = 0.2::DOUBLE THEN share END) AS share FROM u GROUP BY ALL), "
    f"r AS (SELECT DISTINCT upper(name) AS qhts, label, title FROM ({SDF_RECORDS_SQL})), "
    "t AS (SELECT s.qhts, s.splitSeed, r.label, count(*) AS n_train FROM (SELECT DISTINCT qhts, splitSeed FROM pvalues) s "
    "JOIN r USING (qhts) WHERE NOT EXISTS (SELECT 1 FROM pvalues p WHERE p.qhts = s.qhts AND p.splitSeed = s.splitSeed "
    "AND p.molID = r.title) GROUP BY ALL), "
    "z AS (SELECT m.*, CASE WHEN folds < 1 THEN 0 ELSE coalesce(n_train, 0) // folds END AS size "
    "FROM m LEFT JOIN t USING (qhts, splitSeed, label)) "
    "SELECT label, CASE WHEN size = 0 THEN 0 ELSE (10 ** floor(log10(size)))::BIGINT END AS size_from, count(*) AS n_models, "
    "sum(n)::BIGINT AS n_rows, sum(share * n) / sum(n) AS error, avg(gap) AS miscalibration FROM z GROUP BY ALL")
