"""Reports and merges over parsed predictor output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibra.functions.params import MODEL_KEY
from calibra.sources.predictor import PREDICTION_COLUMNS

c = F.col

LINE_BUCKET_SHIFT = 12  # 4096 consecutive line ids per bucket


def param_unpack(accepted: DataFrame) -> DataFrame:
    """One row per distinct par text: the typed model key and accepted lines with it."""
    return (accepted.groupBy("par")
            .agg(F.first("qhts").alias("qhts"), F.first("splitSeed").alias("splitSeed"),
                 F.first("heightStart").alias("heightStart"), F.first("heightEnd").alias("heightEnd"),
                 F.first("folds").alias("folds"), F.first("cost").alias("cost"),
                 F.count(F.lit(1)).alias("n_lines")))


def run_summary(parsed: DataFrame) -> DataFrame:
    """Per output file: lines, distinct texts, accepted / rejected, its par, time range."""
    all_lines = (parsed.groupBy("path")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.countDistinct(F.md5("line")).alias("n_distinct"),
                      F.sum(F.when(c("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("n_rejected"),
                      F.min("emitted_at").alias("first_emitted"), F.max("emitted_at").alias("last_emitted")))
    ok = (parsed.filter(c("reason").isNull())
          .groupBy("path")
          .agg(F.countDistinct(F.md5("line")).alias("n_accepted"), F.min("par").alias("lo"),
               F.max("par").alias("hi")))
    return (all_lines.join(ok, "path", "left")
            .select("path", "n_lines", "n_distinct", F.coalesce(c("n_accepted"), F.lit(0)).alias("n_accepted"),
                    "n_rejected", F.when(c("lo") == c("hi"), c("lo")).alias("par"),
                    "first_emitted", "last_emitted"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines emitted before some line of the same file that arrived earlier.

    The running maximum of ``emitted_at`` over earlier line ids is computed
    in two levels so that no file is sorted in one task: a maximum per
    bucket of 4096 consecutive line ids, a running maximum over the (few)
    buckets of a file, then a running maximum inside each bucket.
    """
    x = lines.select("line_id", "path", "emitted_at",
                     F.shiftright(c("line_id"), LINE_BUCKET_SHIFT).alias("b"))
    per_bucket = x.groupBy("path", "b").agg(F.max("emitted_at").alias("mx"))
    earlier_buckets = Window.partitionBy("path").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("before_bucket", F.max("mx").over(earlier_buckets)).drop("mx")
    inside = Window.partitionBy("path", "b").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    y = (x.join(prefix, ["path", "b"])
         .withColumn("before", F.greatest(c("before_bucket"), F.max("emitted_at").over(inside))))
    lateness = F.floor((F.unix_micros(c("before")) - F.unix_micros(c("emitted_at"))) / F.lit(1_000_000))
    return (y.filter(c("before") > c("emitted_at"))
            .select("line_id", "path", "emitted_at", lateness.cast("long").alias("lateness")))


MERGE_KEY = ["qhts", "molID", "splitSeed", "heightStart", "heightEnd", "folds", "cost"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per model key and molID, the row with the latest (emitted_at, line_id).

    ``max_by`` over a total order is associative and commutative, so merging
    batches in any order gives the same table, and the reduction is a partial
    aggregate (no group is gathered in one place).
    """
    payload = F.struct(*[c(x) for x in [*PREDICTION_COLUMNS, "emitted_at", "line_id"]])
    order = F.struct(c("emitted_at"), c("line_id"))
    return (rows.filter(c("molID").isNotNull())
            .groupBy(*MERGE_KEY).agg(F.max_by(payload, order).alias("r"))
            .select(*[c("r")[x].alias(x) for x in [*PREDICTION_COLUMNS, "emitted_at", "line_id"]]))


def upsert(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new prediction rows into a predictions table keyed by model and molecule."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return latest_per_key(rows)


__all__ = ["param_unpack", "run_summary", "late_lines", "latest_per_key", "upsert", "MODEL_KEY"]
