"""Seeded train/test splits and fold dealing, exact and skew-safe.

Which occurrences go to train follows a seeded hash of the occurrence id
``(text_id, pos)``: ``o = xxhash64(seed, text_id, pos)``, ties broken by the
id itself, so the choice does not depend on partitioning or read order.
Per group (e.g. data set x class x seed) exactly k = f(n) occurrences with
the smallest ``o`` are chosen.

No group is ever sorted in one task.  The k-th smallest key is found in two
steps: (1) a histogram of the top 20 bits of ``o`` per group (a partial
aggregate; a group of any size spreads over a million buckets) gives the
bucket holding the k-th key, (2) only that bucket's keys are ranked.  The
resulting cut -- one row per group -- is broadcast after a size check and
compared with every row, so the record texts themselves never shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.operators.common import broadcast_if_small
from calibra.session import checkpointer

c = F.col

BUCKET_SHIFT = 44  # 64 - 20 bits of hash per bucket
ID_COLS = ["text_id", "pos"]


def check_split_params(ratio: float, seeds: list[int]) -> None:
    if ratio is None or not (0.0 < ratio <= 1.0):
        raise ValueError(f"split ratio must lie in (0, 1], got {ratio}")
    if not seeds:
        raise ValueError("at least one split seed is required")


def ceil_share(ratio: float, n: Column) -> Column:
    """ceil(ratio * n) with the product in single precision (0.2 x 14 -> 3)."""
    return F.ceil(F.lit(ratio).cast("float") * n.cast("float"))


def round_share(ratio: float, n: Column) -> Column:
    """round(ratio * n), halves up, in exact decimals."""
    return F.round(F.lit(Decimal(str(ratio))) * n.cast("decimal(19,0)"), 0).cast("long")


def order_key(seed: Column) -> Column:
    return F.xxhash64(seed, c("text_id"), c("pos"))


def first_k_cut(keys: DataFrame, group: list[str], k_of_n) -> DataFrame:
    """Per group, the (o, text_id, pos) of the k-th smallest key, k = k_of_n(n).

    ``keys`` has the group columns, ``o``, ``text_id`` and ``pos``.  Groups
    with k = 0 get no row.
    """
    bucket = F.shiftright(c("o"), BUCKET_SHIFT)
    hist = keys.groupBy(*group, bucket.alias("b")).agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("upto", F.sum("cnt").over(running))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy(*group)))
            .withColumn("k", k_of_n(c("n"))))
    bounds = (hist.filter((c("upto") - c("cnt") < c("k")) & (c("k") <= c("upto")))
              .select(*group, "b", (c("k") - (c("upto") - c("cnt"))).alias("need")))
    edge = (keys.withColumn("b", bucket).join(bounds, [*group, "b"])
            .withColumn("r", F.row_number().over(Window.partitionBy(*group).orderBy("o", *ID_COLS)))
            .filter(c("r") == c("need")))
    return edge.select(*group, c("o").alias("cut_o"), c("text_id").alias("cut_id"), c("pos").alias("cut_pos"))


def choose_first_k(rows: DataFrame, group: list[str], k_of_n, flag: str = "chosen") -> DataFrame:
    """Flag exactly k_of_n(n) rows per group with the smallest (o, text_id, pos).

    The narrow keys are stored, so the rows behind them are made once for the cuts and once for the result.
    """
    keys = checkpointer(rows.sparkSession)(rows.select(*group, "o", *ID_COLS))
    cuts = broadcast_if_small(first_k_cut(keys, group, k_of_n))
    joined = rows.join(cuts, group, "left")
    chosen = F.struct(c("o"), c("text_id"), c("pos")) <= F.struct(c("cut_o"), c("cut_id"), c("cut_pos"))
    return joined.withColumn(flag, F.coalesce(chosen, F.lit(False))).drop("cut_o", "cut_id", "cut_pos")


def with_seeds(records: DataFrame, seeds: list[int]) -> DataFrame:
    """One copy of every record per seed (seeds are a short parameter list)."""
    return records.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))


def split_by_class(records: DataFrame, ratio: float, by: list[str] | None = None) -> DataFrame:
    """Stratified split of records carrying a ``seed`` column.

    Per (name, label, seed) -- or ``by`` + seed -- the first ceil(ratio * n)
    occurrences in seeded hash order are "trn", the rest "tst".
    """
    if not (0.0 < ratio <= 1.0):
        raise ValueError(f"split ratio must lie in (0, 1], got {ratio}")
    group = [*(by or ["name", "label"]), "seed"]
    rows = records.withColumn("o", order_key(c("seed")))
    out = choose_first_k(rows, group, lambda n: ceil_share(ratio, n))
    return out.withColumn("side", F.when(c("chosen"), F.lit("trn")).otherwise(F.lit("tst"))).drop("chosen", "o")


def split_whole(records: DataFrame, ratio: float, by: list[str]) -> DataFrame:
    """Split ignoring class: per ``by`` + seed the first round(ratio * n) go to train."""
    if not (0.0 < ratio <= 1.0):
        raise ValueError(f"split ratio must lie in (0, 1], got {ratio}")
    group = [*by, "seed"]
    rows = records.withColumn("o", order_key(c("seed")))
    out = choose_first_k(rows, group, lambda n: round_share(ratio, n))
    return out.withColumn("side", F.when(c("chosen"), F.lit("trn")).otherwise(F.lit("tst"))).drop("chosen", "o")


def exact_rank(rows: DataFrame, group: list[str]) -> DataFrame:
    """1-based rank of each row within its group by (o, text_id, pos).

    rank = rows of the group in earlier hash buckets + position inside the
    bucket; only a bucket (about n / 2^20 rows of a group) is ever sorted in
    one task.
    """
    bucket = F.shiftright(c("o"), BUCKET_SHIFT)
    x = rows.withColumn("b", bucket)
    hist = x.groupBy(*group, "b").agg(F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.withColumn("offset", F.coalesce(F.sum("cnt").over(before), F.lit(0))).drop("cnt")
    inner = Window.partitionBy(*group, "b").orderBy("o", *ID_COLS)
    return (x.join(offsets, [*group, "b"])
            .withColumn("rank", c("offset") + F.row_number().over(inner))
            .drop("b", "offset"))


def deal_folds(train: DataFrame, folds: int, fold_seed: int, by: list[str]) -> DataFrame:
    """Deal rows into folds 0..folds-1 round-robin in seeded order; sizes differ by <= 1."""
    if folds <= 0:
        raise ValueError(f"fold count must be > 0, got {folds}")
    rows = train.withColumn("o", F.xxhash64(F.lit(int(fold_seed)), c("text_id"), c("pos")))
    ranked = exact_rank(rows, by)
    return ranked.withColumn("fold", ((c("rank") - 1) % folds).cast("int")).drop("rank", "o")


def compare_splits(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per (name, side) over both runs: counts and occurrences present in only one.

    Each run is first counted per (name, side, record digest) -- a partial
    aggregate -- then the two small tables are joined (full outer, so a side
    missing in one run still counts).
    """
    def counts(df, col):
        return df.groupBy("name", "side", F.md5("record").alias("h")).agg(F.count(F.lit(1)).alias(col))

    j = counts(a, "x").join(counts(b, "y"), ["name", "side", "h"], "full").fillna(0, ["x", "y"])
    return (j.groupBy("name", "side")
            .agg(F.sum("x").alias("n_a"), F.sum("y").alias("n_b"),
                 F.sum(F.greatest(c("x") - c("y"), F.lit(0))).alias("only_a"),
                 F.sum(F.greatest(c("y") - c("x"), F.lit(0))).alias("only_b")))
