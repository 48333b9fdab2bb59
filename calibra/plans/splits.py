"""Split queries and jobs over the landed record pieces of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.functions import records as R
from calibra.operators import splits as S
from calibra.operators.common import broadcast_if_small
from calibra.plans.records import pieces, records
from calibra.session import checkpointer, run_folder
from calibra.sinks.records import write_named_record_files, write_record_sets
from calibra.sources import sdf

c = F.col

SPLIT_COLUMNS = ["name", "seed", "title", "label", "side", "record"]
SCREEN_SEEDS = [10, 20, 30]


def stratified(recs: DataFrame, ratio: float, seeds: list[int]) -> DataFrame:
    """Per data set, class and seed: ceil(ratio * n) occurrences to train."""
    S.check_split_params(ratio, seeds)
    return S.split_by_class(S.with_seeds(recs, seeds), ratio)


def split_stratified(spark: SparkSession, base: str) -> DataFrame:
    """Stratified split, ratio 0.2, seed 20."""
    return stratified(records(spark, base, with_id=True), 0.2, [20]).select(*SPLIT_COLUMNS)


def split_multi_seed(spark: SparkSession, base: str) -> DataFrame:
    """Stratified split, ratio 0.8, seeds 10, 20 and 30 in one run."""
    return stratified(records(spark, base, with_id=True), 0.8, SCREEN_SEEDS).select(*SPLIT_COLUMNS)


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Train / test sizes per data set, seed and class of the multi-seed split."""
    split = stratified(records(spark, base, with_id=True), 0.8, SCREEN_SEEDS)
    return split.groupBy("name", "seed", "label", "side").agg(F.count(F.lit(1)).alias("n"))


def split_overall(spark: SparkSession, base: str) -> DataFrame:
    """Unstratified split per data set, ratio 0.8, seed 250 (round half up)."""
    recs = S.with_seeds(records(spark, base, with_id=True), [250])
    return S.split_whole(recs, 0.8, ["name"]).select(*SPLIT_COLUMNS)


def exact_label_records(pcs: DataFrame) -> DataFrame:
    """Records whose class value, white space trimmed, is exactly "1" or "-1"."""
    seg = sdf.piece_segments(pcs)
    label = F.when(R.has_class(c("record")), R.exact_label(R.class_value(c("record"))))
    return (seg.select("*", R.dataset_name(c("path")).alias("name"), R.title(c("record")).alias("title"),
                       label.alias("label"))
            .filter(c("label").isNotNull()))


def split_exact_label(spark: SparkSession, base: str) -> DataFrame:
    """Stratified split (0.2, seed 20) of records labelled by exact class value."""
    return stratified(exact_label_records(pieces(spark, base)), 0.2, [20]).select(*SPLIT_COLUMNS)


def split_compare(spark: SparkSession, base: str) -> DataFrame:
    """The stratified split run twice, the second time reading pieces in reverse order
    over another partition count; per (name, side) the runs must agree."""
    pcs = pieces(spark, base)
    a = stratified(sdf.records_from_pieces(pcs, True), 0.2, [20])
    reordered = pcs.repartitionByRange(5, F.desc("text_id")).sortWithinPartitions(F.desc("text_id"))
    b = stratified(sdf.records_from_pieces(reordered, True), 0.2, [20])
    return S.compare_splits(a, b)


def fold_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Train records of seed 10 (ratio 0.8) dealt into 5 folds per class with fold seed 7."""
    train = stratified(records(spark, base, with_id=True), 0.8, [10]).filter(c("side") == "trn")
    return S.deal_folds(train, 5, 7, ["name", "label", "seed"]).select("name", "seed", "title", "label", "fold")


# --------------------------------------------------------------------------
# whole jobs
# --------------------------------------------------------------------------

def split_screens_job(spark: SparkSession, pcs: DataFrame, out: str, ratio: float = 0.8,
                      seeds: list[int] | None = None) -> DataFrame:
    """Label landed records, split every data set per class and seed, write record files.

    Parameters are checked before anything is read.  Rejected records go to
    ``out/rejects`` (JSON); the split goes to the record file sets
    ``out/splits/set=<name>_<seed>_trn`` and ``.._tst``, replacing both sides of
    every (name, seed) written and no other set.  A side without records is
    written as a lone end marker, so that no earlier records stay there.
    Returns the written records as read back.
    """
    seeds = list(SCREEN_SEEDS if seeds is None else seeds)
    S.check_split_params(ratio, seeds)
    parsed = sdf.parsed_records(pcs)
    sdf.rejected(parsed).write.mode("overwrite").json(f"{out}/rejects")
    split = S.split_by_class(S.with_seeds(sdf.kept(parsed, True), seeds), ratio)
    set_name = F.concat_ws("_", "name", "seed", "side").alias("set")
    sides = F.array(F.lit("trn"), F.lit("tst"))
    pairs = checkpointer(spark)(split.groupBy("name", "seed").agg(F.collect_set("side").alias("filled")))
    empty = pairs.select("name", "seed", F.explode(F.array_except(sides, "filled")).alias("side"))
    write_record_sets(split.select(set_name, "record").unionByName(empty.select(set_name, F.lit("").alias("record"))),
                      f"{out}/splits", ["set"])
    back = sdf.read_record_files(spark, f"{out}/splits", folders="set string").drop("name")
    # The folder may hold other sets. Those written are few, and records need not be shuffled to meet them.
    written = broadcast_if_small(pairs.select("name", "seed", F.explode("filled").alias("side")).select("*", set_name))
    return back.filter(c("reason").isNull()).join(written, "set").select(*SPLIT_COLUMNS)


def split_screens(spark: SparkSession, base: str) -> DataFrame:
    """The split job with ratio 0.8 and seeds 10, 20, 30 into a fresh run folder."""
    return split_screens_job(spark, pieces(spark, base), run_folder(spark, "split_screens"))


def split_overall_json_job(spark: SparkSession, pcs: DataFrame, out: str, input_root: str = "/landing/",
                           ratio: float = 0.8, seed: int = 250) -> DataFrame:
    """Older job: split each file once regardless of class, write (fileName, Train, SDFs) JSON."""
    S.check_split_params(ratio, [seed])
    recs = S.with_seeds(sdf.records_from_pieces(pcs, True), [seed])
    split = S.split_whole(recs, ratio, ["path"])
    root = input_root if input_root.endswith("/") else input_root + "/"
    rel = F.when(c("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})")).otherwise(c("path"))
    rows = split.select(rel.alias("fileName"), (c("side") == "trn").alias("Train"), c("record").alias("SDFs"))
    rows.write.mode("overwrite").json(out)
    return spark.read.schema("fileName string, Train boolean, SDFs string").json(out)


def split_overall_json(spark: SparkSession, base: str) -> DataFrame:
    """The older split job (per file, ratio 0.8, seed 250) written as JSON into a fresh run folder."""
    return split_overall_json_job(spark, pieces(spark, base), run_folder(spark, "split_overall_json"))


def sdf_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Kept records written as ``<name>.sdf`` files (several per name) and read back."""
    out = run_folder(spark, "sdf_roundtrip")
    write_named_record_files(spark, records(spark, base), out)
    back = sdf.kept(sdf.read_record_files(spark, out, recursive=True))
    return back.select("name", "title", "label", "record")


# --------------------------------------------------------------------------
# SQL statements (DuckDB) of results that do not depend on the shuffle
# --------------------------------------------------------------------------

def _split_sizes_sql() -> str:
    from calibra.plans.records import _SEGMENTS
    return (f"WITH {_SEGMENTS}, g AS (SELECT name, label, count(*) AS m FROM k GROUP BY ALL), "
            "sd AS (SELECT unnest([10, 20, 30]) AS seed), "
            "t AS (SELECT name, seed, label, CAST(ceil(CAST(0.8 AS FLOAT) * CAST(m AS FLOAT)) AS BIGINT) AS trn, m "
            "FROM g, sd) SELECT name, seed, label, 'trn' AS side, trn AS n FROM t WHERE trn > 0 "
            "UNION ALL SELECT name, seed, label, 'tst', m - trn FROM t WHERE m - trn > 0")


SPLIT_SIZES_SQL = _split_sizes_sql()


def _split_compare_sql() -> str:
    from calibra.plans.records import _SEGMENTS
    return (f"WITH {_SEGMENTS}, g AS (SELECT name, label, count(*) AS m FROM k GROUP BY ALL), "
            "t AS (SELECT name, CAST(ceil(CAST(0.2 AS FLOAT) * CAST(m AS FLOAT)) AS BIGINT) AS trn, m FROM g), "
            "u AS (SELECT name, 'trn' AS side, trn AS n FROM t UNION ALL SELECT name, 'tst', m - trn FROM t) "
            "SELECT name, side, sum(n) AS n_a, sum(n) AS n_b, 0 AS only_a, 0 AS only_b FROM u GROUP BY ALL "
            "HAVING sum(n) > 0")


SPLIT_COMPARE_SQL = _split_compare_sql()
