"""Record-file output: each record followed by a ``$$$$`` line and an empty line, UTF-8.

Readers take up to two line breaks after a marker for no part of a record.  With both
written, a record that begins with an empty title line keeps it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

c = F.col


def _lines(df: DataFrame, keep: list[str]) -> DataFrame:
    # The text writer adds the second line break.
    return df.select(*keep, F.concat(c("record"), F.lit("$$$$\n")).alias("value"))


def write_record_sets(df: DataFrame, out: str, partition_cols: list[str]) -> None:
    """Write records into one folder per value of ``partition_cols``.

    Dynamic partition overwrite: a rerun replaces only the partitions it
    writes and leaves every other data set / seed in place.  Adaptive
    execution spreads a large folder over several files and gives a small one
    a single file.
    """
    (_lines(df, partition_cols).hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).text(out))


def write_named_record_files(spark: SparkSession, df: DataFrame, out: str) -> None:
    """Write records as files ``out/<part>/<name>.sdf``, several files per data set name.

    There are as many writing tasks as the input has partitions, at least four.

    Spark writes Hive-style folders (``name=...``) into a staging folder made
    by this call; the part files are then moved to their final names with
    the Hadoop file-system API (metadata operations only) and the staging
    folder, which this call created, is removed.
    """
    staging = f"{out}/_staging"
    files = max(4, df.rdd.getNumPartitions())
    _lines(df.repartition(files), ["name"]).write.mode("errorifexists").partitionBy("name").text(staging)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = hpath(staging).getFileSystem(conf)
    for status in fs.globStatus(hpath(f"{staging}/name=*/part-*")) or []:
        src = status.getPath()
        name = unquote(src.getParent().getName()[len("name="):])
        part = "-".join(src.getName().split("-")[:2])
        dest = hpath(f"{out}/{part}/{name}.sdf")
        fs.mkdirs(dest.getParent())
        fs.rename(src, dest)
    fs.delete(hpath(staging), True)
