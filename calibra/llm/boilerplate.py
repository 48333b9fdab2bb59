"""Removal of lines found on many sites, in built-in expressions only.

For every line a HyperLogLog sketch estimates on how many distinct sites it
occurs; sketches merge in partial aggregates, so a line found everywhere costs
no more than another.  Only lines whose estimate is near the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm.text import own_name

PRECISION = 12  # sketches of 2^12 registers: standard error 1.6 %
MARGIN = 0.1  # six standard errors


def widespread_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10) -> DataFrame:
    """``line``: 64-bit hashes of the lines found on at least ``min_sites`` distinct sites; null is a site."""
    where = F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))
    lines = (docs.select(where.alias("site"), F.explode(F.split(F.col(text), "\n")).alias("line"))
             .filter(F.col("line").rlike(r"[^\t-\r ]")).select(F.xxhash64("line").alias("line"), "site"))
    rough = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", PRECISION)).alias("sites"))
    low, high = min_sites * (1 - MARGIN) - 1, min_sites * (1 + MARGIN) + 1
    near = rough.filter(F.col("sites").between(low, high)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .filter(F.col("count") >= min_sites).select("line"))
    return rough.filter(F.col("sites") > high).select("line").unionByName(exact)


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10) -> DataFrame:
    """All rows and columns of ``docs``, the text without widespread lines, and ``n_removed`` lines.

    Lines are compared as they are; blank lines always stay.  Null texts stay
    null.  Equal texts lose the same lines, so they are matched by their hash.
    Where ``docs`` has a column ``n_removed``, the new one is ``n_removed_``.
    """
    h, removed = own_name(docs, "text_hash"), own_name(docs, "n_removed")
    lines = docs.select(F.xxhash64(text).alias("of"), F.explode(F.split(F.col(text), "\n")).alias("line"))
    lines = lines.select("of", F.xxhash64("line").alias("line"))
    bad = (lines.join(widespread_lines(docs, text, site, min_sites), "line")
           .groupBy("of").agg(F.collect_set("line").alias("bad")))
    joined = docs.withColumn(h, F.xxhash64(text)).join(bad, F.col(h) == bad["of"], "left")
    before = F.split(F.col(text), "\n")
    after = F.filter(before, lambda x: ~F.array_contains(bad["bad"], F.xxhash64(x)))
    left = F.when(bad["bad"].isNull(), F.col(text)).otherwise(F.array_join(after, "\n"))
    count = F.when(bad["bad"].isNull(), 0).otherwise(F.size(before) - F.size(after)).cast("long")
    return joined.select(*[left.alias(c) if c == text else docs[c] for c in docs.columns], count.alias(removed))
