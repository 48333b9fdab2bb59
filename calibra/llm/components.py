"""Connected components of a link table, by alternating star contractions.

Each step re-hangs the neighbours of every node on the smallest node it knows
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).  A step
is one aggregation and one join, so a node with very many links is never
gathered in one place; every step is stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.session import checkpointer


def _hang(links: DataFrame, keep) -> DataFrame:
    """Links (u, v) read from u's side: v hangs on the smallest of u and its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(low, "u").filter(keep).select(F.col("v").alias("u"), F.col("low").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns u, v): root is the smallest node reachable.

    Roots themselves are included.  Links from a node to itself and null ends
    are ignored; an empty table gives an empty result.
    """
    store = checkpointer(links.sparkSession)
    seen = None
    links = store(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, F.col("v") > F.col("u")).filter("u <> v").distinct()
        down = large.filter("u > v")
        low = down.groupBy("u").agg(F.min("v").alias("low"))
        small = (down.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))))
        links = store(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
