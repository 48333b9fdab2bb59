"""Substructures that go with activity, tested against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibra.functions.chance import chance_of_hits
from calibra.operators.common import broadcast_if_small
from calibra.operators.molecules import atom_signatures, count_signatures
from calibra.session import checkpointer

c = F.col


def activity_signatures(records: DataFrame, max_height: int = 3, tasks: int | None = None) -> DataFrame:
    """Per data set, height and signature: molecules having it, active ones among them, p-value and adjusted p-value.

    The p-value is the chance that as many molecules, drawn from all those of the data set,
    hold as many active ones or more; the adjusted one keeps the share of false finds among all
    signatures of the data set in check (Benjamini and Hochberg, 1995).  Both depend on two
    counts only, so they are worked out once for every pair of counts that occurs.  Molecules
    whose records differ in text, or have no readable atoms, are left out.
    """
    store = checkpointer(records.sparkSession)
    active = records.groupBy("name", "title").agg(F.max((c("label") == "1").cast("long")).alias("active"))
    molecules = atom_signatures(records, max_height, tasks).join(active, ["name", "title"])
    counts = store(count_signatures(molecules).groupBy("name", "height", "sig").agg(F.count("*").alias("n_mols"), F.sum("active").alias("n_pos")))
    sizes = (atom_signatures(records, 0, tasks).select("name", "title").join(active, ["name", "title"])
             .groupBy("name").agg(F.count("*").alias("total"), F.sum("active").alias("marked")))
    pairs = counts.groupBy("name", "n_mols", "n_pos").agg(F.count("*").alias("times")).join(sizes, "name")
    tested = pairs.withColumn("p_value", chance_of_hits("total", "marked", "n_mols", "n_pos"))
    upward = Window.partitionBy("name").orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0)
    downward = Window.partitionBy("name").orderBy(c("p_value").desc()).rangeBetween(Window.unboundedPreceding, 0)
    share = c("p_value") * F.sum("times").over(Window.partitionBy("name")) / F.sum("times").over(upward)
    adjusted = (tested.withColumn("share", share)
                .withColumn("q_value", F.greatest("p_value", F.least(F.lit(1.0), F.min("share").over(downward))))
                .select("name", "n_mols", "n_pos", "p_value", "q_value"))
    return (counts.join(broadcast_if_small(adjusted), ["name", "n_mols", "n_pos"])
            .select("name", "height", "sig", "n_mols", "n_pos", "p_value", "q_value"))
