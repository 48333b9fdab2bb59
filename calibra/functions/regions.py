"""Row-level prediction-region measures as column expressions.

At level e a region holds class "-1" when p0 > e and class "1" when p1 > e.
Labels are text; only "-1" and "1" can be valid, any other or null label
counts as outside its region.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_region(p: Column, eps: Column) -> Column:
    """p > e, with NaN never inside (Spark orders NaN above every number)."""
    return (~F.isnan(p)) & (p > eps)


def region_text(in0: Column, in1: Column) -> Column:
    """"-1,1", "-1", "1" or "" (classes in the order -1, 1)."""
    return F.concat_ws(",", F.when(in0, F.lit("-1")), F.when(in1, F.lit("1")))


def region_size(in0: Column, in1: Column) -> Column:
    return in0.cast("int") + in1.cast("int")


def valid_flag(label: Column, in0: Column, in1: Column) -> Column:
    """1 when the true label is "-1" or "1" and inside the region."""
    return (F.when(label == "-1", in0).when(label == "1", in1).otherwise(F.lit(False))).cast("int")


def fuzziness(label: Column, p0: Column, p1: Column) -> Column:
    """p1 for label "-1", else p0 (the p-value of the other class)."""
    return F.when(label == "-1", p1).otherwise(p0)


def fuzziness_old(label: Column, p0: Column, p1: Column) -> Column:
    """Older definition: p0 for label "1", else p1 (null and other labels take p1)."""
    return F.when(label == "1", p0).otherwise(p1)
