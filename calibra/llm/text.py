"""Column expressions over whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space and the control characters 0x09 to 0x0D.
SPACE = r"[\t-\r ]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once a row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, gap: str = SPACE) -> Column:
    """The words of a text: maximal runs of characters outside ``gap``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{gap}+"), "")


def total(values: Column) -> Column:
    """Sum of an array of whole numbers, 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def count_where(values: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, test)).cast("long")


def own_name(df, stem: str) -> str:
    """A column name that ``df`` doesn't have yet, whatever the case."""
    taken = {x.lower() for x in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
