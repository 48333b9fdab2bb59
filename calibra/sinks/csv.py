"""CSV output of small result tables and of p-value tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Keep text exactly: Spark's CSV writer trims leading / trailing blanks of
# strings by default, which would turn a label " 1" into "1".
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',  # a quote within a value is doubled; backslashes are ordinary characters
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_sorted_csv(df: DataFrame, path: str, sort_by: list[str], gzip: bool = True,
                     partition_by: list[str] | None = None) -> None:
    """Write a small result table as one sorted CSV file per output folder.

    Metric tables have one row per model (and level / label), bounded by the
    model grid, so a single writer task is cheap; ``repartition(1)`` keeps the
    upstream aggregation parallel (unlike ``coalesce(1)``).
    """
    order = [*(partition_by or []), *sort_by]
    writer = df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite")
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    if gzip:
        writer = writer.option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_table_csv(df: DataFrame, path: str, gzip: bool = True) -> None:
    """Write a large table as header CSV in parallel files, replacing earlier output."""
    writer = df.write.mode("overwrite")
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
