"""Read p-value tables written as (gzip) CSV with header lines.

Quoted values are read whole, line breaks included.  Every row equal to the header is
removed, also a header repeated inside a file.  An empty value is null, a quoted empty
value is an empty text.  A value that does not parse by the schema fails the job instead
of turning into a silent null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from calibra.operators.metrics import PVALUE_COLUMNS, PVALUE_SCHEMA

# What quoted empty values are read as first, since Spark takes an empty text for null.
EMPTY = "\0empty\0"
READ_OPTIONS = {"mode": "FAILFAST", "multiLine": "true", "lineSep": "\n", "escape": '"', "emptyValue": EMPTY}


def _typed(field: StructField):
    """The text of a column as the field's type; a text that is no such value fails the read."""
    text = F.col(field.name)
    text = F.when(text != EMPTY, text).when(text.isNotNull(), F.lit(""))
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"no {field.dataType.simpleString()} in column {field.name}: "), text))
    return F.when(text.isNotNull() & value.isNull(), wrong.cast(field.dataType)).otherwise(value).alias(field.name)


def read_header_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Parse header CSV files under ``path`` by ``schema_ddl``, dropping header lines.

    A file is read by one task, as gzip files are anyway.
    """
    fields = StructType.fromDDL(schema_ddl).fields
    rows = spark.read.schema(StructType([StructField(f.name, StringType()) for f in fields])).options(**READ_OPTIONS).csv(path)
    header = reduce(lambda a, b: a & b, [F.col(f.name).eqNullSafe(f.name) for f in fields])
    return rows.filter(~header).select(*map(_typed, fields))


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The predictions table (qhts, molID, label, model key, p0, p1) from CSV files."""
    return read_header_csv(spark, path, PVALUE_SCHEMA).select(*PVALUE_COLUMNS)
