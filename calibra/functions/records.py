"""Column expressions over molecule record text (MDL molfile + properties).

A record: title line, program line, blank line, counts line (V2000), atom
rows, bond rows, ``M  END``, property blocks (``>  <tag>`` / value lines /
blank line).  Records in a file are ended by a line ``$$$$``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER_REGEX = r"\$\$\$\$"
# A class property header on a line of its own, in text that begins with a line break. Java looks for
# a pattern with a fixed beginning in leaps; a choice at its start would be tried at every character.
CLASS_LINE = r"\n>  <class>(\n|\z)"
CLASS_VALUE = r"\n>  <class>\n([^\n]*)"
# A character that makes text more than white space; a line terminator at the very end doesn't.
NOT_BLANK = r"[^\s\x{85}\x{2028}\x{2029}]|[\x{85}\x{2028}\x{2029}](?!\z)"
# A cdk:Remark property block: its header line, value lines up to and
# including the next empty line (or the end of the record).
REMARK_BLOCK = r"(?:(?<=\n)|^)>  <cdk:Remark>(?:\n|\z)(?:[^\n]+(?:\n|\z))*\n?"


def drop_cr(text: Column) -> Column:
    """Drop a carriage return that stands before a line feed."""
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def strip_after_marker(segment: Column) -> Column:
    """Up to two line breaks right after a record marker belong to no record."""
    start = F.when(segment.startswith("\n\n"), 3).when(segment.startswith("\n"), 2)
    return F.when(start.isNull(), segment).otherwise(F.substr(segment, start))


def is_blank(text: Column) -> Column:
    return ~text.rlike(NOT_BLANK)


def dataset_name(path: Column) -> Column:
    """Last path segment up to its first dot, case kept."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def rtrim_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+$", "")


def trim_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def title(record: Column) -> Column:
    """First line, trailing white space removed."""
    return rtrim_ws(F.substring_index(record, "\n", 1))


def has_class(record: Column) -> Column:
    return F.concat(F.lit("\n"), record).rlike(CLASS_LINE)


def class_value(record: Column) -> Column:
    """The line after ``>  <class>`` (empty text when there is none)."""
    return F.regexp_extract(F.concat(F.lit("\n"), record), CLASS_VALUE, 1)


def prefix_label(value: Column) -> Column:
    """"-1" for text starting with -1, else "1" for text starting with 1, else null."""
    return F.when(value.startswith("-1"), F.lit("-1")).when(value.startswith("1"), F.lit("1"))


def exact_label(value: Column) -> Column:
    """"1" or "-1" when the value, surrounding white space removed, is exactly that."""
    v = trim_ws(value)
    return F.when(v.isin("1", "-1"), v)


def with_property(record: Column, tag: str, value: Column) -> Column:
    """Append a property block ``>  <tag>`` / value / empty line."""
    return F.concat(record, F.lit(f">  <{tag}>\n"), value, F.lit("\n\n"))
