"""Relation tags and SQL LIKE matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_like(value: Column, pattern: Column) -> Column:
    """SQL LIKE with no escape character: '%' is any run, '_' one character.

    Spark's LIKE treats a backslash as the escape character; doubling every
    backslash in the pattern makes it a literal one, as in a LIKE without an
    ESCAPE clause.  Case-sensitive.
    """
    return F.like(value, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def relation_schema(relation: Column) -> Column:
    """The source schema of a relation tag: the text before the first '.'."""
    return F.substring_index(relation, ".", 1)
