"""Conversion of raw source values to the type of their target column.

Conversions never raise: a value that cannot be converted becomes NULL, so the
next alias of the target gets its turn (``try_cast`` semantics under ANSI mode).

* to ``int``: integers pass unchanged (or fail on overflow); text is read as a
  decimal number with surrounding spaces ignored and rounded half away from
  zero ('1080', '1080.0', '1080 ' give 1080; 'n/a' and '' fail); fractional
  numbers are rounded the same way.
* to ``timestamp``: timestamps pass; text must be ISO-8601 with a zone
  ('2024-01-02T19:56:39.434Z', '... +01:00'); '', '0' and impossible dates fail.
* to ``boolean``: booleans pass; text is read by Spark's boolean cast.
* to ``string``: anything becomes its text.
* to ``json``: the value keeps its own type inside a variant (text stays a JSON
  string, integers stay numbers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date-time with a mandatory zone designator.
ISO_TIMESTAMP_WITH_ZONE = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def convert_to(col: Column, source_type: T.DataType, target_type: str) -> Column:
    """Convert ``col`` (of ``source_type``) to ``target_type``, NULL when it fails."""
    if target_type == "string":
        return col if isinstance(source_type, T.StringType) else col.cast("string")
    if target_type == "json":
        if isinstance(source_type, T.VariantType):
            return col
        return col.cast("variant")
    if target_type == "int":
        if isinstance(source_type, T.IntegerType):
            return col
        if isinstance(source_type, _INTEGRAL):
            return col.try_cast("int")
        if isinstance(source_type, _FRACTIONAL):
            return F.round(col.try_cast("decimal(38,28)"), 0).try_cast("int")
        if isinstance(source_type, T.StringType):
            return F.round(F.trim(col).try_cast("decimal(38,28)"), 0).try_cast("int")
        return col.try_cast("int")
    if target_type == "timestamp":
        if isinstance(source_type, T.TimestampType):
            return col
        if isinstance(source_type, (T.TimestampNTZType, T.DateType)):
            return col.cast("timestamp")
        if isinstance(source_type, T.StringType):
            text = F.trim(col)
            return F.when(text.rlike(ISO_TIMESTAMP_WITH_ZONE), text.try_cast("timestamp"))
        return F.lit(None).cast("timestamp")
    if target_type == "boolean":
        if isinstance(source_type, T.BooleanType):
            return col
        if isinstance(source_type, T.StringType):
            return F.trim(col).try_cast("boolean")
        return col.try_cast("boolean")
    raise ValueError(f"unknown target type {target_type!r}")


def conversion_failed(col: Column, source_type: T.DataType, target_type: str) -> Column:
    """True when ``col`` holds a value that does not convert to ``target_type``."""
    return col.isNotNull() & convert_to(col, source_type, target_type).isNull()
