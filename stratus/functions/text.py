"""Strict conversions of exported text values back to warehouse types.

A value converts only when it is written in the exported form; anything else is NULL so the
caller can tell a bad value (non-NULL text, NULL result) from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exported timestamps: date, a space or T, time, and an optional fraction of a second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# Integers: a decimal numeral with a whole value, white space around it allowed.
WHOLE_NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"


def timestamp_from_text(c: Column) -> Column:
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(T.TimestampNTZType()))


def whole_number_from_text(c: Column) -> Column:
    return F.when(c.rlike(WHOLE_NUMBER_TEXT), F.trim(c).try_cast(T.DecimalType(38, 0)).try_cast(T.LongType()))


def convert_to(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert ``c`` of type ``source`` to ``target`` strictly; failures give NULL."""
    if source == target:
        return c
    if isinstance(source, T.StringType):
        if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
            return timestamp_from_text(c).cast(target)
        if isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return whole_number_from_text(c).try_cast(target)
        if isinstance(target, T.VariantType):
            return F.try_parse_json(c)
    return c.try_cast(target)
