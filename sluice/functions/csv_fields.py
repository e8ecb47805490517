"""Field rules for landed CSV reading lines, as column expressions.

A data line is ``id,timestamp,value,category``. Each rule yields NULL for an
empty field where that is allowed and a ``*_ok`` flag; a line is parsed only
when every flag holds. Everything is a built-in expression, so parsing a
landed file is a single narrow, code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header line of a landed readings file and its field names, in order.
HEADER_FIELDS = ("id", "timestamp", "value", "category")
HEADER = ",".join(HEADER_FIELDS)

# Field shapes: a signed integer, a UTC wall-clock time with an optional 1-6 digit
# fraction, and a decimal number with an optional exponent.
ID_PATTERN = r"^-?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BLANKS = r"^[ \t]+|[ \t]+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing blanks (spaces and tabs)."""
    return F.regexp_replace(c, BLANKS, "")


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones kept."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    return strip_blanks(F.get(fields, i))


def parse_id(text: Column) -> tuple[Column, Column]:
    """Signed 64-bit integer: digits with an optional minus, within range."""
    value = F.when(text.rlike(ID_PATTERN), text.try_cast("long"))
    return value, value.isNotNull()


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    """Empty gives NULL; else ``yyyy-MM-dd HH:mm:ss[.f{1,6}]``, a real calendar time, in UTC."""
    empty = text == F.lit("")
    value = F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return F.when(~empty, value), empty | value.isNotNull()


def parse_value(text: Column) -> tuple[Column, Column]:
    """Empty gives NULL; ``nan`` in any case gives NaN; else a decimal number."""
    empty = text == F.lit("")
    is_nan = F.lower(text) == F.lit("nan")
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    value = F.when(is_nan, F.lit(float("nan"))).otherwise(number)
    return F.when(~empty, value), empty | is_nan | number.isNotNull()


def parse_category(text: Column) -> Column:
    """Empty gives NULL; else the trimmed text with its case kept."""
    return F.when(text != F.lit(""), text)


def is_header(line: Column) -> Column:
    """A header line: the four field names, blanks around fields ignored."""
    fields = split_fields(line)
    same = F.size(fields) == F.lit(len(HEADER_FIELDS))
    for i, name in enumerate(HEADER_FIELDS):
        same = same & (field(fields, i) == F.lit(name))
    return F.coalesce(same, F.lit(False))
